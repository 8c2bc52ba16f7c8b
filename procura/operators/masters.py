"""Loading master data from sheets that name each other by code.

People keep suppliers, contacts, materials and warehouses in sheets without
ids.  ``SHEETS`` says what each sheet needs: the column with a line's own code,
what no two lines may share, which columns name lines of other sheets, and the
values that stand in for missing ones.  The order of loading follows from the
links, and each sheet finds its links among the lines that were loaded before it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions.columns import norm_code
from procura.sources.sinks import ensure_checkpoint_dir, publish_snapshot


@dataclass(frozen=True)
class Sheet:
    """What a sheet needs; a column in ``links`` must name a loaded line, one in ``optional`` is left out if it doesn't."""
    code: str | None = None
    unique: tuple[str, ...] = ()
    links: dict[str, str] = field(default_factory=dict)
    optional: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)


SHEETS = {
    "EMPLOYEE": Sheet("employee_no", defaults={"is_active": True}),
    "SUPPLIER": Sheet("supplier_code", ("tax_number",), defaults={"is_active": True, "preferred_supplier": False}),
    "CONTACT": Sheet(links={"supplier": "SUPPLIER"}, defaults={"is_primary": False, "is_active": True}),
    "MATERIAL": Sheet("material_code", optional={"substitute": "MATERIAL"}, defaults={
        "reorder_level": 0, "standard_cost": 0, "lead_time_days": 0, "is_critical": False, "is_active": True}),
    "WAREHOUSE": Sheet("warehouse_code", links={"manager": "EMPLOYEE"}, defaults={"is_active": True}),
}


def load_order(sheets: dict[str, Sheet]) -> list[str]:
    """Sheets in an order in which every link leads to one before; links within a sheet don't matter."""
    return list(TopologicalSorter({name: {to for to in (*s.links.values(), *s.optional.values()) if to != name}
                                   for name, s in sheets.items()}).static_order())


def _code(column: str) -> Column:
    """A code as it is compared: without case and outer blanks; empty ones are missing."""
    return F.nullif(norm_code(column), F.lit(""))


def load_sheets(lines: dict[str, DataFrame], sheets: dict[str, Sheet] = SHEETS) -> dict[str, DataFrame]:
    """Check every line and find the ids behind its codes.

    ``lines`` has a frame for each sheet, with a unique ``line_id`` and the
    columns that the sheet's description names; others are kept.  Each comes
    back with ``result`` and, for a link ``x``, ``x_id``: LOADED, or the first
    failure of MISSING_CODE (the own code or another value that must be unique),
    DUPLICATE (another line has the same; all of them fail) and UNKNOWN_LINK.
    """
    loaded: dict[str, DataFrame] = {}
    for name in load_order(sheets):
        sheet, df = sheets[name], lines[name]
        ensure_checkpoint_dir(df.sparkSession)
        missing = repeated = unknown = F.lit(False)
        for column in filter(None, (sheet.code, *sheet.unique)):
            # Counted first, so a value that many lines share never gathers them.
            several = df.groupBy(_code(column).alias(f"_{column}")).count().filter("count > 1").select(
                f"_{column}", F.lit(True).alias(f"_several_{column}"))
            df = df.withColumn(f"_{column}", _code(column)).join(several, f"_{column}", "left")
            missing = missing | F.col(f"_{column}").isNull()
            repeated = repeated | F.col(f"_several_{column}").isNotNull()
        for column, to in sheet.links.items():
            df = _linked(df, column, loaded[to], sheets[to].code)
            unknown = unknown | F.col(f"{column}_id").isNull()
        result = F.when(missing, "MISSING_CODE").when(repeated, "DUPLICATE").when(unknown, "UNKNOWN_LINK").otherwise("LOADED")
        df = df.withColumn("result", result).drop(*[c for c in df.columns if c.startswith("_")])
        df = df.withColumns({c: F.coalesce(c, F.lit(value)) for c, value in sheet.defaults.items() if c in df.columns})
        for column, to in sheet.optional.items():
            df = _linked(df, column, df if to == name else loaded[to], sheets[to].code)
        loaded[name] = df.checkpoint()
    return loaded


def _linked(df: DataFrame, column: str, target: DataFrame, code: str) -> DataFrame:
    """``df`` with the id of the loaded line that ``column`` names."""
    ids = target.filter("result = 'LOADED'").select(_code(code).alias("_link"), F.col("line_id").alias(f"{column}_id"))
    return df.withColumn("_link", _code(column)).join(ids, "_link", "left").drop("_link")


def load_report(loaded: dict[str, DataFrame], sheets: dict[str, Sheet] = SHEETS) -> DataFrame:
    """One row per line of any sheet: its result, and the line it is linked to if it was loaded."""
    def rows(name):
        links = [f"{c}_id" for c in (*sheets[name].links, *sheets[name].optional)]
        linked = F.coalesce(*links) if links else F.lit(None)
        return loaded[name].select(F.lit(name).alias("sheet"), "line_id", "result",
                                   F.when(F.col("result") == "LOADED", linked).cast("long").alias("linked_id"))
    return reduce(DataFrame.unionByName, map(rows, loaded))


def write_master_data(loaded: dict[str, DataFrame], out_dir: str, sheets: dict[str, Sheet] = SHEETS) -> dict[str, str]:
    """Write one table per sheet with its loaded lines, and all failed lines with their code and reason."""
    base = out_dir.rstrip("/")
    written = {name: publish_snapshot(df.filter("result = 'LOADED'").drop("result"), f"{base}/{name.lower()}") for name, df in loaded.items()}
    failed = reduce(DataFrame.unionByName, [
        df.filter("result <> 'LOADED'").select(F.lit(name).alias("sheet"), "line_id", (F.col(sheets[name].code) if sheets[name].code else F.lit(None))
                                               .cast("string").alias("code"), F.col("result").alias("reason")) for name, df in loaded.items()])
    return written | {"failed_lines": publish_snapshot(failed, f"{base}/failed_lines")}
