"""Derived frames of stock: opening balances and the move ledger.

Opening balances travel inside the material master (one list of entries per
material); moves arrive as a flat, append-only extract with repeats, dirty
type codes and bad rows.  Everything stock-related starts from these two
frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from procura.functions.columns import MOVE_TYPES, money, norm_code, stock_effect
from procura.plans.documents import distinct
from procura.sources.extracts import Extracts
from procura.sources.schemas import COPY_KEYS

_WIDE = DecimalType(28, 2)


def _entry_sum(entries, field: str):
    """SQL SUM over one field of an array of structs: nulls skipped, null if none."""
    vals = F.filter(F.transform(entries, lambda s: s[field]), lambda v: v.isNotNull())
    total = F.aggregate(vals, F.lit(0).cast(_WIDE), lambda acc, v: (acc + v).cast(_WIDE))
    return F.when(F.size(vals) > 0, total.cast(DecimalType(18, 2)))


def balances_per_material(t: Extracts) -> DataFrame:
    """Opening balances computed inside each material row, without a shuffle.

    Material ids are unique in the master, so every (material, warehouse)
    group lives in one row's stock list: the entries are grouped by
    warehouse with array functions and exploded, one row per pair, carrying
    the material's own columns along.  No exchange, no join back to the
    material master.
    """
    def build():
        m = t.raw("materials")
        wids = F.array_distinct(F.transform("stock", lambda s: s["warehouse_id"]))
        per_wh = F.transform(wids, lambda w: F.struct(
            w.alias("warehouse_id"),
            _entry_sum(F.filter("stock", lambda s: s["warehouse_id"].eqNullSafe(w)), "on_hand").alias("on_hand"),
            _entry_sum(F.filter("stock", lambda s: s["warehouse_id"].eqNullSafe(w)), "reserved").alias("reserved"),
            F.array_max(F.transform(F.filter("stock", lambda s: s["warehouse_id"].eqNullSafe(w)),
                                    lambda s: s["last_updated"])).alias("last_updated"),
        ))
        cols = [c for c in m.columns if c not in ("stock", "spec")]
        return (m.select(*cols, F.explode(per_wh).alias("b"))
                .select(*cols, "b.warehouse_id", "b.on_hand", "b.reserved", "b.last_updated"))
    return t.memo("balances_per_material", build)


def opening_balances(t: Extracts) -> DataFrame:
    """Opening balance per (warehouse_id, material_id): summed stock entries."""
    return balances_per_material(t).select("warehouse_id", "material_id", "on_hand", "reserved",
                                           "last_updated")


def stock_entries(t: Extracts) -> DataFrame:
    """One row per stock entry of a material, as stored."""
    def build():
        m = t.raw("materials")
        return (m.select("material_id", "material_code", F.explode("stock").alias("s"))
                .select("material_id", "material_code", "s.*"))
    return t.memo("stock_entries", build)


def _typed(m: DataFrame) -> DataFrame:
    return (m.withColumn("move_type", norm_code("type_code"))
            .withColumn("stock_effect", stock_effect(F.col("move_type"))))


def moves(t: Extracts) -> DataFrame:
    """Distinct moves with the normalised type code and its stock effect."""
    return t.memo("moves", lambda: _typed(distinct(t, "stock_moves")))


def valid_moves(t: Extracts) -> DataFrame:
    """Moves that change stock: known type, a material, a positive quantity.

    ``signed_qty`` is effect × quantity.  Posting status does not matter.
    Copies are identical, so types are read before repeats are dropped: where
    only the effect is used, no text is carried along and Spark drops repeats
    by hash instead of sorting all moves.
    """
    def build():
        return (_typed(t.raw("stock_moves"))
                .filter(F.col("move_type").isin(MOVE_TYPES) & F.col("material_id").isNotNull()
                        & (F.col("quantity") > 0))
                .dropDuplicates(COPY_KEYS["stock_moves"])
                .withColumn("signed_qty", money(F.col("quantity") * F.col("stock_effect"))))
    return t.memo("valid_moves", build)


def net_deltas(t: Extracts) -> DataFrame:
    """Net signed quantity and count of valid moves per (warehouse, material).

    Partial aggregation on the map side collapses a hot material's rows
    within each task before the shuffle.
    """
    def build():
        return (valid_moves(t).groupBy("warehouse_id", "material_id")
                .agg(money(F.sum("signed_qty")).alias("qty_delta"),
                     F.count(F.lit(1)).alias("move_count")))
    return t.memo("net_deltas", build)
