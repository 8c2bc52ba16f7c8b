"""Audits of what changed: which rule violations appeared between two states of the extracts, and which went away.

A rule judges groups of rows: an order line with its deliveries, a received
line with its inspections, a document's approval steps.  Only groups that a
changed record belongs to can be judged differently, so the rules run on those
groups alone, once as they were and once as they are.  A group that comes
along by sharing a document with one of them is the same both times, whole or
not, and its violations cancel out.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.operators.audits import FOREIGN_KEYS, RECORD_KEYS, _keys_and_references, audit_business_rules, audit_inventory_rule
from procura.sources.extracts import Extracts, extracts
from procura.sources.sinks import ensure_checkpoint_dir

#: The id that tells the records of each table apart.
RECORD_IDS = {
    "warehouses": "warehouse_id", "department_budgets": "budget_id", "partners": "partner_id", "materials": "material_id",
    "purchase_requests": "request_id", "purchase_offers": "offer_id", "purchase_orders": "order_id", "goods_receipts": "receipt_id",
    "quality_inspections": "inspection_id", "approval_steps": "approval_id", "budget_transactions": "budget_transaction_id",
    "stock_moves": "transaction_item_id",
}
#: The column that says since when a row is known; tables without one are taken as they are.
KNOWN_SINCE = {
    "purchase_requests": "created_at", "purchase_offers": "created_at", "purchase_orders": "updated_at", "goods_receipts": "receipt_date",
    "quality_inspections": "created_at", "approval_steps": "created_at", "budget_transactions": "transaction_date", "stock_moves": "received_at",
}


def as_of(t: Extracts, moment: datetime) -> Extracts:
    """The extracts as they were at ``moment``: without later rows, and with later approval decisions still pending."""
    tables = {name: t.raw(name).filter(F.col(since).isNull() | (F.col(since) < F.lit(moment).cast("timestamp_ntz")))
              for name, since in KNOWN_SINCE.items()}
    steps, later = tables["approval_steps"], F.coalesce(F.col("decision_at") >= F.lit(moment).cast("timestamp_ntz"), F.lit(False))
    undone = {c: F.when(~later, F.col(c)) for c in ("decision_by", "decision_at", "decision_notes")}
    tables["approval_steps"] = steps.withColumns(undone | {"approval_status": F.when(later, "PENDING").otherwise(F.col("approval_status"))})
    return t.replacing(**tables)


def changed_since(t: Extracts, moment: datetime) -> DataFrame:
    """The records that ``as_of`` shows differently: ``table_name`` and ``id``, straight from filtered scans."""
    at = F.lit(moment).cast("timestamp_ntz")
    later = {name: F.col(since) >= at for name, since in KNOWN_SINCE.items()}
    later["approval_steps"] |= F.col("decision_at") >= at
    return _all([t.raw(name).filter(new).select(F.lit(name).alias("table_name"), F.col(RECORD_IDS[name]).alias("id"))
                 for name, new in later.items()])


def _all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def changed_records(before: Extracts, after: Extracts) -> DataFrame:
    """``table_name`` and ``id`` of every record with a row added, changed or gone.

    Rows are compared by the hash of their JSON form, which names the fields:
    a value that moves from one column to another is a change.
    """
    def weighed(t: Extracts, table: str, sign: int) -> DataFrame:
        df = t.raw(table)
        return df.select(F.lit(table).alias("table_name"), F.col(RECORD_IDS[table]).alias("id"),
                         (F.xxhash64(F.to_json(F.struct(*df.columns))).cast("decimal(20,0)") * sign).alias("weight"))
    rows = _all([weighed(t, table, sign) for table in RECORD_IDS for t, sign in ((before, -1), (after, 1))])
    return rows.groupBy("table_name", "id").agg(F.sum("weight").alias("weight")).filter("weight <> 0").select("table_name", "id")


#: The kinds of line ids by which documents belong together, with their columns in each document's lines.
SHARED_ITEMS = {"purchase_offers": ["offer_item_id"], "purchase_orders": ["order_item_id", "offer_item_id"],
                "goods_receipts": ["receipt_item_id", "order_item_id"], "quality_inspections": ["receipt_item_id"]}


def _documents(before: Extracts, after: Extracts, changed: DataFrame) -> DataFrame:
    """The documents that the cross-table rules need to judge every group with a changed record: ``table_name`` and ``id``."""
    def named(kind: str):
        return lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("item"))

    def items(table: str, fields: list[str]) -> DataFrame:
        both = before.raw(table).unionByName(after.raw(table))
        ids = F.concat(*(F.transform(F.col(f"lines.{f}"), named(f)) for f in fields))
        return both.select(F.lit(table).alias("table_name"), F.col(RECORD_IDS[table]).alias("id"), F.explode(F.array_distinct(ids)).alias("i")).select(
            "table_name", "id", "i.*")
    lines, document, item = _all([items(*x) for x in SHARED_ITEMS.items()]), ["table_name", "id"], ["kind", "item"]
    touched = lines.join(changed, document, "left_semi").select(*item).distinct().checkpoint()
    # An offer is judged by the orders of all its lines.
    offers = lines.filter("table_name = 'purchase_offers'")
    whole = offers.join(offers.join(touched, item, "left_semi"), document, "left_semi").select(*item)
    return lines.join(touched.union(whole), item, "left_semi").select(*document).union(changed.select(*document)).distinct()


def _judged(before: Extracts, after: Extracts, changed: DataFrame) -> tuple[Extracts, Extracts]:
    """Both states with only the rows that rules about documents and stock need."""
    documents = _documents(before, after, changed).checkpoint()
    both = before.raw("approval_steps").unionByName(after.raw("approval_steps"))
    steps = (both.join(changed.filter("table_name = 'approval_steps'"), F.col("approval_id") == F.col("id"), "left_semi")
             .select(F.col("target_table").alias("_table"), F.col("target_record_id").alias("_record")).distinct())

    def narrow(t: Extracts) -> Extracts:
        def only(table: str, ids: DataFrame) -> DataFrame:
            wanted = ids.filter(F.col("table_name") == table).select(F.col("id").alias("_id"))
            return t.raw(table).join(wanted, F.col(RECORD_IDS[table]).eqNullSafe(F.col("_id")), "left_semi")
        tables = {table: only(table, documents) for table in ("purchase_offers", "purchase_orders", "goods_receipts", "quality_inspections")}
        same = F.col("target_table").eqNullSafe(F.col("_table")) & F.col("target_record_id").eqNullSafe(F.col("_record"))
        return t.replacing(**tables, materials=only("materials", changed), approval_steps=t.raw("approval_steps").join(steps, same, "left_semi"))
    return narrow(before), narrow(after)


def _dangling(before: Extracts, after: Extracts, changed: DataFrame) -> list[DataFrame]:
    """For each state, the references of or to changed records that name no record: ``rule`` (the foreign key) and ``entity_id``."""
    tables = sorted({path.split(".")[0] for path in [*RECORD_KEYS.values(), *FOREIGN_KEYS]})

    def entries(t: Extracts) -> DataFrame:
        return _all([_keys_and_references(t, table) for table in tables])

    def of_changed(table: str) -> DataFrame:
        both = before.raw(table).unionByName(after.raw(table))
        return both.join(changed.filter(F.col("table_name") == table).select(F.col("id").alias("_id")),
                         F.col(RECORD_IDS[table]).eqNullSafe(F.col("_id")), "left_semi")
    touched = entries(after.replacing(**{table: of_changed(table) for table in tables})).select("parent", "ref").distinct().checkpoint()

    def missing(t: Extracts) -> DataFrame:
        # A warehouse or material that millions of rows name counts once before ids meet.
        uses = (entries(t).distinct().join(touched, ["parent", "ref"], "left_semi").groupBy("parent", "ref")
                .agg(F.max(F.col("fk_name").isNull()).alias("known"), F.collect_set("fk_name").alias("names")))
        return uses.filter(~F.col("known")).select(F.explode("names").alias("rule"), F.col("ref").alias("entity_id"))
    return [missing(before), missing(after)]


def violation_changes(before: Extracts, after: Extracts, changed: DataFrame | None = None) -> DataFrame:
    """Violations of references, cross-table rules and stock rules that one state has and the other hasn't.

    Returns ``rule``, ``entity_id``, ``warehouse_id`` (for stock rules) and
    ``change``: APPEARED or RESOLVED.  For a reference, the rule is its column
    and the entity the id that doesn't exist.  ``changed`` (``table_name``,
    ``id``) names the changed records where a load already knows them;
    without it both states are compared.
    """
    ensure_checkpoint_dir(after.spark)
    changed = (changed_records(before, after) if changed is None else changed.select("table_name", "id").distinct()).checkpoint()
    none = F.lit(None).cast("long")
    found = []
    for is_new, t, missing in zip((False, True), _judged(before, after, changed), _dangling(before, after, changed)):
        parts = [missing.withColumn("warehouse_id", none), audit_business_rules(t.spark, t).withColumn("warehouse_id", none),
                 audit_inventory_rule(t.spark, t).select("rule", F.col("material_id").alias("entity_id"), "warehouse_id")]
        found.append(_all(parts).withColumn("is_new", F.lit(is_new)))
    return (_all(found).groupBy("rule", "entity_id", "warehouse_id").agg(F.min("is_new").alias("gone"), F.max("is_new").alias("here"))
            .filter("gone = here").select("rule", "entity_id", "warehouse_id", F.when(F.col("here"), "APPEARED").otherwise("RESOLVED").alias("change")))


def recent_violations(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Rule violations that appeared or were resolved in the last ``days`` days of the extracts, up to the latest order version."""
    t = extracts(spark, source)
    last = t.raw("purchase_orders").agg(F.max("updated_at")).first()[0]
    if last is None:  # no orders, no period
        return violation_changes(t, t)
    start = last - timedelta(days=days)
    return violation_changes(as_of(t, start), t, changed_since(t, start))
