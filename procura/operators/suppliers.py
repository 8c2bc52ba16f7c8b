"""Suppliers that are recorded more than once: finding them, and merging them into one record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.columns import norm_code
from procura.plans import documents as D
from procura.plans import sql_fragments as S
from procura.sources.extracts import Extracts, extracts
from procura.sources.sinks import ensure_checkpoint_dir, publish_snapshot


def smallest_connected(edges: DataFrame) -> DataFrame:
    """``id`` and ``kept``, the smallest id that is connected with it by ``edges`` (a, b).

    Every round links each id with the smallest one that it or its neighbours
    know, so a chain of n links takes about log n rounds.  A round is two
    joins by id, and is written before the next one.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    edges = edges.select("a", "b").union(flipped).distinct().checkpoint()
    known = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("kept")).checkpoint()
    while True:
        near = edges.join(known.select(F.col("id").alias("b"), "kept"), "b").select(F.col("a").alias("id"), "kept")
        best = known.union(near).groupBy("id").agg(F.min("kept").alias("kept"))
        # Jump on to what the smallest known id itself knows.
        jump = best.join(known.select(F.col("id").alias("kept"), F.col("kept").alias("further")), "kept", "left")
        new = jump.select("id", F.least("kept", "further").alias("kept")).checkpoint()
        changed = new.join(known.withColumnRenamed("kept", "before"), "id").filter("kept <> before").limit(1).count()
        known = new
        if not changed:
            return known


def duplicate_suppliers(t: Extracts) -> DataFrame:
    """``supplier_id`` and ``kept_id`` of suppliers that share a tax number or e-mail address, through any number of others.

    Each shared value links its suppliers with the smallest of them, so a value
    that many share gives a link for each and not for each pair.
    """
    suppliers = t.raw("partners").filter("partner_type = 'SUPPLIER'")
    values = suppliers.select("partner_id", F.explode(F.array(
        F.struct(F.lit("tax").alias("kind"), norm_code("supplier.tax_number").alias("value")),
        F.struct(F.lit("email").alias("kind"), norm_code("email").alias("value")))).alias("v")).filter("v.value <> ''")
    first = values.groupBy("v").agg(F.min("partner_id").alias("a"))
    edges = values.join(first, "v").filter("partner_id <> a").select("a", F.col("partner_id").alias("b"))
    return smallest_connected(edges).select(F.col("id").alias("supplier_id"), F.col("kept").alias("kept_id"))


def merge_duplicate_suppliers(spark: SparkSession, source) -> DataFrame:
    """Suppliers with a duplicate, the record that is kept, and the orders and offers that move to it."""
    t = extracts(spark, source)
    orders = D.current_orders(t, ["supplier_id"]).groupBy("supplier_id").agg(F.count(F.lit(1)).alias("order_count"))
    offers = t.raw("purchase_offers").groupBy("supplier_id").agg(F.count_distinct("offer_id").alias("offer_count"))
    return (duplicate_suppliers(t).join(orders, "supplier_id", "left").join(offers, "supplier_id", "left")
            .select("supplier_id", "kept_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("order_count", "offer_count")]))


MERGE_DUPLICATE_SUPPLIERS_SQL = f"""
WITH RECURSIVE v AS (SELECT partner_id AS id, 'T' || upper(trim(supplier.tax_number)) AS x FROM partners WHERE partner_type = 'SUPPLIER' AND trim(supplier.tax_number) <> ''
           UNION SELECT partner_id, 'E' || upper(trim(email)) FROM partners WHERE partner_type = 'SUPPLIER' AND trim(email) <> ''),
e AS (SELECT DISTINCT a.id AS a, b.id AS b FROM v a JOIN v b ON a.x = b.x AND a.id <> b.id),
c AS (SELECT a AS id, a AS other FROM e UNION SELECT c.id, e.b FROM c JOIN e ON e.a = c.other),
k AS (SELECT id, min(other) AS kept FROM c GROUP BY 1)
SELECT id, kept, (SELECT count(*) FROM {S.CURRENT_ORDERS} o WHERE o.supplier_id = k.id),
  (SELECT count(DISTINCT offer_id) FROM purchase_offers o WHERE o.supplier_id = k.id) FROM k
"""


def write_merged_suppliers(spark: SparkSession, source, out_dir: str) -> dict[str, str]:
    """Write orders and offers under the kept suppliers, and all partners, merged ones inactive."""
    t = extracts(spark, source)
    merged = duplicate_suppliers(t).filter("supplier_id <> kept_id")
    moved = lambda df: df.join(merged, "supplier_id", "left").withColumn("supplier_id", F.coalesce("kept_id", "supplier_id")).drop("kept_id").select(df.columns)
    partners = t.raw("partners").join(merged.select(F.col("supplier_id").alias("partner_id"), "kept_id"), "partner_id", "left")
    tables = {"purchase_orders": moved(t.raw("purchase_orders")), "purchase_offers": moved(t.raw("purchase_offers")),
              "partners": partners.withColumn("is_active", F.col("is_active") & F.col("kept_id").isNull()).drop("kept_id")}
    return {name: publish_snapshot(df, f"{out_dir.rstrip('/')}/{name}") for name, df in tables.items()}
