"""Listings that keep unmatched rows on one or both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.plans import documents as D
from procura.plans import sql_fragments as S
from procura.plans.stock import _entry_sum
from procura.sources.extracts import extracts


def materials_with_optional_stock(spark: SparkSession, source) -> DataFrame:
    """Every material with each warehouse it is stocked in; unstocked materials keep one row.

    The per-warehouse sums come from the material's own stock list and an
    outer explode keeps materials with an empty list, so the only join is a
    left join with the fixed-size warehouse list, broadcast.
    """
    t = extracts(spark, source)
    m = t.raw("materials")
    wids = F.array_distinct(F.transform("stock", lambda s: s["warehouse_id"]))
    per_wh = F.transform(wids, lambda w: F.struct(
        w.alias("warehouse_id"),
        _entry_sum(F.filter("stock", lambda s: s["warehouse_id"].eqNullSafe(w)), "on_hand").alias("on_hand")))
    rows = (m.select("material_id", "material_code", "material_name", F.explode_outer(per_wh).alias("b"))
            .select("material_id", "material_code", "material_name", "b.warehouse_id", "b.on_hand"))
    w = t.raw("warehouses").select("warehouse_id", "warehouse_code")
    return (rows.join(F.broadcast(w), "warehouse_id", "left")
            .select("material_id", "material_code", "material_name", "warehouse_id", "warehouse_code", "on_hand"))


MATERIALS_WITH_OPTIONAL_STOCK_SQL = """
SELECT m.material_id, m.material_code, m.material_name, s.warehouse_id, w.warehouse_code,
  CAST(s.on_hand AS DECIMAL(18,2)) AS on_hand
FROM materials m
LEFT JOIN (SELECT m2.material_id, e.warehouse_id, sum(e.on_hand) AS on_hand
           FROM materials m2, unnest(m2.stock) AS u(e) GROUP BY m2.material_id, e.warehouse_id) s
  ON s.material_id = m.material_id
LEFT JOIN warehouses w ON w.warehouse_id = s.warehouse_id
"""


def suppliers_with_optional_offers(spark: SparkSession, source) -> DataFrame:
    """Every supplier with each of its offers; suppliers without offers keep one row.

    Written as an inner join plus an anti join rather than one outer join:
    adaptive execution can split a hot supplier's offers on either side of an
    inner join, and the anti join only needs the distinct supplier ids of
    offers, which partial aggregation shrinks before the shuffle.
    """
    t = extracts(spark, source)
    s = D.suppliers(t).select(F.col("partner_id").alias("supplier_id"),
                              F.col("supplier.supplier_code").alias("supplier_code"),
                              F.col("legal_name").alias("supplier_name"))
    o = D.offers(t).select("supplier_id", "offer_id", "offer_no", "offer_status")
    with_offers = s.join(o, "supplier_id")
    without = (s.join(o.select("supplier_id").distinct(), "supplier_id", "left_anti")
               .select("supplier_id", "supplier_code", "supplier_name",
                       F.lit(None).cast("long").alias("offer_id"), F.lit(None).cast("string").alias("offer_no"),
                       F.lit(None).cast("string").alias("offer_status")))
    return (with_offers.select("supplier_id", "supplier_code", "supplier_name", "offer_id", "offer_no", "offer_status")
            .unionByName(without))


SUPPLIERS_WITH_OPTIONAL_OFFERS_SQL = f"""
SELECT p.partner_id AS supplier_id, p.supplier.supplier_code AS supplier_code, p.legal_name AS supplier_name,
  o.offer_id, o.offer_no, o.offer_status
FROM {S.DISTINCT_OFFERS} o RIGHT JOIN partners p ON p.partner_id = o.supplier_id
WHERE p.partner_type = 'SUPPLIER' AND p.supplier IS NOT NULL
"""


def request_vs_order_lines(spark: SparkSession, source) -> DataFrame:
    """Request lines against current order lines in both directions, unmatched sides kept.

    Orders are exploded with ``explode_outer`` so an order without lines is
    already a row with a null line; one full outer join on the request item
    then covers both outer joins of the listing.
    """
    t = extracts(spark, source)
    rl = D.request_lines(t).select("request_item_id", F.col("material_id").alias("req_material_id"),
                                   "requested_qty")
    ol = (D.current_orders(t, ["order_no", "lines"]).select("order_id", "order_no", F.explode_outer("lines").alias("l"))
          .select("order_id", "order_no", F.col("l.order_item_id").alias("order_item_id"),
                  F.col("l.request_item_id").alias("request_item_id"),
                  F.col("l.material_id").alias("ord_material_id"), F.col("l.ordered_qty").alias("ordered_qty")))
    j = rl.join(ol, rl["request_item_id"] == ol["request_item_id"], "full")
    return j.select(rl["request_item_id"], "order_item_id", "order_id", "order_no",
                    F.coalesce("req_material_id", "ord_material_id").alias("material_id"),
                    "requested_qty", "ordered_qty")


REQUEST_VS_ORDER_LINES_SQL = f"""
SELECT rl.request_item_id, ol.order_item_id, o.order_id, o.order_no,
  coalesce(rl.material_id, ol.material_id) AS material_id, rl.requested_qty, ol.ordered_qty
FROM {S.REQUEST_LINES} rl
FULL OUTER JOIN {S.ORDER_LINES} ol ON ol.request_item_id = rl.request_item_id
FULL OUTER JOIN {S.CURRENT_ORDERS} o ON o.order_id = ol.order_id
"""
