"""Lookup functions in set form.

Each lookup of the source system answers for one id at a time ("on-hand of
warehouse w, material m").  Here each is a DataFrame over all ids at once; a
single lookup is a filter on it, and a batch of lookups is a join with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.columns import half_up, money, rate_pct, zero_money
from procura.operators.views import _arr_sum, budget_usage_rows, inventory_rows, offer_order
from procura.plans import documents as D
from procura.plans import sql_fragments as S
from procura.plans.stock import opening_balances
from procura.sources.extracts import Extracts, extracts


def move_pairs(t: Extracts) -> DataFrame:
    """Distinct (warehouse, material) pairs referred to by stock moves.

    Repeated rows do not change a distinct set, so the raw extract is used
    and partial aggregation collapses a hot material before the shuffle.
    """
    return t.memo("move_pairs", lambda: t.raw("stock_moves").filter(F.col("material_id").isNotNull())
                  .select("warehouse_id", "material_id").distinct())


def inventory_on_hand(spark: SparkSession, source) -> DataFrame:
    """Stored on-hand per pair that moves refer to; 0 when no balance exists."""
    t = extracts(spark, source)
    b = opening_balances(t).select("warehouse_id", "material_id", "on_hand")
    return (move_pairs(t).join(b, ["warehouse_id", "material_id"], "left")
            .select("warehouse_id", "material_id", F.coalesce("on_hand", zero_money()).alias("on_hand")))


MOVE_PAIRS_SQL = "(SELECT DISTINCT warehouse_id, material_id FROM stock_moves WHERE material_id IS NOT NULL)"

INVENTORY_ON_HAND_SQL = f"""
SELECT p.warehouse_id, p.material_id, CAST(coalesce(b.on_hand, 0) AS DECIMAL(18,2)) AS on_hand
FROM {MOVE_PAIRS_SQL} p LEFT JOIN {S.OPENING_BALANCES} b
  ON b.warehouse_id = p.warehouse_id AND b.material_id = p.material_id
"""


def available_inventory(spark: SparkSession, source) -> DataFrame:
    """Stored on-hand minus reserved per pair that moves refer to; 0 when no balance exists."""
    t = extracts(spark, source)
    b = opening_balances(t).select("warehouse_id", "material_id",
                                   money(F.col("on_hand") - F.col("reserved")).alias("available"))
    return (move_pairs(t).join(b, ["warehouse_id", "material_id"], "left")
            .select("warehouse_id", "material_id", F.coalesce("available", zero_money()).alias("available")))


AVAILABLE_INVENTORY_SQL = f"""
SELECT p.warehouse_id, p.material_id, CAST(coalesce(b.on_hand - b.reserved, 0) AS DECIMAL(18,2)) AS available
FROM {MOVE_PAIRS_SQL} p LEFT JOIN {S.OPENING_BALANCES} b
  ON b.warehouse_id = p.warehouse_id AND b.material_id = p.material_id
"""


def request_fulfillment_rate(spark: SparkSession, source) -> DataFrame:
    """Issued versus requested percentage of every request, computed inside each request row."""
    t = extracts(spark, source)
    return D.requests(t).select(
        "request_id", rate_pct(_arr_sum("lines", "issued_qty"), _arr_sum("lines", "requested_qty"))
        .alias("fulfillment_rate"))


REQUEST_FULFILLMENT_RATE_SQL = f"""
SELECT r.request_id, CASE WHEN coalesce(sum(l.requested_qty), 0) = 0 THEN CAST(0 AS DECIMAL(9,2))
   ELSE CAST(round(CAST(coalesce(sum(l.issued_qty), 0) AS DOUBLE) * 100 / CAST(sum(l.requested_qty) AS DOUBLE), 2)
        AS DECIMAL(9,2)) END AS fulfillment_rate
FROM {S.DISTINCT_REQUESTS} r LEFT JOIN {S.REQUEST_LINES} l ON l.request_id = r.request_id
GROUP BY r.request_id
"""


def last_quoted_prices(t: Extracts) -> DataFrame:
    """Latest quoted price per (supplier, material).

    ``max_by`` is insensitive to repeated rows, so the raw offers are used
    without a deduplicating shuffle; the aggregate is partial on the map side,
    which keeps the heavily quoting supplier from landing in one task whole.
    """
    def build():
        o = t.raw("purchase_offers")
        lines = (o.select("supplier_id", "offer_date", F.explode("lines").alias("l"))
                 .select("supplier_id", "offer_date", "l.offer_item_id", "l.material_id", "l.unit_price"))
        return (lines.groupBy("supplier_id", "material_id")
                .agg(F.max_by(F.struct("unit_price", "offer_date"), F.struct("offer_date", "offer_item_id"))
                     .alias("last"))
                .select("supplier_id", "material_id", F.col("last.unit_price").alias("last_unit_price"),
                        F.col("last.offer_date").alias("last_offer_date")))
    return t.memo("last_quoted_prices", build)


def supplier_last_quoted_price(spark: SparkSession, source) -> DataFrame:
    """Each supplier's most recent quoted unit price per material."""
    return last_quoted_prices(extracts(spark, source))


LAST_QUOTED_SQL = f"""
(SELECT supplier_id, material_id, unit_price AS last_unit_price, offer_date AS last_offer_date
 FROM {S.OFFER_LINES}
 QUALIFY row_number() OVER (PARTITION BY supplier_id, material_id ORDER BY offer_date DESC, offer_item_id DESC) = 1)"""

SUPPLIER_LAST_QUOTED_PRICE_SQL = f"SELECT * FROM {LAST_QUOTED_SQL}"


def reorder_alert_rows(t: Extracts) -> DataFrame:
    return t.memo("reorder_alert_rows",
                  lambda: inventory_rows(t).filter(F.col("available") <= F.col("reorder_level")))


def warehouse_reorder_alerts(spark: SparkSession, source) -> DataFrame:
    """Per warehouse, materials whose stored available stock is at or below reorder level."""
    t = extracts(spark, source)
    return reorder_alert_rows(t).select("warehouse_id", "warehouse_code", "material_id", "material_code",
                                        "material_name", "on_hand", "reserved", "available", "reorder_level")


REORDER_ALERTS_SQL = f"""
(SELECT b.warehouse_id, w.warehouse_code, b.material_id, m.material_code, m.material_name, b.on_hand, b.reserved,
  CAST(b.on_hand - b.reserved AS DECIMAL(18,2)) AS available, m.reorder_level
 FROM {S.OPENING_BALANCES} b JOIN warehouses w ON w.warehouse_id = b.warehouse_id
 JOIN materials m ON m.material_id = b.material_id
 WHERE b.on_hand - b.reserved <= m.reorder_level)"""

WAREHOUSE_REORDER_ALERTS_SQL = f"SELECT * FROM {REORDER_ALERTS_SQL}"


def request_offer_ranking(spark: SparkSession, source) -> DataFrame:
    """Live (submitted or accepted) offer lines ranked per request item."""
    t = extracts(spark, source)
    live = D.distinct_where(t, "purchase_offers", F.col("offer_status").isin("SUBMITTED", "ACCEPTED"))
    ol = (live.select("offer_id", "offer_no", "supplier_id", "offer_date", "valid_until", F.explode("lines").alias("l"))
          .select("offer_id", "offer_no", "supplier_id", "offer_date", "valid_until", "l.*"))
    p = t.raw("partners").select(F.col("partner_id").alias("supplier_id"), F.col("legal_name").alias("supplier_name"))
    w = Window.partitionBy("request_item_id").orderBy(*offer_order())
    return (ol.join(p, "supplier_id")
            .select("request_item_id", F.row_number().over(w).cast("bigint").alias("offer_rank"), "offer_item_id",
                    "offer_id", "offer_no", "supplier_name", "material_id", "offered_qty", "unit_price",
                    "promised_delivery_date", "valid_until"))


REQUEST_OFFER_RANKING_SQL = f"""
SELECT ol.request_item_id,
  CAST(row_number() OVER (PARTITION BY ol.request_item_id ORDER BY ol.unit_price ASC,
    ol.promised_delivery_date ASC NULLS FIRST, ol.offer_date DESC, ol.offer_item_id ASC) AS BIGINT) AS offer_rank,
  ol.offer_item_id, ol.offer_id, ol.offer_no, p.legal_name AS supplier_name, ol.material_id, ol.offered_qty,
  ol.unit_price, ol.promised_delivery_date, ol.valid_until
FROM {S.OFFER_LINES} ol JOIN partners p ON p.partner_id = ol.supplier_id
WHERE ol.offer_status IN ('SUBMITTED', 'ACCEPTED')
"""


def remaining_budget(spark: SparkSession, source) -> DataFrame:
    """Remaining amount of every monthly department budget after all ledger entries."""
    t = extracts(spark, source)
    return budget_usage_rows(t).select("department_name", "budget_year", "budget_month", "remaining_amount")


REMAINING_BUDGET_SQL = f"""
SELECT b.department_name, b.budget_year, b.budget_month,
  CAST(b.budget_amount - coalesce(c.amt, 0) AS DECIMAL(18,2)) AS remaining_amount
FROM department_budgets b
LEFT JOIN (SELECT budget_id, sum(amount) AS amt FROM {S.DISTINCT_BUDGET_TX} GROUP BY budget_id) c
  ON c.budget_id = b.budget_id
"""


def cheapest_supplier_per_material(t: Extracts) -> DataFrame:
    """Supplier with the lowest last quoted price per material, ties to the smallest supplier id."""
    def build():
        best = (last_quoted_prices(t).filter(F.col("last_unit_price").isNotNull()).groupBy("material_id")
                .agg(F.min(F.struct("last_unit_price", "supplier_id")).alias("best")))
        return best.select("material_id", F.col("best.supplier_id").alias("supplier_id"),
                           F.col("best.last_unit_price").alias("unit_price"))
    return t.memo("cheapest_supplier_per_material", build)


def reorder_suggestions(spark: SparkSession, source) -> DataFrame:
    """For every reorder alert: the shortfall to the reorder level and the cheapest last-quoted supplier."""
    t = extracts(spark, source)
    a = reorder_alert_rows(t).select("warehouse_id", "material_id",
                                     money(F.col("reorder_level") - F.col("available")).alias("shortfall"))
    best = cheapest_supplier_per_material(t)
    return (a.join(best, "material_id", "left")
            .select("warehouse_id", "material_id", "shortfall", "supplier_id", "unit_price",
                    half_up(F.col("shortfall") * F.col("unit_price")).alias("est_cost")))


REORDER_SUGGESTIONS_SQL = f"""
SELECT a.warehouse_id, a.material_id, CAST(a.reorder_level - a.available AS DECIMAL(18,2)) AS shortfall,
  b.supplier_id, b.last_unit_price AS unit_price,
  CAST(round((a.reorder_level - a.available) * b.last_unit_price, 2) AS DECIMAL(18,2)) AS est_cost
FROM {REORDER_ALERTS_SQL} a
LEFT JOIN (SELECT material_id, supplier_id, last_unit_price FROM {LAST_QUOTED_SQL} q WHERE last_unit_price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY last_unit_price, supplier_id) = 1) b
  ON b.material_id = a.material_id
"""
