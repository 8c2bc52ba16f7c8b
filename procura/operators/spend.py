"""Money in purchasing: what was overpaid, what the budget ledger holds wrongly, what is still to be paid.

Order lines against the quotes that were open on the order date, the budget
ledger against the orders it names, and accepted goods against payment terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.columns import half_up
from procura.plans import documents as D
from procura.plans import sql_fragments as S
from procura.sources.extracts import extracts


def missed_savings(spark: SparkSession, source) -> DataFrame:
    """Order lines bought above the cheapest quote open on the order date, with the amount overpaid.

    Only quotes below the line's own price leave the join, so most lines end
    there.  Offers delivered twice need no deduplication: a minimum does not
    change when a quote is repeated.
    """
    t = extracts(spark, source)
    line = ["order_item_id", "order_id", "supplier_id", "unit_price", "ordered_qty"]
    bought = (D.order_lines(t).filter(~F.col("order_status").eqNullSafe("CANCELLED"))
              .select(*line, "order_date", "request_item_id"))
    quotes = (t.raw("purchase_offers").filter(F.col("offer_status") != "DRAFT")
              .select("offer_date", "valid_until", F.col("supplier_id").alias("quoted_by"), F.explode("lines").alias("l"))
              .select("offer_date", "valid_until", "quoted_by", "l.request_item_id", "l.offered_qty",
                      F.col("l.unit_price").alias("quoted_price")))
    cheaper = bought.join(quotes, "request_item_id").filter(
        F.col("order_date").between(F.col("offer_date"), F.col("valid_until"))
        & (F.col("offered_qty") >= F.col("ordered_qty")) & (F.col("quoted_price") < F.col("unit_price")))
    best = cheaper.groupBy(*line).agg(F.min(F.struct("quoted_price", "quoted_by")).alias("q"))
    return best.select("order_item_id", "order_id", "supplier_id", "unit_price",
                       F.col("q.quoted_price").alias("best_price"), F.col("q.quoted_by").alias("best_supplier_id"),
                       half_up((F.col("unit_price") - F.col("q.quoted_price")) * F.col("ordered_qty"), 38)
                       .alias("overpaid"))


MISSED_SAVINGS_SQL = f"""
SELECT l.order_item_id, l.order_id, l.supplier_id, l.unit_price, q.unit_price AS best_price,
  q.supplier_id AS best_supplier_id,
  CAST(round((l.unit_price - q.unit_price) * l.ordered_qty, 2) AS DECIMAL(38,2)) AS overpaid
FROM {S.ORDER_LINES} l JOIN {S.OFFER_LINES} q ON q.request_item_id = l.request_item_id
WHERE l.order_status <> 'CANCELLED' AND q.offer_status <> 'DRAFT' AND q.offered_qty >= l.ordered_qty
  AND l.order_date BETWEEN q.offer_date AND q.valid_until AND q.unit_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.order_item_id ORDER BY q.unit_price, q.supplier_id) = 1
  AND q.unit_price < l.unit_price
"""


def reconcile_commitments(spark: SparkSession, source) -> DataFrame:
    """Orders for which the budget ledger holds another amount than was ordered.

    An order's amount is summed inside each exported version's row, so the
    choice of the current version moves two values per order, not its lines.
    """
    t = extracts(spark, source)
    live = F.filter("lines", lambda l: ~l["item_status"].eqNullSafe("CANCELLED"))
    amount = half_up(F.aggregate(
        F.transform(live, lambda l: F.coalesce(l["ordered_qty"] * l["unit_price"], F.lit(0).cast("decimal(37,4)"))),
        F.lit(0).cast("decimal(38,4)"), lambda a, v: (a + v).cast("decimal(38,4)")), 38)
    none = F.lit(0).cast("decimal(38,2)")
    orders = (t.raw("purchase_orders")
              .select("order_id", "updated_at", "order_status",
                      F.when(F.col("order_status") == "CANCELLED", none).otherwise(F.coalesce(amount, none)).alias("amount"))
              .groupBy("order_id").agg(F.max_by(F.struct("order_status", "amount"), "updated_at").alias("o")))
    held = (D.budget_transactions(t).filter(F.col("related_order_id").isNotNull())
            .groupBy(F.col("related_order_id").alias("order_id"))
            .agg(F.sum("amount").cast("decimal(38,2)").alias("committed_amount")))
    return (held.join(orders, "order_id", "left")
            .select("order_id", F.coalesce("o.amount", none).alias("order_amount"), "committed_amount",
                    F.when(F.col("o").isNull(), "UNKNOWN_ORDER")
                    .when(F.col("o.order_status") == "CANCELLED", "NOT_RELEASED")
                    .otherwise("AMOUNT_MISMATCH").alias("issue"))
            .filter(F.col("order_amount") != F.col("committed_amount")))


RECONCILE_COMMITMENTS_SQL = f"""
WITH a AS (SELECT order_id, CAST(round(sum(ordered_qty * unit_price), 2) AS DECIMAL(38,2)) AS amount
           FROM {S.ORDER_LINES} l WHERE item_status IS DISTINCT FROM 'CANCELLED' AND order_status <> 'CANCELLED' GROUP BY 1),
h AS (SELECT related_order_id AS order_id, sum(amount) AS committed FROM {S.DISTINCT_BUDGET_TX} b
      WHERE related_order_id IS NOT NULL GROUP BY 1)
SELECT h.order_id, coalesce(a.amount, 0) AS order_amount, h.committed AS committed_amount,
  CASE WHEN o.order_id IS NULL THEN 'UNKNOWN_ORDER' WHEN o.order_status = 'CANCELLED' THEN 'NOT_RELEASED'
       ELSE 'AMOUNT_MISMATCH' END AS issue
FROM h LEFT JOIN {S.CURRENT_ORDERS} o ON o.order_id = h.order_id LEFT JOIN a ON a.order_id = h.order_id
WHERE coalesce(a.amount, 0) <> h.committed
"""


def supplier_payables(spark: SparkSession, source) -> DataFrame:
    """What is still to be paid to each supplier by month, from accepted goods and payment terms.

    Owed lines are summed per supplier and receipt date before payment terms
    join in, so a supplier with very many deliveries brings one row a day.
    """
    t = extracts(spark, source)
    owed = F.col("payment_status").isin("OPEN", "PARTIAL")
    lines = (D.current_orders(t, ["supplier_id", "payment_status", "lines"]).filter(owed)
             .select("order_id", "supplier_id", "payment_status", F.explode("lines").alias("l"))
             .select("order_id", "supplier_id", "payment_status", "l.order_item_id", "l.unit_price"))
    got = D.receipt_lines(t).select("order_id", "order_item_id", "receipt_date", "accepted_qty")
    worth = F.col("accepted_qty") * F.col("unit_price")
    part = lambda status: F.sum(F.when(F.col("payment_status") == status, worth))
    daily = (got.join(lines, ["order_id", "order_item_id"]).groupBy("supplier_id", "receipt_date")
             .agg(part("OPEN").alias("unpaid"), part("PARTIAL").alias("part_paid"),
                  F.max(F.col("accepted_qty") > 0).alias("any_accepted")))
    terms = t.raw("partners").select(F.col("partner_id").alias("supplier_id"),
                                     F.col("supplier.payment_term_days").alias("term"))
    due = F.date_add("receipt_date", F.coalesce("term", F.lit(0)))
    total = lambda c: F.coalesce(half_up(F.sum(c), 38), F.lit(0).cast("decimal(38,2)"))
    return (daily.join(terms, "supplier_id", "left")
            .groupBy("supplier_id", F.year(due).alias("due_year"), F.month(due).alias("due_month"))
            .agg(total("unpaid").alias("unpaid_amount"), total("part_paid").alias("part_paid_amount"),
                 F.max("any_accepted").alias("any_accepted"))
            .filter("any_accepted").drop("any_accepted"))


SUPPLIER_PAYABLES_SQL = f"""
WITH d AS (
  SELECT o.supplier_id, o.payment_status, r.accepted_qty, r.accepted_qty * l.unit_price AS worth,
    r.receipt_date + coalesce(p.supplier.payment_term_days, 0) AS due
  FROM {S.RECEIPT_LINES} r JOIN {S.CURRENT_ORDERS} o ON o.order_id = r.order_id
  JOIN {S.ORDER_LINES} l ON l.order_id = o.order_id AND l.order_item_id = r.order_item_id
  LEFT JOIN partners p ON p.partner_id = o.supplier_id
  WHERE o.payment_status IN ('OPEN', 'PARTIAL'))
SELECT supplier_id, CAST(year(due) AS INTEGER) AS due_year, CAST(month(due) AS INTEGER) AS due_month,
  CAST(round(coalesce(sum(worth) FILTER (payment_status = 'OPEN'), 0), 2) AS DECIMAL(38,2)) AS unpaid_amount,
  CAST(round(coalesce(sum(worth) FILTER (payment_status = 'PARTIAL'), 0), 2) AS DECIMAL(38,2)) AS part_paid_amount
FROM d GROUP BY 1, 2, 3 HAVING max(accepted_qty) > 0
"""
