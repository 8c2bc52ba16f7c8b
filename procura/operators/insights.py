"""Further purchasing analyses built on the same model.

Price drift per supplier and material, budget months that cross their alert
threshold, the open order backlog, delivery lead times and open claims by age
per supplier, the wait for inspection per warehouse, and stock turnover per
warehouse and material.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.columns import half_up, money
from procura.functions.ordering import running_total
from procura.plans import documents as D
from procura.plans import sql_fragments as S
from procura.sources.extracts import extracts


def supplier_price_trend(spark: SparkSession, source) -> DataFrame:
    """Average quoted unit price per supplier, material and month, with the change since the previous quoted month.

    Quotes are averaged per month first (partial aggregation collapses the
    supplier that quotes most); the change is a lag over one supplier and
    material's months, a group bounded by the calendar.
    """
    t = extracts(spark, source)
    ol = D.offer_lines(t).filter(F.col("unit_price").isNotNull())
    monthly = (ol.groupBy("supplier_id", "material_id", F.year("offer_date").alias("year"),
                          F.month("offer_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("quote_lines"),
                    F.avg("unit_price").alias("avg")))
    w = Window.partitionBy("supplier_id", "material_id").orderBy("year", "month")
    avg = half_up(F.col("avg"), 18, 4)
    prev = F.lag(avg).over(w)
    return monthly.select(
        "supplier_id", "material_id", F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("quote_lines").cast("bigint"), avg.alias("avg_unit_price"), prev.alias("prev_avg_unit_price"),
        F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double"))
        .otherwise((avg - prev).cast("double") / prev.cast("double")).alias("change_ratio"))


SUPPLIER_PRICE_TREND_SQL = f"""
WITH m AS (SELECT supplier_id, material_id, year(offer_date) AS year, month(offer_date) AS month,
             count(*) AS quote_lines, CAST(round(avg(unit_price), 4) AS DECIMAL(18,4)) AS avg_unit_price
           FROM {S.OFFER_LINES} ol WHERE unit_price IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT supplier_id, material_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, quote_lines,
  avg_unit_price,
  lag(avg_unit_price) OVER (PARTITION BY supplier_id, material_id ORDER BY year, month) AS prev_avg_unit_price,
  CASE WHEN coalesce(lag(avg_unit_price) OVER (PARTITION BY supplier_id, material_id ORDER BY year, month), 0) = 0
       THEN NULL
       ELSE CAST(avg_unit_price - lag(avg_unit_price) OVER (PARTITION BY supplier_id, material_id ORDER BY year, month)
            AS DOUBLE) / CAST(lag(avg_unit_price) OVER (PARTITION BY supplier_id, material_id ORDER BY year, month)
            AS DOUBLE) END AS change_ratio
FROM m
"""


def budget_threshold_breaches(spark: SparkSession, source) -> DataFrame:
    """The ledger entry at which each monthly budget's committed share first reaches its alert threshold.

    Entries of one budget are summed in (date, id) order with the two-level
    running total, so a budget with a very long ledger is never gathered
    into one task.  Budgets that never reach their threshold have no row.
    """
    t = extracts(spark, source)
    b = t.raw("department_budgets").select("budget_id", "department_name", "budget_year", "budget_month",
                                           "budget_amount", "alert_threshold_pct")
    tx = D.budget_transactions(t).select("budget_id", "budget_transaction_id", "transaction_date", "amount")
    run = running_total(tx, ["budget_id"], ["transaction_date", "budget_transaction_id"], "amount", "committed")
    crossed = (run.join(F.broadcast(b), "budget_id")
               .filter((F.col("budget_amount") > 0)
                       & (F.col("committed") * 100 >= F.col("alert_threshold_pct") * F.col("budget_amount"))))
    first = crossed.groupBy("budget_id").agg(
        F.min(F.struct("transaction_date", "budget_transaction_id", "committed")).alias("f"))
    return (first.join(F.broadcast(b), "budget_id")
            .select("budget_id", "department_name", "budget_year", "budget_month", "budget_amount",
                    "alert_threshold_pct", F.col("f.budget_transaction_id").alias("budget_transaction_id"),
                    F.col("f.transaction_date").alias("crossed_at"),
                    money(F.col("f.committed")).alias("committed_at_crossing")))


BUDGET_THRESHOLD_BREACHES_SQL = f"""
WITH r AS (SELECT t.budget_id, t.budget_transaction_id, t.transaction_date,
             sum(t.amount) OVER (PARTITION BY t.budget_id ORDER BY t.transaction_date, t.budget_transaction_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS committed
           FROM {S.DISTINCT_BUDGET_TX} t),
c AS (SELECT r.*, row_number() OVER (PARTITION BY r.budget_id ORDER BY r.transaction_date, r.budget_transaction_id) AS rn
      FROM r JOIN department_budgets b ON b.budget_id = r.budget_id
      WHERE b.budget_amount > 0 AND r.committed * 100 >= b.alert_threshold_pct * b.budget_amount)
SELECT b.budget_id, b.department_name, b.budget_year, b.budget_month, b.budget_amount, b.alert_threshold_pct,
  c.budget_transaction_id, c.transaction_date AS crossed_at, CAST(c.committed AS DECIMAL(18,2)) AS committed_at_crossing
FROM c JOIN department_budgets b ON b.budget_id = c.budget_id WHERE c.rn = 1
"""


def open_order_backlog(spark: SparkSession, source) -> DataFrame:
    """Per supplier: open quantity and value still to be delivered on approved or partially received orders.

    Each order's open value is an array aggregate over its live lines inside
    the order row; only per-order totals cross the shuffle to the supplier.
    """
    t = extracts(spark, source)
    o = D.current_orders(t, ["supplier_id", "order_status", "lines"]).filter(
        F.col("order_status").isin("APPROVED", "PARTIAL"))
    live = F.filter("lines", lambda l: ~l["item_status"].eqNullSafe(F.lit("CANCELLED"))
                    & (l["ordered_qty"] > F.coalesce(l["received_qty"], F.lit(0))))
    zero4 = F.lit(0).cast("decimal(38,4)")
    qty = F.aggregate(live, F.lit(0).cast("decimal(38,2)"),
                      lambda a, l: (a + l["ordered_qty"] - F.coalesce(l["received_qty"], F.lit(0))).cast("decimal(38,2)"))
    value = F.aggregate(live, zero4, lambda a, l: (a + (l["ordered_qty"] - F.coalesce(l["received_qty"], F.lit(0)))
                                                   * F.coalesce(l["unit_price"], F.lit(0))).cast("decimal(38,4)"))
    per_order = o.select("supplier_id", F.size(live).alias("n"), qty.alias("qty"), value.alias("value")).filter(
        F.col("n") > 0)
    return (per_order.groupBy("supplier_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("open_orders"), F.sum("n").cast("bigint").alias("open_lines"),
                 F.sum("qty").alias("qty"), F.sum("value").alias("value"))
            .select("supplier_id", "open_orders", "open_lines", half_up("qty", 38).alias("open_qty"),
                    half_up("value", 38).alias("open_value")))


OPEN_ORDER_BACKLOG_SQL = f"""
SELECT supplier_id, count(DISTINCT order_id) AS open_orders, count(*) AS open_lines,
  CAST(sum(ordered_qty - coalesce(received_qty, 0)) AS DECIMAL(38,2)) AS open_qty,
  CAST(round(sum((ordered_qty - coalesce(received_qty, 0)) * coalesce(unit_price, 0)), 2) AS DECIMAL(38,2)) AS open_value
FROM {S.ORDER_LINES} ol
WHERE order_status IN ('APPROVED', 'PARTIAL') AND item_status IS DISTINCT FROM 'CANCELLED'
  AND ordered_qty > coalesce(received_qty, 0)
GROUP BY supplier_id
"""


def supplier_lead_time(spark: SparkSession, source) -> DataFrame:
    """Days from order to delivery per supplier and material, against the material's stated lead time.

    Every receipt line of a distinct receipt whose order exists is one
    delivery of the order's supplier; days = receipt date minus order date.
    Aggregated per (supplier, material) with partial aggregation, then the
    material's lead time joins in.
    """
    t = extracts(spark, source)
    rl = D.receipt_lines(t).select("receipt_id", "order_id", "material_id", "receipt_date")
    o = D.current_orders(t, ["supplier_id", "order_date"])
    m = t.raw("materials").select("material_id", "lead_time_days")
    d = (rl.join(o, "order_id").join(m, "material_id", "left")
         .withColumn("days", F.datediff("receipt_date", "order_date")))
    return (d.groupBy("supplier_id", "material_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("deliveries"),
                 F.avg("days").cast("double").alias("avg_days"),
                 F.max("days").cast("int").alias("max_days"),
                 F.max("lead_time_days").cast("int").alias("stated_lead_time_days"),
                 (F.count(F.when(F.col("days") > F.col("lead_time_days"), F.lit(1))) / F.count(F.lit(1)))
                 .cast("double").alias("late_share")))


SUPPLIER_LEAD_TIME_SQL = f"""
SELECT o.supplier_id, rl.material_id, count(*) AS deliveries,
  avg(date_diff('day', o.order_date, rl.receipt_date)) AS avg_days,
  CAST(max(date_diff('day', o.order_date, rl.receipt_date)) AS INTEGER) AS max_days,
  CAST(max(m.lead_time_days) AS INTEGER) AS stated_lead_time_days,
  CAST(count(*) FILTER (WHERE date_diff('day', o.order_date, rl.receipt_date) > m.lead_time_days) AS DOUBLE)
    / count(*) AS late_share
FROM {S.RECEIPT_LINES} rl JOIN {S.CURRENT_ORDERS} o ON o.order_id = rl.order_id
LEFT JOIN materials m ON m.material_id = rl.material_id
GROUP BY o.supplier_id, rl.material_id
"""


def stock_turnover(spark: SparkSession, source) -> DataFrame:
    """Yearly issued quantity over average end-of-day stock per warehouse and material.

    Average stock is taken over the days with movement (the end-of-day
    positions of the daily stock job); turnover is null when that average is
    not positive.  Slow movers have a low turnover.
    """
    from procura.operators.analytics import daily_stock_position
    from procura.plans.stock import valid_moves
    t = extracts(spark, source)
    pos = (daily_stock_position(spark, t).groupBy("warehouse_id", "material_id", F.year("day").alias("year"))
           .agg(F.avg("on_hand").alias("avg_on_hand"), F.count(F.lit(1)).alias("days_with_moves")))
    issued = (valid_moves(t).filter(F.col("stock_effect") == -1)
              .groupBy("warehouse_id", "material_id", F.year("transaction_date").alias("year"))
              .agg(F.sum("quantity").alias("issued")))
    j = pos.join(issued, ["warehouse_id", "material_id", "year"], "left")
    issued_qty = F.coalesce(money("issued"), F.lit(0).cast("decimal(18,2)"))
    return j.select("warehouse_id", "material_id", F.col("year").cast("int"), issued_qty.alias("issued_qty"),
                    half_up("avg_on_hand").alias("avg_on_hand"), F.col("days_with_moves").cast("bigint"),
                    F.when(F.col("avg_on_hand") > 0, issued_qty.cast("double") / F.col("avg_on_hand").cast("double"))
                    .alias("turnover"))


STOCK_TURNOVER_SQL = f"""
WITH d AS (SELECT warehouse_id, material_id, CAST(transaction_date AS DATE) AS day,
             CAST(sum(signed_qty) AS DECIMAL(18,2)) AS day_delta FROM {S.VALID_MOVES} v GROUP BY 1, 2, 3),
p AS (SELECT d.warehouse_id, d.material_id, d.day,
        CAST(coalesce(b.on_hand, 0) + sum(d.day_delta) OVER (PARTITION BY d.warehouse_id, d.material_id ORDER BY d.day
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS on_hand
      FROM d LEFT JOIN {S.OPENING_BALANCES} b ON b.warehouse_id = d.warehouse_id AND b.material_id = d.material_id),
a AS (SELECT warehouse_id, material_id, year(day) AS year, CAST(sum(on_hand) AS DOUBLE) / count(*) AS avg_on_hand,
        count(*) AS days_with_moves
      FROM p GROUP BY 1, 2, 3),
i AS (SELECT warehouse_id, material_id, year(transaction_date) AS year, sum(quantity) AS issued
      FROM {S.VALID_MOVES} v WHERE stock_effect = -1 GROUP BY 1, 2, 3)
SELECT a.warehouse_id, a.material_id, CAST(a.year AS INTEGER) AS year,
  CAST(coalesce(i.issued, 0) AS DECIMAL(18,2)) AS issued_qty, CAST(round(a.avg_on_hand + sign(a.avg_on_hand) * 1e-9, 2) AS DECIMAL(18,2)) AS avg_on_hand,
  a.days_with_moves,
  CASE WHEN a.avg_on_hand > 0 THEN CAST(coalesce(i.issued, 0) AS DOUBLE) / CAST(a.avg_on_hand AS DOUBLE) END AS turnover
FROM a LEFT JOIN i ON i.warehouse_id = a.warehouse_id AND i.material_id = a.material_id AND i.year = a.year
"""


#: Day on which the age of open claims is taken.
CLAIMS_AS_OF = "2026-12-31"


def open_claim_ageing(spark: SparkSession, source, as_of: str = CLAIMS_AS_OF) -> DataFrame:
    """Each supplier's open and submitted claims by age, with the share of its claimed money settled so far.

    Claim elements are summed per claim first, which counts a claim's
    settlement once; cancelled claims are left out of the share.
    """
    c = D.claims(extracts(spark, source))
    worth = F.coalesce(half_up(F.col("claimed_qty") * F.col("unit_price"), 38), F.lit(0).cast("decimal(38,2)"))
    is_open = F.coalesce(F.col("claim_status").isin("OPEN", "SUBMITTED"), F.lit(False))
    counts = ~F.col("claim_status").eqNullSafe("CANCELLED")
    age = F.datediff(F.lit(as_of).cast("date"), "claim_date")
    amounts = {"amount_0_90": age <= 90, "amount_91_180": age.between(91, 180), "amount_181_365": age.between(181, 365),
               "amount_over_365": age > 365, "amount_undated": age.isNull()}
    per_claim = c.groupBy("supplier_id", "claim_id").agg(
        F.bool_or(is_open).alias("is_open"), F.sum(F.when(counts, worth)).alias("worth"),
        F.max(F.when(counts, F.col("settlement_amount"))).alias("settled"),
        *[F.sum(F.when(is_open & when, worth)).alias(name) for name, when in amounts.items()])
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,2)")
    out = per_claim.groupBy("supplier_id").agg(
        F.bool_or("is_open").alias("any_open"), F.count(F.when(F.col("is_open"), F.col("claim_id"))).alias("open_claims"),
        *[total(name).alias(name) for name in amounts], total("worth").alias("worth"), total("settled").alias("settled"))
    return out.filter("any_open").select(
        "supplier_id", "open_claims", *amounts,
        F.when(F.col("worth") != 0, F.col("settled").cast("double") / F.col("worth").cast("double")).alias("settled_share"))


OPEN_CLAIM_AGEING_SQL = f"""
WITH c AS (SELECT supplier_id, claim_id, settlement_amount, coalesce(claim_status, '') AS st,
             date_diff('day', claim_date, DATE '{CLAIMS_AS_OF}') AS age,
             coalesce(CAST(round(claimed_qty * unit_price, 2) AS DECIMAL(38,2)), 0) AS worth FROM {S.CLAIMS} x),
s AS (SELECT supplier_id, sum(m) AS settled FROM
        (SELECT supplier_id, claim_id, max(settlement_amount) AS m FROM c WHERE st <> 'CANCELLED' GROUP BY 1, 2) y GROUP BY 1),
w AS (SELECT supplier_id, sum(worth) AS worth FROM c WHERE st <> 'CANCELLED' GROUP BY 1),
o AS (SELECT supplier_id, count(DISTINCT claim_id) AS open_claims,
        coalesce(sum(worth) FILTER (age <= 90), 0) AS amount_0_90,
        coalesce(sum(worth) FILTER (age BETWEEN 91 AND 180), 0) AS amount_91_180,
        coalesce(sum(worth) FILTER (age BETWEEN 181 AND 365), 0) AS amount_181_365,
        coalesce(sum(worth) FILTER (age > 365), 0) AS amount_over_365,
        coalesce(sum(worth) FILTER (age IS NULL), 0) AS amount_undated
      FROM c WHERE st IN ('OPEN', 'SUBMITTED') GROUP BY 1)
SELECT o.*, CASE WHEN w.worth <> 0 THEN CAST(coalesce(s.settled, 0) AS DOUBLE) / CAST(w.worth AS DOUBLE) END AS settled_share
FROM o LEFT JOIN w ON w.supplier_id IS NOT DISTINCT FROM o.supplier_id LEFT JOIN s ON s.supplier_id IS NOT DISTINCT FROM o.supplier_id
"""


def receipt_to_inspection_delay(spark: SparkSession, source) -> DataFrame:
    """Days from goods receipt to first inspection per warehouse, and the receipts still waiting."""
    t = extracts(spark, source)
    first = (t.raw("quality_inspections").filter(F.col("receipt_id").isNotNull()).groupBy("receipt_id")
             .agg(F.min("inspection_date").alias("first_date"), F.lit(True).alias("inspected")))
    r = D.receipts(t).select("receipt_id", "received_warehouse_id", "receipt_date").join(first, "receipt_id", "left")
    delay, waits = F.datediff("first_date", "receipt_date"), F.col("inspected").isNull()
    return r.groupBy(F.col("received_warehouse_id").alias("warehouse_id")).agg(
        F.count(F.lit(1)).alias("receipts"), F.count(F.when(waits, 1)).alias("not_inspected"),
        F.avg(delay).alias("avg_delay_days"), F.max(delay).alias("max_delay_days"),
        F.min(F.when(waits, F.col("receipt_date"))).alias("oldest_waiting"))


RECEIPT_TO_INSPECTION_DELAY_SQL = f"""
WITH f AS (SELECT receipt_id, min(inspection_date) AS first_date FROM quality_inspections GROUP BY 1)
SELECT r.received_warehouse_id AS warehouse_id, count(*) AS receipts,
  count(*) FILTER (f.receipt_id IS NULL) AS not_inspected,
  avg(date_diff('day', r.receipt_date, f.first_date)) AS avg_delay_days,
  CAST(max(date_diff('day', r.receipt_date, f.first_date)) AS INTEGER) AS max_delay_days,
  min(r.receipt_date) FILTER (f.receipt_id IS NULL) AS oldest_waiting
FROM {S.DISTINCT_RECEIPTS} r LEFT JOIN f ON f.receipt_id = r.receipt_id GROUP BY 1
"""
