"""Checks that an auditor or controller asks for: double payments, duties in one hand, savings, impossible stock."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.columns import half_up, norm_code
from procura.operators.analytics import DAILY_STOCK_POSITION_SQL, daily_stock_position
from procura.plans import documents as D
from procura.plans import sql_fragments as S
from procura.sources.extracts import extracts


def repeated_invoices(spark: SparkSession, source) -> DataFrame:
    """Receipts whose invoice number the same supplier has on an earlier one, with the amount that may be paid twice.

    Receipts entered by hand count too.  The first receipt per supplier and
    number is an aggregate that is joined back, so a number that many receipts carry fills no task.
    """
    t = extracts(spark, source)
    columns = ["receipt_id", "order_id", "invoice_no", "receipt_date", "lines"]
    receipts = D.receipts(t).select(*columns).unionByName(D.distinct(t, "hand_receipts").select(*columns))
    priced = F.transform("lines", lambda l: F.struct(l["order_item_id"].alias("item"), l["unit_price"].alias("price")))
    orders = D.current_orders(t, ["supplier_id", "lines"]).select("order_id", "supplier_id", F.map_from_entries(F.filter(
        priced, lambda l: l["item"].isNotNull())).alias("prices"))
    invoice = F.nullif(norm_code("invoice_no"), F.lit(""))
    known = receipts.join(orders, "order_id").withColumn("invoice", invoice).filter("invoice is not null")
    first = known.groupBy("supplier_id", "invoice").agg(F.min(F.struct("receipt_date", "receipt_id")).alias("first"), F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("decimal(38,4)")
    value = F.aggregate("lines", zero, lambda total, l: (total + F.coalesce(
        l["accepted_qty"] * F.try_element_at("prices", l["order_item_id"]), zero)).cast("decimal(38,4)"))
    return (known.join(first.filter("n > 1"), ["supplier_id", "invoice"]).filter("receipt_id <> first.receipt_id")
            .select("receipt_id", "supplier_id", "invoice_no", F.col("first.receipt_id").alias("first_receipt_id"),
                    half_up(value, 38).alias("repeated_amount")))


REPEATED_INVOICES_SQL = f"""
WITH r AS (SELECT DISTINCT receipt_id, order_id, invoice_no, receipt_date, lines FROM goods_receipts
           UNION ALL SELECT DISTINCT receipt_id, order_id, invoice_no, receipt_date, lines FROM hand_receipts),
k AS (SELECT r.*, o.supplier_id, o.lines AS ordered,
        first_value(receipt_id) OVER (PARTITION BY o.supplier_id, upper(trim(invoice_no)) ORDER BY receipt_date, receipt_id) AS first_id
      FROM r JOIN {S.CURRENT_ORDERS} o ON o.order_id = r.order_id WHERE trim(invoice_no) <> '')
SELECT receipt_id, supplier_id, invoice_no, first_id, CAST(round(coalesce((
    SELECT sum(l.accepted_qty * p.unit_price) FROM unnest(k.lines) AS u(l), unnest(k.ordered) AS v(p) WHERE p.order_item_id = l.order_item_id), 0), 2)
  AS DECIMAL(38,2)) FROM k WHERE receipt_id <> first_id
"""


#: Duties that belong in separate hands, in the order of a purchase.
DUTIES = ["REQUEST", "APPROVE", "RECEIVE", "INSPECT"]


def duty_conflicts(spark: SparkSession, source) -> DataFrame:
    """People with more than one duty in an order: requesting, approving, receiving, inspecting."""
    t = extracts(spark, source)
    orders = D.current_orders(t, ["approved_by", "lines"])
    requested = (orders.select("order_id", F.explode("lines.request_item_id").alias("request_item_id"))
                 .join(D.request_lines(t).select("request_item_id", "requested_by"), "request_item_id"))
    receipts = D.receipts(t).join(orders.select("order_id"), "order_id").select("order_id", "receipt_id", "received_by")
    inspected = receipts.join(D.inspections(t).select("receipt_id", "inspected_by"), "receipt_id")
    done = [requested.select("order_id", F.col("requested_by")), orders.select("order_id", "approved_by"),
            receipts.select("order_id", "received_by"), inspected.select("order_id", "inspected_by")]
    duties = reduce(DataFrame.unionByName, [df.toDF("order_id", "person_id").withColumn("duty", F.lit(n)) for n, df in enumerate(done)])
    names = F.array(*[F.lit(d) for d in DUTIES])
    return (duties.filter("person_id is not null").groupBy("order_id", "person_id").agg(F.sort_array(F.collect_set("duty")).alias("found"))
            .filter(F.size("found") > 1)
            .select("order_id", "person_id", F.array_join(F.transform("found", lambda n: F.get(names, n)), "+").alias("duties")))


DUTY_CONFLICTS_SQL = f"""
WITH o AS {S.CURRENT_ORDERS}, r AS {S.DISTINCT_RECEIPTS},
d AS (SELECT o.order_id, q.requested_by AS p, 1 AS n, 'REQUEST' AS duty FROM {S.ORDER_LINES} o JOIN {S.REQUEST_LINES} q ON q.request_item_id = o.request_item_id
      UNION SELECT order_id, approved_by, 2, 'APPROVE' FROM o
      UNION SELECT o.order_id, r.received_by, 3, 'RECEIVE' FROM o JOIN r ON r.order_id = o.order_id
      UNION SELECT o.order_id, i.inspected_by, 4, 'INSPECT' FROM o JOIN r ON r.order_id = o.order_id JOIN quality_inspections i ON i.receipt_id = r.receipt_id)
SELECT order_id, p AS person_id, string_agg(duty, '+' ORDER BY n) AS duties FROM d WHERE p IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""


def request_to_order_savings(spark: SparkSession, source) -> DataFrame:
    """Per department, what was ordered against the average quote for the same request lines."""
    t = extracts(spark, source)
    live = lambda c: ~F.col(c).eqNullSafe("CANCELLED")
    quotes = (D.offer_lines(t).filter(~F.col("offer_status").eqNullSafe("DRAFT") & F.col("unit_price").isNotNull()).groupBy("request_item_id")
              .agg(F.round(F.sum("unit_price").cast("decimal(28,2)") / F.count("unit_price").cast("decimal(9,0)"), 4).cast("decimal(22,4)").alias("quote")))
    departments = D.employees(t).select(F.col("partner_id").alias("requested_by"), "department_name")
    requested = D.request_lines(t).select("request_item_id", "requested_by").join(departments, "requested_by", "left")
    lines = D.order_lines(t).filter(live("order_status") & live("item_status") & F.col("ordered_qty").isNotNull() & F.col("unit_price").isNotNull())
    cents = lambda price: half_up(F.sum(F.col("ordered_qty") * F.col(price)), 38)
    return (lines.select("request_item_id", "ordered_qty", "unit_price").join(quotes, "request_item_id").join(requested, "request_item_id", "left")
            .groupBy("department_name").agg(F.count(F.lit(1)).alias("line_count"), cents("unit_price").alias("ordered_amount"), cents("quote").alias("quoted_amount"))
            .withColumn("savings", (F.col("quoted_amount") - F.col("ordered_amount")).cast("decimal(38,2)")))


REQUEST_TO_ORDER_SAVINGS_SQL = f"""
WITH q AS (SELECT request_item_id, round(CAST(sum(unit_price) AS DECIMAL(28,2)) * 10000 / count(*)) / 10000 AS quote FROM {S.OFFER_LINES}
           WHERE offer_status IS DISTINCT FROM 'DRAFT' AND unit_price IS NOT NULL GROUP BY 1),
l AS (SELECT e.department_name, o.ordered_qty, o.unit_price, CAST(q.quote AS DECIMAL(18,4)) AS quote
      FROM {S.ORDER_LINES} o JOIN q ON q.request_item_id = o.request_item_id
      LEFT JOIN {S.REQUEST_LINES} r ON r.request_item_id = o.request_item_id LEFT JOIN {S.EMPLOYEES} e ON e.partner_id = r.requested_by
      WHERE o.order_status IS DISTINCT FROM 'CANCELLED' AND o.item_status IS DISTINCT FROM 'CANCELLED'
        AND o.ordered_qty IS NOT NULL AND o.unit_price IS NOT NULL),
s AS (SELECT department_name, count(*) AS n, CAST(round(sum(ordered_qty * unit_price), 2) AS DECIMAL(38,2)) AS a,
        CAST(round(sum(ordered_qty * quote), 2) AS DECIMAL(38,2)) AS b FROM l GROUP BY 1)
SELECT department_name, n, a, b, b - a FROM s
"""


def negative_stock_periods(spark: SparkSession, source) -> DataFrame:
    """Periods in which the recorded stock of a material in a warehouse was below zero.

    A period starts where the day before was not negative; its number, a
    running count of starts, groups the days up to the next one that is not negative.
    """
    pair = ["warehouse_id", "material_id"]
    by_day = Window.partitionBy(*pair).orderBy("day")
    negative = F.col("on_hand") < 0
    starts = negative & ~F.coalesce(F.lag("on_hand").over(by_day) < 0, F.lit(False))
    days = (daily_stock_position(spark, source).select(*pair, "day", "on_hand", F.lead("day").over(by_day).alias("next_day"), starts.alias("starts"))
            .withColumn("period", F.count_if("starts").over(by_day.rowsBetween(Window.unboundedPreceding, 0))))
    # The last day of the period holds until the day before the next movement, if there is one.
    return (days.filter(negative).groupBy(*pair, "period")
            .agg(F.min("day").alias("first_day"), F.max_by(F.date_sub("next_day", 1), "day").alias("last_day"), F.min("on_hand").alias("lowest_on_hand"))
            .select(*pair, "first_day", "last_day", "lowest_on_hand"))


NEGATIVE_STOCK_PERIODS_SQL = f"""
WITH d AS ({DAILY_STOCK_POSITION_SQL}),
f AS (SELECT d.*, (SELECT min(x.day) FROM d x WHERE x.warehouse_id = d.warehouse_id AND x.material_id = d.material_id AND x.day > d.day AND x.on_hand >= 0) AS ends
      FROM d WHERE on_hand < 0)
SELECT warehouse_id, material_id, min(day), CAST(ends - INTERVAL 1 DAY AS DATE), min(on_hand) FROM f GROUP BY warehouse_id, material_id, ends
"""
