"""Changes between two snapshots of a table, and jobs that react to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.columns import money, zero_money
from procura.operators.changes import inspection_statuses, rollup_status
from procura.plans import documents as D
from procura.plans import sql_fragments as S
from procura.sources.extracts import Extracts, extracts
from procura.sources.sinks import publish_snapshot, replace_partitions


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that differ between two snapshots: the keys, ``change`` (INSERT, UPDATE or DELETE), ``old`` and ``new``.

    Both have the same columns and unique keys.  ``old`` and ``new`` hold the
    other columns, null where there is no such row.
    """
    rest = [c for c in before.columns if c not in keys]
    side = lambda df, name: df.select(*keys, F.struct(*[F.col(c) for c in rest]).alias(name))
    change = F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE").otherwise("UPDATE")
    return (side(before, "old").join(side(after, "new"), keys, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(*keys, change.alias("change"), "old", "new"))


# ---------------------------------------------------------------- order book

def order_book_changes(spark: SparkSession, source) -> DataFrame:
    """Order lines added to, changed in or gone from the open order book, month by month.

    A month's end can only differ from the one before where an order has a
    new version in that month.  So the months are not gone through: each
    order's last version of a month is set against its previous one, line by line.
    """
    t = extracts(spark, source)
    month = F.trunc("updated_at", "month")
    in_book = F.col("order_status").isin("APPROVED", "PARTIAL")
    standing = (t.raw("purchase_orders").groupBy("order_id", month.alias("month"))
                .agg(F.max_by(F.struct(in_book.alias("in_book"), F.transform("lines", lambda l: F.struct(
                    l["order_item_id"].alias("order_item_id"), l["item_status"].alias("item_status"),
                    (F.coalesce(l["ordered_qty"], zero_money()) - F.coalesce(l["received_qty"], zero_money())).alias("open")))
                    .alias("lines")), "updated_at").alias("v")))
    versions = standing.withColumn("until", F.lead("month").over(Window.partitionBy("order_id").orderBy("month")))
    lines = (versions.filter("v.in_book").select("order_id", "month", "until", F.explode("v.lines").alias("l"))
             .filter((F.col("l.open") > 0) & ~F.col("l.item_status").eqNullSafe("CANCELLED")))
    # A line counts as new in its version's month and as old in the month of the next version.
    both = F.explode(F.array(F.struct(F.col("month").alias("month"), zero_money().alias("old"), money("l.open").alias("new")),
                             F.struct(F.col("until").alias("month"), money("l.open").alias("old"), zero_money().alias("new"))))
    change = F.when(F.col("old_qty") == 0, "ADDED").when(F.col("new_qty") == 0, "GONE").otherwise("CHANGED")
    return (lines.select("order_id", "l.order_item_id", both.alias("x")).filter("x.month is not null")
            .groupBy(F.year("x.month").alias("year"), F.month("x.month").alias("month"), "order_item_id", "order_id")
            .agg(money(F.sum("x.old")).alias("old_qty"), money(F.sum("x.new")).alias("new_qty")).filter("old_qty <> new_qty")
            .select("year", "month", "order_item_id", "order_id", change.alias("change"), "old_qty", "new_qty"))


ORDER_BOOK_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT order_id, updated_at, order_status, lines FROM purchase_orders),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), max(updated_at), INTERVAL 1 MONTH)) AS DATE) AS m FROM v),
ends AS (SELECT m, v.* FROM months JOIN v ON v.updated_at < m + INTERVAL 1 MONTH
         QUALIFY row_number() OVER (PARTITION BY m, order_id ORDER BY updated_at DESC) = 1),
book AS (SELECT e.m, e.order_id, l.order_item_id, coalesce(l.ordered_qty, 0) - coalesce(l.received_qty, 0) AS q
         FROM ends e, unnest(e.lines) AS u(l) WHERE e.order_status IN ('APPROVED', 'PARTIAL') AND l.item_status IS DISTINCT FROM 'CANCELLED'
           AND coalesce(l.ordered_qty, 0) - coalesce(l.received_qty, 0) > 0),
later AS (SELECT * REPLACE (CAST(m + INTERVAL 1 MONTH AS DATE) AS m) FROM book WHERE m < (SELECT max(m) FROM months)),
d AS (SELECT coalesce(a.m, b.m) AS m, coalesce(a.order_item_id, b.order_item_id) AS i, coalesce(a.order_id, b.order_id) AS o,
        coalesce(b.q, 0) AS old, coalesce(a.q, 0) AS new
      FROM book a FULL JOIN later b ON a.m = b.m AND a.order_item_id = b.order_item_id AND a.order_id = b.order_id)
SELECT CAST(year(m) AS INTEGER), CAST(month(m) AS INTEGER), i, o, CASE WHEN old = 0 THEN 'ADDED' WHEN new = 0 THEN 'GONE' ELSE 'CHANGED' END,
  CAST(old AS DECIMAL(18,2)), CAST(new AS DECIMAL(18,2)) FROM d WHERE old <> new
"""


def write_order_book_changes(spark: SparkSession, source, out_dir: str, months: list[tuple[int, int]] | None = None) -> str:
    """Write the changes by month; with ``months`` (year, month) given, only these are replaced."""
    changes = order_book_changes(spark, source)
    touched = None
    if months is not None:
        touched = spark.createDataFrame(months, "year int, month int")
        changes = changes.join(F.broadcast(touched), ["year", "month"], "left_semi")
    return replace_partitions(changes, out_dir, ["year", "month"], touched)


# --------------------------------------------------------------- inspections

def lines_after_reinspection(t: Extracts) -> DataFrame:
    """Inspection lines that stay when the latest finding on a receipt line replaces the earlier ones.

    Lines with a claim stay, and so do lines without a receipt line.
    """
    lines = D.inspection_lines(t)
    order = F.struct("inspection_date", "inspection_id", "inspection_item_id")
    last = (lines.filter("receipt_item_id is not null").groupBy("receipt_item_id").agg(F.max(order).alias("last"))
            .select("receipt_item_id", F.col("last.inspection_item_id").alias("last_item")))
    stays = F.col("receipt_item_id").isNull() | (F.size(F.coalesce("claims", F.array())) > 0) | (F.col("last_item") == F.col("inspection_item_id"))
    return lines.join(last, "receipt_item_id", "left").filter(stays).drop("last_item")


def statuses_after_changes(t: Extracts, lines: DataFrame) -> DataFrame:
    """Statuses of inspections that lost lines, and of their receipts, before and after.

    ``lines`` are the inspection lines that are left.  What has lost all its
    lines keeps its status.
    """
    columns = ["inspection_item_id", "inspection_id"]
    lost = (changed_rows(D.inspection_lines(t).select(*columns), lines.select(*columns), columns[:1]).filter("change = 'DELETE'")
            .groupBy(F.col("old.inspection_id").alias("inspection_id")).agg(F.count(F.lit(1)).alias("deleted_lines")))

    def renewed(key, good, name):
        bad = F.coalesce(F.col("rejected_qty") + F.col("quarantine_qty"), zero_money())
        sums = lines.groupBy(key).agg(F.sum(F.coalesce("accepted_qty", zero_money())).alias("a"), F.sum(bad).alias("n"))
        return sums.select(key, rollup_status(F.col("a"), F.col("n"), good).alias(name))

    return (inspection_statuses(t).join(lost, "inspection_id")
            .join(renewed("inspection_id", "ACCEPTED", "new"), "inspection_id", "left").join(renewed("receipt_id", "POSTED", "new_receipt"), "receipt_id", "left")
            .select("inspection_id", "receipt_id", "deleted_lines", F.col("inspection_status").alias("old_status"),
                    F.coalesce("new", "inspection_status").alias("new_status"), F.col("receipt_status").alias("old_receipt_status"),
                    F.coalesce("new_receipt", "receipt_status").alias("new_receipt_status")))


def apply_inspection_changes(spark: SparkSession, source) -> DataFrame:
    """Inspections whose findings a later inspection replaced, with the statuses that follow."""
    t = extracts(spark, source)
    return statuses_after_changes(t, lines_after_reinspection(t))


APPLY_INSPECTION_CHANGES_SQL = f"""
WITH l AS (SELECT *, coalesce(accepted_qty, 0) AS a, coalesce(rejected_qty + quarantine_qty, 0) AS n,
             receipt_item_id IS NULL OR len(coalesce(claims, [])) > 0
               OR row_number() OVER (PARTITION BY receipt_item_id ORDER BY inspection_date DESC, inspection_id DESC, inspection_item_id DESC) = 1 AS stays
           FROM {S.INSPECTION_LINES}),
i AS (SELECT inspection_id, receipt_id, count(*) FILTER (NOT stays) AS gone, sum(a) AS a0, sum(n) AS n0, sum(a) FILTER (stays) AS a1, sum(n) FILTER (stays) AS n1
      FROM l GROUP BY 1, 2),
r AS (SELECT receipt_id, sum(a) AS a0, sum(n) AS n0, sum(a) FILTER (stays) AS a1, sum(n) FILTER (stays) AS n1 FROM l GROUP BY 1),
s AS (SELECT i.inspection_id, i.receipt_id, i.gone,
        CASE WHEN i.a0 = 0 AND i.n0 > 0 THEN 'REJECTED' WHEN i.n0 > 0 THEN 'PARTIAL' ELSE 'ACCEPTED' END AS s0,
        CASE WHEN i.a1 = 0 AND i.n1 > 0 THEN 'REJECTED' WHEN i.n1 > 0 THEN 'PARTIAL' WHEN i.a1 IS NOT NULL THEN 'ACCEPTED' END AS s1,
        CASE WHEN r.a0 = 0 AND r.n0 > 0 THEN 'REJECTED' WHEN r.n0 > 0 THEN 'PARTIAL' ELSE 'POSTED' END AS r0,
        CASE WHEN r.a1 = 0 AND r.n1 > 0 THEN 'REJECTED' WHEN r.n1 > 0 THEN 'PARTIAL' WHEN r.a1 IS NOT NULL THEN 'POSTED' END AS r1
      FROM i JOIN r ON r.receipt_id = i.receipt_id WHERE i.gone > 0)
SELECT inspection_id, receipt_id, gone, s0, coalesce(s1, s0), r0, coalesce(r1, r0) FROM s
"""


def write_inspection_changes(spark: SparkSession, source, out_dir: str) -> dict[str, str]:
    """Write the inspection lines that stay, and the renewed statuses of inspections and receipts."""
    t = extracts(spark, source)
    lines, base = lines_after_reinspection(t), out_dir.rstrip("/")
    statuses = statuses_after_changes(t, lines)
    return {"quality_inspection_items": publish_snapshot(lines, f"{base}/quality_inspection_items"),
            "quality_inspection_status": publish_snapshot(statuses.select("inspection_id", F.col("new_status").alias("inspection_status")),
                                                          f"{base}/quality_inspection_status"),
            "delivery_receipt_status": publish_snapshot(statuses.select("receipt_id", F.col("new_receipt_status").alias("receipt_status")).distinct(),
                                                        f"{base}/delivery_receipt_status")}
