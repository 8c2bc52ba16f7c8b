"""Reviews of stock: what it cost and how old it is, and whether reorder levels cover the demand.

Moves are summed per warehouse, material and day first.  The windows then
span one pair's days, a number the calendar bounds, however many moves the
busiest pair has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.columns import half_up, money
from procura.plans import sql_fragments as S
from procura.plans.stock import balances_per_material, opening_balances, valid_moves
from procura.sources.extracts import extracts
from procura.sources.sinks import publish_snapshot

PAIR = ["warehouse_id", "material_id"]


def _taken(wanted, newer, qty):
    """How much of ``qty`` is still needed once ``newer`` is used up."""
    return F.greatest(F.least(wanted - newer, qty), F.lit(0)).cast("decimal(38,2)")


def fifo_stock_value(spark: SparkSession, source) -> DataFrame:
    """Stock on hand valued by what was paid for it, first in first out, with the date of its oldest receipt.

    What is on hand is the latest receipts.  Whole days of receipts are taken
    as sums; only the one day per pair that is taken in part is opened up and
    walked receipt by receipt.
    """
    t = extracts(spark, source)
    zero = F.lit(0).cast("decimal(38,2)")
    m = valid_moves(t).select(*PAIR, "transaction_item_id", "transaction_date", "quantity", "unit_cost", "signed_qty",
                              F.to_date("transaction_date").alias("day"))
    received = F.col("signed_qty") > 0
    value = F.col("quantity") * F.coalesce("unit_cost", F.lit(0).cast("decimal(18,2)"))
    # Only receipts are walked by day; all issues of a pair are one more row without a day.
    days = m.groupBy(*PAIR, F.when(received, F.col("day")).alias("day")).agg(
        F.sum("signed_qty").cast("decimal(38,2)").alias("delta"),
        F.coalesce(F.sum(F.when(received, F.col("quantity"))), zero).cast("decimal(38,2)").alias("qty"),
        F.sum(F.when(received, value)).cast("decimal(38,4)").alias("value"),
        F.sum(F.when(received & F.col("unit_cost").isNull(), F.col("quantity"))).cast("decimal(38,2)").alias("uncosted"))
    # The opening balance is one more entry of the pair, older than any day.
    start = opening_balances(t).select(
        *PAIR, F.lit(None).cast("date").alias("day"), F.coalesce("on_hand", F.lit(0)).cast("decimal(38,2)").alias("delta"),
        zero.alias("qty"), F.lit(None).cast("decimal(38,4)").alias("value"),
        F.lit(None).cast("decimal(38,2)").alias("uncosted"))
    pair = Window.partitionBy(*PAIR)
    newer = pair.orderBy(F.col("day").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    # The ordered sum comes first: its sort also serves the sum over the whole pair.
    walked = (days.unionByName(start)
              .withColumn("newer", F.coalesce(F.sum("qty").over(newer), zero).cast("decimal(38,2)"))
              .withColumn("on_hand", F.sum("delta").over(pair).cast("decimal(38,2)"))
              .filter(F.col("on_hand") > 0)
              .withColumn("taken", _taken(F.col("on_hand"), F.col("newer"), F.col("qty")))
              .filter((F.col("taken") > 0) | F.col("day").isNull()))
    in_part = (F.col("taken") > 0) & (F.col("taken") < F.col("qty"))
    whole = walked.select(
        *PAIR, "day", "on_hand", F.when(in_part, F.col("taken")).alias("wanted"), F.when(~in_part, F.col("taken")).alias("taken"),
        *[F.when((F.col("taken") > 0) & ~in_part, F.col(c)).alias(c) for c in ("value", "uncosted")],
        F.when(F.col("taken") > 0, F.col("day")).alias("oldest"))
    # Each day is followed by its receipts, latest first, so one sort and no join opens the days taken in part.
    receipts = m.filter(received & F.col("warehouse_id").isNotNull() & F.col("day").isNotNull()).select(
        *PAIR, "day", "transaction_date", "transaction_item_id", "quantity", "unit_cost")
    before = (Window.partitionBy(*PAIR, "day").orderBy(F.desc_nulls_first("transaction_date"), F.desc("transaction_item_id"))
              .rowsBetween(Window.unboundedPreceding, -1))
    is_day = F.col("on_hand").isNotNull()
    part = F.when(~is_day, _taken(F.col("wanted"), F.col("newer"), F.col("quantity")))
    part_value = (F.col("part") * F.coalesce("unit_cost", F.lit(0).cast("decimal(18,2)"))).cast("decimal(38,4)")
    out = (whole.unionByName(receipts, allowMissingColumns=True)
           .withColumns({"wanted": F.first("wanted").over(before), "newer": F.coalesce(F.sum("quantity").over(before), zero)})
           .filter(is_day | (F.col("wanted") > F.col("newer")))
           .withColumn("part", part)
           .groupBy(*PAIR).agg(
               F.max("on_hand").alias("on_hand"), F.coalesce(F.sum(F.coalesce("taken", "part")), zero).alias("taken"),
               F.coalesce(F.sum(F.coalesce("value", part_value)), F.lit(0)).cast("decimal(38,4)").alias("value"),
               F.coalesce(F.sum(F.coalesce("uncosted", F.when(F.col("unit_cost").isNull(), F.col("part")))), zero)
               .cast("decimal(38,2)").alias("uncosted_qty"),
               F.min("oldest").alias("oldest_receipt")))
    cost = t.raw("materials").select("material_id", "standard_cost")
    rest = (F.col("on_hand") - F.col("taken")).cast("decimal(18,2)")
    return out.join(cost, "material_id", "left").select(
        *PAIR, "on_hand",
        half_up(F.col("value") + rest * F.coalesce("standard_cost", F.lit(0).cast("decimal(18,2)")), 38).alias("stock_value"),
        rest.cast("decimal(38,2)").alias("opening_qty"), "uncosted_qty", "oldest_receipt")


FIFO_STOCK_VALUE_SQL = f"""
WITH v AS (SELECT * FROM {S.VALID_MOVES} x),
h AS (SELECT warehouse_id, material_id, sum(q) AS on_hand FROM (
        SELECT warehouse_id, material_id, signed_qty AS q FROM v
        UNION ALL SELECT warehouse_id, material_id, on_hand FROM {S.OPENING_BALANCES} b) y
      GROUP BY 1, 2 HAVING sum(q) > 0),
r AS (SELECT warehouse_id, material_id, transaction_date, unit_cost, quantity,
        coalesce(sum(quantity) OVER (PARTITION BY warehouse_id, material_id ORDER BY transaction_date DESC,
          transaction_item_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
      FROM v WHERE stock_effect = 1),
k AS (SELECT h.warehouse_id, h.material_id, r.unit_cost, r.transaction_date, least(h.on_hand - r.newer, r.quantity) AS q
      FROM h JOIN r ON r.warehouse_id = h.warehouse_id AND r.material_id = h.material_id WHERE r.newer < h.on_hand),
s AS (SELECT warehouse_id, material_id, sum(q) AS q, sum(q * coalesce(unit_cost, 0)) AS worth,
        sum(q) FILTER (unit_cost IS NULL) AS uncosted, CAST(min(transaction_date) AS DATE) AS oldest
      FROM k GROUP BY 1, 2)
SELECT h.warehouse_id, h.material_id, h.on_hand,
  round(coalesce(s.worth, 0) + CAST(h.on_hand - coalesce(s.q, 0) AS DECIMAL(18,2)) * coalesce(m.standard_cost, 0), 2) AS stock_value,
  h.on_hand - coalesce(s.q, 0) AS opening_qty, coalesce(s.uncosted, 0) AS uncosted_qty, s.oldest AS oldest_receipt
FROM h LEFT JOIN s ON s.warehouse_id = h.warehouse_id AND s.material_id = h.material_id
LEFT JOIN materials m ON m.material_id = h.material_id
"""


def reorder_level_review(spark: SparkSession, source) -> DataFrame:
    """Whether each material's reorder level covers the most issued during any stretch of its delivery time.

    A day's issues count from that day on and drop out after the delivery
    time, so the running sum of these changes is the need of the stretch that
    ends there, and its maximum is the peak.
    """
    t = extracts(spark, source)
    issued = (valid_moves(t).filter(F.col("stock_effect") == -1)
              .groupBy(*PAIR, F.unix_date(F.to_date("transaction_date")).alias("day"))
              .agg(F.sum("quantity").cast("decimal(38,2)").alias("qty")))
    about = t.raw("materials").select("material_id", "lead_time_days", "reorder_level")
    stretch = F.greatest(F.coalesce("lead_time_days", F.lit(1)), F.lit(1)).cast("long")
    change = F.explode(F.array(F.struct(F.col("day").cast("long").alias("day"), F.col("qty").alias("qty")),
                               F.struct((F.col("day") + stretch).alias("day"),
                                        (-F.col("qty")).cast("decimal(38,2)").alias("qty"))))
    level = ["lead_time_days", "reorder_level"]
    changes = (issued.join(about, "material_id").select(*PAIR, *level, change.alias("c"))
               .groupBy(*PAIR, *level, "c.day").agg(F.sum("c.qty").cast("decimal(38,2)").alias("qty")))
    run = F.sum("qty").over(Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    peak = (changes.withColumn("need", run).groupBy(*PAIR, *level)
            .agg(F.max("need").cast("decimal(38,2)").alias("peak_need")))
    over = F.col("peak_need") - F.coalesce("reorder_level", F.lit(0).cast("decimal(18,2)"))
    return peak.withColumn("raise_by", F.greatest(over, F.lit(0)).cast("decimal(38,2)"))


REORDER_LEVEL_REVIEW_SQL = f"""
WITH d AS (SELECT warehouse_id, material_id, CAST(transaction_date AS DATE) AS day, sum(quantity) AS q
           FROM {S.VALID_MOVES} x WHERE stock_effect = -1 GROUP BY 1, 2, 3),
n AS (SELECT a.warehouse_id, a.material_id, m.lead_time_days, m.reorder_level, a.day, sum(b.q) AS need
      FROM d a JOIN materials m ON m.material_id = a.material_id
      JOIN d b ON b.warehouse_id = a.warehouse_id AND b.material_id = a.material_id
        AND b.day > a.day - greatest(m.lead_time_days, 1) AND b.day <= a.day
      GROUP BY ALL)
SELECT warehouse_id, material_id, lead_time_days, reorder_level, max(need) AS peak_need,
  greatest(max(need) - reorder_level, 0) AS raise_by
FROM n GROUP BY 1, 2, 3, 4
"""


# ----------------------------------------------------------------- transfers

def stock_transfer_plan(spark: SparkSession, source) -> DataFrame:
    """Transfers that cover shortages from surplus stock in other warehouses, largest need and largest surplus first.

    Per material, needs and surpluses are laid end to end, each in its order.
    Where a need and a surplus overlap, that much is moved: so a surplus serves
    one need after the other, and the total is the smaller of both sums.  A material
    has one row per warehouse, a fixed list.
    """
    t = extracts(spark, source)
    spare = _spare_stock(t)
    laid = Window.partitionBy("material_id").orderBy(F.desc("size"), "warehouse_id").rowsBetween(Window.unboundedPreceding, 0)

    def end_to_end(size, warehouse, name):
        return (spare.select("material_id", "warehouse_id", size.alias("size")).filter("size > 0").withColumn("end", F.sum("size").over(laid))
                .select("material_id", F.col("warehouse_id").alias(warehouse), (F.col("end") - F.col("size")).alias(f"{name}_start"), F.col("end").alias(f"{name}_end")))

    needs = end_to_end(-F.col("spare"), "to_warehouse_id", "need")
    surpluses = end_to_end(F.col("spare"), "from_warehouse_id", "surplus")
    moved = F.least("need_end", "surplus_end") - F.greatest("need_start", "surplus_start")
    return (needs.join(surpluses, "material_id").select("material_id", "from_warehouse_id", "to_warehouse_id", money(moved).alias("quantity"))
            .filter("quantity > 0"))


def _spare_stock(t) -> DataFrame:
    """Available stock above the reorder level per warehouse and material; negative where stock is short."""
    zero = F.lit(0).cast("decimal(18,2)")
    warehouses = t.raw("warehouses").select("warehouse_id")
    spare = F.coalesce("on_hand", zero) - F.coalesce("reserved", zero) - F.col("reorder_level")
    return balances_per_material(t).join(F.broadcast(warehouses), "warehouse_id").select("material_id", "warehouse_id", spare.alias("spare"))


STOCK_TRANSFER_PLAN_SQL = f"""
WITH b AS (SELECT b.material_id, b.warehouse_id, coalesce(b.on_hand, 0) - coalesce(b.reserved, 0) - m.reorder_level AS spare
           FROM {S.OPENING_BALANCES} b JOIN materials m ON m.material_id = b.material_id JOIN warehouses w ON w.warehouse_id = b.warehouse_id),
n AS (SELECT *, sum(-spare) OVER (PARTITION BY material_id ORDER BY spare, warehouse_id) AS e FROM b WHERE spare < 0),
s AS (SELECT *, sum(spare) OVER (PARTITION BY material_id ORDER BY spare DESC, warehouse_id) AS e FROM b WHERE spare > 0)
SELECT n.material_id, s.warehouse_id, n.warehouse_id, CAST(least(n.e, s.e) - greatest(n.e + n.spare, s.e - s.spare) AS DECIMAL(18,2))
FROM n JOIN s ON s.material_id = n.material_id AND least(n.e, s.e) > greatest(n.e + n.spare, s.e - s.spare)
"""


def write_stock_transfers(spark: SparkSession, source, out_dir: str) -> dict[str, str]:
    """Write each transfer as two stock moves, and the needs that are left to buy."""
    t, base = extracts(spark, source), out_dir.rstrip("/")
    plan = stock_transfer_plan(spark, t)
    moves = plan.select("material_id", "quantity", F.explode(F.array(
        F.struct(F.lit("TRANSFER_OUT").alias("type_code"), F.col("from_warehouse_id").alias("warehouse_id")),
        F.struct(F.lit("TRANSFER_IN").alias("type_code"), F.col("to_warehouse_id").alias("warehouse_id")))).alias("m"))
    covered = plan.groupBy("material_id", F.col("to_warehouse_id").alias("warehouse_id")).agg(F.sum("quantity").alias("covered"))
    left = (_spare_stock(t).filter("spare < 0").join(covered, PAIR, "left")
            .select(*PAIR, money(-F.col("spare") - F.coalesce("covered", F.lit(0))).alias("quantity")).filter("quantity > 0"))
    return {"stock_moves": publish_snapshot(moves.select("m.*", "material_id", "quantity"), f"{base}/stock_moves"),
            "needs": publish_snapshot(left, f"{base}/needs")}
