"""Surrogate keys for new rows.

New rows (approval steps, orders, ledger entries) need ids that are unique and
not used yet.  ``assign_ids`` numbers a frame densely after the current
maximum, in a fixed order, without pulling rows into one task or through
Python: rows are range-partitioned and sorted by the order columns, each
partition is counted (one number per partition), a running sum over those
counts gives every partition its offset, and a row's id is its partition's
offset plus its position inside the partition.  Counting and numbering read the same
written copy: Spark may partition a frame that it computes twice in two ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.sources.sinks import ensure_checkpoint_dir


def assign_ids(df: DataFrame, order_cols: list[str], id_col: str, start: "int | DataFrame") -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ``order_cols`` order.

    ``start`` is an int or a one-row, one-column frame holding the current
    maximum id (null counts as 0); a frame enters as a scalar subquery, it is
    never collected.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    numbered = (ordered.withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)))
    ensure_checkpoint_dir(df.sparkSession)
    numbered = numbered.checkpoint()
    # One row per partition: the offsets table is bounded by the partition count.
    offsets = (numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_pid", "_off"))
    if isinstance(start, int):
        base = F.lit(start).cast("long")
    else:
        base = start.toDF("_max").select(F.coalesce(F.col("_max"), F.lit(0)).cast("long")).scalar()
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, base + F.col("_off") + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_off"))
