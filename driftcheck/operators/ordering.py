"""A global 1..n rank computed without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftcheck.session import checkpoint_dir

_PID_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with a column ``name`` numbering the rows 1..n in ``order``.

    ``order`` must be a total order (end it with a unique key).  Rows are
    range-partitioned on the order and sorted within each partition; the
    sorted data is checkpointed to the shared checkpoint folder so the
    per-partition counts and the numbering see exactly the same rows, even if
    an executor is lost.  Only one small row per partition meets in a single
    task, to turn counts into offsets.
    """
    checkpoint_dir(df.sparkSession)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PID_SHIFT)
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, (F.col("_offset") + local + 1).cast("bigint").alias(name))
