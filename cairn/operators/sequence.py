"""Gap-free global numbering without moving every row into one task.

A window with no partitioning (``row_number() over (order by ...)``) plans a
single-partition exchange.  Instead the rows are range-partitioned on the
sort order and sorted within each partition; each row's position inside its
partition is read from ``monotonically_increasing_id`` (partition index in
the upper 31 bits, record number in the lower 33).  The result is
checkpointed, because range bounds are sampled and a re-evaluation could
place rows differently.  Per-partition counts (one row per partition) give
each partition's offset, and a broadcast join of that small table adds it.
Running sums follow the same scheme with a per-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import partition_count, shared_dir

_LOW_BITS = 33


def _ranged(df: DataFrame, order_by: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or partition_count(spark)
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _LOW_BITS)))
    return ranged.checkpoint(eager=True)


def assign_sequence(df: DataFrame, order_by: list[Column], out: str, start: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    Rows equal in every ordering column may be numbered in either order, so
    ``order_by`` should cover every column that distinguishes rows.
    """
    ranged = _ranged(df, order_by, partitions)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return (numbered.withColumn(out, (F.col("_off") + F.col("_local") + F.lit(start)).cast("long"))
            .drop("_pid", "_local", "_off"))


def running_position(df: DataFrame, order_by: list[Column], value: str, position: str,
                     running: str, total: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Add a 1-based global ``position`` and the running sum of ``value`` up to it.

    ``total`` optionally adds the sum of ``value`` over all rows.
    """
    ranged = _ranged(df, order_by, partitions)
    totals = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.sum(value).alias("_s"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
                            F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s"),
                            F.sum("_s").over(Window.partitionBy()).alias("_all"))
    local = Window.partitionBy("_pid").orderBy("_local").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.withColumn("_run", F.sum(value).over(local))
    joined = with_local.join(F.broadcast(offsets), "_pid")
    result = (joined
              .withColumn(position, (F.col("_off_n") + F.col("_local") + F.lit(1)).cast("long"))
              .withColumn(running, F.col("_off_s") + F.col("_run")))
    if total:
        result = result.withColumn(total, F.col("_all"))
    return result.drop("_pid", "_local", "_off_n", "_off_s", "_run", "_all")
