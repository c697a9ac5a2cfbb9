"""Fixity audit of web archives: Merkle trees locate the records in which two replicas differ.

A replica is a table of WARC records: the archive file of each, its byte offset
there and its bytes.  Every file gets a tree.  The leaves are digests of single
records, the nodes above them are digests of ordered offset ranges of 1 MiB,
256 MiB and 64 GiB, and the root is the digest of the whole file.  A tree is
written beside its replica, one folder for each level, so that later audits
don't read the records again.

An audit compares the roots first and ends there if they agree.  Otherwise it
goes down level by level and looks only at what lies under nodes that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.arrow import cut

#: Bits of an offset inside the ranges of each level above the records.
RANGE_BITS = (20, 28, 36)
ROOT = len(RANGE_BITS) + 1
NODE = "file string, place long, digest string, copies long"


def _above(level: int) -> Column:
    """Place of the node over a node of this level: the start of its range, 0 for the root."""
    if level >= len(RANGE_BITS):
        return F.lit(0).cast("long")
    return F.shiftleft(F.shiftright("place", RANGE_BITS[level]), RANGE_BITS[level])


def _read(spark: SparkSession, tree: str, level: int) -> DataFrame:
    return spark.read.schema(NODE).parquet(f"{tree}/{level}")


def write_tree(records: DataFrame, tree: str, file: str = "file", offset: str = "offset",
               record: str = "record") -> None:
    """Write the trees of a replica's files to the new folder ``tree``.

    Rows that repeat are one leaf with a number of copies.  A null file name
    counts as empty; a null record differs from an empty one.  Records without an offset
    are placed by their digest, below all others.  Other columns are ignored.
    An empty table gives a tree without nodes.
    """
    hashed = records.select(F.coalesce(F.col(file), F.lit("")).alias("file"), F.col(offset).cast("long").alias("at"),
                            F.coalesce(F.sha2(F.col(record), 256), F.lit("")).alias("digest"))
    by_digest = -1 - F.coalesce(F.conv(F.substring("digest", 1, 10), 16, 10).cast("long"), F.lit(0))
    nodes = (hashed.select("file", F.coalesce("at", by_digest).alias("place"), "digest")
             .groupBy("file", "place", "digest").agg(F.count("*").alias("copies")))
    under = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest", "copies"))),
                        lambda n: F.concat_ws(":", n["place"], n["digest"], n["copies"]))
    for level in range(ROOT + 1):
        nodes.write.parquet(f"{tree}/{level}")
        nodes = (_read(records.sparkSession, tree, level).groupBy("file", _above(level).alias("above"))
                 .agg(F.sha2(F.array_join(under, ","), 256).alias("digest"))
                 .select("file", F.col("above").alias("place"), "digest", F.lit(1).cast("long").alias("copies")))


def differences(spark: SparkSession, tree: str, other: str) -> DataFrame:
    """Places at which the replica of tree ``other`` differs from that of ``tree``.

    Columns: file, offset (null for records without one), missing (records
    that only the first replica has there), unexpected (records that only the
    other has) and problem: ``changed`` if both occur, else ``missing`` or
    ``unexpected``.  Replicas that agree give no rows.
    """
    for level in range(ROOT, -1, -1):
        both = _read(spark, tree, level).union(
            _read(spark, other, level).withColumn("copies", -F.col("copies")))
        if level < ROOT:
            suspects = wrong.select("file", F.col("place").alias("above")).distinct()
            both = both.withColumn("above", _above(level)).join(suspects, ["file", "above"], "left_semi")
        wrong = cut(both.groupBy("file", "place", "digest").agg(F.sum("copies").alias("surplus")).where("surplus <> 0"))
        if wrong.isEmpty():
            break
    found = wrong.groupBy("file", "place").agg(F.sum(F.greatest("surplus", F.lit(0))).alias("missing"),
                                               F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("unexpected"))
    problem = (F.when(F.col("unexpected") == 0, "missing").when(F.col("missing") == 0, "unexpected")
               .otherwise("changed"))
    return found.select("file", F.when(F.col("place") >= 0, F.col("place")).alias("offset"), "missing", "unexpected",
                        problem.alias("problem"))
