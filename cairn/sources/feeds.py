"""Feed scans.

A feed is one extract of a source table, read with its fixed schema.  The
extracts are Parquet files named after the feed (``<dir>/<feed>.parquet``).

Comma-separated extracts are read with ``fmt="csv"``: a header line, whose names
don't matter, CRLF line ends and no quoting.  ``\\N`` means NULL, and a backslash
stands before each comma, backslash or line break inside a value; before CRLF one
backslash is enough.  Records with missing or extra fields fail the load.  No
schema is inferred.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.schemas import FEED_COLUMNS, feed_schema
from cairn.session import shared_dir


def feed_path(feeds_dir: str, feed: str, fmt: str = "parquet") -> str:
    suffix = "parquet" if fmt == "parquet" else "csv"
    return f"{feeds_dir.rstrip('/')}/{feed}.{suffix}"


def csv_columns(feed: str) -> list[tuple[str, str]]:
    """Columns of a feed's comma-separated extract; it has no landing time."""
    return [(name, kind) for name, kind in FEED_COLUMNS[feed] if name != "landed_at"]


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Column ``line``: the records of CSV files but the first of each, escapes and commas as they are.

    Lines are first copied to the shared folder with their places, since a file
    can be split differently each time it is read.  A line that ends with an
    escape goes on in the next one, which can lie in another split.
    """
    backslashes = F.length("value") - F.length(F.rtrim("value", F.lit("\\")))
    copy = f"{shared_dir(spark)}/cairn-lines/{uuid4().hex}"
    (spark.read.text(path, lineSep="\r\n").select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"),
        (backslashes % 2 == 1).alias("open")).write.parquet(copy))
    lines = spark.read.parquet(copy)
    splits = lines.groupBy("file", "block").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    # One row for each file: the lines needn't be shuffled to leave the headers out.
    headers = F.broadcast(splits.groupBy("file").agg(F.min_by("first", "block").alias("id")).select("id"))
    if lines.where("open").isEmpty():
        return lines.join(headers, "id", "left_anti").select("line")
    in_file = Window.partitionBy("file").orderBy("block")
    following = splits.withColumn("next", F.lead("first").over(in_file))
    goes_on = (lines.where("open").select("file", "block", "id").join(following, ["file", "block"])
               .select(F.when(F.col("id") == F.col("last"), F.col("next")).otherwise(F.col("id") + 1).alias("id"),
                       F.lit(True).alias("continues")))
    marked = lines.join(goes_on, "id", "left").withColumn("continues", F.coalesce("continues", F.lit(False)))
    parts = marked.where("open or continues").withColumn(
        "record", F.count_if(~F.col("continues")).over(in_file.orderBy("block", "id")))
    joined = parts.groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("block", "id", "line"))).alias("parts")).select(
        F.col("parts")[0]["id"].alias("id"), F.array_join("parts.line", "\r\n").alias("line"))
    whole = marked.where("not open and not continues").select("id", "line").union(joined)
    return whole.join(headers, "id", "left_anti").select("line")


def _read_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Split records into typed fields; a broken record or number fails the job."""
    columns = csv_columns(feed)
    # Every field follows a comma; a backslash takes the next character with it.
    fields = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(r"(?s),((?:[^\\,]++|\\.)*+)"), F.lit(1))
    whole = (F.size("fields") == len(columns)) & (F.array_join("fields", ",") == F.col("line"))
    broken = F.raise_error(F.concat(F.lit(f"{feed}: not {len(columns)} fields: "), "line")).cast("array<string>")
    checked = (_read_records(spark, path).select("line", fields.alias("fields"))
               .select(F.when(whole, F.col("fields")).otherwise(broken).alias("fields")))
    made = {}
    for i, (name, kind) in enumerate(columns):
        field = F.get("fields", F.lit(i))
        plain = F.when(F.contains(field, F.lit("\\")), F.regexp_replace(field, r"(?s)\\(.)", "$1")).otherwise(field)
        text = F.when(field != "\\N", plain)
        if kind != "string":
            digits = F.nullif(F.trim(text), F.lit(""))
            wrong = F.raise_error(F.concat(F.lit(f"{feed}.{name}: not a {kind}: "), digits)).cast(kind)
            text = F.coalesce(digits.try_cast(kind), F.when(digits.isNotNull(), wrong))
        made[name] = text
    return checked.select(*(made.get(name, F.lit(None).cast(kind)).alias(name) for name, kind in FEED_COLUMNS[feed]))


def read_feed(spark: SparkSession, feeds_dir: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed with its fixed schema (columns in feed order)."""
    if feed not in FEED_COLUMNS:
        raise KeyError(f"unknown feed {feed!r}")
    path = feed_path(feeds_dir, feed, fmt)
    if fmt == "parquet":
        df = spark.read.schema(feed_schema(feed)).parquet(path)
        return df.select(*[name for name, _ in FEED_COLUMNS[feed]])
    if fmt == "csv":
        return _read_csv(spark, path, feed)
    raise ValueError(f"unsupported feed format {fmt!r}")


def read_feeds(spark: SparkSession, feeds_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All six feeds by name."""
    return {feed: read_feed(spark, feeds_dir, feed, fmt) for feed in FEED_COLUMNS}
