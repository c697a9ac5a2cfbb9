"""Streaming loads of sales lines from a landing folder.

Sales lines arrive as Parquet files with the feed's columns in a landing
folder, in landing-time order.  Each job reads the folder with the file
source, processes micro-batches, and records its progress in a checkpoint
folder, so a stopped job restarts where it left off.  Sinks are
exactly-once: Parquet file sinks keep a log of committed batches, and the
upserted daily totals record the last batch applied.

Every job runs to the end of the available input (``availableNow``) and
returns the sink's contents.  With a trigger interval it keeps running, and the
job returns the running query (or queries).  Results don't depend on the order
in which files land or on how many a micro-batch takes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.joins import broadcast_or_hash, equals_ignoring_case
from cairn.plans.bronze import bronze_table
from cairn.plans.gold import FACT_COLUMNS
from cairn.plans.silver import clean_sales_columns
from cairn.schemas import SILVER_DDL, ddl_schema, feed_schema
from cairn.sources.store import TableStore

SILVER_STREAM_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                         "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quant", "sls_price"]
RAW_COLUMNS = [f.name for f in feed_schema("crm_sales_details").fields]


def read_landing(spark: SparkSession, landing_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw sales lines (fixed schema)."""
    reader = spark.readStream.schema(feed_schema("crm_sales_details"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def clean_lines(raw: DataFrame, label: str = "stream_sales") -> DataFrame:
    """Raw lines cleaned as in the silver sales job, keeping ``landed_at``."""
    bronze = bronze_table("crm_sales_details", raw, label, keep=("landed_at",))
    return bronze.select(*clean_sales_columns(label), "landed_at")


def event_time(c) -> "F.Column":
    """Event-time column for watermarks (which need a zoned timestamp type).

    Landing times are wall-clock values; they are read in the session time
    zone, which only has to be the same for the whole stream.
    """
    return c.cast("timestamp")


def _run(writer, trigger_interval: str | None, checkpoint_dir: str, timeout: float | None):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    if timeout is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout):
        query.stop()
        raise TimeoutError(f"the stream had more input after {timeout} seconds; a restart goes on from {checkpoint_dir}")
    return query


def stream_silver_sales(spark: SparkSession, landing_dir: str, target_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None,
                        trigger_interval: str | None = None,
                        timeout: float | None = None) -> DataFrame:
    """Clean landing lines and append them to silver sales (with ``landed_at``).

    ``dwh_create_date`` is the micro-batch's load time.  The file sink's log
    makes appends exactly-once, so a restart neither loses nor repeats lines.
    """
    lines = clean_lines(read_landing(spark, landing_dir, max_files_per_trigger), "stream_silver_sales")
    out = lines.withColumn("dwh_create_date", F.localtimestamp())
    query = _run(out.writeStream.format("parquet").option("path", target_dir).outputMode("append"),
                 trigger_interval, checkpoint_dir, timeout)
    return query if trigger_interval else spark.read.schema(out.schema).parquet(target_dir)


def _newest_meta(store: TableStore, table: str) -> dict:
    """What was noted with the newest version of a table; each is committed with its batch."""
    entry = store.current().get(table)
    return json.loads(entry["meta"]) if entry else {"batch_id": -1}


def _append_new(store: TableStore):
    """foreachBatch sink: append the lines that no earlier batch brought, once per batch id."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if _newest_meta(store, "lines")["batch_id"] >= batch_id:
            return
        batch = batch.distinct().persist()      # lines with one id are equal; whole rows are hashed, not sorted
        low, high = map(str, batch.agg(F.min("landed_at"), F.max("landed_at")).first())
        reach = ((r["path"], json.loads(r["meta"])) for r in store.history("lines"))
        near = [path for path, meta in reach if meta["low"] <= high and low <= meta["high"]]
        new = batch
        if near:
            same_time = F.col("landed_at").between(F.lit(low).cast("timestamp_ntz"), F.lit(high).cast("timestamp_ntz"))
            new = batch.join(store.spark.read.parquet(*near).where(same_time).select("line_id"), "line_id", "left_anti")
        store.write({"lines": new}, meta={"batch_id": batch_id, "low": low, "high": high})
        batch.unpersist()
    return apply


def stream_dedup_sales(spark: SparkSession, landing_dir: str, target_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       trigger_interval: str | None = None, timeout: float | None = None) -> DataFrame:
    """Keep each distinct landed line once.

    Copies share every raw column, the landing time included.  So a batch is
    compared with the stored lines of its own landing times only, and the stream
    itself remembers no line: lines that landed before or after those of the
    batch aren't read, however many there are, and a file that comes late is
    compared with the lines of its time as well.
    """
    raw = read_landing(spark, landing_dir, max_files_per_trigger)
    whole = F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in RAW_COLUMNS)))
    bronze = bronze_table("crm_sales_details", raw.withColumn("line_id", F.sha2(whole, 256)), "stream_dedup_sales",
                          keep=("landed_at", "line_id"))
    lines = bronze.select(*clean_sales_columns("stream_dedup_sales"), "landed_at", "line_id")
    store = TableStore(spark, target_dir)
    query = _run(lines.writeStream.foreachBatch(_append_new(store)), trigger_interval, checkpoint_dir, timeout)
    return query if trigger_interval else distinct_sales(spark, target_dir)


def distinct_sales(spark: SparkSession, target_dir: str) -> DataFrame:
    """The lines that :func:`stream_dedup_sales` has stored."""
    paths = [r["path"] for r in TableStore(spark, target_dir).history("lines")]
    schema = ddl_schema(", ".join(c for c in SILVER_DDL["crm_sales_details"].split(", ") if "dwh" not in c) + ", landed_at timestamp_ntz")
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def stream_fact_sales(spark: SparkSession, landing_dir: str, dim_customers: DataFrame,
                      dim_products: DataFrame, target_dir: str, checkpoint_dir: str,
                      customer_rows: int | None = None, product_rows: int | None = None,
                      max_files_per_trigger: int | None = None,
                      trigger_interval: str | None = None,
                      timeout: float | None = None) -> DataFrame:
    """Clean landing lines, look up surrogate keys in fixed dimensions, append to the fact."""
    lines = clean_lines(read_landing(spark, landing_dir, max_files_per_trigger), "stream_fact_sales")
    p = broadcast_or_hash(dim_products.select("product_key", "product_number"), product_rows)
    c = broadcast_or_hash(dim_customers.select("customer_key", "customer_id"), customer_rows)
    joined = (lines.join(p, equals_ignoring_case(lines["sls_prd_key"], p["product_number"]))
              .join(c, F.col("sls_cust_id") == c["customer_id"]))
    out = joined.select(*FACT_COLUMNS)
    query = _run(out.writeStream.format("parquet").option("path", target_dir).outputMode("append"),
                 trigger_interval, checkpoint_dir, timeout)
    return query if trigger_interval else spark.read.schema(out.schema).parquet(target_dir)


def _upsert_daily(store: TableStore):
    """foreachBatch sink: replace the daily rows a batch updated, once per batch id."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if _newest_meta(store, "daily_on_time")["batch_id"] >= batch_id:
            return
        updated = batch.where("order_date is not null and lines > 0").select("order_date", "revenue", "lines").persist()
        if store.has("daily_on_time"):
            kept = store.table("daily_on_time").join(updated, "order_date", "left_anti")
            merged = kept.unionByName(updated)
        else:
            merged = updated
        store.write({"daily_on_time": merged}, meta={"batch_id": batch_id})
        updated.unpersist()
    return apply


def stream_daily_revenue(spark: SparkSession, landing_dir: str, state_dir: str,
                         max_files_per_trigger: int | None = None, lateness_days: int = 30,
                         trigger_interval: str | None = None,
                         timeout: float | None = None) -> DataFrame:
    """Daily revenue by order date, counting lines that land too late.

    A line is on time when it lands at most ``lateness_days`` after midnight
    of its order date.  On-time lines feed a stateful aggregation by order
    date.  Its state is one row for each date and is kept, so no odd date can
    push out lines of another.  Late lines are not dropped: a second query
    appends them to their own table, and the result adds their count per date.
    Undated lines are ignored.
    """
    lines = clean_lines(read_landing(spark, landing_dir, max_files_per_trigger),
                        "stream_daily_revenue")
    dated = lines.withColumn("late", F.col("landed_at") > F.col("sls_order_dt").cast("timestamp_ntz")
                             + F.expr(f"interval {lateness_days} days"))
    # Spark would parse the dates anew for each filter on them, so late and undated lines are left out of the
    # sums here, and dates without a line on time when the totals are stored.
    on_time = (dated.withColumn("landed", event_time(F.col("landed_at")))
               .withWatermark("landed", f"{lateness_days} days")
               .groupBy(F.col("sls_order_dt").alias("order_date"))
               .agg(F.coalesce(F.sum(F.when(~F.col("late"), F.col("sls_sales"))), F.lit(0)).cast("long").alias("revenue"),
                    F.count_if(~F.col("late")).alias("lines")))
    store = TableStore(spark, f"{state_dir}/on_time")
    counted = _run(on_time.writeStream.outputMode("update").foreachBatch(_upsert_daily(store)),
                   trigger_interval, f"{state_dir}/_checkpoint_on_time", timeout)
    late = dated.filter(F.col("late")).select(F.col("sls_order_dt").alias("order_date"),
                                               *SILVER_STREAM_COLUMNS, "landed_at")
    late_dir = f"{state_dir}/late_lines"
    kept = _run(late.writeStream.format("parquet").option("path", late_dir).outputMode("append"),
                trigger_interval, f"{state_dir}/_checkpoint_late", timeout)
    return (counted, kept) if trigger_interval else daily_revenue_result(spark, state_dir)


def daily_revenue_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current daily totals: on-time revenue and lines plus late-line counts."""
    store = TableStore(spark, f"{state_dir}/on_time")
    on_time = (store.table("daily_on_time") if store.has("daily_on_time") else
               spark.createDataFrame([], "order_date date, revenue bigint, lines bigint"))
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/late_lines")
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        late = spark.read.schema("order_date date").parquet(f"{state_dir}/late_lines")
    else:
        late = spark.createDataFrame([], "order_date date")
    late_counts = late.groupBy("order_date").agg(F.count(F.lit(1)).alias("late_lines"))
    joined = on_time.join(late_counts, "order_date", "full_outer")
    return joined.select("order_date",
                         F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"),
                         F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                         F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"))
