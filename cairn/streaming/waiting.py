"""Sales lines that land before their customer is known.

Lines and customers arrive as two streams.  A line whose customer isn't there
yet waits; it is released when the customer arrives in time, and reported as
unmatched otherwise.  A micro-batch commits what it settled, what still waits
and the customers it brought in one step together with its number, so a
restarted stream neither loses nor repeats a line.  What a line becomes depends
on the times of its events only, not on files or batches.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.store import TableStore
from cairn.streaming.sales import _run, clean_lines, read_landing

LINE = "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_sales int, landed_at timestamp_ntz"
OUTCOME = f"{LINE}, outcome string, released_at timestamp_ntz"
_ARRIVAL = "sls_cust_id int, arrived timestamp_ntz"
_ALWAYS = "0001-01-01"


def read_arrivals(spark: SparkSession, customers_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """sls_cust_id and arrival of customers: the start of their creation date, or before all time without one."""
    reader = spark.readStream.schema("cst_id int, cst_create_date date")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arrived = F.coalesce("cst_create_date", F.lit(_ALWAYS).cast("date")).cast("timestamp_ntz")
    return reader.parquet(customers_dir).where("cst_id is not null").select(
        F.col("cst_id").alias("sls_cust_id"), arrived.alias("arrived"))


def _parts(store: TableStore, table: str, schema: str) -> DataFrame:
    """All rows that batches have added to a table."""
    paths = [r["path"] for r in store.history(table)]
    return store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)


def _waiting(store: TableStore) -> DataFrame:
    return store.table("waiting") if store.has("waiting") else store.spark.createDataFrame([], LINE)


def _given_up(lines: DataFrame, wait_days: int) -> DataFrame:
    return lines.withColumns({"outcome": F.lit("unmatched"),
                              "released_at": F.col("landed_at") + F.make_dt_interval(F.lit(wait_days))})


def judge_lines(lines: DataFrame, customers: DataFrame, wait_days: int) -> DataFrame:
    """Lines with outcome and released_at; both are NULL while the customer is unknown."""
    first = customers.groupBy("sls_cust_id").agg(F.min("arrived").alias("arrived"))
    limit = F.col("landed_at") + F.make_dt_interval(F.lit(wait_days))
    outcome = (F.when(F.col("sls_cust_id").isNull(), "unmatched").when(F.col("arrived") <= F.col("landed_at"), "on_time")
               .when(F.col("arrived") <= limit, "waited").when(F.col("arrived").isNotNull(), "unmatched"))
    released = (F.when(F.col("outcome") == "on_time", F.col("landed_at")).when(F.col("outcome") == "waited", F.col("arrived"))
                .when(F.col("outcome") == "unmatched", limit))
    columns = [c.split()[0] for c in LINE.split(", ")]
    return (lines.join(first, "sls_cust_id", "left").withColumn("outcome", outcome)
            .select(*columns, "outcome", released.alias("released_at")))


def _settle(store: TableStore, wait_days: int, delay_days: int | None):
    """foreachBatch sink: settle the lines of a batch and those waiting for its customers, once per batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        last = json.loads(store.current()["waiting"]["meta"]) if store.has("waiting") else {"batch": -1, "latest": _ALWAYS}
        if last["batch"] >= batch_id:
            return
        batch = batch.persist()
        arrivals = batch.where("arrived is not null").select("sls_cust_id", "arrived")
        new = batch.where("landed_at is not null").drop("arrived")
        known = _parts(store, "customers", _ARRIVAL).union(arrivals)
        judged = judge_lines(new, known, wait_days).union(judge_lines(_waiting(store), arrivals, wait_days))
        latest = max(last["latest"], str(arrivals.agg(F.max("arrived")).first()[0] or _ALWAYS))
        if delay_days is not None:
            over = F.lit(dt.datetime.fromisoformat(latest)) > F.col("landed_at") + F.make_dt_interval(F.lit(wait_days + delay_days))
            late = judged.where(F.col("outcome").isNull() & over).drop("outcome", "released_at")
            judged = judged.where(F.col("outcome").isNotNull() | ~over).union(_given_up(late, wait_days))
        judged = judged.persist()
        store.write({"outcomes": judged.where("outcome is not null"), "customers": arrivals,
                     "waiting": judged.where("outcome is null").drop("outcome", "released_at")},
                    meta={"batch": batch_id, "latest": latest})
        judged.unpersist()
        batch.unpersist()
    return apply


def stream_early_sales(spark: SparkSession, landing_dir: str, customers_dir: str, state_dir: str, wait_days: int = 30,
                       delay_days: int | None = None, max_files_per_trigger: int | None = None,
                       trigger_interval: str | None = None, timeout: float | None = None) -> DataFrame:
    """Every sales line with its outcome: on_time, waited or unmatched.

    A line is on time if its customer arrived before it landed, has waited if the
    customer came at most ``wait_days`` later, and is unmatched otherwise.  It is
    released when it landed, when the customer arrived, or when the wait is over.
    Settled lines are forgotten by the stream.

    At the end of both streams lines that still wait are unmatched.  A stream
    that runs on a trigger interval has no end: set ``delay_days``, the most that
    customer files come out of order, and lines are given up once customers that
    much later have arrived.
    """
    lines = clean_lines(read_landing(spark, landing_dir, max_files_per_trigger), "stream_early_sales")
    columns = [c.split()[0] for c in LINE.split(", ")]
    both = lines.select(*columns).unionByName(read_arrivals(spark, customers_dir, max_files_per_trigger), allowMissingColumns=True)
    store = TableStore(spark, f"{state_dir}/settled")
    query = _run(both.writeStream.foreachBatch(_settle(store, wait_days, delay_days)), trigger_interval,
                 f"{state_dir}/_checkpoint", timeout)
    if trigger_interval:
        return query
    left = _waiting(store)
    if not left.isEmpty():
        meta = json.loads(store.current()["waiting"]["meta"])
        store.write({"outcomes": _given_up(left, wait_days), "waiting": left.limit(0)}, meta=meta)
    return _parts(store, "outcomes", OUTCOME)
