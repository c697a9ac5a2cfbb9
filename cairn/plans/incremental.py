"""Incremental maintenance of silver tables.

* ``upsert_customers`` merges a CRM extract into the silver customer table
  by customer id, the newest record winning.
* ``merge_sales_increment`` appends the sales lines that landed since the
  previous run, tracking a landing-time high-water mark.

Both write through a ``TableStore``: a merge writes a new version of the
table and commits it in one record, and an increment commits its batch
folder together with its high-water mark.  A failed run commits nothing,
so re-running it is safe.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans.bronze import bronze_crm_customers, bronze_crm_sales
from cairn.plans.silver import silver_customers, silver_sales
from cairn.schemas import SILVER_DDL, column_names, ddl_schema
from cairn.sources.store import TableStore

CUSTOMER_COLUMNS = column_names(SILVER_DDL["crm_cust_info"])
SALES_COLUMNS = column_names(SILVER_DDL["crm_sales_details"])


def merge_customers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge silver customer rows by ``cst_id``.

    The incoming row replaces the stored one unless the stored creation date
    is later (NULL counts as earlier than any date; equal dates let the
    incoming row win).  Ids only in one side keep that side's row.
    """
    e = existing.select(*[F.col(c).alias(f"e_{c}") for c in CUSTOMER_COLUMNS])
    n = incoming.select(*[F.col(c).alias(f"n_{c}") for c in CUSTOMER_COLUMNS])
    joined = e.join(n, F.col("e_cst_id") == F.col("n_cst_id"), "full_outer")
    keep_old = F.col("n_cst_id").isNull() | (
        F.col("e_cst_id").isNotNull() & F.col("e_cst_create_date").isNotNull() &
        (F.col("n_cst_create_date").isNull() |
         (F.col("e_cst_create_date") > F.col("n_cst_create_date"))))
    return joined.select(*[F.when(keep_old, F.col(f"e_{c}")).otherwise(F.col(f"n_{c}")).alias(c)
                           for c in CUSTOMER_COLUMNS])


def upsert_customers(spark: SparkSession, table_root: str, extract: DataFrame,
                     load_ts=None) -> DataFrame:
    """Merge a raw CRM customer extract into the stored silver customer table.

    The extract is cleaned as the silver customer job would clean it alone;
    rows with no id are ignored.  Returns the table after the merge.
    """
    store = TableStore(spark, table_root)
    incoming = silver_customers(bronze_crm_customers(extract), load_ts)
    if store.has("silver_customers"):
        existing = store.table("silver_customers")
    else:
        existing = spark.createDataFrame([], ddl_schema(SILVER_DDL["crm_cust_info"]))
    store.write({"silver_customers": merge_customers(existing, incoming)})
    return store.table("silver_customers")


def high_water_mark(store: TableStore, table: str = "silver_sales") -> str | None:
    """Landing time up to which lines are loaded (None before the first run)."""
    marks = [r["meta"] for r in store.history(table)]
    if not marks:
        return None
    return max(json.loads(m)["high"] for m in marks)


def merge_sales_increment(spark: SparkSession, table_root: str, feed: DataFrame,
                          cutoff, load_ts=None) -> DataFrame:
    """Load, cleaned, the lines with landing time after the mark and at most ``cutoff``.

    The batch folder and the new mark are committed together.  A cutoff at
    or before the mark loads nothing.  Returns every committed line.
    """
    store = TableStore(spark, table_root)
    low = high_water_mark(store)
    high = _ts_text(cutoff)
    if low is None or high > low:
        window = F.col("landed_at") <= F.lit(high).cast("timestamp_ntz")
        if low is not None:
            window = window & (F.col("landed_at") > F.lit(low).cast("timestamp_ntz"))
        batch = silver_sales(bronze_crm_sales(feed.filter(window)), load_ts)
        store.write({"silver_sales": batch}, meta={"low": low, "high": high})
    return read_increments(spark, table_root)


def read_increments(spark: SparkSession, table_root: str) -> DataFrame:
    """All committed batches of the incrementally loaded sales table."""
    paths = [r["path"] for r in TableStore(spark, table_root).history("silver_sales")]
    if not paths:
        return spark.createDataFrame([], ddl_schema(SILVER_DDL["crm_sales_details"]))
    return spark.read.parquet(*paths).select(*SALES_COLUMNS)


def _ts_text(value) -> str:
    """Landing time as fixed-width text, so marks compare in time order."""
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.fromisoformat(str(value))
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")
