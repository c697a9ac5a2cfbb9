"""A stored revenue summary that changed sales lines keep up to date.

The summary is stored as sums by country, order month and customer.  A change
adds the sums of its new lines and takes away those of its withdrawn ones, as a
small part of its own; lines that didn't change are never read again.  The parts
together give the summary, as if it had been built anew.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions import fold
from cairn.plans.bronze import bronze_crm_sales
from cairn.plans.gold import fact_sales
from cairn.plans.silver import silver_sales
from cairn.sources.store import TableStore

TABLE = "sales_summary"


def spelled_countries(customers: DataFrame) -> DataFrame:
    """customer_key and country, each country in its smallest spelling."""
    same = fold(F.col("country")).alias("folded")
    spelled = customers.groupBy(same).agg(F.min("country").alias("spelling"))
    keyed = customers.select("customer_key", same)
    return keyed.join(spelled.withColumnRenamed("folded", "other"), F.col("folded").eqNullSafe(F.col("other"))).select(
        "customer_key", F.col("spelling").alias("country"))


def _sums(lines: DataFrame, warehouse: TableStore, sign: int) -> DataFrame:
    fact = fact_sales(silver_sales(bronze_crm_sales(lines)), warehouse.table("dim_products"), warehouse.table("dim_customers"),
                      warehouse.rows("dim_products"), warehouse.rows("dim_customers"))
    by_customer = fact.groupBy("customer_key", F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        (F.count("*") * sign).alias("lines"), (F.coalesce(F.sum("sls_sales"), F.lit(0)) * sign).alias("revenue"))
    return by_customer.join(spelled_countries(warehouse.table("dim_customers")), "customer_key").select(
        "country", "order_month", "customer_key", "lines", "revenue")


def apply_changes(summary: TableStore, warehouse: TableStore, change: str, added: DataFrame,
                  withdrawn: DataFrame | None = None) -> bool:
    """Add raw sales lines to the summary and take withdrawn ones away; False if the change was applied before.

    ``change`` names the change.  A corrected line is withdrawn as it was and
    added as it is now.  The part is committed with its name, so a change that
    failed can simply be applied again.  The dimensions must be the same for
    all changes; after a refresh of these, start a new summary.
    """
    if any(json.loads(r["meta"])["change"] == change for r in summary.history(TABLE)):
        return False
    part = _sums(added, warehouse, 1)
    if withdrawn is not None:
        part = part.union(_sums(withdrawn, warehouse, -1))
    keys = ["country", "order_month", "customer_key"]
    summed = part.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    summary.write({TABLE: summed.where("lines <> 0 or revenue <> 0")}, meta={"change": change})
    return True


def read_summary(summary: TableStore, changes: int | None = None) -> DataFrame:
    """country, order_month, lines, revenue and customers after the first ``changes`` changes, by default all."""
    parts = [r["path"] for r in summary.history(TABLE)][:changes]
    by_customer = (summary.spark.read.parquet(*parts).groupBy("country", "order_month", "customer_key")
                   .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")).where("lines > 0"))
    return by_customer.groupBy("country", "order_month").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.count("*").alias("customers"))


def compare_with_start(summary: TableStore) -> DataFrame:
    """The summary with ``revenue_before``, the revenue that it started with."""
    before = read_summary(summary, 1).select(F.col("country").alias("c"), F.col("order_month").alias("m"),
                                             F.col("revenue").alias("before"))
    same = F.col("country").eqNullSafe(F.col("c")) & F.col("order_month").eqNullSafe(F.col("m"))
    return read_summary(summary).join(before, same, "left").select(
        "country", "order_month", "lines", "revenue", "customers", F.coalesce("before", F.lit(0)).alias("revenue_before"))
