"""Approximate aggregates with bounded memory per task.

Each uses a mergeable sketch computed map-side and combined after the
shuffle, so hot keys and large groups never gather in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.analytics import month_of, order_totals


def approx_distinct_customers_by_month(silver_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++)."""
    return (silver_sales
            .filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
            .groupBy(month_of(F.col("sls_order_dt")).alias("order_month"))
            .agg(F.approx_count_distinct("sls_cust_id", rsd).alias("customers")))


def approx_order_value_quantiles(silver_sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per order year.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most n / accuracy.
    """
    orders = order_totals(silver_sales).filter(F.col("total").isNotNull() &
                                               F.col("order_year").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("order_year")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select(F.col("order_year").cast("int"), "orders",
                    F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99")))


def approx_top_products(silver_sales: DataFrame, share: float = 0.01,
                        max_tracked: int = 10000) -> DataFrame:
    """Products with at least ``share`` of all sales lines, with estimated counts.

    A frequent-items sketch (``approx_top_k``) tracks up to ``max_tracked``
    products per partial aggregate; at most 1/share products can reach the
    share, so asking for that many candidates loses none.  Candidates are
    kept when the estimate reaches the share minus a tenth of it, which
    separates products above the share from those well below it.
    """
    keyed = silver_sales.filter(F.col("sls_prd_key").isNotNull()).select(
        F.upper("sls_prd_key").alias("item"))
    k = int(round(1 / share))
    top = F.call_function("approx_top_k", F.col("item"), F.lit(k), F.lit(max_tracked))
    summary = keyed.agg(F.count(F.lit(1)).alias("_lines"), top.alias("_top"))
    exploded = summary.select("_lines", F.explode("_top").alias("_t"))
    threshold = F.col("_lines") * F.lit(share * 0.95)
    return (exploded.select(F.col("_t.item").alias("product_number"),
                            F.col("_t.count").cast("long").alias("lines"), "_lines")
            .filter(F.col("lines") >= threshold)
            .select("product_number", "lines"))
