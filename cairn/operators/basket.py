"""Market-basket analysis over orders.

An order is the set of its product numbers (upper-cased, NULLs left out).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_items(silver_sales: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs."""
    return (silver_sales
            .filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
            .select(F.col("sls_ord_num").alias("order_id"),
                    F.upper("sls_prd_key").alias("item"))
            .distinct())


def basket_pairs(silver_sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` if both products do, so only
    products bought in that many orders are paired.
    Pairs are counted with a map-side partial aggregation.
    """
    items = order_items(silver_sales)
    item_orders = items.groupBy("item").agg(F.count(F.lit(1)).alias("item_orders"))
    # The number of orders is one scalar; it is fetched once and used as a literal.
    n = items.select(F.countDistinct("order_id")).first()[0] or 0
    frequent = item_orders.filter(F.col("item_orders") >= min_orders).select("item")
    kept = items.join(frequent, "item", "left_semi")
    # The distinct products of an order, sorted: each is paired with those after it.
    baskets = kept.groupBy("order_id").agg(F.sort_array(F.collect_list("item")).alias("items")).where(F.size("items") > 1)
    pairs = (baskets.select("items", F.posexplode("items").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
             .filter(F.col("orders_both") >= min_orders))
    counts_a = item_orders.select(F.col("item").alias("product_a"),
                                  F.col("item_orders").alias("orders_a"))
    counts_b = item_orders.select(F.col("item").alias("product_b"),
                                  F.col("item_orders").alias("orders_b"))
    joined = pairs.join(counts_a, "product_a").join(counts_b, "product_b").withColumn("n", F.lit(n))
    return joined.select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (F.col("orders_both") / F.col("n")).alias("support"),
        (F.col("orders_both") / F.col("orders_a")).alias("confidence_a_b"),
        (F.col("orders_both") / F.col("orders_b")).alias("confidence_b_a"),
        (F.col("orders_both").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b")))
        .alias("lift"))


def frequent_itemsets(silver_sales: DataFrame, min_support: float = 0.002,
                      partitions: int | None = None) -> DataFrame:
    """Every product set contained in at least ``min_support`` of orders (exact).

    Uses Spark's parallel FP-Growth, which mines the complete set of
    frequent itemsets: an itemset is kept when its order count reaches
    ceil(min_support * N), the same as count >= min_support * N.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = (order_items(silver_sales).groupBy("order_id")
               .agg(F.collect_list("item").alias("items")))
    growth = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
    if partitions:
        growth = growth.setNumPartitions(partitions)
    model = growth.fit(baskets)
    n = baskets.count()
    sets = model.freqItemsets.withColumn("n", F.lit(n))
    return (sets
            .select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                    F.col("freq").alias("orders"), (F.col("freq") / F.col("n")).alias("support")))
