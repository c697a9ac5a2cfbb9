"""Products that a customer hasn't bought yet but probably will.

Implicit-feedback matrix factorisation with non-negative factors finds groups of
products that the same people buy.  A customer belongs to the taste with their
largest factor, and gets what others of that taste bought most.  No customer is
compared with all products: each looks up as many places of the taste's list as
they need to find enough that is new to them.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import shared_dir

#: Tastes that are told apart.
TASTES = 8


def customer_tastes(bought: DataFrame, tastes: int = TASTES, seed: int = 1) -> DataFrame:
    """customer_key and taste, from distinct (customer_key, item)."""
    als = ALS(rank=tastes, maxIter=15, regParam=0.01, alpha=20.0, implicitPrefs=True, nonnegative=True, seed=seed,
              userCol="user", itemCol="product", ratingCol="one")
    model = als.fit(bought.select(F.col("customer_key").cast("int").alias("user"), F.col("item").cast("int").alias("product"),
                                  F.lit(1.0).alias("one")))
    largest = F.array_position("features", F.array_max("features"))
    return model.userFactors.select(F.col("id").cast("long").alias("customer_key"), largest.alias("taste"))


def recommend_products(purchases: DataFrame, cutoff: str, n: int = 10) -> DataFrame:
    """The ``n`` best products for each customer who bought before ``cutoff``, and whether they bought them later.

    ``purchases`` has customer_key, item and date.  Only earlier purchases count
    for items and ranks.  Items are ordered by how many customers of the same
    taste bought them, then by how many of all, then by number, so the answer
    doesn't depend on small differences in the factors.  A customer gets fewer
    items only if no more are left that others bought.  Keys must fit in INT.
    """
    shared_dir(purchases.sparkSession)
    day = F.lit(cutoff).cast("date")
    bought = purchases.where(F.col("date") < day).select("customer_key", "item").dropna().distinct().checkpoint()
    if bought.isEmpty():
        return purchases.sparkSession.createDataFrame([], "customer_key bigint, item bigint, rank int, bought boolean")
    tastes = customer_tastes(bought).checkpoint()
    in_taste = bought.join(tastes, "customer_key").groupBy("taste", "item").agg(F.count("*").alias("alike"))
    in_all = bought.groupBy("item").agg(F.count("*").alias("all"))
    offered = in_all.withColumn("taste", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(TASTES).cast("long"))))
    best_first = Window.partitionBy("taste").orderBy(F.desc_nulls_last("alike"), F.desc("all"), "item")
    listed = offered.join(in_taste, ["taste", "item"], "left").select("taste", "item", F.row_number().over(best_first).alias("place"))
    own = bought.groupBy("customer_key").agg(F.count("*").alias("own"))
    places = own.join(tastes, "customer_key").select(
        "customer_key", "taste", F.explode(F.sequence(F.lit(1), (F.col("own") + n).cast("int"))).alias("place"))
    new = places.join(listed, ["taste", "place"]).join(bought, ["customer_key", "item"], "left_anti")
    ranked = new.withColumn("rank", F.row_number().over(Window.partitionBy("customer_key").orderBy("place"))).where(F.col("rank") <= n)
    later = purchases.where(F.col("date") >= day).select("customer_key", "item").distinct().withColumn("bought", F.lit(True))
    return ranked.join(later, ["customer_key", "item"], "left").select(
        "customer_key", "item", "rank", F.coalesce("bought", F.lit(False)).alias("bought"))
