"""Repairing codes that a reference list doesn't have."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import fold
from cairn.operators.joins import broadcast_if_bounded
from cairn.operators.matching import letters_out
from cairn.session import shared_dir


def _shortened(code: Column, letters: int) -> Column:
    """The code and all that it becomes without up to so many letters."""
    return reduce(lambda texts, _: F.array_distinct(F.flatten(F.transform(texts, letters_out))), range(letters), F.array(code))


def nearest_codes(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """code, distance and suggestions: for each unknown code the known ones with fewest single-letter edits.

    Both tables have one column of codes; NULLs are left out.  Codes at most n
    edits apart become equal when each loses n letters at most, so they meet in
    an index of shortened codes.  The index goes one letter further as long as
    codes are left without a neighbour.  That suits short codes; its size grows
    quickly with the length of codes that are far from every known one.
    """
    shared_dir(unknown.sparkSession)
    left, right = (df.toDF("code").dropna().distinct() for df in (unknown, known))
    longest = max(df.agg(F.coalesce(F.max(F.length("code")), F.lit(0))).first()[0] for df in (left, right))
    found = []
    for letters in range(1, longest + 1):
        index = right.select(F.col("code").alias("near"), F.explode(_shortened(F.col("code"), letters)).alias("rest"))
        pairs = left.withColumn("rest", F.explode(_shortened(F.col("code"), letters))).join(index, "rest").select(
            "code", "near", F.levenshtein("code", "near").alias("distance")).where(F.col("distance") <= letters)
        closest = pairs.groupBy("code").agg(F.min("distance").alias("distance"))
        found.append(pairs.join(closest, ["code", "distance"]).groupBy("code", "distance").agg(
            F.array_sort(F.collect_set("near")).alias("suggestions")))
        left = left.join(closest, "code", "left_anti").checkpoint()
        if left.isEmpty():
            break
    none = left.select("code", F.lit(None).cast("int").alias("distance"), F.array().cast("array<string>").alias("suggestions"))
    return reduce(DataFrame.unionByName, found, none)


def suggest_category_repairs(current_products: DataFrame, categories: DataFrame, sales: DataFrame,
                             dim_products: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Category ids of current products that the category feed lacks, with the ids probably meant.

    lost_lines and lost_revenue are the sales lines of these products that found
    no product in the dimension.  Case doesn't matter.
    """
    missing = current_products.where("not category_found and cat_id is not null").select(
        F.upper("cat_id").alias("cat_id"), fold(F.col("prd_key")).alias("number"))
    by_number = sales.groupBy(fold(F.col("sls_prd_key")).alias("number")).agg(
        F.count("*").alias("lines"), F.sum("sls_sales").alias("revenue"))
    known = broadcast_if_bounded(dim_products.select(fold(F.col("product_number")).alias("number")), product_rows)
    lost = (missing.distinct().join(by_number.join(known, "number", "left_anti"), "number").groupBy("cat_id")
            .agg(F.sum("lines").alias("lost_lines"), F.sum("revenue").alias("lost_revenue")))
    near = nearest_codes(missing.select("cat_id"), categories.select(F.upper("id")))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (missing.groupBy("cat_id").agg(F.count("*").alias("products")).join(lost, "cat_id", "left")
            .join(near.withColumnRenamed("code", "cat_id"), "cat_id")
            .select("cat_id", "products", zero("lost_lines"), zero("lost_revenue"), "distance", "suggestions"))
