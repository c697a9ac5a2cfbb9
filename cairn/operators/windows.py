"""Window operators over keyed record histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[Column | str], order_by: list[Column],
                   rank_col: str | None = None) -> DataFrame:
    """Keep the first row per key in ``order_by`` order.

    Written as ``row_number() == 1`` so that Catalyst plans a group limit
    that already keeps one row per key before the shuffle, which also tames
    a key that holds many rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    if rank_col:
        return ranked.withColumn(rank_col, F.col("_rn").cast("long")).drop("_rn")
    return ranked.drop("_rn")


def rebuild_validity(df: DataFrame, group: Column, order_by: list[Column], start: str,
                     out: str) -> DataFrame:
    """Set ``out`` to the day before the next row's ``start`` within ``group``.

    The last row of a group gets NULL (open-ended).
    """
    w = Window.partitionBy(group).orderBy(*order_by)
    return df.withColumn(out, F.date_sub(F.lead(F.col(start)).over(w), 1))
