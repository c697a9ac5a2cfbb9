"""How customers buy over time: sessions and the paths between product categories."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import shared_dir

#: Size of the largest table that a task makes of some customers' purchases.
_CELLS = 1 << 22


def buying_sessions(fact: DataFrame, max_gap: int = 30) -> DataFrame:
    """Runs of a customer's order dates with at most ``max_gap`` days from one to the next.

    One row per customer and session: first and last date, distinct order
    numbers, revenue, and the days since the customer's last session.  Rows
    without an order date are left out.  Lines are summed by order and date
    first, so a customer has one row per date when sessions are cut.
    """
    orders = (fact.where("sls_order_dt is not null").groupBy("customer_key", "sls_order_dt", "sls_ord_num")
              .agg(F.sum("sls_sales").alias("revenue")))
    in_time = Window.partitionBy("customer_key").orderBy("sls_order_dt")
    pause = F.date_diff("sls_order_dt", F.lag("sls_order_dt").over(in_time))
    days = orders.select("customer_key", "sls_order_dt").distinct().withColumn("pause", pause)
    starts = F.when(F.col("pause").isNull() | (F.col("pause") > max_gap), F.struct(
        F.col("sls_order_dt").alias("session_start"), F.col("pause").alias("pause_days")))
    sessions = days.select("customer_key", "sls_order_dt", F.last(starts, ignorenulls=True).over(in_time).alias("session"))
    return (orders.join(sessions, ["customer_key", "sls_order_dt"]).groupBy("customer_key", "session").agg(
        F.max("sls_order_dt").alias("session_end"), F.count_distinct("sls_ord_num").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"))
        .select("customer_key", "session.session_start", "session_end", "orders", "revenue", "session.pause_days"))


def _count_next(batches: Iterator[pa.RecordBatch], categories: int, often: list[int],
                paths: list[tuple[int, ...]]) -> Iterator[pa.RecordBatch]:
    """How many customers of a batch follow each path and then buy from each category, on a later date.

    ``ahead[row, c]`` is the first row at or after ``row`` in which category ``c``
    was bought; a row is a date of a customer, and a customer's rows are neighbours.
    """
    column = np.full(categories, -1)
    column[often] = np.arange(len(often))
    for batch in batches:
        steps = batch.column("steps")
        owner = np.repeat(np.arange(len(steps)), pc.list_value_length(steps).to_numpy(zero_copy_only=False))
        day, bought = np.divmod(steps.flatten().to_numpy(zero_copy_only=False), categories)
        bought = column[bought]
        owner, day, bought = owner[bought >= 0], day[bought >= 0], bought[bought >= 0]
        # whole customers at a time, so that the table of a part stays small
        part = np.cumsum(np.bincount(owner, minlength=len(steps))) * len(often) // _CELLS
        for these in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(part[owner])) + 1):
            if not len(these):
                continue
            new = np.diff(owner[these], prepend=-1).astype(bool)
            row = np.cumsum(new | np.diff(day[these], prepend=day[these[0]]).astype(bool)) - 1
            rows = int(row[-1]) + 1
            ahead = np.full((rows + 1, len(often)), rows, np.int32)
            ahead[row, bought[these]] = row
            ahead = np.minimum.accumulate(ahead[::-1])[::-1]
            first = row[new]
            last = np.append(first[1:], rows)
            counts = np.zeros((len(paths), len(often)), np.int64)
            at = [(first, last)]        # where the followers of each beginning of the path go on, and end
            before: tuple[int, ...] = ()
            for i, path in enumerate(paths):
                same = next((k for k, (x, y) in enumerate(zip(path, before)) if x != y), min(len(path), len(before)))
                del at[same + 1:]
                for c in path[same:]:
                    start, end = at[-1]
                    found = ahead[start, column[c]]
                    at.append((found[found < end] + 1, end[found < end]))
                start, end = at[-1]
                counts[i] = (ahead[start] < end[:, None]).sum(axis=0)
                before = path
            i, c = counts.nonzero()
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(np.array(often)[c]), pa.array(counts[i, c])],
                                             names=["path", "category", "customers"])


def frequent_paths(purchases: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Category sequences that at least a share ``min_share`` of all customers follow.

    ``purchases`` has customer_key, date and category.  A customer follows a path
    if they bought from its categories in this order, each on a later date than
    the one before.  Paths grow by one category at a time; those below the share
    are given up with all that would follow.  Each customer's purchases are
    gathered once, in one short row, and every round only counts: who follows
    which path is worked out anew and never stored.  Rows without a category are
    no steps, but their customers count.
    """
    spark = purchases.sparkSession
    shared_dir(spark)
    names = sorted(r[0] for r in purchases.select("category").dropna().distinct().collect())
    numbers = spark.createDataFrame(list(enumerate(names)), "number long, category string")
    # a date and a category in one number; NULL, which is no step, if either or the customer is missing
    step = F.when(F.col("customer_key").isNotNull(), F.unix_date("date") * F.lit(len(names)) + F.col("number"))
    histories = (purchases.join(F.broadcast(numbers), "category", "left").groupBy("customer_key")
                 .agg(F.sort_array(F.collect_set(step)).alias("steps")).select("steps").checkpoint())
    customers = histories.count()
    enough = F.col("customers") / F.lit(max(customers, 1)) >= min_share

    def longer(paths: list[tuple[int, ...]], often: list[int]) -> dict[tuple[int, ...], int]:
        counts = histories.mapInArrow(lambda batches: _count_next(batches, len(names), often, paths),
                                      "path long, category long, customers long")
        kept = counts.groupBy("path", "category").agg(F.sum("customers").alias("customers")).where(enough).collect()
        return {(*paths[r.path], r.category): r.customers for r in kept}

    level = longer([()], list(range(len(names)))) if names else {}
    found, often = dict(level), sorted(c for c, in level)
    while level:
        level = longer(sorted(level), often)
        found |= level
    rows = [([names[c] for c in path], n) for path, n in found.items()]
    return spark.createDataFrame(rows, "path array<string>, customers long").select(
        "path", F.size("path").alias("length"), "customers", (F.col("customers") / F.lit(max(customers, 1))).alias("share"))
