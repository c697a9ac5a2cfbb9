"""Connected components of a graph that is larger than any one machine.

Alternating star contraction: large stars link every larger neighbour of a
node to the node's smallest neighbour, small stars do the same for the smaller
ones.  Each step is an aggregation and a join, so a node with very many links
is combined before the shuffle and split by adaptive execution.  The links end
as one star for each component, with its smallest node in the middle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import shared_dir


def _stars(links: DataFrame) -> DataFrame:
    """Links (v, u) with u < v moved to the smallest neighbour of u, u included, or of v."""
    both = links.union(links.select("u", "v").toDF("v", "u"))
    least = both.groupBy("v").agg(F.min("u").alias("m")).select(
        F.col("v").alias("u"), F.least("m", "v").alias("m"))
    large = links.join(least, "u").select("v", F.col("m").alias("u")).distinct()
    low = large.groupBy("v").agg(F.min("u").alias("m"))
    small = large.join(low, "v").where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
    return small.union(low.select("v", F.col("m").alias("u"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node but the smallest of each component.

    ``links`` has two columns of long node ids, in any order and with repeats;
    a link with a null end links nothing.  ``component`` is the smallest node
    that can be reached.  No links give no rows.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c).cast("long") for c in links.columns)
    stars = (links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"))
             .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint())
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.select(F.col("v").alias("node"), F.col("u").alias("component"))
        state, stars = now, _stars(stars).checkpoint()
