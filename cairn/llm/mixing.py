"""Mixing sources to target weights with histograms of hash thresholds.

Every document has a fixed hash.  A source gives each document as many whole
times as its target allows, and once more if the document's hash is below the
source's threshold.  The threshold comes from sums of tokens by source and hash
bucket: the buckets are nested, only the one in which the budget runs out is
looked at again in finer buckets, and no documents are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.arrow import cut, fresh
from cairn.operators.sequence import assign_sequence

#: Bits of the hash that one level of buckets looks at, and all its bits.
_STEP, _BITS = 9, 63


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: list[float], most: int) -> DataFrame:
    """``target`` for each row of (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes.  Targets stop at ``most`` times the source's size and
    the excess is shared anew by weight until none is above.  Every round is
    one sum over the sources.
    """
    numbered = assign_sequence(totals, [F.col("source").asc_nulls_last()], "place", start=0)
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int")).cast("double")
    sources = cut(numbered.select("source", "source_size", weight.alias("weight"),
                                  (F.col("source_size") * F.lit(float(most))).alias("cap")))
    share, full = 0.0, -1
    while True:
        capped = F.col("cap") <= F.col("weight") * share
        total, held, left, n = sources.agg(
            F.sum("source_size"), F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight"))),
            F.count_if(capped)).first()
        if n == full or not left:
            return sources.withColumn("target", F.least("cap", F.col("weight") * share) if left else F.col("cap"))
        share, full = (total - (held or 0.0)) / left, n


def _thresholds(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """By source: whole ``copies`` and the hash below which a document comes once more."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    open_ = sources.select(F.col("source").alias("from"), "source_size", "target", copies.cast("long").alias("copies"),
                           (F.col("target") - copies * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("below"))
    done = None
    for shift in range(_BITS - _STEP, -1, -_STEP):
        # documents in the bucket that is still open; at first, all of them
        inside = sized.join(open_.select("from", "below"), F.col("source").eqNullSafe(F.col("from"))
                            & (F.shiftright("hash", shift + _STEP) == F.shiftright("below", shift + _STEP)))
        buckets = inside.groupBy("from", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("tokens"), F.min("hash").alias("least"), F.max("hash").alias("most"))
        upto = Window.partitionBy("from").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        summed = buckets.withColumn("upto", F.sum("tokens").over(upto)).withColumnRenamed("from", "of")
        crossed = (summed.join(open_.select("from", "budget"), F.col("of").eqNullSafe(F.col("from")))
                   .where(F.col("upto") > F.col("budget")).groupBy("of")
                   .agg(F.min_by(F.struct("bucket", "tokens", "upto", "least", "most"), "bucket").alias("at")))
        joined = open_.join(crossed, F.col("from").eqNullSafe(F.col("of")), "left")
        before = F.col("budget") - (F.col("at.upto") - F.col("at.tokens"))
        one = F.col("at.least") == F.col("at.most")
        next_ = cut(joined.select(
            "from", "source_size", "target", "copies", before.alias("budget"),
            # one hash alone: taken if that comes nearer to the target
            F.when(F.col("at").isNull(), F.lit(2**63 - 1))
            .when(one & (2 * before >= F.col("at.tokens")), F.col("at.most") + 1)
            .when(one, F.col("at.least")).otherwise(F.shiftleft("at.bucket", shift)).alias("below"),
            F.coalesce(one, F.lit(True)).alias("one")))
        ended = next_.where("one").drop("one", "budget")
        done = ended if done is None else done.union(ended)
        open_ = next_.where("not one").drop("one")
        if open_.isEmpty():
            break
    return done


def _place(doc_id: Column) -> Column:
    """A document's fixed place between 0 and 2 ** 63."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 1)


def _times(limits: DataFrame, place: Column, most: int) -> Column:
    """How often a document comes; the row of its source in ``limits`` is joined."""
    return F.least(limits["copies"] + F.when(place < limits["below"], 1).otherwise(0), F.lit(int(most)))


def _sized(docs: DataFrame, doc_id: str, source: str, text: str) -> DataFrame:
    return cut(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                           word_count(F.col(text)).alias("size"), _place(F.col(doc_id)).alias("hash")))


def _limits(sized: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return _thresholds(sized, source_targets(totals, list(weights), most))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, doc_id: str = "doc_id",
        source: str = "source", text: str = "text") -> DataFrame:
    """doc_id, size, source_size, target, times and taken (size * times) of every document.

    Size is the number of words.  ``times`` is how often the mix repeats the
    document, ``most`` at the highest.  Each source's taken words come as near
    to its target as whole documents allow.  The choice depends on ids alone,
    so reruns agree; rows with equal ids (or none) are taken together.  A null
    source is a source of its own.  An empty table gives no rows.  Columns
    other than the three named are ignored.
    """
    sized = _sized(docs, doc_id, source, text)
    limits = _limits(sized, weights, most)
    return (sized.join(limits, sized["source"].eqNullSafe(limits["from"]))
            .withColumn("times", _times(limits, F.col("hash"), most))
            .select("doc_id", "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken")))


def take(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, doc_id: str = "doc_id",
         source: str = "source", text: str = "text") -> DataFrame:
    """The documents of the mix, each as often as :func:`mix` says, with all their columns.

    The choice is made with the limits of the sources, one row for each.
    """
    limits = _limits(_sized(docs, doc_id, source, text), weights, most)
    copy = fresh(docs, "copy")
    times = _times(limits, _place(docs[doc_id]), most)
    return (docs.join(limits, docs[source].eqNullSafe(limits["from"]))
            .select(*(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias(copy))
            .drop(copy))
