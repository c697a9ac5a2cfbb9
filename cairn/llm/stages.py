"""Stages that turn raw documents into training data.

Each takes ``(spark, docs, folder)``, where ``folder`` holds further tables, and
returns documents with the same columns; only :func:`encode_tokens` ends with
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm import bpe, jobs, mixing, pii, simhash, toxicity
from cairn.llm.arrow import fresh


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under the limit."""
    score = fresh(docs, "score")
    return (toxicity.with_score(docs, jobs.toxicity_labels(spark, folder), score)
            .where(F.col(score) < jobs.TOXIC).drop(score))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows that share an id are documents of their own if their texts differ; of
    equal ones, and of several in one group, one stays.  Documents without an
    id can't be told apart and all stay.
    """
    row, place = fresh(docs, "row"), fresh(docs, "place")
    marked = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = (simhash.near_duplicates(marked, shingle=3, max_distance=2, doc_id=row)
              .groupBy(F.col("doc_id").alias(row)).agg(F.min("component_id").alias("group")))
    first = (marked.where("doc_id is not null").select("doc_id", row).join(groups, row)
             .groupBy("group").agg(F.min(F.struct("doc_id", row)).alias("first")).select(F.col("first")[row].alias(row)))
    same = Window.partitionBy(row).orderBy("doc_id")
    kept = marked.where("doc_id is not null").join(first, row, "left_semi").withColumn(place, F.row_number().over(same))
    return kept.where(F.col(place) == 1).select(docs.columns).union(docs.where("doc_id is null"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the text."""
    masked = fresh(docs, "masked")
    changed = F.col(masked) != F.col("text")
    new = {"text": F.when(changed, F.col(masked)).otherwise(F.col("text")),
           "n_chars": F.when(changed, F.length(masked)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)}
    return pii.with_masked(docs, masked).select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.take(docs, weights=(5, 2, 1), most=3)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token ids and their number."""
    encoded = bpe.encode(docs, bpe.load(spark, jobs.vocabulary_path()))
    return encoded.withColumn("n_tokens", F.size("ids"))
