"""The operators applied to the tables of a folder, with production parameters.

Every job takes ``(spark, folder)`` and reads whole tables
(``<folder>/<table>.parquet``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import bpe, mixing, pii, quality, repeats, simhash, toxicity, vectors

#: Score from which a document counts as toxic.
TOXIC = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The word-end BPE vocabulary in a folder of tokenizer files, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document, by fingerprints of three-word shingles."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_distance=2)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = bpe.load(spark, vocabulary_path())
    tokens = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    kept = repeats.without_repeats(read_table(spark, folder, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether it is fit to keep."""
    return quality.repetition_coverage(read_table(spark, folder, "documents"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings of one label with a cosine of 0.93 or more."""
    return vectors.near_duplicates(read_table(spark, folder, "embeddings"), cosine=0.93)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by weights 5, 2, 1 takes, each document thrice at most."""
    return mixing.mix(read_table(spark, folder, "documents"), weights=(5, 2, 1), most=3)


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels to learn from: those of documents that aren't held out."""
    return read_table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure accuracy."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.with_score(docs, toxicity_labels(spark, folder)).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def _written(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE))
    counts = [(F.size("spans") - F.size(F.array_remove("spans.kind", k))).cast("long").alias(f"n_{k}") for k in pii.BASE]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
