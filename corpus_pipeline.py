"""Turning raw documents into training data, stage by stage.

Every stage works on all documents that the stage before it kept.  Between
stages the documents are written as Parquet to the shared folder named by
``spark.checkpoint.dir`` and read again, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cairn.llm import stages
from cairn.session import shared_dir

STAGES = [
    ("drop toxic documents", stages.drop_toxic),
    ("keep one of each group of near-duplicates", stages.keep_one_of_each_group),
    ("mask personal data", stages.mask_personal_data),
    ("mix sources to target weights", stages.mix_sources),
    ("encode as tokens", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    base = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
