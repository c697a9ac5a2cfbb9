"""The stages on made-up documents."""

import random

import pytest

from cairn.llm import stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, masked string, place int, copy int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=40)) + " snarfy grobbel" * (i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    path = str(tmp_path_factory.mktemp("tables"))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    table.select("doc_id", "toxic").write.parquet(f"{path}/labels.parquet")
    table.selectExpr("doc_id", "text", "'en' lang", "concat('s', doc_id % 3) source", "length(text) n_chars", "0D score",
                     "'m' masked", "1 place", "2 copy").write.parquet(f"{path}/documents.parquet")
    return path


def _docs(spark, folder):
    odd = [(7000, None, None, None, None, None, None, None, None), (7001, "", "", "", 0, None, None, None, None)]
    # made-up address
    mail = [(7002, "write to joe@a.example", "en", "s0", 22, None, None, None, None)] * 2
    return spark.read.parquet(f"{folder}/documents.parquet").union(spark.createDataFrame(odd + mail, SCHEMA))


def test_toxic_documents_go(spark, folder):
    docs = _docs(spark, folder)
    kept = stages.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(600) if i % 5} | {7000, 7001, 7002}


def test_one_of_each_group_stays(spark, folder):
    docs = _docs(spark, folder).where("doc_id < 20 or doc_id >= 7000")
    twice = docs.union(docs.withColumn("doc_id", docs.doc_id + 10_000))
    kept = stages.keep_one_of_each_group(spark, twice, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 7000, 7002]


def test_texts_that_share_an_id_are_judged_by_group(spark, folder):
    texts = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 4").orderBy("text").collect()]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[1]), (6, texts[1]), (7, texts[2]), (3, texts[2]), (7, texts[3])]
    docs = spark.createDataFrame([(i, t, *[None] * 7) for i, t in rows], SCHEMA)
    kept = stages.keep_one_of_each_group(spark, docs, folder)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [
        (3, texts[2]), (5, texts[0]), (5, texts[1]), (7, texts[3])]


def test_personal_data_is_masked(spark, folder):
    docs = _docs(spark, folder)
    masked = stages.mask_personal_data(spark, docs, folder)
    assert masked.schema.names == docs.schema.names and masked.count() == docs.count()
    changed = masked.exceptAll(docs).collect()
    assert [(r.doc_id, r.text, r.n_chars) for r in changed] == [(7002, "write to [EMAIL]", 16)] * 2


def test_mix_and_tokens(spark, folder):
    docs = _docs(spark, folder)
    mixed = stages.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and 0 < mixed.count()
    tokens = {r.doc_id: r.n_tokens for r in stages.encode_tokens(spark, docs, folder).collect()}
    assert tokens[7000] == tokens[7001] == 0 and tokens[7002] == 7


def test_empty_table(spark, folder):
    docs = _docs(spark, folder).limit(0)
    for stage in (stages.drop_toxic, stages.keep_one_of_each_group, stages.mask_personal_data, stages.mix_sources,
                  stages.encode_tokens):
        assert stage(spark, docs, folder).count() == 0
