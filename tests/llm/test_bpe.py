"""Token ids and decoded text against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from cairn.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts, some deliberately odd.
ODD = [None, "", " \n\t ", "Hello, it's 42 o'reilly's <|endoftext|>", "<|startoftext|><|endoftext|>x<|endoftext",
       "ΑΣ ΣΑΣ İstanbul ǅ ß Å Å é é ﬁ ½ ² 一二 한국 🙂🙂🙂", "a\x1cb\x1f c\x85d\xa0e f　g \x00 \x7f",
       "aaaaaaaaaaaaa hahahahahahahaha ........ ----- !!!!!!! ''''''s 's'S 'RE", "don't​stop ﻿ ́ x́",
       "thinking " * 100_000, "x" * 3_000]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(1)
    letters = "aeinrstoh" * 3 + "äßé çñ.,'’-#0123456789\n  ABCXYZ<|>"
    made = ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(400)]
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    return ODD + made + [r.text for r in table.select("text").collect()]


def test_same_ids_and_text_as_the_library(spark, texts):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    vocabulary = bpe.load(spark, PATH)
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(docs.repartition(3), vocabulary), vocabulary).collect()}
    library = Tokenizer.from_file(PATH)
    library.no_truncation()
    library.no_padding()
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids, repr(text)[:200]
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(1, "one two")] * 3 + [(1, "three"), (None, None), (None, None)], "doc_id long, text string")
    rows = bpe.encode(docs, bpe.load(spark, PATH)).collect()
    assert sorted((r.doc_id or 0, len(r.ids)) for r in rows) == [(0, 0), (0, 0), (1, 1), (1, 2), (1, 2), (1, 2)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs, bpe.load(spark, PATH)).count() == 0


def test_merges_out_of_order_are_refused():
    with pytest.raises(ValueError):
        bpe.Vocabulary('{"model": {"type": "WordPiece"}, "added_tokens": []}')
