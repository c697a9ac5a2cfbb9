"""Toxicity scores: held-out accuracy, and equality with a plain loop over features by name."""

import math
import random
import re
from collections import defaultdict
from zlib import crc32

import pytest

from pyspark.sql import functions as F

from cairn.llm import toxicity

# Made-up words; the second list stands for insults.
WORDS = [f"{a}{b}" for a in "tar lo mi ne sol bra vin".split() for b in "a en is ul ort".split()]
INSULTS = ["grobbel", "grobbels", "snarfy", "drekko"]


def _rows(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(5, 300))
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * rng.randint(1, 5)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "!", "$$$"]))
        yield i, " ".join(words), toxic


def test_held_out_accuracy(spark):
    rows = list(_rows(3000, 1))
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in rows] + [(9001, None, 0.0), (9002, "", 0.0)],
                                 "doc_id long, text string, told double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (1, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.with_score(docs, labels).collect()}
    assert len(got) == 3002 and all(0 <= s <= 1 for s in got.values())
    unseen = [(got[i] >= 0.7, bool(y)) for i, _, y in rows if i % 3 == 0]
    assert sum(a == b for a, b in unseen) >= 0.99 * len(unseen)
    assert got[9001] == got[9002] < 0.5


def _named_features(text):
    words = re.sub(r"[^a-z0-9\x80-\U0010FFFF]", " ", (text or "").lower()).split(" ")
    words = [w for w in words if w]
    found = {("word", w) for w in words} | {("begin", w.encode()[:5]) for w in words}
    return found | {(gap, *pair) for gap in (1, 2) for pair in zip(words, words[gap:])} | {"bias"}


def _plain_scores(learned, texts, how):
    """Scores by a loop over single features, which keeps no buckets."""
    z, n = defaultdict(float), defaultdict(float)

    def weight(f):
        l1 = 0 if f == "bias" else how.l1
        if abs(z[f]) <= l1:
            return 0.0
        return -(z[f] - math.copysign(l1, z[f])) / ((how.beta + math.sqrt(n[f])) / how.alpha + how.l2)

    def score(found):
        return 1 / (1 + math.exp(-sum(map(weight, found))))

    for _ in range(how.passes):
        for text, toxic in learned:
            found = _named_features(text)
            old, slope = {f: weight(f) for f in found}, score(found) - toxic
            for f in found:
                step = (math.sqrt(n[f] + slope**2) - math.sqrt(n[f])) / how.alpha
                z[f] += slope - step * old[f]
                n[f] += slope**2
    return [score(_named_features(t)) for t in texts]


def test_scores_equal_a_plain_loop(spark):
    rng = random.Random(3)
    some = ["tara", "Lomin", "snarfy", "snarfyest", "é", "x9"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(some, k=rng.randint(1, 9))) for _ in range(250)]
    texts += [None, "", "!?", "tara " * 200_000 + "snarfy"]
    rows = [(i, t, "old") for i, t in enumerate(texts)]
    rows += rows[:20]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, Score string")
    labels = docs.selectExpr("doc_id", "int(coalesce(text ilike '%snarfy%', false) = (doc_id % 7 > 0)) toxic").where("doc_id % 3 > 0")
    order = (docs.join(labels.distinct(), "doc_id").orderBy(F.xxhash64("doc_id"), "text").collect())
    how = toxicity.Learning(l1=0.5)
    got = toxicity.with_score(docs, labels, how=how)
    assert got.columns == ["doc_id", "text", "score"]
    got = sorted(((r.doc_id, r.score) for r in got.collect()))
    want = _plain_scores([(r.text, r.toxic) for r in order], [t for _, t, _ in rows], how)
    want = sorted((i, s) for (i, *_), s in zip(rows, want))
    assert [i for i, _ in got] == [i for i, _ in want]
    assert [s for _, s in got] == pytest.approx([s for _, s in want], abs=1e-9)
    assert len({round(s, 3) for _, s in got}) > 20


def test_weights_are_few(spark):
    rows = list(_rows(1500, 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    buckets, _ = toxicity.fit(docs, docs)
    assert 0 < len(buckets) < 2000


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.with_score(docs, labels).collect()] == [0.5, 0.5]
    assert toxicity.with_score(docs.limit(0), labels).count() == 0


def test_held_out_third(spark):
    ids = spark.range(50).withColumn("out", toxicity.held_out(F.col("id")))
    assert all(r.out == (crc32(str(r.id).encode()) % 3 == 1) for r in ids.collect())
