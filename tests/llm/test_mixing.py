"""Targets and taken words of a mix."""

import os
import random
from collections import defaultdict

import pytest

from cairn.llm import mixing

SCHEMA = "doc_id long, source string, text string, hash long"


def _targets(sizes):
    """Shares by weight, whole excess reshared until none is above three times its source."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, sum(sizes.values()), set(sizes)
    while free:
        unit = left / sum(weight[s] for s in free)
        above = {s for s in free if unit * weight[s] > 3 * sizes[s]}
        for s in above or free:
            target[s] = 3 * sizes[s] if above else unit * weight[s]
        left -= sum(target[s] for s in above)
        free = free - above if above else set()
    return target


def _check(rows, docs):
    sizes, taken, most = defaultdict(int), defaultdict(int), defaultdict(int)
    source = {d[0]: d[1] for d in docs}
    assert len(rows) == len(docs)
    for r in rows:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        most[s] = max(most[s], r.size)
        assert r.taken == r.size * r.times and 0 <= r.times <= 3
    want = _targets(sizes)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= most[s] / 2 + 1e-6, s


def test_targets_are_met(spark):
    rng = random.Random(4)
    names = ["a", "B", None, "é", "", "z1", "z2"]
    docs = [(i, s, "w " * (rng.randint(0, 30) if rng.random() < 0.95 else 900), 1)
            for i, s in enumerate(rng.choices(names, weights=[50, 3, 5, 1, 2, 20, 4], k=1500))]
    docs += [(5000, "empty", None, None), (5001, "one", "x y", None)]
    table = spark.createDataFrame(docs, SCHEMA)
    rows = mixing.mix(table).collect()
    _check(rows, docs)
    assert sorted(rows) == sorted(mixing.mix(table.repartition(7)).collect())


def test_whole_table(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    docs = spark.read.parquet(path)
    _check(mixing.mix(docs).collect(), [(r.doc_id, r.source) for r in docs.select("doc_id", "source").collect()])


def test_empty_table_one_source_and_repeated_rows(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = mixing.mix(spark.createDataFrame([(None, "a", "x y", 0)] * 3, SCHEMA)).collect()
    assert [(r.target, r.taken) for r in rows] == [(6.0, 2)] * 3
    rows = mixing.mix(spark.createDataFrame([(1, None, None, 0)], SCHEMA)).collect()
    assert [(r.size, r.target, r.taken) for r in rows] == [(0, 0.0, 0)]


def test_taken_documents(spark):
    rows = [(i, "ab"[i % 7 == 0], "w " * (i % 13), i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies long")
    times = {r.doc_id: r.times for r in mixing.mix(docs).collect()}
    taken = mixing.take(docs)
    assert taken.columns == docs.columns
    assert sorted(r.doc_id for r in taken.collect()) == sorted(i for i, n in times.items() for _ in range(n))
