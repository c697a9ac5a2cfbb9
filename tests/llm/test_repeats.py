"""Removed bytes against a brute-force version."""

import random

import pyarrow as pa
import pytest

from cairn.llm import repeats


def _expected(docs, length=100):
    """By document: removed byte flags, all strings compared in order."""
    seen, out = {}, {}
    for key in sorted({(d is not None, d or 0, repeats_order(t)) for d, t in docs}):
        text = next((t or "").encode() for d, t in docs if (d is not None, d or 0, repeats_order(t)) == key)
        gone = bytearray(len(text))
        for s in range(len(text) - length + 1):
            if seen.setdefault(text[s:s + length], (key, s)) != (key, s):
                gone[s:s + length] = b"\1" * length
        out[key] = text, gone
    return out


def repeats_order(text):
    """Texts with one id are in no given order; tests use distinct ids."""
    return text or ""


def _docs():
    rng = random.Random(11)
    make = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    base = [make(rng.randint(50, 900)) for _ in range(25)]
    docs = [None, "", "short", "a" * 99, "b" * 100, "b" * 101, "ab" * 400, make(99) * 3, *base, *base[:6]]
    for text in base * 3:
        at = rng.randrange(len(text))
        docs.append(text[:at] + make(rng.randint(0, 3)) + text[at + 1:])
        docs.append(make(70) + text[at:at + 130] + make(90))
    passage = make(140)
    docs += [make(rng.randint(0, 60)) + passage + make(rng.randint(0, 60)) for _ in range(30)]
    rng.shuffle(docs)
    return [(3 * i - 20, t) for i, t in enumerate(docs)] + [(None, base[3])]


@pytest.mark.parametrize("limit", [2_000_000, 3_000, 150])
def test_removed_bytes_match_brute_force(spark, limit):
    docs = _docs()
    table = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, place int, kept string")
    rows = repeats.without_repeats(table.repartition(4), limit=limit).collect()
    want = {k[1] if k[0] else None: v for k, v in _expected(docs).items()}
    assert len(rows) == len(docs)
    for r in rows:
        text, gone = want[r.doc_id]
        flags = bytearray(len(text))
        for start, end in r.spans:
            flags[start:end] = b"\1" * (end - start)
        assert (r.n_bytes, flags) == (len(text), gone), r.doc_id
        assert bytes(r.kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_no_task_holds_all_places_of_a_common_passage(spark, monkeypatch):
    rng = random.Random(13)
    make = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage, marked = make(140), repeats._marked

    def bounded(batches, length, limit):
        held = {}
        for batch in batches:
            for anchor, context in zip(batch["anchor"].to_pylist(), batch["context"].to_pylist()):
                held[anchor] = held.get(anchor, 0) + len(context or b"")
            assert max(held.values(), default=0) <= limit
            yield from marked(iter([batch]), length, limit)

    monkeypatch.setattr(repeats, "_marked", bounded)
    docs = [(i, make(80) + passage + make(80)) for i in range(300)]
    rows = repeats.without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), limit=10_000).collect()
    assert {r.doc_id: len(r.kept) > 200 for r in rows} == {i: i == 0 for i in range(300)}


@pytest.mark.parametrize("told", [0, 3])
def test_passage_that_the_count_misses_is_not_held(spark, monkeypatch, told):
    """As when each of very many tasks sees a passage once, or when too many anchors are common."""
    rng = random.Random(15)
    make = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passages, indexed = [make(140), make(140)], repeats.repeated_starts

    def bounded(contexts, length):
        assert sum(map(len, contexts)) <= 10_000
        return indexed(contexts, length)

    monkeypatch.setattr(repeats, "repeated_starts", bounded)
    monkeypatch.setattr(repeats, "_COMMON", told)
    docs = [(i, make(80) + passages[i % 2] + make(80)) for i in range(400)] + [(-1, make(150))]
    rows = repeats.without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), limit=10_000).collect()
    want = {k[1]: bytes(b for b, g in zip(text, gone) if not g) for k, (text, gone) in _expected(docs).items()}
    assert {r.doc_id: bytes(r.kept) for r in rows} == want


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_lots_hold_whole_anchors_or_parts_of_one(size):
    rng = random.Random(16)
    rows = sorted((rng.choice([1, 2, 3, 5, 8, 8, 8, 8, 9]), i, bytes(rng.randint(3, 9))) for i in range(300))
    table = pa.table({"anchor": [r[0] for r in rows], "doc": [r[1] for r in rows], "context": [r[2] for r in rows]})
    lots = [(task, held) for task, held in repeats._lots(table.to_batches(max_chunksize=size), 400) if held.num_rows]
    assert [d for _, held in lots for d in held["doc"].to_pylist()] == [r[1] for r in rows]
    spelled = {a for task, held in lots if task == "spell" for a in held["anchor"].to_pylist()}
    assert spelled == {8}
    whole = [set(held["anchor"].to_pylist()) for task, held in lots if task == "index"]
    assert sum(map(len, whole)) == len(set().union(*whole)) == 5


def test_repeated_rows_and_long_texts(spark):
    rng = random.Random(12)
    long = "".join(rng.choices("abcdefgh", k=3_000_000))
    rows = [(1, "x" * 300), (1, "x" * 300), (2, long), (3, long[1_000_000:1_000_500]), (4, "y")]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, len(r.kept)) for r in got) == [
        (1, 300, 1), (1, 300, 1), (2, 3_000_000, 3_000_000), (3, 500, 0), (4, 1, 1)]


@pytest.mark.parametrize("limit", [2_000_000, 150])
def test_repeated_rows_that_share_a_passage_keep_it(spark, limit):
    rng = random.Random(14)
    make = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage = make(200)
    first = make(90) + passage + make(90)
    rows = [(1, first), (1, first), (2, make(90) + passage + make(90))]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), limit=limit).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in got) == [(1, 380), (1, 380), (2, 180)]


def test_empty_table_and_length(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(docs).count() == 0
    with pytest.raises(ValueError):
        repeats.without_repeats(docs, length=20)
