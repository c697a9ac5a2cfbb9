"""Periodic runs against a brute-force search of every period."""

import random

import numpy as np
import pyarrow as pa

from cairn.llm import runs


def _expected(words):
    """(start, length, period) of every run: all periods are tried at all places."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            n = 0
            while i + q + n < len(words) and words[i + n] == words[i + q + n]:
                n += 1
            if n + q >= max(24, 3 * q):
                found.setdefault((i, n + q), q)
            i += n + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def _collapsed(words):
    drop = {i for s, n, q in _expected(words) for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def _texts():
    rng = random.Random(5)
    fibonacci = ["a", "b"]
    while len(fibonacci) < 400:
        fibonacci += fibonacci[:len(fibonacci) * 5 // 8]
    thue = [bin(i).count("1") % 2 for i in range(300)]
    made = [None, "", " \n\t", "x", "x " * 23, "x " * 24, "x\n" * 5000, "a b " * 12, "a b " * 11 + "a", "é 一\x1c ü " * 30,
            " ".join(fibonacci), " ".join("ab"[i] for i in thue), " ".join((["a"] * 7 + ["b"]) * 60)]
    for _ in range(250):
        words = []
        while len(words) < rng.randint(1, 300):
            unit = rng.choices("abcde"[:rng.randint(1, 5)], k=rng.randint(1, 14))
            words += rng.choices("abcdefgh", k=rng.randint(0, 9)) + (unit * rng.randint(1, 9))[:rng.randint(1, 80)]
        made.append(rng.choice([" ", "\n", "\t "]).join(words))
    return made + made[-40:]


def test_runs_match_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in runs.collapse_runs(docs.repartition(3)).collect()}
    assert len(rows) == len(texts) and rows[0].runs == "mine"
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        assert [tuple(r) for r in rows[i].runs_] == _expected(words), text
        assert rows[i].collapsed.encode() == _collapsed([w.decode() for w in words]).encode()


def test_long_documents_and_copies():
    rng = np.random.default_rng(1)
    unit, noise = rng.integers(0, 50, 700), rng.integers(0, 5000, 30_000)
    one = np.concatenate([noise, np.tile(unit, 6)[:4000], noise[::-1]])
    found = runs.find_runs(np.concatenate([one, one, np.zeros(100_000, int)]), np.array([len(one), len(one), 100_000]))
    wide = found[:, found[2] > 1000].T.tolist()
    assert [r[0] for r in wide] == [0, 1, 2] and wide[0][3] == wide[1][3] == 700 and wide[0][2] >= 4000
    assert wide[2] == [2, 0, 100_000, 1]


def test_words_are_parted_by_ascii_white_space():
    texts = pa.array(["skipped", "a\x0bb", None, "", "c", "d e\x1c ", "\u00a0f\r\n"])
    words, counts = runs.words_of(texts.slice(1))
    assert words.to_pylist() == ["a", "b", "c", "d", "e\x1c", "\u00a0f"] and counts.tolist() == [2, 0, 0, 1, 2, 1]


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a b c " * 10 + "d " * 30), (2, None)], "doc_id long, text string")
    one, none = sorted(runs.run_digests(runs.collapse_runs(docs)).collect())
    assert one[:6] == (1, 2, 30, 30, 1, 30_000) and none[:6] == (2, 0, None, None, None, None)
    assert runs.collapse_runs(docs.limit(0)).count() == 0
