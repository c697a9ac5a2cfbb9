"""Repetition counts against a brute-force version."""

import random
import re
from collections import Counter

from cairn.llm import quality


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered.update(range(i, i + 8))
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered), failed)


def _expected_shares(text):
    """Shares of characters in later copies of lines, and of n-grams of each length."""
    text = text or ""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words = split(text)
    chars = max(1, sum(map(len, words)))
    seen, lines = set(), 0
    for line in text.split("\n"):
        lines += sum(map(len, split(line))) * (line in seen)
        seen.add(line)
    shares = []
    for n in quality.Rules().max_covered:
        seen, covered = set(), set()
        for i in range(len(words) - n + 1):
            gram = tuple(words[i:i + n])
            if gram in seen:
                covered.update(range(i, i + n))
            seen.add(gram)
        shares.append(sum(len(words[i]) for i in covered) / chars)
    return lines / chars, shares


def _texts():
    rng = random.Random(2)
    some = ["a", "bé", "c|", "#dd", "e f", "一", "x\x1cy"]
    made = [rng.choice([" ", "\n", "\t "]).join(rng.choices(some, k=rng.randint(1, 60))) for _ in range(150)]
    phrase = " ".join(f"p{i}" for i in range(8))
    distinct = " ".join(f"w{i}" for i in range(400))
    return [None, "", "\n \n\n", "x", *made, f"{phrase} {phrase}", f"{distinct} {phrase} q {phrase}", distinct,
            "same line here\n" * 30, distinct * 40, f"{distinct}\n{distinct[:700]}\nz"]


def test_counts_match_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    rows = {r.doc_id: r for r in quality.repetition_coverage(docs.repartition(2)).collect()}
    assert {i: tuple(rows[i])[1:7] for i in rows} == {i: _expected(t) for i, t in enumerate(texts)}


def test_shares_and_verdict_match_brute_force(spark):
    rng = random.Random(4)
    texts = _texts()
    for _ in range(150):  # around the limits
        words = [f"w{rng.randrange(10_000)}" for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, 5)):
            n, a, b = rng.randint(4, 12), rng.randrange(len(words)), rng.randrange(len(words))
            words[b:b] = words[a:a + n]
        lines = [" ".join(words[i:i + 9]) for i in range(0, len(words), 9)]
        texts.append("\n".join(lines + rng.choices(lines, k=rng.randint(0, 3))))
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-40:], "doc_id long, text string")  # repeated rows
    got = quality.repetition_coverage(docs.repartition(3)).collect()
    assert len(got) == len(rows) + 40
    rules, verdicts = quality.Rules(), []
    for r in got:
        line, shares = _expected_shares(texts[r.doc_id])
        assert (r.line_share, r.ngram_shares) == (line, shares), texts[r.doc_id]
        fine = line <= rules.max_line_chars and all(s <= m for s, m in zip(shares, rules.max_covered.values()))
        assert r.kept == (fine and not _expected(texts[r.doc_id])[-1])
        verdicts.append((r.kept, r.base_failed))
    assert min(verdicts.count(v) for v in [(True, False), (False, False), (False, True)]) > 10


def test_verdict(spark):
    distinct = " ".join(f"w{i}" for i in range(100))
    half = " ".join(f"v{i}" for i in range(7))
    texts = [distinct, " ".join([distinct, *(f"{half} x{i}" for i in range(6))]), f"{distinct}\n" + "one more line\n" * 20, "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(quality.repetition_coverage(docs).select("doc_id", "base_failed", "kept", "ngram_shares").collect())
    assert [(r.base_failed, r.kept) for r in rows] == [(False, True), (False, False), (True, False), (True, False)]
    assert rows[0].ngram_shares == [0.0] * 6
    assert rows[1].ngram_shares[0] > 0.15 and rows[1].ngram_shares[3] == 0


def test_empty_table(spark):
    assert quality.repetition_coverage(spark.createDataFrame([], "doc_id long, text string")).count() == 0
