"""Trees over small made-up archives, against a plain comparison of their records."""

import os
import random
from collections import Counter

import pytest

from cairn.llm import fixity

SCHEMA = "file string, offset long, record binary, digest string, place int, copies int, above int"


def _audit(spark, scratch, ours, theirs):
    for name, rows in (("a", ours), ("b", theirs)):
        table = spark.createDataFrame([(*row, "x", 1, 2, 3) for row in rows], SCHEMA)
        fixity.write_tree(table, os.path.join(scratch, name))
    found = fixity.differences(spark, os.path.join(scratch, "a"), os.path.join(scratch, "b"))
    assert found.columns == ["file", "offset", "missing", "unexpected", "problem"]
    return sorted(map(tuple, found.collect()), key=str)


def _plain(ours, theirs):
    """The same by comparing all records."""
    ours, theirs = Counter(ours), Counter(theirs)
    missing, unexpected = Counter(), Counter()
    for record, n in (ours - theirs).items():
        missing[record[:2]] += n
    for record, n in (theirs - ours).items():
        unexpected[record[:2]] += n
    rows = []
    for place in missing.keys() | unexpected.keys():
        m, u = missing[place], unexpected[place]
        rows.append((*place, m, u, "changed" if m and u else "missing" if m else "unexpected"))
    return sorted(rows, key=str)


def _archive(rng):
    rows = []
    for file in ("a.warc", "b.warc", "c.warc"):
        at = 0
        for _ in range(200):
            rows.append((file, at, rng.randbytes(20)))
            at += rng.choice([20, 5_000, 3_000_000, 900_000_000])
    return rows


def test_damage_is_located(spark, scratch):
    rng = random.Random(5)
    ours = _archive(rng)
    theirs = [row for i, row in enumerate(ours) if i not in (0, 77)]
    theirs[300] = (*theirs[300][:2], b"changed")
    theirs += [("b.warc", 3, b"new"), ("d.warc", 0, b"new file"), theirs[10], theirs[10]]
    found = _audit(spark, scratch, ours, theirs)
    assert found == _plain(ours, theirs) and len(found) == 6


def test_only_branches_that_differ_are_compared(spark, scratch, monkeypatch):
    ours = _archive(random.Random(6))
    theirs = [*ours[1:], (*ours[0][:2], b"changed")]
    looked_at = []
    cut = fixity.cut

    def counted(df):
        looked_at.append(cut(df))
        return looked_at[-1]

    monkeypatch.setattr(fixity, "cut", counted)
    assert len(_audit(spark, scratch, ours, theirs)) == 1
    assert [df.count() for df in looked_at] == [2] * (fixity.ROOT + 1)


@pytest.mark.parametrize("rows", [[], _archive(random.Random(7))])
def test_equal_replicas_end_at_the_roots(spark, scratch, monkeypatch, rows):
    levels = []
    read = fixity._read
    shuffled = random.Random(8).sample(rows, len(rows))
    monkeypatch.setattr(fixity, "_read", lambda s, tree, level: levels.append(level) or read(s, tree, level))
    assert _audit(spark, scratch, rows, shuffled) == []
    assert levels[-2:] == [fixity.ROOT] * 2


def test_nulls_and_repeated_rows(spark, scratch):
    ours = [(None, 0, b"x"), ("a", None, b"lost"), ("a", None, b"kept"), ("a", 5, None), ("a", 9, b"twice"), ("a", 9, b"twice")]
    theirs = [("", 0, b"x"), ("a", None, b"kept"), ("a", 5, b""), ("a", 9, b"twice")]
    assert _audit(spark, scratch, ours, theirs) == [
        ("a", 5, 1, 1, "changed"), ("a", 9, 1, 0, "missing"), ("a", None, 1, 0, "missing")]
