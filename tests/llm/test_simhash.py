"""Fingerprints and their links against brute-force versions."""

import random
import re

import numpy as np
import pytest
import xxhash

from cairn.llm import simhash
from cairn.llm.components import connected_components


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values, linked):
    """Smallest first item of each value's component, all pairs compared."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return group


def _texts():
    rng = random.Random(3)
    words = ["tar", "Über", "ÄB", "lo", "mi", "ne", " x", "so,", "ra"]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(25)]
    near = [t + rng.choice([" ", "\n\tlo", " mi ne"]) for t in base for _ in range(3)]
    return [None, "", " \n ", "One", "one", "one two", "a b c", *base, *near, *base[:4], "word " * 200_000]


def test_near_duplicates_match_all_pairs(spark):
    texts = _texts()
    rows = [(7 * i % 1009, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [_fingerprint(t) for t in texts]
    groups = _components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    ids = [r[0] for r in rows]
    least = {g: min(i for i, h in zip(ids, groups) if h == g) for g in groups}
    assert got == {i: (f"{p:016x}", least[g]) for i, p, g in zip(ids, prints, groups)}
    assert len(set(groups)) < len(set(prints)) < len(texts)


@pytest.mark.parametrize("distance", [2, 4])
def test_links_join_all_in_reach(spark, distance):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = {0, (1 << 64) - 1, *map(int, centres)}
    for c in centres:
        for _ in range(12):
            bits = rng.integers(0, 64, rng.integers(1, 7))
            prints.add(int(c) ^ sum({1 << int(b) for b in bits}))
    prints = sorted(int(p) - (1 << 64) if p >> 63 else int(p) for p in prints)
    far = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), distance).collect()
    assert all(far(a, b) <= distance for a, b in links)
    truth = _components(prints, lambda a, b: far(a, b) <= distance)
    pairs = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    found = _components(prints, lambda a, b: (a, b) in pairs)
    same = lambda g: {(i, j) for i in range(len(g)) for j in range(i) if g[i] == g[j]}
    assert same(found) == same(truth)


def test_unknown_distance():
    with pytest.raises(ValueError):
        simhash.fingerprint_links(None, 3)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicates(spark.createDataFrame([(None, "a b c"), (None, "x y z"), (4, "x y z")], schema))
    assert {(r.doc_id, r.component_id) for r in rows.collect()} == {(None, None), (None, 4), (4, 4)}


def test_components_of_chains_stars_and_circles(spark):
    links = [(i, i + 1) for i in range(1, 300)] + [(1000, i) for i in range(1001, 1400)] + [(5, 5), (2000, -3)]
    links += [(3000 + i, 3000 + (i + 1) % 50) for i in range(50)] + links[:20]
    got = {tuple(r) for r in connected_components(
        spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert got == ({(i, 1) for i in range(2, 301)} | {(i, 1000) for i in range(1001, 1400)} | {(2000, -3)}
                   | {(i, 3000) for i in range(3001, 3050)})
