"""Links of near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from cairn.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node int, cell string"


def _rows():
    rng = np.random.default_rng(8)
    rows = []
    for label in (0, 1, 2):
        for size in (1, 1, 1, 2, 5, 60, 90):
            centre = rng.normal(size=16)
            for _ in range(size):
                rows.append((centre + rng.normal(size=16) * rng.choice([0.02, 0.2, 0.35]), label))
    rows = [(np.float32(v).tolist(), k) for v, k in rows]
    rows += rows[:3] + [rows[10]] * 4 + [([2 * x for x in rows[5][0]], rows[5][1]), (rows[5][0], 7), (rows[5][0], None)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0] * 3, [1.0] * 3]
    return [(37 * i % 1009, v, k, 1, None) for i, (v, k) in enumerate(rows + [(v, 0) for v in odd])]


def _expected(rows, cosine):
    ok = [v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v) and k is not None
          for _, v, k, *_ in rows]
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if good else None for (_, v, *_), good in zip(rows, ok)]
    links = [[j for j in range(len(rows)) if j != i and ok[i] and ok[j] and rows[i][2] == rows[j][2]
              and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine] for i in range(len(rows))]
    least = [r[0] for r in rows]
    changed = True
    while changed:
        new = [min([least[i], *(least[j] for j in links[i])]) for i in range(len(rows))]
        changed, least = new != least, new
    return {(r[0], len(n), c, r[0] == c) for r, n, c in zip(rows, links, least)}


@pytest.mark.parametrize(("cosine", "block", "tile"), [(0.93, 16_384, 2_048), (0.93, 25, 7), (0.8, 40, 16)])
def test_links_match_all_pairs(spark, cosine, block, tile):
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = vectors.near_duplicates(table, cosine, pivots=20, block=block, tile=tile).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == _expected(rows, cosine)


def test_rows_that_share_an_id_are_vectors_of_their_own(spark):
    rng = np.random.default_rng(9)
    a, b, c = np.eye(3, 8)
    rows = [(1, a, 0), (1, b, 0), (2, b + 0.1 * c, 0), (0, c, 0), (1, c, 0), (3, c + 0.1 * a, 0), (1, a, 1), (1, b, 1), (0, a + 0.1 * b, 1)]
    rows += [(int(i), rng.choice([a, b, c]) + rng.normal(size=8) * 0.15, 2) for i in rng.integers(0, 12, 60)]
    rows = [(i, np.float32(v).tolist(), k, 1, None) for i, v, k in rows]
    got = vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA), pivots=4).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == _expected(rows, 0.93)


def test_cosines_next_to_the_limit_are_told_apart(spark):
    turned = [(i, [1.0, 0.0], [np.cos(x), np.sin(x)]) for i, x in enumerate(np.arccos(0.93) + np.linspace(-1, 1, 41) * 1e-7)]
    rows = [(2 * i + at, list(map(float, v)), i, 1, None) for i, *pair in turned for at, v in enumerate(pair)]
    table = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    got = {r.vec_id: r.n_links for r in vectors.near_duplicates(table).collect()}
    assert [got[2 * i] for i in range(41) if i != 20] == [1] * 20 + [0] * 20


def test_empty_table(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
