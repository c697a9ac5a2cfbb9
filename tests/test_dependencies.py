"""Discovered keys and dependencies against a search over all sets of columns."""

import random
from itertools import combinations

import pytest

from cairn.operators import dependencies


def _expected(columns, rows, most):
    """Minimal rules, each tried on all rows."""
    found = []
    for n in range(most + 1):
        for chosen in combinations(range(len(columns)), n):
            for other in [*range(len(columns)), None]:
                if other in chosen or any(o == other and set(c) <= set(chosen) for c, o in found):
                    continue
                seen = {}
                if all(seen.setdefault(tuple(r[i] for i in chosen), v) == v for r in rows for v in [r if other is None else r[other]]):
                    found.append((chosen, other))
    return {(tuple(sorted(columns[i] for i in c)), None if o is None else columns[o]) for c, o in found}


@pytest.mark.parametrize("sampled", [5000, 2])      # a small sample leaves the work to the whole table
def test_rules_match_a_full_search(spark, monkeypatch, sampled):
    monkeypatch.setattr(dependencies, "SAMPLE_ROWS", sampled)
    rng = random.Random(8)
    rows = [(i // 2, rng.choice([None, "a", "A", "a "]), i % 3, None, (i // 2) % 5, rng.choice([None, 1])) for i in range(40)]
    columns = ["id", "Text", "third", "empty", "fifth", "flag"]
    table = spark.createDataFrame(rows + rows[:5], "id int, Text string, third int, empty date, fifth int, flag int")
    found = dependencies.minimal_rules(table, 3)
    assert {(tuple(d), c) for d, c in found} == _expected(columns, rows, 3) and len(found) == len(_expected(columns, rows, 3))


def test_empty_and_narrow_tables(spark):
    table = spark.createDataFrame([], "a int, b string")
    assert sorted(map(str, dependencies.minimal_rules(table))) == sorted(map(str, [([], "a"), ([], "b"), ([], None)]))
    pairs = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 1)], "a int, b int")
    assert dependencies.discover_dependencies({"t": pairs}).collect() == [("t", ["a", "b"], None)]


def test_rules_broken_all_over_a_table_go_before_all_rows_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "SAMPLE_ROWS", 1)     # refutes nothing
    tried, hold_in = [], dependencies._hold_in
    monkeypatch.setattr(dependencies, "_hold_in", lambda table, rules, share: tried.append((share, set(rules))) or hold_in(table, rules, share))
    table = spark.range(6000).selectExpr("id div 2 as pair", "id % 2 as side", "id div 4 as four")
    found = {(tuple(d), c) for d, c in dependencies.minimal_rules(table)}
    assert found == {(("pair",), "four"), (("pair", "side"), None)}
    assert {r for share, rules in tried if share == 1 for r in rules if r[0]} == {(frozenset(["pair"]), "four")}
