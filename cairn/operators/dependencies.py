"""Which columns identify a row, and which determine others, in tables that declare no keys.

Sets of columns are tried from small to large.  Two rows that agree in a set but
not in another column refute a rule for good, wherever they are found; a bounded
sample, rich in rows that agree in some column, refutes most rules at once.
What is left is tried on a part of the table that holds whole groups of rows that
agree, and what stands there is proved or refuted over all rows; all sets of one
size go in a single job.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows sampled for each column.
SAMPLE_ROWS = 5000
#: What is left is tried on one of so many parts of the table, then on a larger one, last on all rows.
_SHARES = (64, 8, 1)
Rule = tuple[frozenset[str], str]


def _sample(table: DataFrame) -> dict[str, np.ndarray]:
    """Each column of the sample as numbers that are equal where values are (NULLs too)."""
    parts = [table.orderBy(F.xxhash64(c), F.xxhash64(*table.columns)).limit(SAMPLE_ROWS) for c in table.columns]
    rows = reduce(DataFrame.union, parts).toPandas()
    return {c: rows[c].factorize()[0] for c in table.columns}


def _refuted(sample: dict[str, np.ndarray], columns: frozenset[str], other: str) -> bool:
    group = np.zeros(len(sample[other]), np.int64)
    for c in columns:
        group = np.unique(group * (len(group) + 1) + sample[c], return_inverse=True)[1]
    groups = int(group.max(initial=-1)) + 1
    return len(np.unique(group * (len(group) + 1) + sample[other])) > groups


def _hold(table: DataFrame, rules: Iterable[Rule]) -> set[Rule]:
    """The rules that no two rows of the table break; all but a few false ones go before all rows are grouped."""
    for share in _SHARES:
        rules = _hold_in(table, rules, share)
    return set(rules)


def _hold_in(table: DataFrame, rules: Iterable[Rule], share: int) -> set[Rule]:
    """The rules that hold in one of ``share`` parts, each with all rows that agree in the set, or in all rows if that is 1."""
    by_set: dict[frozenset[str], list[str]] = {}
    for columns, other in rules:
        by_set.setdefault(columns, []).append(other)
    if not by_set:
        return set()
    value = lambda c: F.struct(F.col(c))        # a struct compares NULL like a value
    checks = []
    for number, (columns, others) in enumerate(by_set.items()):
        single = [F.min(value(c)).eqNullSafe(F.max(value(c))).alias(f"_{i}") for i, c in enumerate(others)]
        rows = table.where(F.xxhash64(*sorted(columns)) % share == 0) if columns and share > 1 else table
        each = rows.groupBy(*sorted(columns)).agg(*single)
        checks.append(each.agg(F.array(*(F.coalesce(F.bool_and(f"_{i}"), F.lit(True)) for i in range(len(others)))).alias("ok"))
                      .select(F.lit(number).alias("number"), "ok"))
    sets = list(by_set.items())
    return {(sets[r.number][0], other) for r in reduce(DataFrame.union, checks).collect()
            for other, ok in zip(sets[r.number][1], r.ok) if ok}


def minimal_rules(table: DataFrame, max_columns: int = 3) -> list[tuple[list[str], str | None]]:
    """Minimal (determinant, dependent) of a table; the dependent of a key is None.

    A set of columns determines another column if no two rows agree in the set
    but not in that column, and is a key if it determines all others.  Minimal
    means that no part of the set will do.  NULL equals NULL, and text is
    compared exactly.  All sets of up to ``max_columns`` columns are covered.
    """
    sample, found = _sample(table), set()

    def determines(columns: frozenset[str], other: str) -> bool:
        return any(part <= columns for part, c in found if c == other)

    def idle(columns: frozenset[str]) -> bool:
        """Whether one of the columns follows from the others, so that the set determines no more than they do."""
        return any(determines(columns - {c}, c) for c in columns)

    sizes = range(min(max_columns, len(table.columns)) + 1)
    sets = {n: [frozenset(s) for s in combinations(table.columns, n)] for n in sizes}
    for n in sizes:
        found |= _hold(table, [(s, c) for s in sets[n] if not idle(s) for c in table.columns
                               if c not in s and not determines(s, c) and not _refuted(sample, s, c)])
    keys: list[frozenset[str]] = []
    for s in (s for n in sizes for s in sets[n]):
        if not any(k <= s for k in keys) and all(c in s or determines(s, c) for c in table.columns):
            keys.append(s)
    return [(sorted(s), c) for s, c in found] + [(sorted(k), None) for k in keys]


def discover_dependencies(tables: dict[str, DataFrame], max_columns: int = 3) -> DataFrame:
    """table_name, determinant and dependent of every minimal rule of the tables."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, *rule) for name, table in tables.items() for rule in minimal_rules(table, max_columns)]
    return spark.createDataFrame(rows, "table_name string, determinant array<string>, dependent string")
