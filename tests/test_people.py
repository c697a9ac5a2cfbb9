"""Matching people, nearest codes, buying sessions and paths between categories; all rows are made up."""

import datetime as dt
import random
from itertools import permutations
from pathlib import Path

from cairn.operators import behaviour, codes, recommend
from cairn.session import shared_dir
from tests.helpers import rows_of

PEOPLE = "cst_id int, cst_firstname string, cst_lastname string, cst_create_date date"
ENTRIES = PEOPLE.replace("cst_id", "entry_id")


def _people(rng, n):
    parts = ["ma", "ro", "ki", "lu", "ste", "van", "dor", "bel", "é", "ost", "tri", "qua"]
    name = lambda: "".join(rng.choices(parts, k=rng.randint(2, 4))).title()
    return [(i, name(), name(), dt.date(2020, 1, 1) + dt.timedelta(rng.randint(0, 1500))) for i in range(1, n)]


def _spoilt(rng, i, first, last, day):
    at = rng.randrange(len(last) - 1)
    swapped = last[:at] + last[at + 1] + last[at] + last[at + 2:]
    return rng.choice([(i, first, last, day), (i, first, last[:at] + last[at + 1:], day), (i, first, swapped, None),
                       (i, first[:at] + "x" + first[at:], last, day), (i, f" {last.upper()}", first, day), (i, first, last, None)])


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_codes_match_a_full_comparison(spark):
    known = ["AB_CD", "AB_CE", "XY_ZZ", "Q", "", "LONGER"]
    unknown = ["AB_CF", "BA_CD", "AC_D", "ZZZZZ", "XYZZ", "q", "AB_CD", *("".join(p) for p in permutations("AB_C", 3))]
    found = codes.nearest_codes(*(spark.createDataFrame([(c,) for c in [*cs, None, cs[0]]], "c string") for cs in (unknown, known)))
    least = {u: min(_edits(u, k) for k in known) for u in unknown}
    assert rows_of(found) == sorted((u, n, tuple(sorted(k for k in known if _edits(u, k) == n))) for u, n in least.items())
    none = codes.nearest_codes(spark.createDataFrame([("A",)], "c string"), spark.createDataFrame([], "c string"))
    assert rows_of(none) == [("A", None, ())]


def test_category_repairs_with_lost_sales(spark):
    current = spark.createDataFrame([("co_PE", "p1", False), ("CO_PE", "P2", False), ("CO_PE", "P2", False), ("CO_FR", "P3", True),
                                     (None, "P4", False)], "cat_id string, prd_key string, category_found boolean")
    sales = spark.createDataFrame([("P1", 5), ("p1", None), ("P2", 7), ("P3", 9), (None, 1)], "sls_prd_key string, sls_sales int")
    categories = spark.createDataFrame([("CO_PD",), ("co_fr",), ("AC_PE",), (None,)], "id string")
    dim = spark.createDataFrame([("p2",), ("P3",)], "product_number string")
    assert rows_of(codes.suggest_category_repairs(current, categories, sales, dim)) == [("CO_PE", 3, 2, 5, 1, ("CO_PD",))]


def test_sessions_end_after_a_longer_pause(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    lines = [(1, day(0), "a", 5), (1, day(0), "a", None), (1, day(30), "b", 2), (1, day(60), "a", 1), (1, day(91), "a", None),
             (1, None, "c", 9), (2, day(5), None, None), (2, day(5), None, None)]
    fact = spark.createDataFrame(lines, "customer_key long, sls_order_dt date, sls_ord_num string, sls_sales int")
    assert rows_of(behaviour.buying_sessions(fact)) == [
        (1, day(0), day(60), 2, 8, None), (1, day(91), day(91), 1, 0, 31), (2, day(5), day(5), 0, 0, None)]


def test_frequent_paths_match_a_plain_search(spark):
    rng = random.Random(2)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    bought = {c: {(day(rng.randint(0, 9)), rng.choice("ABCD")) for _ in range(rng.randint(1, 9))} for c in range(60)}
    rows = [(c, *b) for c, some in bought.items() for b in some]
    purchases = spark.createDataFrame([*rows, *rows[:50], (99, day(0), None)], "customer_key long, date date, category string")

    def follows(some, path):
        last = dt.date.min
        for category in path:
            last = min((d for d, c in some if c == category and d > last), default=None)
            if last is None:
                return False
        return True

    expected, paths = [], [()]
    while paths:
        counts = {(*p, c): sum(follows(some, (*p, c)) for some in bought.values()) for p in paths for c in "ABCD"}
        paths = [p for p, n in counts.items() if n / 61 >= 0.1]
        expected += [(p, len(p), counts[p], round(counts[p] / 61, 9)) for p in paths]
    assert max(n for _, n, *_ in expected) > 2
    assert sorted(rows_of(behaviour.frequent_paths(purchases, 0.1))) == sorted(expected)
    assert behaviour.frequent_paths(purchases.limit(0)).count() == 0


def test_frequent_paths_store_no_row_for_each_path(spark):
    """What is kept between rounds grows with the purchases, not with the many paths that each customer follows."""
    kept = lambda: sum(f.stat().st_size for f in Path(shared_dir(spark)).rglob("*") if f.is_file())
    purchases = spark.range(6000).selectExpr("id % 200 as customer_key", "date_add(date'2024-01-01', int(id div 200)) as date",
                                             "string((id div 200 * 7 + id % 3) % 10) as category")
    before = kept()
    found = behaviour.frequent_paths(purchases.where("date < '2024-01-11'"), 0.2).cache()
    assert found.where("length > 5").count() > 50
    assert kept() - before < 200 * 10 * 20 + 20_000


def test_recommendations_follow_taste(spark):
    """Two groups of made-up customers buy from two ranges of products; what they buy later is hidden from the model."""
    rng = random.Random(3)
    rows = []
    for c in range(200):
        items = rng.sample(range(0, 30) if c % 2 else range(30, 60), 14)
        rows += [(c, i, dt.date(2024, 1 if k < 9 else 8, 1)) for k, i in enumerate(items)]
    purchases = spark.createDataFrame([*rows, (0, 31, None), (500, 1, dt.date(2024, 8, 1))], "customer_key long, item long, date date")
    found = recommend.recommend_products(purchases, "2024-07-01", n=5).collect()
    before = {(c, i) for c, i, d in rows if d.month == 1}
    later = {(c, i) for c, i, d in rows if d.month == 8}
    assert sorted((r.customer_key, r.rank) for r in found) == [(c, k) for c in range(200) for k in range(1, 6)]
    assert all((r.customer_key, r.item) not in before and r.bought == ((r.customer_key, r.item) in later) for r in found)
    assert sum((r.item < 30) == r.customer_key % 2 for r in found) > 0.9 * len(found)
    assert recommend.recommend_products(purchases.where("date is null"), "2024-07-01").count() == 0
