"""Operators checked against brute-force versions on small rows built here."""

import itertools
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from cairn.operators import analytics, basket, sketches
from cairn.operators.sequence import assign_sequence, running_position
from cairn.plans import jobs
from tests.conftest import data_dir


def test_sequence_is_gap_free_and_ordered(spark):
    values = [(i % 7, f"v{i % 5}") for i in range(500)] + [(None, None), (3, None)]
    df = spark.createDataFrame(values, "a int, b string").repartition(5)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    got = assign_sequence(df, order, "k", partitions=6).orderBy("k").collect()
    assert [r.k for r in got] == list(range(1, len(values) + 1))
    key = [((r.a is not None, r.a or 0), (r.b is not None, r.b or "")) for r in got]
    assert key == sorted(key)


def test_running_position(spark):
    rows = [(i, float(v)) for i, v in enumerate([5, 3, 9, 9, 1, 7, 2, 8])]
    df = spark.createDataFrame(rows, "id int, v double")
    got = running_position(df, [F.col("v").desc(), F.col("id").asc()], "v", "pos", "run",
                           total="tot", partitions=3).orderBy("pos").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    running = list(itertools.accumulate(v for _, v in expected))
    assert [r.id for r in got] == [i for i, _ in expected]
    assert [r.run for r in got] == running
    assert all(r.tot == sum(v for _, v in rows) for r in got)


def test_nearest_rank_quantiles(spark):
    data = [(y, t) for y in (2020, 2021, None) for t in range(1, 12 + (y or 0) % 3 * 5)]
    df = spark.createDataFrame(data, "y int, t long")
    got = {r.y: (r.med, r.p9) for r in analytics.nearest_rank_quantiles(
        df, "y", "t", {"med": Fraction(1, 2), "p9": Fraction(9, 10)}).collect()}
    for y in (2020, 2021, None):
        values = sorted(t for yy, t in data if yy == y)
        n = len(values)
        assert got[y] == (values[-(-n // 2) - 1], values[-(-9 * n // 10) - 1])


def _sales(spark, orders):
    rows = [(o, p, 1, None, None, None, 1, 1, 1, None)
            for o, items in orders.items() for p in items]
    return spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id int, "
                                 "sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
                                 "sls_sales int, sls_quant int, sls_price int, x string")


ORDERS = {"o1": ["a", "b", "c"], "o2": ["a", "B"], "o3": ["a", "b", "b"], "o4": ["c", None],
          "o5": ["a", "c"], "o6": ["b", "c", "a"], None: ["a", "b"]}


def _baskets():
    return {o: {p.upper() for p in items if p} for o, items in ORDERS.items() if o}


def test_basket_pairs_brute_force(spark):
    got = {(r.product_a, r.product_b): (r.orders_both, r.orders_a, r.orders_b)
           for r in basket.basket_pairs(_sales(spark, ORDERS), min_orders=2).collect()}
    baskets = _baskets()
    count = Counter(i for b in baskets.values() for i in b)
    expected = {}
    for a, b in itertools.combinations(sorted(count), 2):
        both = sum(1 for items in baskets.values() if {a, b} <= items)
        if both >= 2:
            expected[(a, b)] = (both, count[a], count[b])
    assert got == expected


def test_frequent_itemsets_brute_force(spark):
    got = {tuple(r["items"]): r["orders"]
           for r in basket.frequent_itemsets(_sales(spark, ORDERS), min_support=0.5).collect()}
    baskets = list(_baskets().values())
    items = sorted(set().union(*baskets))
    expected = {}
    for size in range(1, len(items) + 1):
        for combo in itertools.combinations(items, size):
            n = sum(1 for b in baskets if set(combo) <= b)
            if n >= 0.5 * len(baskets):
                expected[combo] = n
    assert got == expected


def test_sketches_close_to_exact(spark):
    rows = [(f"SO{i // 3}", f"p{(i * 7) % 50 if i % 4 else 1}", i % 300, 20200101 + i % 28)
            for i in range(6000)]
    raw = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id int, "
                                "d int")
    sales = raw.select("sls_ord_num", "sls_prd_key", "sls_cust_id",
                       F.to_date(F.col("d").cast("string"), "yyyyMMdd").alias("sls_order_dt"),
                       F.lit(2).alias("sls_sales"))
    top = {r.product_number: r.lines for r in sketches.approx_top_products(sales).collect()}
    counts = Counter(p.upper() for _, p, _, _ in rows)
    total = len(rows)
    for product, n in counts.items():
        if n >= 0.01 * total:
            assert abs(top[product] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert product not in top
    distinct = sketches.approx_distinct_customers_by_month(sales).first().customers
    assert abs(distinct - 300) <= 0.05 * 300


def test_reports_read_only_the_dimensions_they_use(spark):
    feeds = data_dir("sf0.001")
    for job, tables in ((jobs.monthly_sales, ()), (jobs.repeat_purchase_rate, ()), (jobs.new_vs_returning_revenue, ()),
                        (jobs.sales_by_category, ("dim_products",)), (jobs.running_revenue_by_country, ("dim_customers",))):
        read = " ".join(job(spark, feeds).inputFiles())
        assert [t for t in ("dim_customers", "dim_products") if t in read] == list(tables), job.__name__


def test_reports_sum_the_fact_before_they_join(spark):
    """Below each join with a dimension the fact is summed already."""
    feeds = data_dir("sf0.001")
    for job in (jobs.customer_rfm, jobs.customer_revenue_pareto, jobs.sales_by_category, jobs.top_products_per_category,
                jobs.yoy_growth_by_category, jobs.running_revenue_by_country, jobs.sales_by_country_month_pivot):
        plan = job(spark, feeds)._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan or plan.rindex("Aggregate") > plan.index("Join"), job.__name__
    assert "Expand" not in jobs.monthly_sales(spark, feeds)._jdf.queryExecution().optimizedPlan().toString()


def test_large_dimensions_are_hashed_not_sorted(spark):
    """Sorting holds a task's fact rows in memory; hashing holds its part of the dimension only."""
    fact = spark.createDataFrame([(1, 5), (1, 6), (2, 7), (3, 8)], "customer_key long, sls_sales int")
    customers = spark.createDataFrame([(1, "DE"), (2, None)], "customer_key long, country string")
    plan = lambda df: df._jdf.queryExecution().sparkPlan().toString()
    large, small = (analytics.with_dimension(fact, customers, "customer_key", rows) for rows in (10_000_000, 2))
    assert "ShuffledHashJoin" in plan(large) and "BroadcastHashJoin" in plan(small)
    assert sorted(map(tuple, large.collect()), key=str) == sorted(map(tuple, small.collect()), key=str) == [
        (1, 5, "DE"), (1, 6, "DE"), (2, 7, None)]
