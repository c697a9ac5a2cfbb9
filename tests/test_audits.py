"""Checks, profiles and history on small made-up rows, with literal results."""

import datetime as dt
import os

from cairn.operators import analytics, basket, history, quality, sketches
from cairn.plans import jobs, silver, warehouse
from cairn.plans.bronze import bronze_crm_products
from cairn.schemas import SILVER_DDL, feed_schema
from tests.conftest import data_dir
from tests.helpers import rows_of


def test_validation_lists_what_would_fail(spark):
    customers = spark.createDataFrame([
        (1, "CU1", "Ann", "Lee", "S", "F", "01-01-2020"),
        (2 ** 31, "CU2", "x" * 51, "Ng", "M", "M", "2020-01-01")], feed_schema("crm_cust_info"))
    sales = spark.createDataFrame([("SO1", "P1", 1, 20241301, 0, 123, 1, 1, 1, dt.datetime(2024, 1, 1))],
                                  feed_schema("crm_sales_details"))
    found = quality.validate_feeds({"crm_cust_info": customers, "crm_sales_details": sales})
    assert rows_of(found) == [
        ("crm_cust_info", "cst_create_date", "2020-01-01", "bad_date"),
        ("crm_cust_info", "cst_firstname", "x" * 51, "too_long"),
        ("crm_cust_info", "cst_id", "2147483648", "out_of_range"),
        ("crm_sales_details", "sls_order_dt", "20241301", "bad_date")]


def test_profile_counts_and_plan(spark):
    rows = [("CU1", "US"), ("CU1", " US"), (None, ""), ("cu1", "  "), ("CU2", None)]
    profile = quality.profile_feeds({"erp_loca101": spark.createDataFrame(rows, feed_schema("erp_loca101"))})
    assert rows_of(profile) == [("erp_loca101", "cid", 5, 1, 0, 0, 3), ("erp_loca101", "cntry", 5, 1, 2, 1, 4)]
    assert "Expand" not in profile._jdf.queryExecution().toString()
    empty = quality.profile_feeds({"erp_loca101": spark.createDataFrame([], feed_schema("erp_loca101"))})
    assert {r[2:] for r in rows_of(empty)} == {(0, 0, 0, 0, 0)}


def test_cost_changes_between_versions(spark):
    products = spark.createDataFrame([
        (1, "CP-FR-P1", "Frame", 10, "M", "2020-01-01", ""), (2, "CP-FR-P1", "Frame", 15, "M", "2021-01-01", ""),
        (3, "CP-FR-P1", "Frame", None, "M", "2022-01-01", ""), (4, "CP-FR-P1", "Frame", 5, "M", "2023-01-01", ""),
        (5, "CP-FR-P2", "Other", 5, "M", "2023-01-01", "")], feed_schema("crm_prd_info"))
    versions = silver.silver_products(bronze_crm_products(products), keep_source_key=True)
    changes = history.product_cost_changes(versions).select("prd_id", "prev_cost", "prd_cost", "cost_change", "pct_change")
    assert rows_of(changes) == [(2, 10, 15, 5, 0.5), (3, 15, 0, -15, -1.0), (4, 0, 5, 5, None)]


def _sales(spark, rows):
    """Silver sales lines from (order, product, order date, ship date, due date, sales)."""
    full = [(o, p, 1, a, b, c, v, 1, v, None) for o, p, a, b, c, v in rows]
    return spark.createDataFrame(full, SILVER_DDL["crm_sales_details"])


def test_approximate_quantiles_are_order_totals_of_near_rank(spark):
    day = dt.date(2024, 1, 1)
    lines = [(f"SO{i}", "P", day, day, day, i) for i in range(1, 1001)] + [("SO1000", "P", None, day, day, None)]
    (row,) = sketches.approx_order_value_quantiles(_sales(spark, lines)).collect()
    assert (row.order_year, row.orders) == (2024, 1000)
    for p, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert (p - 0.01) * 1000 <= value <= (p + 0.01) * 1000


def test_order_values_with_many_equal_totals(spark):
    day = dt.date(2024, 1, 1)
    lines = [(f"SO{i}", "P", day, day, day, 7 if i < 60 else i) for i in range(100)]
    assert rows_of(analytics.order_value_stats(_sales(spark, lines))) == [
        (2024, 100, 420 + sum(range(60, 100)), (420 + sum(range(60, 100))) / 100, 7, 89)]


def test_backlog_days(spark):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 4)
    lines = [("SO1", "P", first, last, dt.date(2024, 1, 2), 5), ("SO1", "Q", first, dt.date(2024, 1, 2), None, None),
             (None, "P", dt.date(2024, 1, 7), dt.date(2024, 1, 8), None, 2), ("SO2", "P", first, first, first, 9),
             ("SO3", "P", None, last, None, 9)]
    assert rows_of(analytics.order_backlog(_sales(spark, lines))) == [
        (dt.date(2024, 1, 1), 2, 1, 5, 0), (dt.date(2024, 1, 2), 1, 1, 5, 0), (dt.date(2024, 1, 3), 1, 1, 5, 1),
        (dt.date(2024, 1, 7), 1, 0, 2, 0)]


def test_basket_pairs_are_ordered_and_distinct(spark):
    lines = [(f"SO{i}", p, None, None, None, 1) for i in range(3) for p in ("b", "A", "a", "C")]
    pairs = basket.basket_pairs(_sales(spark, lines)).select("product_a", "product_b", "orders_both")
    assert rows_of(pairs) == [("A", "B", 3), ("A", "C", 3), ("B", "C", 3)]


def test_gold_is_rebuilt_together_and_read_by_sql(spark, scratch):
    feeds, root = data_dir("sf0.001"), os.path.join(scratch, "wh")
    warehouse.build_warehouse(spark, feeds, root)
    before = warehouse.ensure_warehouse(spark, feeds, root).current()
    counts = {r.table_name: r.row_count for r in warehouse.refresh_gold(spark, feeds, root).collect()}
    after = warehouse.ensure_warehouse(spark, feeds, root).current()
    assert {t for t in after if after[t]["path"] != before[t]["path"]} == set(warehouse.GOLD_TABLES) == set(counts)
    assert {t: spark.table(f"gold_{t}").count() for t in counts} == counts


def test_increments_of_an_empty_feed(spark, scratch):
    spark.createDataFrame([], feed_schema("crm_sales_details")).write.parquet(f"{scratch}/crm_sales_details.parquet")
    assert jobs.merge_sales_increment(spark, scratch).count() == 0
