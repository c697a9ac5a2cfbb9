"""The stored revenue summary after changes equals one built anew; all rows are made up."""

import datetime as dt
import os

import pytest

from cairn.plans import summary
from cairn.schemas import GOLD_DDL, feed_schema
from cairn.sources.store import TableStore
from tests.helpers import rows_of

LANDED = dt.datetime(2024, 1, 3)


def _line(customer, day, sales, product="P1"):
    return ("SO1", product, customer, day, day, day, sales, 1, sales, LANDED)


@pytest.fixture()
def warehouse(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "warehouse"))
    customers = [(k, k, f"CU{k}", "", "", c, "", "", None, None) for k, c in ((1, "germany"), (2, "Germany"), (3, None), (4, "France"))]
    product = [(1, 1, "CO_FR", "P1", "", "", None, 1, "", "")]
    store.write({"dim_customers": spark.createDataFrame(customers, GOLD_DDL["dim_customers"]),
                 "dim_products": spark.createDataFrame(product, GOLD_DDL["dim_products"])})
    return store


def test_changes_give_the_same_as_a_new_summary(spark, scratch, warehouse):
    lines = lambda *rows: spark.createDataFrame(list(rows), feed_schema("crm_sales_details"))
    kept = [_line(1, 20240105, 10), _line(2, 20240120, 5), _line(3, 0, 7), _line(9, 20240105, 99)]
    wrong, right, late = _line(4, 20240110, 20), _line(1, 20240110, 21), _line(2, 20240201, 3)
    stored = TableStore(spark, os.path.join(scratch, "summary"))
    assert summary.apply_changes(stored, warehouse, "start", lines(*kept, wrong))
    assert summary.apply_changes(stored, warehouse, "more", lines(right, late), lines(wrong))
    assert not summary.apply_changes(stored, warehouse, "more", lines(right, late), lines(wrong))
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert rows_of(summary.compare_with_start(TableStore(spark, stored.root))) == rows_of(spark.createDataFrame(
        [("Germany", january, 3, 36, 2, 15), ("Germany", february, 1, 3, 1, 0), (None, None, 1, 7, 1, 7)],
        "a string, b date, c long, d long, e long, f long"))
    anew = TableStore(spark, os.path.join(scratch, "anew"))
    summary.apply_changes(anew, warehouse, "all", lines(*kept, right, late))
    assert rows_of(summary.read_summary(anew)) == rows_of(summary.read_summary(stored))


def test_a_failed_change_can_be_applied_again(spark, scratch, warehouse):
    stored = TableStore(spark, os.path.join(scratch, "summary"))
    bad = spark.createDataFrame([_line(1, 20240105, 2 ** 40)], feed_schema("crm_sales_details"))
    with pytest.raises(Exception):
        summary.apply_changes(stored, warehouse, "start", bad)
    good = spark.createDataFrame([_line(1, 20240105, 4)], feed_schema("crm_sales_details"))
    assert summary.apply_changes(stored, warehouse, "start", good)
    assert summary.read_summary(stored).first().revenue == 4
