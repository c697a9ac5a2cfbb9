"""Comparison helpers: results as sorted multisets of plain Python rows."""

from __future__ import annotations

import datetime as dt
import math

FEEDS = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loca101",
         "erp_px_cat_g1v2"]


def _plain(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_plain(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of(result) -> list[tuple]:
    """Sorted rows of a DataFrame or of an executed DuckDB query."""
    rows = result.collect() if hasattr(result, "collect") else result.fetchall()
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row {a} != {e}"
