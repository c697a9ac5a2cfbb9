"""Reports and audits match plain SQL over the tables that they read, on regular and odd tables."""

import duckdb
import pytest

from cairn import reference_sql
from cairn.plans import jobs
from cairn.plans.warehouse import TABLE_ORDER, ensure_warehouse
from tests.conftest import data_dir
from tests.helpers import FEEDS, assert_same_rows, rows_of

STATEMENTS = reference_sql.OVER_FEEDS | reference_sql.OVER_TABLES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    feeds = data_dir(request.param)
    stored = ensure_warehouse(spark, feeds).current()
    files = {feed: f"{feeds}/{feed}.parquet" for feed in FEEDS} | {t: f"{stored[t]['path']}/*.parquet" for t in TABLE_ORDER}
    connection = duckdb.connect()
    for name, path in files.items():
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    connection.execute(f"CREATE VIEW star AS {reference_sql.STAR}")
    yield feeds, connection
    connection.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, tables, name):
    feeds, connection = tables
    assert_same_rows(rows_of(getattr(jobs, name)(spark, feeds)), rows_of(connection.execute(STATEMENTS[name])))
