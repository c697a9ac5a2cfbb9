"""Incremental, resumed and streaming loads end in the same state as a full load."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cairn.plans import incremental, warehouse
from cairn.plans.bronze import bronze_crm_sales
from cairn.plans.silver import silver_sales
from cairn.schemas import feed_schema
from cairn.sources.feeds import read_feed
from cairn.sources.store import TableStore
from cairn.streaming import sales as streams
from cairn.streaming import waiting
from tests.conftest import data_dir
from tests.helpers import rows_of

T0 = dt.datetime(2024, 1, 1, 8, 0)


def _line(i, order_day, landed_days, sales=10, copies=1):
    order = dt.date(2023, 12, 1) + dt.timedelta(days=order_day)
    landed = dt.datetime.combine(order, dt.time(6, 0)) + dt.timedelta(days=landed_days, minutes=i)
    row = (f"SO{i // 2}", f" pn-{i % 3} ", i % 4, int(order.strftime("%Y%m%d")),
           int(order.strftime("%Y%m%d")), 0 if i % 5 == 0 else int(order.strftime("%Y%m%d")),
           sales, 2, None if i % 6 == 0 else 5, landed)
    return [row] * copies


def _feed_rows():
    rows = []
    for i in range(40):
        late = 45 if i % 9 == 0 else 1
        rows += _line(i, i // 2, late, copies=2 if i % 7 == 0 else 1)
    return sorted(rows, key=lambda r: r[-1])


def _write_landing(spark, rows, landing, files):
    size = -(-len(rows) // files)
    for k in range(files):
        part = rows[k * size:(k + 1) * size]
        if part:
            spark.createDataFrame(part, feed_schema("crm_sales_details")).coalesce(1) \
                .write.mode("append").parquet(landing)


def _silver_of(spark, rows):
    feed = spark.createDataFrame(rows, feed_schema("crm_sales_details"))
    return silver_sales(bronze_crm_sales(feed)).drop("dwh_create_date")


def test_stream_silver_sales_restart(spark, scratch):
    rows = _feed_rows()
    landing = os.path.join(scratch, "landing")
    half = len(rows) // 2
    _write_landing(spark, rows[:half], landing, 3)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    streams.stream_silver_sales(spark, landing, out, chk, max_files_per_trigger=1)
    _write_landing(spark, rows[half:], landing, 3)
    result = streams.stream_silver_sales(spark, landing, out, chk, max_files_per_trigger=1)
    got = rows_of(result.drop("landed_at", "dwh_create_date"))
    assert got == rows_of(_silver_of(spark, rows))


def test_stream_dedup_and_daily_revenue(spark, scratch):
    rows = _feed_rows()
    landing = os.path.join(scratch, "landing")
    _write_landing(spark, rows, landing, 5)
    dedup = streams.stream_dedup_sales(spark, landing, os.path.join(scratch, "dedup"),
                                       os.path.join(scratch, "chk"), max_files_per_trigger=2)
    assert rows_of(dedup.drop("landed_at")) == rows_of(_silver_of(spark, sorted(set(rows),
                                                                                key=lambda r: r[-1])))
    daily = streams.stream_daily_revenue(spark, landing, os.path.join(scratch, "daily"),
                                         max_files_per_trigger=2)
    silver = _silver_of(spark, rows).collect()
    expected = {}
    for line, raw in zip(silver, rows):
        day = line.sls_order_dt
        if day is None:
            continue
        rev, n, late = expected.get(day, (0, 0, 0))
        if raw[-1] > dt.datetime.combine(day, dt.time()) + dt.timedelta(days=30):
            late += 1
        else:
            rev, n = rev + (line.sls_sales or 0), n + 1
        expected[day] = (rev, n, late)
    got = {r.order_date: (r.revenue, r.lines, r.late_lines) for r in daily.collect()}
    assert got == expected


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_streams_lose_no_line(spark, scratch, files_per_batch):
    """A future order date and files out of landing order change nothing."""
    rows = _feed_rows() + _line(90, 2500, 1)
    landing = os.path.join(scratch, "landing")
    for part in (rows[-1:], rows[20:-1], rows[:20]):
        _write_landing(spark, part, landing, 1)
    dedup = streams.stream_dedup_sales(spark, landing, os.path.join(scratch, "dedup"),
                                       os.path.join(scratch, "chk"), max_files_per_trigger=files_per_batch)
    assert dedup.count() == len(set(rows))
    daily = streams.stream_daily_revenue(spark, landing, os.path.join(scratch, "daily"),
                                         max_files_per_trigger=files_per_batch)
    assert daily.selectExpr("sum(lines + late_lines)").first()[0] == len(rows)


def test_deduplication_reads_lines_of_the_same_time_only(spark, scratch, monkeypatch):
    """Restarted, with copies in later files; parts of other landing times aren't opened."""
    landing, out, chk = (os.path.join(scratch, d) for d in ("landing", "out", "chk"))
    early, late = _line(1, 0, 1, copies=2) + _line(2, 0, 1), _line(3, 300, 1)
    for part in (early, late, early[1:] + _line(4, 0, 1)):
        _write_landing(spark, part, landing, 1)
        result = streams.stream_dedup_sales(spark, landing, out, chk, max_files_per_trigger=1)
    assert rows_of(result.select("sls_ord_num", "landed_at")) == sorted((r[0], r[-1]) for r in {*early, *late, *_line(4, 0, 1)})
    parts = TableStore(spark, out).history("lines")
    os.rename(parts[1]["path"], parts[1]["path"] + "-away")          # would fail if it were read
    _write_landing(spark, early, landing, 1)
    monkeypatch.setattr(streams, "distinct_sales", lambda *_: None)
    streams.stream_dedup_sales(spark, landing, out, chk)
    assert [r["rows"] for r in TableStore(spark, out).history("lines")] == [2, 1, 1, 0]


def test_early_sales_wait_for_their_customer(spark, scratch):
    """Customers come before, in time, too late or never; a restart between files changes nothing."""
    landing, arrivals, state = (os.path.join(scratch, d) for d in ("landing", "customers", "state"))
    landed = lambda customer, day: ("SO", "P", customer, 0, 0, 0, 5, 1, 5, dt.datetime(2024, 1, day, 12))
    at = lambda month, day: dt.datetime(2024, month, day, 12)
    lines = [landed(1, 10), landed(2, 10), landed(2, 10), landed(3, 1), landed(4, 1), landed(None, 2), landed(5, 3), landed(6, 20)]
    customers = [(1, dt.date(2024, 1, 10)), (2, dt.date(2024, 1, 11)), (3, dt.date(2024, 1, 31)), (4, dt.date(2024, 2, 1)), (6, None)]
    expected = sorted([(1, "on_time", at(1, 10)), *[(2, "waited", dt.datetime(2024, 1, 11))] * 2, (3, "waited", dt.datetime(2024, 1, 31)),
                       (4, "unmatched", at(1, 31)), (None, "unmatched", at(2, 1)), (5, "unmatched", at(2, 2)), (6, "on_time", at(1, 20))], key=str)
    for part in (slice(0, 2), slice(2, 5)):
        spark.createDataFrame(customers[part], "cst_id int, cst_create_date date").coalesce(1).write.mode("append").parquet(arrivals)
    _write_landing(spark, lines, landing, 3)
    columns = "sls_cust_id", "outcome", "released_at"
    for _ in range(2):
        result = waiting.stream_early_sales(spark, landing, arrivals, state, max_files_per_trigger=1)
        assert sorted(map(tuple, result.select(*columns).collect()), key=str) == expected
    query = waiting.stream_early_sales(spark, landing, arrivals, f"{state}-2", delay_days=0, wait_days=5, trigger_interval="1 second")
    query.processAllAvailable()
    query.stop()
    assert TableStore(spark, f"{state}-2/settled").rows("waiting") == 0


def test_stream_timeout_raises(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _write_landing(spark, _feed_rows(), landing, 4)
    with pytest.raises(TimeoutError):
        streams.stream_silver_sales(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "chk"),
                                    max_files_per_trigger=1, timeout=0.01)


def test_streams_keep_running(spark, scratch):
    """With a trigger interval the queries run on and take files that land later."""
    rows, landing = _feed_rows(), os.path.join(scratch, "landing")
    _write_landing(spark, rows[:20], landing, 1)
    out = os.path.join(scratch, "out")
    silver = streams.stream_silver_sales(spark, landing, out, os.path.join(scratch, "chk"), trigger_interval="1 second")
    daily = streams.stream_daily_revenue(spark, landing, os.path.join(scratch, "daily"), trigger_interval="1 second")
    try:
        for query in (silver, *daily):
            query.processAllAvailable()
        _write_landing(spark, rows[20:], landing, 1)
        for query in (silver, *daily):
            query.processAllAvailable()
            assert query.isActive
    finally:
        for query in (silver, *daily):
            query.stop()
    assert spark.read.parquet(out).count() == len(rows)
    result = streams.daily_revenue_result(spark, os.path.join(scratch, "daily"))
    assert result.selectExpr("sum(lines + late_lines)").first()[0] == len(rows)


def test_sales_increments_and_rerun(spark, scratch):
    rows = _feed_rows()
    feed = spark.createDataFrame(rows, feed_schema("crm_sales_details"))
    root = os.path.join(scratch, "inc")
    cutoffs = [rows[10][-1], rows[25][-1], rows[25][-1], rows[-1][-1]]
    for cutoff in cutoffs:
        result = incremental.merge_sales_increment(spark, root, feed, cutoff)
    assert rows_of(result.drop("dwh_create_date")) == rows_of(_silver_of(spark, rows))


def test_upsert_customers(spark, scratch):
    schema = feed_schema("crm_cust_info")
    root = os.path.join(scratch, "customers")
    first = spark.createDataFrame([(1, "CU1", "Ann", "Lee", "S", "F", "01-01-2020"),
                                   (2, "CU2", "Bo", "Ng", "M", "M", "01-01-2021"),
                                   (None, "CUX", "No", "Id", "S", "F", "01-01-2020")], schema)
    incremental.upsert_customers(spark, root, first)
    second = spark.createDataFrame([(1, "CU1", "Ann", "Lee-Ray", "M", "F", "1-6-2021"),
                                    (2, "CU2", "Bo", "Older", "S", "M", "01-01-2019"),
                                    (3, "CU3", "Cy", "Oh", "x", "f", "")], schema)
    incremental.upsert_customers(spark, root, second)
    result = incremental.upsert_customers(spark, root, second)
    got = {r.cst_id: (r.cst_lastname, r.cst_maritial_status, r.cst_gender)
           for r in result.collect()}
    assert got == {1: ("Lee-Ray", "Married", "Female"), 2: ("Ng", "Married", "Male"),
                   3: ("Oh", "n/a", "Female")}


def test_resume_matches_full_refresh(spark, scratch):
    feeds = data_dir("sf0.001")
    root = os.path.join(scratch, "wh")
    stopped = warehouse.Refresh(spark, feeds, root)
    assert stopped.build({}, ["silver_products", "bronze_crm_sales"]) == []
    # A partial folder left by the stopped run must never be read.
    read_feed(spark, feeds, "crm_sales_details").limit(5).write.parquet(
        f"{root}/data/silver_sales/stopped-run-partial")
    resumed = {r.table_name: r.row_count
               for r in warehouse.resume_warehouse_build(spark, feeds, root).collect()}
    full_root = os.path.join(scratch, "full")
    full = {r.table_name: r.row_count
            for r in warehouse.build_warehouse(spark, feeds, full_root).collect()}
    assert resumed == full and len(full) == 15
    store, fresh = TableStore(spark, root), TableStore(spark, full_root)
    for table in ("silver_sales", "fact_sales", "dim_customers"):
        assert rows_of(store.table(table)) == rows_of(fresh.table(table))
    current = store.current()
    assert {t for t, e in current.items() if e["path"] in [s["path"] for s in stopped.entries.values()]} == {
        "bronze_crm_products", "silver_products", "bronze_crm_sales"}


def test_failed_load_keeps_previous_tables(spark, scratch):
    feeds = data_dir("sf0.001")
    root = os.path.join(scratch, "wh")
    warehouse.build_warehouse(spark, feeds, root)
    store = TableStore(spark, root)
    before = store.current()["bronze_crm_customers"]["path"]
    # A feed with a value longer than 50 characters cannot be loaded.
    bad = os.path.join(scratch, "bad_feeds")
    for feed in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
                 "erp_loca101", "erp_px_cat_g1v2"):
        df = read_feed(spark, feeds, feed)
        if feed == "crm_cust_info":
            df = df.withColumn("cst_lastname", F.when(F.col("cst_id") == F.lit(11000),
                                                      F.lit("x" * 60)).otherwise(F.col("cst_lastname")))
        df.write.parquet(f"{bad}/{feed}.parquet")
    try:
        warehouse.build_warehouse(spark, bad, root)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert TableStore(spark, root).current()["bronze_crm_customers"]["path"] == before


def test_tables_are_stored_well_compressed(spark, scratch):
    store = TableStore(spark, scratch)
    store.write({"numbers": spark.range(5)})
    files = [f for f in os.listdir(store.current()["numbers"]["path"]) if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
    assert store.table("numbers").count() == 5
