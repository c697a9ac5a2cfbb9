"""Refreshes by table and comma-separated extracts, on small made-up feeds."""

import datetime as dt
import os
import re

import pytest

from cairn.plans import catalog, warehouse
from cairn.schemas import feed_schema
from cairn.sources.feeds import read_feed
from cairn.sources.store import TableStore
from tests.helpers import rows_of

LANDED = dt.datetime(2024, 1, 3)
FEEDS = {
    "crm_cust_info": [(1, "CU1", "", "Le,e", " m", "F", "01-02-2020"), (2, "CU2", 'An"n', None, None, "", "")],
    "crm_prd_info": [(7, "CP-FR-P1", "Frame \\ 46", 5, "M ", "2020-01-01", "")],
    "crm_sales_details": [("SO1", "P1", 1, 20240101, 20240102, 0, 10, 2, 5, LANDED)],
    "erp_cust_az12": [("NASCU1", "1980-01-01", "F")],
    "erp_loca101": [("CU-1", "US")],
    "erp_px_cat_g1v2": [("CP_FR", "Components", "Frames", "Yes")],
}


def _write(spark, folder, feed, rows):
    (spark.createDataFrame(rows, feed_schema(feed)).coalesce(1)
     .write.mode("overwrite").parquet(f"{folder}/{feed}.parquet"))


@pytest.fixture()
def feeds(spark, scratch):
    folder = os.path.join(scratch, "feeds")
    for feed, rows in FEEDS.items():
        _write(spark, folder, feed, rows)
    return folder


def _rebuilt(spark, feeds, root):
    return {r.table_name for r in warehouse.refresh_changed(spark, feeds, root).collect() if r.rebuilt}


def test_only_what_depends_on_a_change_is_rebuilt(spark, scratch, feeds, monkeypatch):
    root = os.path.join(scratch, "wh")
    assert _rebuilt(spark, feeds, root) == set(warehouse.TABLE_ORDER)
    assert _rebuilt(spark, feeds, root) == set()
    _write(spark, feeds, "crm_sales_details", FEEDS["crm_sales_details"] * 2)
    assert _rebuilt(spark, feeds, root) == {"bronze_crm_sales", "silver_sales", "fact_sales"}
    assert TableStore(spark, root).table("fact_sales").count() == 2
    monkeypatch.setitem(warehouse.RULES, "silver_products", 2)
    assert _rebuilt(spark, feeds, root) == {"silver_products", "dim_products", "fact_sales"}


def test_a_faulty_feed_stops_only_its_tables(spark, scratch, feeds):
    root = os.path.join(scratch, "wh")
    warehouse.build_warehouse(spark, feeds, root)
    before = TableStore(spark, root).current()
    _write(spark, feeds, "erp_loca101", [("CU-1", "x" * 51)])
    _write(spark, feeds, "crm_prd_info", FEEDS["crm_prd_info"] * 2)
    with pytest.raises(Exception, match="bronze_erp_locations"):
        warehouse.refresh_changed(spark, feeds, root)
    after = TableStore(spark, root).current()
    assert {t for t in after if after[t]["path"] != before[t]["path"]} == {"bronze_crm_products", "silver_products"}
    store = warehouse.ensure_warehouse(spark, feeds, root, tables=["silver_products"])
    assert store.table("bronze_crm_products").count() == 2


def test_columns_must_match_the_declaration(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"), warehouse.SCHEMAS)
    with pytest.raises(ValueError, match="silver_erp_locations"):
        store.write({"silver_erp_locations": spark.createDataFrame([("CU1", 3)], "cid string, cntry int")})
    assert not store.has("silver_erp_locations")


def test_databases_keep_their_tables(spark, scratch, feeds):
    store = warehouse.ensure_warehouse(spark, feeds, os.path.join(scratch, "wh"))
    for database in ("shop_a", "shop_b"):
        listed = catalog.publish(spark, store, database).collect()
    assert len({r.table_name for r in listed}) == 9
    assert [(r.column_name, r.data_type, r.row_count) for r in listed if r.table_name == "silver_erp_local101"] == [
        ("cid", "string", 1), ("cntry", "string", 1), ("dwh_create_date", "timestamp_ntz", 1)]
    _write(spark, feeds, "crm_sales_details", FEEDS["crm_sales_details"] * 2)
    catalog.publish(spark, warehouse.ensure_warehouse(spark, feeds, os.path.join(scratch, "wh")), "shop_a")
    later = spark.newSession()
    assert [later.table(f"{d}.gold_fact_sales").count() for d in ("shop_a", "shop_b")] == [2, 1]


def test_readers_see_gold_tables_of_one_refresh(spark, scratch, feeds, monkeypatch):
    root, seen = os.path.join(scratch, "wh"), []

    def read():
        if spark.catalog.tableExists("shop_c.gold_fact_sales"):
            seen.append(tuple(spark.table(f"shop_c.gold_{t}").count() for t in ("dim_customers", "dim_products", "fact_sales")))

    def watched(step):
        def run(*args):
            read()
            step(*args)
            read()
        return run

    for name in ("_point", "_add_gold"):
        monkeypatch.setattr(catalog, name, watched(getattr(catalog, name)))
    catalog.publish(spark, warehouse.ensure_warehouse(spark, feeds, root), "shop_c")
    assert seen[-1] == (1, 1, 1) and set(seen) == {(0, 0, 0), (1, 1, 1)}
    _write(spark, feeds, "crm_sales_details", FEEDS["crm_sales_details"] * 2)
    _write(spark, feeds, "erp_loca101", FEEDS["erp_loca101"] * 2)
    catalog.publish(spark, warehouse.ensure_warehouse(spark, feeds, root), "shop_c")
    assert seen[-1] == (2, 1, 4) and set(seen) == {(0, 0, 0), (1, 1, 1), (2, 1, 4)}


def _text_file(folder, feed, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{feed}.csv"), "w", encoding="utf-8", newline="") as file:
        file.write("".join(line + "\r\n" for line in lines))


def test_csv_extracts_load_like_parquet(spark, scratch, feeds):
    folder = os.path.join(scratch, "csv")
    _text_file(folder, "crm_cust_info", "odd header", r"1,CU1,,Le\,e, m,F,01-02-2020", r'2,CU2,An"n,\N,\N,,')
    _text_file(folder, "crm_prd_info", "a,b,c,d,e,f,g", "7,CP-FR-P1,Frame \\\\ 46,5,M ,2020-01-01,")
    _text_file(folder, "crm_sales_details", "a,b", "SO1,P1,1,20240101,20240102,0,10,2,5")
    _text_file(folder, "erp_cust_az12", "cid,bdate,gen", "NASCU1,1980-01-01,F")
    _text_file(folder, "erp_loca101", "cid,cntry", "CU-1,US")
    _text_file(folder, "erp_px_cat_g1v2", "id,cat,subcat,maintenace", "CP_FR,Components,Frames,Yes")
    for feed in FEEDS:
        drop = "landed_at"
        assert rows_of(read_feed(spark, folder, feed, "csv").drop(drop)) == rows_of(read_feed(spark, feeds, feed).drop(drop))
    assert warehouse.build_warehouse(spark, folder, fmt="csv").where("table_name = 'fact_sales'").first().row_count == 1


def test_csv_values_keep_their_line_breaks(spark, scratch):
    # Country names are made up.
    countries = ["a\nb", "a\r\nb", "\r\n\r\n", "c\r", "\\\r\n\\", "x, y", "plain\x01", "\n", "d" * 40]
    breaks = {"each character": r"([,\\\r\n])", "each break": r"(\r\n|[,\\\r\n])"}
    for number, pattern in enumerate(breaks.values()):
        folder = os.path.join(scratch, str(number))
        lines = [f"CU{i}," + re.sub(pattern, r"\\\1", countries[i % len(countries)]) for i in range(60)]
        for part in range(3):
            _text_file(os.path.join(folder, "erp_loca101.csv"), f"part-{part}", "cid\\\r\n,cntry", *lines[part * 20:part * 20 + 20])
        expected = sorted((f"CU{i}", countries[i % len(countries)]) for i in range(60))
        for size in ("128m", "150b"):      # the second parts records between tasks
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            try:
                assert sorted(map(tuple, read_feed(spark, folder, "erp_loca101", "csv").collect())) == expected
            finally:
                spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line", ["CU1", "CU1,US,x", "CU1,US\\", "CU1,a\nb,c"])
def test_broken_csv_lines_fail(spark, scratch, line):
    _text_file(scratch, "erp_loca101", "cid,cntry", "CU2,DE", line)
    with pytest.raises(Exception):
        read_feed(spark, scratch, "erp_loca101", "csv").collect()
