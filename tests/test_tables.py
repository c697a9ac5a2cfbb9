"""Warehouse tables and data-quality checks of a few made-up records, row by row."""

import datetime as dt
import os
import tempfile

import pytest

from cairn.plans import jobs
from cairn.schemas import feed_schema
from tests.helpers import rows_of

LANDED, LOADED, D = dt.datetime(2024, 1, 3), dt.datetime(2025, 1, 1), dt.date
FEEDS = {
    "crm_cust_info": [
        (1, " CU1 ", " Ana ", "Lo", "S ", "F", "05-01-2020"), (1, "CU1", "Anna", "Lo", "M", " f", "06-01-2020"),
        (2, "CU2", "", None, "X", "", ""), (None, "CU2", "B", "C", None, None, "1-2-2021"),
        (3, "CU3", "Cy", " D", "m", "Male", "7-3-2019")],
    "crm_prd_info": [
        (10, "CO-FR-P1", " Frame ", None, "M ", "2020-01-01", "2019-01-01"), (11, "co-fr-p1", "Frame", 7, "r", "2021-01-01", ""),
        (12, "CO-XX-P2", "Odd", -3, None, None, ""), (12, "AC-HE-P3", None, 4, "T", "2022-05-05", "")],
    "crm_sales_details": [
        ("SO1", "P1", 1, 20240105, 20240106, 0, 10, 2, 5, LANDED), ("SO1", "P3", 3, 2024010, 20240106, 20240107, None, 2, -4, LANDED),
        (" SO2", "p3", 2, 20240201, 20240110, 20240107, 9, 0, 4, LANDED), ("SO3", "P1", 99, 20240301, 0, 0, 7, 2, None, LANDED),
        (" ", "PX", 1, 20240301, 0, 0, 5, 1, 5, LANDED)],
    "erp_cust_az12": [("NASCU1", "1980-02-03", "M"), ("cu3", "2999-01-01", " female "), ("nasCU2", "", " "), ("cu9", "", "U"), ("CU9", None, None)],
    "erp_loca101": [("CU-1", "usa"), ("CU-3", " DE "), ("C-U-2", "")],
    "erp_px_cat_g1v2": [("CO_FR", "Components", "Frames ", "Yes"), ("AC_HE", "Accessories", "Helmets", "No")],
}
SO3 = ("SO3", "P1", 99, D(2024, 3, 1), None, None, None, 2, 4)
UNKNOWN_PRODUCT = (None, "PX", 1, D(2024, 3, 1), None, None, 5, 1, 5)
OLD_FRAME = (10, "CO-FR-P1", "Frame", None, "M", D(2020, 1, 1), D(2019, 1, 1))
EXPECTED = {
    "bronze_crm_customers": [
        (1, "CU1", "Ana", "Lo", "S ", "F", D(2020, 1, 5)), (1, "CU1", "Anna", "Lo", "M", " f", D(2020, 1, 6)),
        (2, "CU2", "", None, "X", None, None), (None, "CU2", "B", "C", None, None, D(2021, 2, 1)),
        (3, "CU3", "Cy", "D", "m", "Male", D(2019, 3, 7))],
    "bronze_crm_products": [
        OLD_FRAME, (11, "co-fr-p1", "Frame", 7, "r", D(2021, 1, 1), None), (12, "CO-XX-P2", "Odd", -3, None, None, None),
        (12, "AC-HE-P3", None, 4, "T", D(2022, 5, 5), None)],
    "bronze_crm_sales": [
        ("SO1", "P1", 1, 20240105, 20240106, 0, 10, 2, 5), ("SO1", "P3", 3, 2024010, 20240106, 20240107, None, 2, -4),
        ("SO2", "p3", 2, 20240201, 20240110, 20240107, 9, 0, 4), ("SO3", "P1", 99, 20240301, 0, 0, 7, 2, None),
        (None, "PX", 1, 20240301, 0, 0, 5, 1, 5)],
    "bronze_erp_customers": [("NASCU1", D(1980, 2, 3), "M"), ("cu3", D(2999, 1, 1), "female"), ("nasCU2", None, None), ("cu9", None, "U"),
                             ("CU9", None, None)],
    "bronze_erp_locations": [("CU-1", "usa"), ("CU-3", "DE"), ("C-U-2", None)],
    "bronze_erp_categories": [("CO_FR", "Components", "Frames", "Yes"), ("AC_HE", "Accessories", "Helmets", "No")],
    "silver_customers": [
        (1, "CU1", "Anna", "Lo", "Married", "Female", D(2020, 1, 6), LOADED), (2, "CU2", "", None, "n/a", "n/a", None, LOADED),
        (3, "CU3", "Cy", "D", "Married", "n/a", D(2019, 3, 7), LOADED)],
    "silver_products": [
        (10, "CO_FR", "P1", "Frame", 0, "Mountain", D(2020, 1, 1), D(2020, 12, 31), LOADED),
        (11, "co_fr", "p1", "Frame", 7, "Road", D(2021, 1, 1), None, LOADED), (12, "CO_XX", "P2", "Odd", -3, "n/a", None, None, LOADED),
        (12, "AC_HE", "P3", None, 4, "touring", D(2022, 5, 5), None, LOADED)],
    "silver_sales": [
        ("SO1", "P1", 1, D(2024, 1, 5), D(2024, 1, 6), None, 10, 2, 5, LOADED),
        ("SO1", "P3", 3, None, D(2024, 1, 6), D(2024, 1, 7), 8, 2, None, LOADED),
        ("SO2", "p3", 2, D(2024, 2, 1), D(2024, 1, 10), D(2024, 1, 7), 0, None, 4, LOADED), (*SO3, LOADED), (*UNKNOWN_PRODUCT, LOADED)],
    "silver_erp_customers": [("CU1", D(1980, 2, 3), "Male", LOADED), ("cu3", None, "Female", LOADED), ("CU2", None, "N/A", LOADED),
                             ("cu9", None, "N/A", LOADED), ("CU9", None, "N/A", LOADED)],
    "silver_erp_locations": [("CU1", "United states", LOADED), ("CU3", "Germany", LOADED), ("CU2", "n/a", LOADED)],
    "silver_erp_categories": [("CO_FR", "Components", "Frames", "Yes", LOADED), ("AC_HE", "Accessories", "Helmets", "No", LOADED)],
    "dim_customers": [
        (1, 1, "CU1", "Anna", "Lo", "United states", "Married", "Female", D(1980, 2, 3), D(2020, 1, 6)),
        (2, 2, "CU2", "", None, "n/a", "n/a", "N/A", None, None),
        (3, 3, "CU3", "Cy", "D", "Germany", "Married", "Female", None, D(2019, 3, 7))],
    "dim_products": [(1, 12, "AC_HE", "P3", None, "touring", D(2022, 5, 5), 4, "No", "Helmets"),
                     (2, 11, "co_fr", "p1", "Frame", "Road", D(2021, 1, 1), 7, "Yes", "Frames")],
    "fact_sales": [("SO1", 2, 1, D(2024, 1, 5), D(2024, 1, 6), None, 10, 2, 5), ("SO1", 1, 3, None, D(2024, 1, 6), D(2024, 1, 7), 8, 2, None),
                   ("SO2", 1, 2, D(2024, 2, 1), D(2024, 1, 10), D(2024, 1, 7), 0, None, 4)],
    "check_customer_keys": [(1, 2), (None, 1)],
    "check_first_name_spaces": [(" Ana ",)],
    "check_last_name_spaces": [(" D",)],
    "check_product_ids": [(12, 2)],
    "number_product_versions": [(10, "CO-FR-P1", 1), (11, "co-fr-p1", 2), (12, "CO-XX-P2", 1), (12, "AC-HE-P3", 1)],
    "check_product_cost": [(None, 10, "CO-FR-P1"), (-3, 12, "CO-XX-P2")],
    "check_product_dates": [OLD_FRAME],
    "check_erp_customer_ids": [("CU9", 2)],
    "audit_gender_mapping": [("M", "Male"), ("female", "Female"), ("U", "N/A"), (None, "N/A")],
    "audit_country_mapping": [("usa", "United states", 1), (" DE ", "Germany", 1), ("", "n/a", 1)],
    "audit_gender_sources": [("Female", "Male", "Female"), ("n/a", "N/A", "N/A"), ("n/a", "Female", "Female")],
    "check_fact_integrity": [(*SO3, "customer"), (*UNKNOWN_PRODUCT, "product")],
}


@pytest.fixture(scope="module")
def feeds(spark):
    folder = tempfile.mkdtemp(prefix="cairn-feeds-")
    for feed, rows in FEEDS.items():
        spark.createDataFrame(rows, feed_schema(feed)).write.parquet(os.path.join(folder, f"{feed}.parquet"))
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, feeds, name):
    expected = sorted(EXPECTED[name], key=lambda r: tuple((v is None, type(v).__name__, 0 if v is None else v) for v in r))
    assert rows_of(getattr(jobs, name)(spark, feeds)) == expected


def test_newest_record_of_each_customer_and_of_those_without_id(spark, feeds):
    rows = jobs.review_latest_customers(spark, feeds).select("cst_id", "cst_firstname").collect()
    assert {tuple(r) for r in rows} == {(1, "Anna"), (2, ""), (3, "Cy"), (None, "B")} and len(rows) == 4
