"""Column expressions on small rows built here, including odd values."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cairn.functions import (CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, decode,
                             parse_number_date, parse_text_date, repair_sales_measures,
                             split_product_key, standardize_country, strip_prefix_ci)
from cairn.operators.joins import prefer_source
from cairn.session import shared_dir

# (sales, quantity, price) in and out.
REPAIRS = [
    ((20, 2, 10), (20, 2, 10)),
    ((25, 2, 10), (20, 2, 10)),
    ((-20, 2, 10), (20, 2, 10)),
    ((None, 2, 10), (None, 2, 10)),
    ((20, 2, None), (None, 2, 10)),
    ((20, 2, -10), (20, 2, 10)),
    ((30, 2, -10), (20, 2, 15)),
    ((None, 2, -10), (20, 2, None)),
    ((20, 2, 0), (0, 2, 0)),
    ((20, 0, 10), (0, None, 10)),
    ((20, 0, None), (None, None, None)),
    ((20, None, 10), (20, None, 10)),
    ((5, 2, None), (None, 2, 3)),
    ((-5, 2, None), (None, 2, -3)),
]


def test_sales_repair(spark):
    df = spark.createDataFrame([r[0] for r in REPAIRS], "s int, q int, p int")
    s, q, p = repair_sales_measures(F.col("s"), F.col("q"), F.col("p"))
    got = [tuple(r) for r in df.select(s, q, p).collect()]
    assert got == [r[1] for r in REPAIRS]


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_decode_mappings(spark):
    df = one_column(spark, [" f", "Male", None, "m ", "s", "female ", "U", "T", "x"])
    rows = df.select(decode(F.col("v"), CRM_GENDER, "n/a").alias("crm"),
                     decode(F.col("v"), ERP_GENDER, "N/A").alias("erp"),
                     decode(F.col("v"), MARITAL_STATUS, "n/a").alias("ms"),
                     decode(F.col("v"), PRODUCT_LINE, "n/a").alias("line")).collect()
    assert [r.crm for r in rows] == ["Female", "n/a", "n/a", "Male", "n/a", "n/a", "n/a", "n/a",
                                     "n/a"]
    assert [r.erp for r in rows] == ["Female", "Male", "N/A", "Male", "N/A", "Female", "N/A",
                                     "N/A", "N/A"]
    assert [r.ms for r in rows] == ["n/a", "n/a", "n/a", "Married", "Single", "n/a", "n/a", "n/a",
                                    "n/a"]
    assert [r.line for r in rows] == ["n/a", "n/a", "n/a", "Mountain", "other sales", "n/a",
                                      "n/a", "touring", "n/a"]


def test_country_and_keys(spark):
    df = one_column(spark, ["USA", " de ", "United States", " ", None, "us", "France "])
    got = [r[0] for r in df.select(standardize_country(F.col("v"))).collect()]
    assert got == ["United states", "Germany", "United States", "n/a", "n/a", "United states",
                   "France"]
    ids = one_column(spark, ["NASCU1", "nasCU1", "CUNAS1", "NASNAS1", None])
    assert [r[0] for r in ids.select(strip_prefix_ci(F.col("v"), "NAS")).collect()] == \
        ["CU1", "CU1", "CUNAS1", "NAS1", None]
    keys = one_column(spark, ["AA-BB-PN-7", "AA-BB", None])
    cat, number = split_product_key(F.col("v"))
    assert [tuple(r) for r in keys.select(cat, number).collect()] == \
        [("AA_BB", "PN-7"), ("AA_BB", ""), (None, None)]


def test_dates(spark):
    df = one_column(spark, ["05-03-2021", "5-3-2021", " ", None])
    got = [r[0] for r in df.select(parse_text_date(F.col("v"), "d-M-yyyy")).collect()]
    assert got == [dt.date(2021, 3, 5), dt.date(2021, 3, 5), None, None]
    nums = one_column(spark, [20240229, 0, 5489, None, -1234567], "bigint")
    got = [r[0] for r in nums.select(parse_number_date(F.col("v"))).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None]
    bad = one_column(spark, [20110230], "bigint")
    with pytest.raises(PySparkException):
        bad.select(parse_number_date(F.col("v"))).collect()
    assert bad.select(parse_number_date(F.col("v"), on_error="null")).first()[0] is None


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", "N/A"),
                                ("N/A", None)], "a string, b string")
    got = [r[0] for r in df.select(prefer_source(F.col("a"), F.col("b"))).collect()]
    assert got == ["Male", "Female", "N/A", "n/a"]


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError):
        shared_dir(SimpleNamespace(conf={}, sparkContext=context))
