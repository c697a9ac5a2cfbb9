"""How jobs run whose tables outgrow a task's memory; small rows, told to be many."""

from pyspark.sql import functions as F

from cairn.functions import parse_number_date
from cairn.operators.analytics import revenue_by_country_product_line
from cairn.operators.joins import lookup_dimension_keys
from cairn.sources.feeds import read_feed


def plan_of(df, part: str = "executedPlan") -> str:
    return getattr(df._jdf.queryExecution(), part)().toString()


def test_a_value_is_computed_once_to_be_checked_and_kept(spark):
    numbers = spark.range(20240229, 20240230)
    assert plan_of(numbers.select(parse_number_date(F.col("id"))), "optimizedPlan").count("gettimestamp") == 1
    assert numbers.select(parse_number_date(F.col("id")).cast("string")).first()[0] == "2024-02-29"


def test_fact_lines_are_not_sorted_for_large_dimensions(spark):
    sales = spark.createDataFrame([("ab", 1), ("AB", 2), ("x", 1)], "sls_prd_key string, sls_cust_id int")
    products = spark.createDataFrame([(7, "AB")], "product_key long, product_number string")
    customers = spark.createDataFrame([(8, 1)], "customer_key long, customer_id int")
    found = lookup_dimension_keys(sales, products, customers, product_rows=10**8, customer_rows=10**8)
    assert plan_of(found).count("ShuffledHashJoin") == 2
    assert [tuple(r) for r in found.select("product_key", "customer_key").collect()] == [(7, 8)]


def test_lines_of_an_extract_are_not_shuffled_to_leave_out_headers(spark, scratch):
    (spark.createDataFrame([("a,b",), ("AC_BR,Bikes",)], "value string").coalesce(1)
     .selectExpr("concat(value, if(value = 'a,b', '', ',Road,Yes')) as value").write.option("lineSep", "\r\n").text(f"{scratch}/erp_px_cat_g1v2.csv"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = read_feed(spark, scratch, "erp_px_cat_g1v2", "csv")
        assert "SortMergeJoin" not in plan_of(feed)
        assert [tuple(r) for r in feed.collect()] == [("AC_BR", "Bikes", "Road", "Yes")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_orders_of_a_large_fact_are_counted_in_more_tasks(spark):
    star = spark.createDataFrame([("Germany", "Road", "SO1", 5, 1), ("germany", "Road", "SO1", 7, 2), ("Germany", "Road", "SO2", None, 1)],
                                 "country string, product_line string, sls_ord_num string, sls_sales int, sls_quant int")
    report = revenue_by_country_product_line(star, rows=9_000_000)
    assert "9), REPARTITION_BY_NUM" in plan_of(report)
    assert [tuple(r) for r in report.collect()] == [("Germany", "Road", 12, 4, 2, 3)]
