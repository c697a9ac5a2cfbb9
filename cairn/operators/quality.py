"""Data-quality checks and audits.

Checks return the offending rows and never stop a load, except
``validate_feeds`` whose rows are the reasons a load would fail.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions import (ERP_GENDER, decode, fold, has_outer_spaces, is_blank,
                             parse_number_date, standardize_country, trim_blank)
from cairn.functions.dates import number_date_present
from cairn.operators.joins import broadcast_if_bounded, integrate_customers, prefer_source
from cairn.operators.windows import latest_per_key
from cairn.plans.bronze import BRONZE_RULES, text_rule
from cairn.plans.silver import clean_sales_columns, customer_recency_order
from cairn.schemas import INT_MAX, INT_MIN, MAX_TEXT_LENGTH


def repeated_keys(df: DataFrame, key: str, out_count: str = "row_count",
                  null_group_always: bool = False, ignore_case: bool = False) -> DataFrame:
    """Keys that occur more than once, with their row counts.

    NULL keys form one group.  ``null_group_always`` reports that group
    even with a single row.  With ``ignore_case`` spellings that differ only
    in case form one group, reported by the smallest spelling.
    """
    if ignore_case:
        grouped = df.groupBy(fold(F.col(key)).alias("_k")).agg(
            F.min(key).alias(key), F.count(F.lit(1)).alias(out_count)).drop("_k")
    else:
        grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias(out_count))
    keep = F.col(out_count) > 1
    if null_group_always:
        keep = keep | F.col(key).isNull()
    return grouped.filter(keep).select(key, out_count)


def check_customer_keys(bronze_customers: DataFrame) -> DataFrame:
    """CRM customer ids that repeat, plus the group of rows without an id."""
    return repeated_keys(bronze_customers, "cst_id", null_group_always=True)


def review_latest_customers(bronze_customers: DataFrame) -> DataFrame:
    """Newest record per customer id (the id-less rows form one group), with ``rn``."""
    return latest_per_key(bronze_customers, ["cst_id"], customer_recency_order(), rank_col="rn")


def check_name_spaces(raw_customers: DataFrame, column: str) -> DataFrame:
    """Raw feed values of ``column`` with leading or trailing spaces."""
    return raw_customers.filter(has_outer_spaces(F.col(column))).select(column)


def check_product_ids(bronze_products: DataFrame) -> DataFrame:
    """Product version ids that occur more than once."""
    return repeated_keys(bronze_products, "prd_id")


def number_product_versions(bronze_products: DataFrame) -> DataFrame:
    """Every product row numbered within its key (ignoring case) by version id."""
    order = [F.col(c).asc_nulls_first() for c in
             ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_date",
              "prd_end_date")]
    w = Window.partitionBy(fold(F.col("prd_key"))).orderBy(*order)
    return bronze_products.select("prd_id", "prd_key",
                                  F.row_number().over(w).cast("long").alias("a"))


def check_product_cost(bronze_products: DataFrame) -> DataFrame:
    """Versions whose cost is negative or missing."""
    return (bronze_products.filter((F.col("prd_cost") < 0) | F.col("prd_cost").isNull())
            .select("prd_cost", "prd_id", "prd_key"))


def check_product_dates(bronze_products: DataFrame) -> DataFrame:
    """Versions whose source end date precedes the start date."""
    return bronze_products.filter(F.col("prd_end_date") < F.col("prd_start_date"))


def check_erp_customer_ids(bronze_erp: DataFrame) -> DataFrame:
    """ERP customer ids (ignoring case, before the prefix is removed) that repeat."""
    return repeated_keys(bronze_erp, "cid", ignore_case=True)


def audit_gender_mapping(bronze_erp: DataFrame) -> DataFrame:
    """Distinct raw ERP gender values (case folded, smallest spelling) and their labels."""
    grouped = bronze_erp.groupBy(fold(F.col("gen")).alias("_k")).agg(F.min("gen").alias("gen_raw"))
    return grouped.select("gen_raw", decode(F.col("gen_raw"), ERP_GENDER, "N/A").alias("gen_clean"))


def audit_gender_sources(silver_crm: DataFrame, silver_erp: DataFrame,
                         silver_loc: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender, integrated gender) over the customer join."""
    joined = integrate_customers(silver_crm, silver_erp, silver_loc)
    return joined.select("cst_gender", "gen",
                         prefer_source(F.col("cst_gender"), F.col("gen")).alias("new_gen")
                         ).distinct()


def audit_country_mapping(raw_locations: DataFrame) -> DataFrame:
    """Distinct raw country values with their standard name and row count."""
    return (raw_locations
            .select(F.col("cntry").alias("cntry_raw"),
                    standardize_country(trim_blank(F.col("cntry"))).alias("cntry_clean"))
            .groupBy("cntry_raw", "cntry_clean").agg(F.count(F.lit(1)).alias("rows")))


SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quant", "sls_price"]


def check_fact_integrity(silver_sales: DataFrame, dim_customers: DataFrame,
                         dim_products: DataFrame, customer_rows: int | None = None,
                         product_rows: int | None = None) -> DataFrame:
    """Cleaned sales lines with no customer or no product in the dimensions.

    A line missing both appears twice, once per ``missing_dimension``.
    """
    lines = silver_sales.select(*SALES_COLUMNS)
    customers = broadcast_if_bounded(dim_customers.select("customer_id"), customer_rows)
    products = broadcast_if_bounded(dim_products.select("product_number"), product_rows)
    no_customer = lines.join(customers, lines["sls_cust_id"] == customers["customer_id"],
                             "left_anti").withColumn("missing_dimension", F.lit("customer"))
    no_product = lines.join(products, fold(lines["sls_prd_key"]) == fold(products["product_number"]),
                            "left_anti").withColumn("missing_dimension", F.lit("product"))
    return no_customer.unionByName(no_product)


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Sets of identical raw sales rows (NULL equal to NULL), with their size."""
    cols = raw_sales.columns
    return (raw_sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def sales_repair_audit(bronze_sales: DataFrame) -> DataFrame:
    """How many lines each silver sales rule changed (one row per rule)."""
    silver_cols = clean_sales_columns(label="sales_repair_audit")
    paired = bronze_sales.select(
        *[F.col(c).alias(f"b_{c}") for c in SALES_COLUMNS],
        *[col.alias(f"s_{name}") for name, col in zip(SALES_COLUMNS, silver_cols)])
    counts = {
        "sales_changed": _differs(F.col("b_sls_sales"), F.col("s_sls_sales")),
        "quantity_changed": _differs(F.col("b_sls_quant"), F.col("s_sls_quant")),
        "price_changed": _differs(F.col("b_sls_price"), F.col("s_sls_price")),
        "order_date_nulled": F.col("b_sls_order_dt").isNotNull() & F.col("s_sls_order_dt").isNull(),
        "ship_date_nulled": F.col("b_sls_ship_dt").isNotNull() & F.col("s_sls_ship_dt").isNull(),
        "due_date_nulled": F.col("b_sls_due_dt").isNotNull() & F.col("s_sls_due_dt").isNull(),
    }
    agg = paired.agg(F.count(F.lit(1)).alias("total_lines"),
                     *[F.count(F.when(cond, 1)).alias(name) for name, cond in counts.items()])
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("line_count"))
                      for name in counts])
    return agg.select(F.inline(rules), "total_lines")


# -- pre-load validation and profiling --------------------------------------

def _violations(feed: str, df: DataFrame) -> DataFrame:
    checks = []
    for name, rule in BRONZE_RULES[feed]:
        raw = F.col(name)
        text_value = raw.cast("string")
        if rule == "int":
            checks.append((name, raw.isNotNull() & ~raw.between(INT_MIN, INT_MAX),
                           text_value, "out_of_range"))
            if name in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
                bad = number_date_present(raw) & parse_number_date(raw, on_error="null").isNull()
                checks.append((name, bad, text_value, "bad_date"))
        elif rule.startswith("date:"):
            text = trim_blank(raw)
            checks.append((name, text.isNotNull() & F.try_to_date(text, rule[5:]).isNull(),
                           raw, "bad_date"))
        elif rule != "drop":
            stored = text_rule(raw, rule)
            checks.append((name, F.char_length(stored) > MAX_TEXT_LENGTH, raw, "too_long"))
    found = F.array(*[F.when(cond, F.struct(F.lit(col).alias("column_name"),
                                           value.alias("value"), F.lit(reason).alias("reason")))
                      for col, cond, value, reason in checks])
    return (df.select(F.explode(F.filter(found, lambda v: v.isNotNull())).alias("v"))
            .select(F.lit(feed).alias("feed"), "v.column_name", "v.value", "v.reason"))


def validate_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every field of every feed row that would make its bronze load fail.

    One scan per feed, no shuffle.  Columns: feed, column_name, value (raw
    text) and reason (too_long, out_of_range or bad_date).
    """
    parts = [_violations(feed, df) for feed, df in feeds.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def profile_columns(df: DataFrame, **text_checks: Callable[[Column], Column]) -> DataFrame:
    """Per column: rows, nulls, texts that pass each of the checks, and distinct values.

    Every column has its own pruned scan, which is combined to counts of
    distinct values before the shuffle.
    """
    parts = []
    for field in df.schema.fields:
        c, n = F.col("value"), F.col("n")
        text = field.dataType.typeName() == "string"
        counts = {"rows": n, "nulls": F.when(c.isNull(), n),
                  **{name: F.when(check(c), n) if text else F.lit(0) for name, check in text_checks.items()}}
        values = df.groupBy(F.col(field.name).alias("value")).agg(F.count("*").alias("n"))
        parts.append(values.agg(
            F.lit(field.name).alias("column_name"),
            *(F.coalesce(F.sum(v), F.lit(0)).cast("long").alias(name) for name, v in counts.items()),
            F.count("value").alias("distinct_values")))
    return reduce(DataFrame.union, parts)


def profile_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and column: rows, NULLs, blanks, padded values and distinct values."""
    parts = [profile_columns(df, blanks=is_blank, padded=lambda c: ~is_blank(c) & has_outer_spaces(c))
             .select(F.lit(feed).alias("feed"), "*") for feed, df in feeds.items()]
    return reduce(DataFrame.union, parts)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: row_count, nulls, empties (texts of length 0) and distinct_values."""
    parts = [profile_columns(df, empties=lambda c: c == "")
             .select(F.lit(table).alias("table_name"), "column_name", F.col("rows").alias("row_count"), "nulls", "empties",
                     "distinct_values") for table, df in tables.items()]
    return reduce(DataFrame.union, parts)


def customer_key_crosswalk(silver_crm: DataFrame, silver_erp: DataFrame, silver_loc: DataFrame,
                           dim_customers: DataFrame) -> DataFrame:
    """Rows per conformed customer number in each source and in the dimension."""
    def per_id(df: DataFrame, col: str, out: str) -> DataFrame:
        return (df.filter(F.col(col).isNotNull())
                .groupBy(F.upper(F.col(col)).alias("customer_number"))
                .agg(F.count(F.lit(1)).alias(out)))

    crm = per_id(silver_crm, "cst_key", "crm_rows")
    erp = per_id(silver_erp, "cid", "erp_rows")
    loc = per_id(silver_loc, "cid", "location_rows")
    dim = per_id(dim_customers, "customer_number", "dim_rows")
    joined = (crm.join(erp, "customer_number", "full_outer")
              .join(loc, "customer_number", "full_outer")
              .join(dim, "customer_number", "left"))
    return joined.select("customer_number",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ("crm_rows", "erp_rows", "location_rows", "dim_rows")])


def current_products(silver_products: DataFrame, silver_categories: DataFrame,
                     category_rows: int | None = None) -> DataFrame:
    """Current product versions flagged by whether their category exists."""
    ids = silver_categories.select(fold(F.col("id")).alias("_id")).filter(
        F.col("_id").isNotNull()).distinct()
    ids = broadcast_if_bounded(ids, category_rows)
    current = silver_products.filter(F.col("prd_end_date").isNull())
    joined = current.join(ids, fold(current["cat_id"]) == ids["_id"], "left")
    return joined.select("prd_id", "cat_id", "prd_key", "prd_nm", "prd_start_date", "prd_cost",
                         F.col("_id").isNotNull().alias("category_found"))
