"""Silver layer: cleaned, conformed tables stamped with the load time.

Every job reads its bronze table and stamps rows with ``dwh_create_date``,
the run's load timestamp.  Only ``silver_customers`` changes the row count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import (CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, decode, fold,
                             null_after, parse_number_date, remove_all, repair_sales_measures,
                             split_product_key, standardize_country, strip_prefix_ci)
from cairn.operators.windows import latest_per_key, rebuild_validity

DEFAULT_AS_OF = "2025-01-01"
DEFAULT_LOAD_TS = "2025-01-01 00:00:00"


def load_ts_lit(load_ts: str | _dt.datetime | None = None) -> Column:
    """A TIMESTAMP_NTZ literal for the run's load time (wall clock, no zone)."""
    value = DEFAULT_LOAD_TS if load_ts is None else load_ts
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_of_lit(as_of: str | _dt.date | None = None) -> Column:
    """A DATE literal for the run's reference day."""
    value = DEFAULT_AS_OF if as_of is None else as_of
    return F.lit(str(value)).cast("date")


# Ordering that picks the newest CRM record of a customer: latest creation date
# first (undated last), then the remaining columns ascending with NULL first.
def customer_recency_order() -> list[Column]:
    return [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in
        ("cst_key", "cst_firstname", "cst_lastname", "cst_maritial_status", "cst_gender")]


def decode_customer_attributes(df: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender to their labels."""
    return (df.withColumn("cst_firstname", F.trim("cst_firstname"))
              .withColumn("cst_lastname", F.trim("cst_lastname"))
              .withColumn("cst_maritial_status",
                          decode(F.col("cst_maritial_status"), MARITAL_STATUS, "n/a"))
              .withColumn("cst_gender", decode(F.col("cst_gender"), CRM_GENDER, "n/a")))


def silver_customers(bronze: DataFrame, load_ts=None) -> DataFrame:
    """Newest record per non-NULL customer id, names trimmed, codes decoded."""
    keyed = bronze.filter(F.col("cst_id").isNotNull())
    latest = latest_per_key(keyed, ["cst_id"], customer_recency_order())
    return decode_customer_attributes(latest).withColumn("dwh_create_date", load_ts_lit(load_ts))


# Order of the versions of one product when validity is rebuilt: start date
# (NULL first), version id, then the remaining source columns.
PRODUCT_ORDER_COLUMNS = ("prd_start_date", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                         "prd_end_date")


def product_version_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in PRODUCT_ORDER_COLUMNS]


def silver_products(bronze: DataFrame, load_ts=None, keep_source_key: bool = False) -> DataFrame:
    """Product versions with split key, default cost, decoded line and rebuilt end dates.

    The end date of a version is the day before the next version of the same
    source key (compared ignoring case) starts; the source end date is
    discarded.  ``keep_source_key`` also returns ``source_key``, the folded
    full key the versions are grouped by, and the bronze ordering columns
    prefixed ``_o_``.
    """
    rebuilt = rebuild_validity(bronze, fold(F.col("prd_key")), product_version_order(),
                               "prd_start_date", "_end")
    cat_id, number = split_product_key(F.col("prd_key"))
    cols = [
        F.col("prd_id"), cat_id.alias("cat_id"), number.alias("prd_key"),
        F.trim("prd_nm").alias("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        decode(F.col("prd_line"), PRODUCT_LINE, "n/a").alias("prd_line"),
        F.col("prd_start_date"), F.col("_end").alias("prd_end_date"),
        load_ts_lit(load_ts).alias("dwh_create_date"),
    ]
    if keep_source_key:
        cols.append(fold(F.col("prd_key")).alias("source_key"))
        cols += [F.col(c).alias(f"_o_{c}") for c in PRODUCT_ORDER_COLUMNS]
    return rebuilt.select(*cols)


def clean_sales_columns(label: str = "silver_sales", on_error: str = "raise") -> list[Column]:
    """Silver sales columns computed from bronze sales columns (dates and repairs)."""
    sales, quant, price = repair_sales_measures(F.col("sls_sales"), F.col("sls_quant"),
                                                F.col("sls_price"), label)
    return [
        F.col("sls_ord_num"), F.col("sls_prd_key"), F.col("sls_cust_id"),
        parse_number_date(F.col("sls_order_dt"), f"{label}.sls_order_dt", on_error)
        .alias("sls_order_dt"),
        parse_number_date(F.col("sls_ship_dt"), f"{label}.sls_ship_dt", on_error)
        .alias("sls_ship_dt"),
        parse_number_date(F.col("sls_due_dt"), f"{label}.sls_due_dt", on_error)
        .alias("sls_due_dt"),
        sales.alias("sls_sales"), quant.alias("sls_quant"), price.alias("sls_price"),
    ]


def silver_sales(bronze: DataFrame, load_ts=None, on_error: str = "raise") -> DataFrame:
    """Sales lines with real dates and repaired measures (no shuffle)."""
    return bronze.select(*clean_sales_columns(on_error=on_error),
                         load_ts_lit(load_ts).alias("dwh_create_date"))


def conform_erp_id(c: Column) -> Column:
    """ERP customer number with one leading NAS (any case) removed."""
    return strip_prefix_ci(c, "NAS")


def conform_location_id(c: Column) -> Column:
    """Location customer number with every dash removed."""
    return remove_all(c, "-")


def silver_erp_customers(bronze: DataFrame, as_of=None, load_ts=None) -> DataFrame:
    """Conformed id, birth dates after ``as_of`` nulled, gender decoded."""
    return bronze.select(
        conform_erp_id(F.col("cid")).alias("cid"),
        null_after(F.col("bdate"), as_of_lit(as_of)).alias("bdate"),
        decode(F.col("gen"), ERP_GENDER, "N/A").alias("gen"),
        load_ts_lit(load_ts).alias("dwh_create_date"))


def silver_erp_locations(bronze: DataFrame, load_ts=None) -> DataFrame:
    """Dashes removed from the id; country names standardised."""
    return bronze.select(
        conform_location_id(F.col("cid")).alias("cid"),
        standardize_country(F.col("cntry")).alias("cntry"),
        load_ts_lit(load_ts).alias("dwh_create_date"))


def silver_erp_categories(bronze: DataFrame, load_ts=None) -> DataFrame:
    """Categories copied unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenace",
                         load_ts_lit(load_ts).alias("dwh_create_date"))
