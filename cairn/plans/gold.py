"""Gold layer: customer and product dimensions and the sales fact.

Surrogate keys are positions 1..N in a stated order, so any change to a
dimension renumbers it; the fact is therefore always rebuilt together with
both dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.joins import (attach_categories, integrate_customers,
                                   lookup_dimension_keys, prefer_source)
from cairn.operators.sequence import assign_sequence
from cairn.schemas import GOLD_DDL, column_names

CUSTOMER_COLUMNS = column_names(GOLD_DDL["dim_customers"])
PRODUCT_COLUMNS = column_names(GOLD_DDL["dim_products"])
FACT_COLUMNS = column_names(GOLD_DDL["fact_sales"])


def customer_attributes(crm: DataFrame, erp: DataFrame, loc: DataFrame) -> DataFrame:
    """Integrated customer rows with gold column names, before numbering."""
    joined = integrate_customers(crm, erp, loc)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_maritial_status").alias("marital_status"),
        prefer_source(F.col("cst_gender"), F.col("gen")).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(crm: DataFrame, erp: DataFrame, loc: DataFrame,
                  partitions: int | None = None) -> DataFrame:
    """Customer dimension keyed 1..N by customer id, then every other column."""
    rows = customer_attributes(crm, erp, loc)
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS[1:]]
    return assign_sequence(rows, order, "customer_key", partitions=partitions) \
        .select(*CUSTOMER_COLUMNS)


def current_product_versions(products: DataFrame) -> DataFrame:
    """Versions whose rebuilt end date is open."""
    return products.filter(F.col("prd_end_date").isNull())


def dim_products(products: DataFrame, categories: DataFrame, category_rows: int | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Current product versions with subcategory and maintenance flag, keyed 1..N
    by product number, start date, product id, then the other columns."""
    joined = attach_categories(current_product_versions(products), categories, category_rows)
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_date").alias("product_start_date"),
        F.col("prd_cost").alias("product_cost"),
        F.col("maintenace").alias("product_maintenance"),
        F.col("subcat").alias("subproduct_category"),
    )
    first = ["product_number", "product_start_date", "product_id"]
    rest = [c for c in PRODUCT_COLUMNS[1:] if c not in first]
    order = [F.col(c).asc_nulls_first() for c in first + rest]
    return assign_sequence(rows, order, "product_key", partitions=partitions) \
        .select(*PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               product_rows: int | None = None, customer_rows: int | None = None) -> DataFrame:
    """Sales lines with surrogate keys of the current product and the customer."""
    joined = lookup_dimension_keys(sales, products, customers, product_rows, customer_rows)
    return joined.select(*FACT_COLUMNS)
