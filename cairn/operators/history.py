"""Record histories: type-2 customer versions, product cost changes and
point-in-time matching of sales lines to product versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions import fold
from cairn.operators.joins import broadcast_if_bounded
from cairn.operators.quality import SALES_COLUMNS
from cairn.plans.silver import PRODUCT_ORDER_COLUMNS, decode_customer_attributes

_CUSTOMER_ATTRS = ["cst_key", "cst_firstname", "cst_lastname", "cst_maritial_status",
                   "cst_gender"]


def customer_history_scd2(bronze_customers: DataFrame) -> DataFrame:
    """Type-2 history: one row per distinct dated record version of each customer.

    Versions are ordered by creation date, then the other columns; each is
    valid until the day before the next one starts, the last is current.
    """
    records = (bronze_customers
               .filter(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
               .distinct())
    order = [F.col("cst_create_date").asc()] + [F.col(c).asc_nulls_first() for c in _CUSTOMER_ATTRS]
    w = Window.partitionBy("cst_id").orderBy(*order)
    versions = (records
                .withColumn("version", F.row_number().over(w).cast("int"))
                .withColumn("_next", F.lead("cst_create_date").over(w))
                .withColumn("_has_next", F.lead(F.lit(1)).over(w).isNotNull()))
    decoded = decode_customer_attributes(versions)
    return decoded.select(
        "cst_id", "version", F.col("cst_create_date").alias("valid_from"),
        F.date_sub("_next", 1).alias("valid_to"), (~F.col("_has_next")).alias("is_current"),
        *_CUSTOMER_ATTRS)


def product_cost_changes(silver_products_with_source: DataFrame) -> DataFrame:
    """Cost change between consecutive versions of each source product key.

    Expects silver products with ``source_key`` and the bronze ordering
    columns, as returned by ``silver_products(..., keep_source_key=True)``.
    """
    df = silver_products_with_source
    w = Window.partitionBy("source_key").orderBy(
        *[F.col(f"_o_{c}").asc_nulls_first() for c in PRODUCT_ORDER_COLUMNS])
    with_prev = (df.withColumn("prev_cost", F.lag("prd_cost").over(w))
                 .withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull()))
    change = F.col("prd_cost") - F.col("prev_cost")
    return (with_prev.filter(F.col("_has_prev"))
            .select("prd_id", "cat_id", "prd_key", "prd_start_date", "prev_cost", "prd_cost",
                    change.cast("int").alias("cost_change"),
                    F.when(F.col("prev_cost") != 0, change / F.col("prev_cost"))
                    .cast("double").alias("pct_change")))


def sales_at_version_cost(silver_sales: DataFrame, silver_products: DataFrame,
                          product_rows: int | None = None) -> DataFrame:
    """Each sales line with the product version in force on its order date.

    A range join expressed as an equi-join on the folded product number plus
    a date-range condition (left outer: unmatched and undated lines stay,
    with NULL version columns).  ``margin`` is sales minus quantity times
    the version's cost.
    """
    versions = broadcast_if_bounded(
        silver_products.select(fold(F.col("prd_key")).alias("_pk"), "prd_id", "cat_id",
                               F.col("prd_cost").alias("unit_cost"),
                               F.col("prd_start_date").alias("_start"),
                               F.col("prd_end_date").alias("_end")),
        product_rows)
    lines = silver_sales.select(*SALES_COLUMNS)
    cond = ((fold(lines["sls_prd_key"]) == versions["_pk"]) &
            (versions["_start"] <= lines["sls_order_dt"]) &
            (versions["_end"].isNull() | (lines["sls_order_dt"] <= versions["_end"])))
    joined = lines.join(versions, cond, "left")
    margin = (F.col("sls_sales").cast("long") -
              F.col("sls_quant").cast("long") * F.col("unit_cost").cast("long"))
    return joined.select(*SALES_COLUMNS, "prd_id", "cat_id", "unit_cost",
                         margin.alias("margin"))
