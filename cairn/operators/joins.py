"""Joins of the warehouse model and a size-checked broadcast.

Text keys match ignoring case: both sides are compared in folded form, so
the join stays an equi-join that Spark can hash or sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions import fold
from cairn.schemas import MAX_TEXT_LENGTH

# Bytes one stored text value can take: 50 characters of up to 4 UTF-8 bytes
# each, plus the row format's offset and length word.
_TEXT_BYTES = MAX_TEXT_LENGTH * 4 + 8
# Bytes that a row with a key and one more column takes at least.
_LEAST_ROW_BYTES = 24
_FIXED_BYTES = {T.IntegerType: 8, T.LongType: 8, T.DateType: 8, T.TimestampNTZType: 8,
                T.TimestampType: 8, T.BooleanType: 8, T.DoubleType: 8}


def row_bytes_bound(schema: T.StructType) -> int:
    """Upper bound of one row's size, for tables whose text is length-checked."""
    total = 16
    for field in schema.fields:
        fixed = _FIXED_BYTES.get(type(field.dataType))
        total += fixed if fixed is not None else _TEXT_BYTES
    return total


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes (-1 disables broadcasting)."""
    text = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = text.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def broadcast_if_bounded(df: DataFrame, rows: int | None,
                         limit_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when ``rows`` times the row-size bound fits the limit.

    ``rows`` must be a known row count (for example recorded when the table
    was written).  Without it, or above the limit, the join is left to the
    planner: adaptive execution still switches to a broadcast when the
    shuffled side proves small at run time, and otherwise sorts and merges,
    splitting skewed partitions.
    """
    if rows is None:
        return df
    limit = broadcast_limit(df) if limit_bytes is None else limit_bytes
    if limit < 0:
        return df
    return F.broadcast(df) if rows * row_bytes_bound(df.schema) <= limit else df


def broadcast_or_hash(dimension: DataFrame, rows: int | None) -> DataFrame:
    """``dimension`` marked for the way in which many fact rows are best joined to it.

    A dimension whose row count rules out a broadcast is hashed part by part.  Few of its
    rows share a key, so a part stays small, and the many fact rows needn't be sorted.
    """
    if rows is not None and rows * _LEAST_ROW_BYTES > broadcast_limit(dimension):
        return dimension.hint("shuffle_hash")
    return broadcast_if_bounded(dimension, rows)


def equals_ignoring_case(left: Column, right: Column) -> Column:
    return fold(left) == fold(right)


def integrate_customers(crm: DataFrame, erp: DataFrame, loc: DataFrame) -> DataFrame:
    """CRM customers joined to the ERP master by number, then to locations.

    Inner joins: a customer missing from either ERP table is dropped and
    repeated ERP rows repeat the customer.  Output keeps the CRM columns and
    adds ``erp_cid``, ``bdate``, ``gen``, ``loc_cid`` and ``cntry``.
    """
    e = erp.select(F.col("cid").alias("erp_cid"), "bdate", "gen")
    loc_side = loc.select(F.col("cid").alias("loc_cid"), "cntry")
    joined = crm.join(e, equals_ignoring_case(crm["cst_key"], e["erp_cid"]), "inner")
    return joined.join(loc_side, equals_ignoring_case(joined["erp_cid"], loc_side["loc_cid"]),
                       "inner")


def prefer_source(primary: Column, fallback: Column, unknown: str = "n/a") -> Column:
    """``primary`` unless it equals ``unknown`` ignoring case, else ``fallback``,
    else ``unknown`` when that is NULL."""
    return (F.when(F.lower(primary) != F.lit(unknown.lower()), primary)
            .otherwise(F.coalesce(fallback, F.lit(unknown))))


def attach_categories(products: DataFrame, categories: DataFrame,
                      category_rows: int | None = None) -> DataFrame:
    """Products joined to their subcategory row (inner, id compared ignoring case)."""
    g = broadcast_if_bounded(categories.select("id", "subcat", "maintenace"), category_rows)
    return products.join(g, equals_ignoring_case(products["cat_id"], g["id"]), "inner")


def lookup_dimension_keys(sales: DataFrame, products: DataFrame, customers: DataFrame,
                          product_rows: int | None = None,
                          customer_rows: int | None = None) -> DataFrame:
    """Swap natural keys of sales lines for surrogate keys (inner joins).

    ``sls_prd_key`` matches ``product_number`` ignoring case and
    ``sls_cust_id`` matches ``customer_id``.  Each dimension side is
    broadcast only when its recorded row count proves it small, and hashed when it proves it large.
    """
    p = broadcast_or_hash(products.select("product_key", "product_number"), product_rows)
    c = broadcast_or_hash(customers.select("customer_key", "customer_id"), customer_rows)
    with_product = sales.join(p, equals_ignoring_case(sales["sls_prd_key"], p["product_number"]),
                              "inner")
    return with_product.join(c, with_product["sls_cust_id"] == c["customer_id"], "inner")
