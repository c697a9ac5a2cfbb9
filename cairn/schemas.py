"""Fixed schemas of the six feeds and of the bronze, silver and gold tables.

Feeds are bound by position.  The Parquet extracts carry the types in
``FEED_COLUMNS``; the fields of a CSV extract are coerced to the same types.  Schemas are never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feed columns in file order with their extract types.
FEED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "crm_cust_info": [
        ("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"),
        ("cst_lastname", "string"), ("cst_maritial_status", "string"),
        ("cst_gender", "string"), ("cst_create_date", "string"),
    ],
    "crm_prd_info": [
        ("prd_id", "bigint"), ("prd_key", "string"), ("prd_nm", "string"),
        ("prd_cost", "bigint"), ("prd_line", "string"),
        ("prd_start_date", "string"), ("prd_end_date", "string"),
    ],
    "crm_sales_details": [
        ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
        ("sls_order_dt", "bigint"), ("sls_ship_dt", "bigint"), ("sls_due_dt", "bigint"),
        ("sls_sales", "bigint"), ("sls_quant", "bigint"), ("sls_price", "bigint"),
        ("landed_at", "timestamp_ntz"),
    ],
    "erp_cust_az12": [("cid", "string"), ("bdate", "string"), ("gen", "string")],
    "erp_loca101": [("cid", "string"), ("cntry", "string")],
    "erp_px_cat_g1v2": [
        ("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenace", "string"),
    ],
}

FEED_NAMES = list(FEED_COLUMNS)

# Longest text a warehouse column holds (VARCHAR(50) in the source system).
MAX_TEXT_LENGTH = 50
INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1

BRONZE_DDL = {
    "crm_cust_info": "cst_id int, cst_key string, cst_firstname string, cst_lastname string, "
                     "cst_maritial_status string, cst_gender string, cst_create_date date",
    "crm_prd_info": "prd_id int, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                    "prd_start_date date, prd_end_date date",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id int, "
                         "sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, "
                         "sls_quant int, sls_price int",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loca101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenace string",
}

SILVER_DDL = {
    "crm_cust_info": BRONZE_DDL["crm_cust_info"] + ", dwh_create_date timestamp_ntz",
    "crm_prd_info": "prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost int, "
                    "prd_line string, prd_start_date date, prd_end_date date, "
                    "dwh_create_date timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id int, "
                         "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, "
                         "sls_quant int, sls_price int, dwh_create_date timestamp_ntz",
    "erp_cust_az12": BRONZE_DDL["erp_cust_az12"] + ", dwh_create_date timestamp_ntz",
    "erp_loca101": BRONZE_DDL["erp_loca101"] + ", dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": BRONZE_DDL["erp_px_cat_g1v2"] + ", dwh_create_date timestamp_ntz",
}

GOLD_DDL = {
    "dim_customers": "customer_key bigint, customer_id int, customer_number string, "
                     "first_name string, last_name string, country string, "
                     "marital_status string, gender string, birthdate date, create_date date",
    "dim_products": "product_key bigint, product_id int, category_id string, "
                    "product_number string, product_name string, product_line string, "
                    "product_start_date date, product_cost int, product_maintenance string, "
                    "subproduct_category string",
    "fact_sales": "sls_ord_num string, product_key bigint, customer_key bigint, "
                  "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, "
                  "sls_quant int, sls_price int",
}


_TYPES = {
    "string": T.StringType, "int": T.IntegerType, "bigint": T.LongType,
    "date": T.DateType, "timestamp_ntz": T.TimestampNTZType, "boolean": T.BooleanType,
    "double": T.DoubleType,
}


def _columns(ddl: str) -> list[tuple[str, str]]:
    pairs = []
    for item in ddl.split(","):
        name, type_name = item.split()
        pairs.append((name, type_name))
    return pairs


def _struct(pairs: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t](), True) for n, t in pairs])


def feed_schema(feed: str) -> T.StructType:
    """StructType of a feed."""
    return _struct(FEED_COLUMNS[feed])


def ddl_schema(ddl: str) -> T.StructType:
    """StructType of a flat DDL column list such as ``"a int, b string"``."""
    return _struct(_columns(ddl))


def column_names(ddl: str) -> list[str]:
    return [n for n, _ in _columns(ddl)]
