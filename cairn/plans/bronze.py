"""Bronze layer: typed, lightly normalised copies of the six feeds.

One rule list per feed says what happens to each field.  The same lists
drive the load and the pre-load validation, so the two cannot disagree.

Field rules:

* ``int``: whole number that must fit in INT, NULL stays NULL;
* ``blank``: trimmed, empty becomes NULL;
* ``trim``: trimmed only, empty stays empty;
* ``keep``: stored unchanged;
* ``empty``: the empty string becomes NULL, anything else unchanged;
* ``date:<format>``: trimmed text parsed as a date, blank gives NULL;
* ``drop``: not part of the bronze table.

Every text value stored must be at most 50 characters long and every
non-blank date must parse; otherwise the load fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import (CUSTOMER_DATE_FORMAT, ISO_DATE_FORMAT, int_or_fail,
                             parse_text_date, text_or_fail, trim_blank)

BRONZE_RULES: dict[str, list[tuple[str, str]]] = {
    "crm_cust_info": [
        ("cst_id", "int"), ("cst_key", "blank"), ("cst_firstname", "trim"),
        ("cst_lastname", "trim"), ("cst_maritial_status", "keep"), ("cst_gender", "empty"),
        ("cst_create_date", f"date:{CUSTOMER_DATE_FORMAT}"),
    ],
    "crm_prd_info": [
        ("prd_id", "int"), ("prd_key", "blank"), ("prd_nm", "blank"), ("prd_cost", "int"),
        ("prd_line", "blank"), ("prd_start_date", f"date:{ISO_DATE_FORMAT}"),
        ("prd_end_date", f"date:{ISO_DATE_FORMAT}"),
    ],
    "crm_sales_details": [
        ("sls_ord_num", "blank"), ("sls_prd_key", "blank"), ("sls_cust_id", "int"),
        ("sls_order_dt", "int"), ("sls_ship_dt", "int"), ("sls_due_dt", "int"),
        ("sls_sales", "int"), ("sls_quant", "int"), ("sls_price", "int"), ("landed_at", "drop"),
    ],
    "erp_cust_az12": [("cid", "blank"), ("bdate", f"date:{ISO_DATE_FORMAT}"), ("gen", "blank")],
    "erp_loca101": [("cid", "blank"), ("cntry", "blank")],
    "erp_px_cat_g1v2": [
        ("id", "blank"), ("cat", "blank"), ("subcat", "blank"), ("maintenace", "blank"),
    ],
}

# Bronze job name for each feed.
BRONZE_JOBS = {
    "crm_cust_info": "bronze_crm_customers",
    "crm_prd_info": "bronze_crm_products",
    "crm_sales_details": "bronze_crm_sales",
    "erp_cust_az12": "bronze_erp_customers",
    "erp_loca101": "bronze_erp_locations",
    "erp_px_cat_g1v2": "bronze_erp_categories",
}


def text_rule(c: Column, rule: str) -> Column:
    """The stored text for a text rule (before the length guard)."""
    if rule == "blank":
        return trim_blank(c)
    if rule == "trim":
        return F.trim(c)
    if rule == "keep":
        return c
    if rule == "empty":
        return F.nullif(c, F.lit(""))
    raise ValueError(f"not a text rule: {rule}")


def bronze_table(feed: str, df: DataFrame, label: str | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply a feed's bronze rules in one projection (no shuffle).

    ``keep`` names extra input columns passed through unchanged.
    """
    label = label or BRONZE_JOBS[feed]
    cols = []
    for name, rule in BRONZE_RULES[feed]:
        c = F.col(name)
        where = f"{label}.{name}"
        if rule == "drop":
            continue
        if rule == "int":
            cols.append(int_or_fail(c, where).alias(name))
        elif rule.startswith("date:"):
            cols.append(parse_text_date(c, rule[5:], where).alias(name))
        else:
            cols.append(text_or_fail(text_rule(c, rule), where).alias(name))
    return df.select(*cols, *keep)


def bronze_crm_customers(feed: DataFrame) -> DataFrame:
    """CRM customers: id and key trimmed to NULL, names trimmed, status kept,
    empty gender to NULL, day-month-year creation date."""
    return bronze_table("crm_cust_info", feed)


def bronze_crm_products(feed: DataFrame) -> DataFrame:
    """CRM product versions: text trimmed to NULL, ISO start and end dates."""
    return bronze_table("crm_prd_info", feed)


def bronze_crm_sales(feed: DataFrame) -> DataFrame:
    """CRM sales lines: order and product numbers trimmed to NULL; the dates stay
    yyyyMMdd numbers; the landing time is not kept."""
    return bronze_table("crm_sales_details", feed)


def bronze_erp_customers(feed: DataFrame) -> DataFrame:
    """ERP customer master: id and gender trimmed to NULL, ISO birth date."""
    return bronze_table("erp_cust_az12", feed)


def bronze_erp_locations(feed: DataFrame) -> DataFrame:
    """ERP customer locations: id and country trimmed to NULL."""
    return bronze_table("erp_loca101", feed)


def bronze_erp_categories(feed: DataFrame) -> DataFrame:
    """ERP product categories: four text fields trimmed to NULL."""
    return bronze_table("erp_px_cat_g1v2", feed)
