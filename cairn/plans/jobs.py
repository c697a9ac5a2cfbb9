"""The job catalogue: one function per warehouse job or report.

Each job takes a session and the folder holding the six feeds and returns a
DataFrame.  Jobs over the warehouse tables use the committed refresh of
those feeds (default parameters), building it first when it is missing or
stale, so a series of reports shares one refresh.  Jobs that keep their own
state (incremental loads) work in a fresh folder below the session's
shared folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import analytics, basket, behaviour, codes, dependencies, history, identities, models, quality, sketches
from cairn.plans import catalog, incremental
from cairn.plans import silver as silver_plan
from cairn.plans.bronze import BRONZE_JOBS
from cairn.plans.warehouse import (build_warehouse as _build, ensure_warehouse,
                                   refresh_gold as _refresh_gold,
                                   resume_warehouse_build as _resume)
from cairn.session import shared_dir
from cairn.sources.feeds import read_feed, read_feeds
from cairn.sources.store import TableStore


def _store(spark: SparkSession, feeds_dir: str) -> TableStore:
    return ensure_warehouse(spark, feeds_dir)


def _table(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """One table; feeds that it doesn't depend on aren't looked at."""
    return ensure_warehouse(spark, feeds_dir, tables=[name]).table(name)


def _star(spark: SparkSession, feeds_dir: str, customers: Sequence[str] = (),
          products: Sequence[str] = ()) -> DataFrame:
    """The fact with the named dimension columns; a dimension without any isn't joined.

    Keys are unique and every fact row has its match, so leaving out a join
    changes no row.
    """
    store = _store(spark, feeds_dir)
    fact = store.table("fact_sales")
    for table, key, columns in (("dim_customers", "customer_key", customers), ("dim_products", "product_key", products)):
        if columns:
            fact = analytics.with_dimension(fact, store.table(table).select(key, *columns), key, store.rows(table))
    return fact


def _summed_star(spark: SparkSession, feeds_dir: str, dimension: str, *columns: str, monthly: bool = False) -> DataFrame:
    """The fact summed by the key of one dimension, with columns of that dimension."""
    store, key = _store(spark, feeds_dir), {"dim_customers": "customer_key", "dim_products": "product_key"}[dimension]
    sums = analytics.summed_by_key(store.table("fact_sales"), key, monthly)
    return analytics.with_dimension(sums, store.table(dimension).select(key, *columns), key, store.rows(dimension))


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/cairn-jobs/{name}-{uuid.uuid4().hex[:12]}"


# -- bronze, silver and gold tables ------------------------------------------

def bronze_crm_customers(spark, feeds_dir):
    """Bronze CRM customers of the current refresh."""
    return _table(spark, feeds_dir, "bronze_crm_customers")


def bronze_crm_products(spark, feeds_dir):
    """Bronze CRM product versions of the current refresh."""
    return _table(spark, feeds_dir, "bronze_crm_products")


def bronze_crm_sales(spark, feeds_dir):
    """Bronze CRM sales lines of the current refresh."""
    return _table(spark, feeds_dir, "bronze_crm_sales")


def bronze_erp_customers(spark, feeds_dir):
    """Bronze ERP customer master of the current refresh."""
    return _table(spark, feeds_dir, "bronze_erp_customers")


def bronze_erp_locations(spark, feeds_dir):
    """Bronze ERP customer locations of the current refresh."""
    return _table(spark, feeds_dir, "bronze_erp_locations")


def bronze_erp_categories(spark, feeds_dir):
    """Bronze ERP product categories of the current refresh."""
    return _table(spark, feeds_dir, "bronze_erp_categories")


def silver_customers(spark, feeds_dir):
    """Silver customers: newest record per id, cleaned."""
    return _table(spark, feeds_dir, "silver_customers")


def silver_products(spark, feeds_dir):
    """Silver product versions with rebuilt validity."""
    return _table(spark, feeds_dir, "silver_products")


def silver_sales(spark, feeds_dir):
    """Silver sales lines with dates and repaired measures."""
    return _table(spark, feeds_dir, "silver_sales")


def silver_erp_customers(spark, feeds_dir):
    """Silver ERP customers with conformed ids."""
    return _table(spark, feeds_dir, "silver_erp_customers")


def silver_erp_locations(spark, feeds_dir):
    """Silver ERP locations with standard country names."""
    return _table(spark, feeds_dir, "silver_erp_locations")


def silver_erp_categories(spark, feeds_dir):
    """Silver ERP categories."""
    return _table(spark, feeds_dir, "silver_erp_categories")


def dim_customers(spark, feeds_dir):
    """Gold customer dimension (published as gold_dim_customers)."""
    return _table(spark, feeds_dir, "dim_customers")


def dim_products(spark, feeds_dir):
    """Gold product dimension (published as gold_dim_products)."""
    return _table(spark, feeds_dir, "dim_products")


def fact_sales(spark, feeds_dir):
    """Gold sales fact (published as gold_fact_sales)."""
    return _table(spark, feeds_dir, "fact_sales")


def build_warehouse(spark, feeds_dir):
    """Full refresh of a new warehouse; returns row counts per table."""
    return _build(spark, feeds_dir, _scratch(spark, "warehouse"))


def resume_warehouse_build(spark, feeds_dir):
    """Finish the stopped refresh of the default warehouse (or run a full one)."""
    return _resume(spark, feeds_dir)


def refresh_gold(spark, feeds_dir):
    """Rebuild and republish the three gold tables together."""
    return _refresh_gold(spark, feeds_dir)


def publish_warehouse_catalog(spark, feeds_dir, database: str = "warehouse"):
    """Publish the silver and gold tables of the current refresh in a named database."""
    return catalog.publish(spark, _store(spark, feeds_dir), database)


# -- checks and audits -------------------------------------------------------

def check_customer_keys(spark, feeds_dir):
    return quality.check_customer_keys(bronze_crm_customers(spark, feeds_dir))


def review_latest_customers(spark, feeds_dir):
    return quality.review_latest_customers(bronze_crm_customers(spark, feeds_dir))


def check_first_name_spaces(spark, feeds_dir):
    return quality.check_name_spaces(read_feed(spark, feeds_dir, "crm_cust_info"), "cst_firstname")


def check_last_name_spaces(spark, feeds_dir):
    return quality.check_name_spaces(read_feed(spark, feeds_dir, "crm_cust_info"), "cst_lastname")


def check_product_ids(spark, feeds_dir):
    return quality.check_product_ids(bronze_crm_products(spark, feeds_dir))


def number_product_versions(spark, feeds_dir):
    return quality.number_product_versions(bronze_crm_products(spark, feeds_dir))


def check_product_cost(spark, feeds_dir):
    return quality.check_product_cost(bronze_crm_products(spark, feeds_dir))


def check_product_dates(spark, feeds_dir):
    return quality.check_product_dates(bronze_crm_products(spark, feeds_dir))


def check_erp_customer_ids(spark, feeds_dir):
    return quality.check_erp_customer_ids(bronze_erp_customers(spark, feeds_dir))


def audit_gender_mapping(spark, feeds_dir):
    return quality.audit_gender_mapping(bronze_erp_customers(spark, feeds_dir))


def audit_gender_sources(spark, feeds_dir):
    store = _store(spark, feeds_dir)
    return quality.audit_gender_sources(store.table("silver_customers"),
                                        store.table("silver_erp_customers"),
                                        store.table("silver_erp_locations"))


def audit_country_mapping(spark, feeds_dir):
    return quality.audit_country_mapping(read_feed(spark, feeds_dir, "erp_loca101"))


def check_fact_integrity(spark, feeds_dir):
    store = _store(spark, feeds_dir)
    return quality.check_fact_integrity(store.table("silver_sales"), store.table("dim_customers"),
                                        store.table("dim_products"), store.rows("dim_customers"),
                                        store.rows("dim_products"))


def validate_feeds(spark, feeds_dir):
    return quality.validate_feeds(read_feeds(spark, feeds_dir))


def profile_feeds(spark, feeds_dir):
    return quality.profile_feeds(read_feeds(spark, feeds_dir))


def duplicate_sales_lines(spark, feeds_dir):
    return quality.duplicate_sales_lines(read_feed(spark, feeds_dir, "crm_sales_details"))


def sales_repair_audit(spark, feeds_dir):
    return quality.sales_repair_audit(bronze_crm_sales(spark, feeds_dir))


def customer_key_crosswalk(spark, feeds_dir):
    store = _store(spark, feeds_dir)
    return quality.customer_key_crosswalk(store.table("silver_customers"),
                                          store.table("silver_erp_customers"),
                                          store.table("silver_erp_locations"),
                                          store.table("dim_customers"))


def current_products(spark, feeds_dir):
    store = _store(spark, feeds_dir)
    return quality.current_products(store.table("silver_products"),
                                    store.table("silver_erp_categories"),
                                    store.rows("silver_erp_categories"))


def suggest_category_repairs(spark, feeds_dir):
    """The categories probably meant by products whose category id is unknown."""
    store = _store(spark, feeds_dir)
    return codes.suggest_category_repairs(current_products(spark, feeds_dir), store.table("silver_erp_categories"),
                                          store.table("silver_sales"), store.table("dim_products"), store.rows("dim_products"))


def discover_feed_dependencies(spark, feeds_dir):
    """Minimal keys and functional dependencies of the six bronze tables."""
    store = ensure_warehouse(spark, feeds_dir, tables=BRONZE_JOBS.values())
    return dependencies.discover_dependencies({table: store.table(table) for table in BRONZE_JOBS.values()})


# -- history and incremental loads ---------------------------------------------

def customer_history_scd2(spark, feeds_dir):
    return history.customer_history_scd2(bronze_crm_customers(spark, feeds_dir))


def product_cost_changes(spark, feeds_dir):
    versions = silver_plan.silver_products(bronze_crm_products(spark, feeds_dir),
                                           keep_source_key=True)
    return history.product_cost_changes(versions)


def sales_at_version_cost(spark, feeds_dir):
    store = _store(spark, feeds_dir)
    return history.sales_at_version_cost(store.table("silver_sales"),
                                         store.table("silver_products"),
                                         store.rows("silver_products"))


def upsert_customers(spark, feeds_dir):
    """Merge the CRM extract into a new silver customer table, twice (idempotent)."""
    root = _scratch(spark, "upsert-customers")
    extract = read_feed(spark, feeds_dir, "crm_cust_info")
    incremental.upsert_customers(spark, root, extract)
    return incremental.upsert_customers(spark, root, extract)


def merge_sales_increment(spark, feeds_dir, batches: int = 4):
    """Load the sales feed into a new table in ``batches`` landing-time slices."""
    feed = read_feed(spark, feeds_dir, "crm_sales_details")
    low, high = feed.agg(F.min("landed_at"), F.max("landed_at")).first()
    root = _scratch(spark, "sales-increment")
    if high is None:
        return incremental.read_increments(spark, root)
    result = None
    for i in range(1, batches + 1):
        cutoff = high if i == batches else low + (high - low) * i / batches
        result = incremental.merge_sales_increment(spark, root, feed, cutoff)
    return result


# -- analytics over the star -------------------------------------------------

def revenue_by_country_product_line(spark, feeds_dir):
    star = _star(spark, feeds_dir, customers=["country"], products=["product_line"])
    return analytics.revenue_by_country_product_line(star, _store(spark, feeds_dir).rows("fact_sales"))


def monthly_sales(spark, feeds_dir):
    return analytics.monthly_sales(_star(spark, feeds_dir))


def sales_by_category(spark, feeds_dir):
    return analytics.sales_by_category(_summed_star(spark, feeds_dir, "dim_products", "category_id", "subproduct_category"))


def top_products_per_category(spark, feeds_dir):
    return analytics.top_products_per_category(
        _summed_star(spark, feeds_dir, "dim_products", "category_id", "product_number", "product_name"))


def customer_rfm(spark, feeds_dir):
    store = _store(spark, feeds_dir)
    return analytics.customer_rfm(store.table("fact_sales"), store.table("dim_customers").select("customer_key", "customer_id"),
                                  store.rows("dim_customers"))


def customer_cohort_retention(spark, feeds_dir):
    return analytics.customer_cohort_retention(_star(spark, feeds_dir))


def repeat_purchase_rate(spark, feeds_dir):
    return analytics.repeat_purchase_rate(_star(spark, feeds_dir))


def shipping_performance(spark, feeds_dir):
    return analytics.shipping_performance(_table(spark, feeds_dir, "silver_sales"))


def sales_by_demographics(spark, feeds_dir):
    return analytics.sales_by_demographics(_star(spark, feeds_dir, customers=["marital_status", "gender", "birthdate"]))


def order_value_stats(spark, feeds_dir):
    return analytics.order_value_stats(_star(spark, feeds_dir))


def product_lifecycle(spark, feeds_dir):
    store = _store(spark, feeds_dir)
    return analytics.product_lifecycle(store.table("silver_products"), store.table("silver_sales"))


def yoy_growth_by_category(spark, feeds_dir):
    return analytics.yoy_growth_by_category(_summed_star(spark, feeds_dir, "dim_products", "category_id", monthly=True))


def running_revenue_by_country(spark, feeds_dir):
    return analytics.running_revenue_by_country(_summed_star(spark, feeds_dir, "dim_customers", "country", monthly=True))


def new_vs_returning_revenue(spark, feeds_dir):
    return analytics.new_vs_returning_revenue(_star(spark, feeds_dir))


def customer_revenue_pareto(spark, feeds_dir):
    return analytics.customer_revenue_pareto(_summed_star(spark, feeds_dir, "dim_customers", "customer_id"))


def sales_by_country_month_pivot(spark, feeds_dir):
    return analytics.sales_by_country_month_pivot(_summed_star(spark, feeds_dir, "dim_customers", "country", monthly=True))


def order_backlog(spark, feeds_dir):
    return analytics.order_backlog(_table(spark, feeds_dir, "silver_sales"))


def reconcile_sales_revenue(spark, feeds_dir):
    store = _store(spark, feeds_dir)
    return analytics.reconcile_sales_revenue(*map(store.table, (
        "bronze_crm_sales", "silver_customers", "silver_erp_customers", "silver_erp_locations", "silver_products",
        "dim_customers", "dim_products")))


def landing_latency(spark, feeds_dir):
    return analytics.landing_latency(read_feed(spark, feeds_dir, "crm_sales_details"))


def basket_pairs(spark, feeds_dir):
    return basket.basket_pairs(_table(spark, feeds_dir, "silver_sales"))


def frequent_itemsets(spark, feeds_dir):
    return basket.frequent_itemsets(_table(spark, feeds_dir, "silver_sales"))


def approx_distinct_customers_by_month(spark, feeds_dir):
    return sketches.approx_distinct_customers_by_month(_table(spark, feeds_dir, "silver_sales"))


def approx_order_value_quantiles(spark, feeds_dir):
    return sketches.approx_order_value_quantiles(_table(spark, feeds_dir, "silver_sales"))


def approx_top_products(spark, feeds_dir):
    return sketches.approx_top_products(_table(spark, feeds_dir, "silver_sales"))


def customer_segments(spark, feeds_dir):
    return models.customer_segments(customer_rfm(spark, feeds_dir))


def monthly_demand_forecast(spark, feeds_dir):
    store = _store(spark, feeds_dir)
    history_df = models.monthly_quantity_by_subcategory(
        store.table("silver_sales"), store.table("silver_products"),
        store.table("silver_erp_categories"))
    return models.monthly_demand_forecast(history_df)


def repurchase_scores(spark, feeds_dir):
    """Each customer's chance to order again within 90 days of October 2024."""
    return models.repurchase_scores(_table(spark, feeds_dir, "fact_sales"))


def resolve_customer_identities(spark, feeds_dir):
    """The person behind each customer id."""
    store = ensure_warehouse(spark, feeds_dir, tables=["silver_customers", "silver_erp_customers"])
    return identities.resolve_customer_identities(store.table("silver_customers"), store.table("silver_erp_customers"))


def customer_buying_sessions(spark, feeds_dir):
    """Each customer's orders in sessions that end with a pause of more than 30 days."""
    return behaviour.buying_sessions(_table(spark, feeds_dir, "fact_sales"))


def frequent_order_paths(spark, feeds_dir):
    """Paths from one product category to the next that a tenth of the customers follow."""
    sales = _star(spark, feeds_dir, products=["category_id"]).where("sls_order_dt is not null")
    return behaviour.frequent_paths(sales.select("customer_key", F.col("sls_order_dt").alias("date"),
                                                 F.upper("category_id").alias("category")))
