"""Analytics over the star schema and the silver tables.

The star is the sales fact joined on surrogate keys to those dimension columns
that a report uses.  Aggregations run map-side first (partial aggregation), so a customer
or product holding a large share of the lines does not load one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions import fold, repair_sales_measures
from cairn.operators.joins import broadcast_or_hash
from cairn.operators.sequence import running_position
from cairn.plans.silver import as_of_lit
from cairn.session import partition_count

#: Fact rows that one task counts orders of.
LINES_PER_TASK = 1_000_000


def with_dimension(fact: DataFrame, dimension: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """Fact rows with the columns of a dimension, joined on its surrogate key."""
    return fact.join(broadcast_or_hash(dimension, rows), key, "inner")


def summed_by_key(fact: DataFrame, key: str, monthly: bool = False) -> DataFrame:
    """Fact rows summed by a surrogate key, and by order month if ``monthly``.

    Sums keep the names of what they sum, ``lines`` counts rows, and the month's
    first day takes the place of the order date.  So a dimension is joined to
    few rows, and no key with many lines is shuffled whole.
    """
    keys = [key, *([month_of(F.col("sls_order_dt")).alias("sls_order_dt")] if monthly else [])]
    return fact.groupBy(*keys).agg(*(_sum_or_null(c).alias(c) for c in ("sls_sales", "sls_quant")), F.count(F.lit(1)).alias("lines"))


def month_of(c: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(c, "month")


def _sum_or_null(c: str) -> Column:
    return F.sum(c).cast("long")


def _spelling(df: DataFrame, col: str, key: str) -> DataFrame:
    """Replace ``col`` by the smallest spelling among rows with the same folded ``key``."""
    w = Window.partitionBy(key)
    return df.withColumn(col, F.min(col).over(w))


def revenue_by_country_product_line(s: DataFrame, rows: int | None = None) -> DataFrame:
    """Revenue, quantity, orders and lines by country (ignoring case) and product line.

    One aggregation over the star; the country's reported spelling (the
    smallest among its rows) is then taken over the few aggregated rows.
    Counting orders keeps each one in memory, so the star's ``rows`` say over
    how many tasks large facts are dealt by order.
    """
    if rows is not None and rows > LINES_PER_TASK:
        s = s.repartition(max(partition_count(s.sparkSession), -(-rows // LINES_PER_TASK)), "sls_ord_num")
    per = (s.groupBy(fold(F.col("country")).alias("_c"), "product_line")
           .agg(F.min("country").alias("country"),
                _sum_or_null("sls_sales").alias("revenue"),
                _sum_or_null("sls_quant").alias("quantity"),
                F.countDistinct("sls_ord_num").alias("orders"),
                F.count(F.lit(1)).alias("lines")))
    named = _spelling(per, "country", "_c")
    return named.select("country", "product_line", "revenue", "quantity",
                        F.col("orders").cast("long"), F.col("lines").cast("long"))


def monthly_sales(s: DataFrame) -> DataFrame:
    """Monthly revenue, quantity, orders, active customers and lines.

    Orders and customers are counted on their own, so that no line is repeated
    for each of the distinct counts.
    """
    month = month_of(F.col("sls_order_dt"))
    sums = s.groupBy(month.alias("order_month")).agg(
        _sum_or_null("sls_sales").alias("revenue"), _sum_or_null("sls_quant").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    for column, name in (("sls_ord_num", "orders"), ("customer_key", "customers")):
        counted = s.select(month.alias("_m"), column).distinct().groupBy("_m").agg(F.count(column).alias(name))
        sums = sums.join(counted, F.col("order_month").eqNullSafe(F.col("_m"))).drop("_m")
    return sums.select("order_month", "revenue", "quantity", "orders", "customers", "lines")


def sales_by_category(s: DataFrame) -> DataFrame:
    """Revenue and quantity per subcategory with its share of total revenue.

    ``lines`` says how many sales lines a row stands for.
    """
    per = (s.groupBy(fold(F.col("category_id")).alias("_k"))
           .agg(F.min("category_id").alias("category_id"),
                F.min("subproduct_category").alias("subproduct_category"),
                _sum_or_null("sls_sales").alias("revenue"),
                _sum_or_null("sls_quant").alias("quantity"),
                F.sum("lines").alias("lines")))
    # One row per category: a window over all of them stays small.
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.when(total != 0, F.col("revenue") / total)
    return per.select("category_id", "subproduct_category", "revenue", "quantity", "lines",
                      share.cast("double").alias("revenue_share"))


def top_products_per_category(s: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products by revenue per subcategory, ties included."""
    per = (s.groupBy("product_key", "category_id", "product_number", "product_name")
           .agg(_sum_or_null("sls_sales").alias("revenue"))
           .filter(F.col("revenue").isNotNull()))
    w = Window.partitionBy(fold(F.col("category_id"))).orderBy(F.col("revenue").desc())
    return (per.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= top)
            .select("category_id", "product_key", "product_number", "product_name", "revenue",
                    F.col("rank").cast("int")))


def customer_rfm(s: DataFrame, customers: DataFrame, rows: int | None = None, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per customer with first and last orders.

    ``customers`` has customer_key and customer_id.
    """
    per = (s.groupBy("customer_key")
           .agg(F.min("sls_order_dt").alias("first_order_date"),
                F.max("sls_order_dt").alias("last_order_date"),
                F.countDistinct("sls_ord_num").alias("frequency"),
                _sum_or_null("sls_sales").alias("monetary")))
    return with_dimension(per, customers, "customer_key", rows).select(
        "customer_key", F.col("customer_id").cast("int"), "first_order_date", "last_order_date",
        F.datediff(as_of_lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long"), "monetary",
        F.try_divide(F.col("monetary").cast("double"), F.col("frequency")).alias("avg_order_value"))


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier)))


def customer_cohort_retention(s: DataFrame) -> DataFrame:
    """Of the customers first ordering in a month, how many order in each later month."""
    activity = (s.filter(F.col("sls_order_dt").isNotNull())
                .select("customer_key", month_of(F.col("sls_order_dt")).alias("month"))
                .distinct())
    cohorts = activity.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    joined = activity.join(cohorts, "customer_key")
    active = (joined.groupBy("cohort_month",
                             _months_between(F.col("month"), F.col("cohort_month"))
                             .cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def repeat_purchase_rate(s: DataFrame) -> DataFrame:
    """Share of customers with at least two orders, per order year."""
    per = (s.filter(F.col("sls_order_dt").isNotNull())
           .groupBy(F.year("sls_order_dt").alias("order_year"), "customer_key")
           .agg(F.countDistinct("sls_ord_num").alias("_orders")))
    return (per.groupBy("order_year")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


def shipping_performance(silver_sales: DataFrame) -> DataFrame:
    """Days to ship, late and early shipments per order month."""
    dated = silver_sales.filter(F.col("sls_order_dt").isNotNull() &
                                F.col("sls_ship_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return (dated.groupBy(month_of(F.col("sls_order_dt")).alias("order_month"))
            .agg(F.count(F.lit(1)).alias("dated_lines"),
                 F.avg(days).alias("avg_ship_days"),
                 F.max(days).cast("int").alias("max_ship_days"),
                 F.count(F.when(F.col("sls_due_dt").isNotNull() &
                                (F.col("sls_ship_dt") > F.col("sls_due_dt")), 1)).alias("late_lines"),
                 F.count(F.when(F.col("sls_ship_dt") < F.col("sls_order_dt"), 1))
                 .alias("early_lines")))


def completed_years(birth: Column, on: Column) -> Column:
    """Whole years completed between ``birth`` and ``on``."""
    before_birthday = ((F.month(on) < F.month(birth)) |
                       ((F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))))
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


# Age bands at the time of order: lower bounds and labels.
AGE_BANDS = [(65, "65+"), (55, "55-64"), (45, "45-54"), (35, "35-44"), (25, "25-34")]


def age_band(birth: Column, on: Column) -> Column:
    age = completed_years(birth, on)
    expr = F.when(birth.isNull() | on.isNull(), F.lit("unknown"))
    for low, label in AGE_BANDS:
        expr = expr.when(age >= low, F.lit(label))
    return expr.otherwise(F.lit("under 25"))


def sales_by_demographics(s: DataFrame) -> DataFrame:
    """Revenue by gender, marital status and age band at the time of order."""
    return (s.groupBy("gender", "marital_status",
                      age_band(F.col("birthdate"), F.col("sls_order_dt")).alias("age_band"))
            .agg(_sum_or_null("sls_sales").alias("revenue"),
                 _sum_or_null("sls_quant").alias("quantity"),
                 F.countDistinct("customer_key").alias("customers"),
                 F.count(F.lit(1)).alias("lines")))


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: ``total`` (NULL when every amount is NULL) and ``order_year``."""
    return (lines.filter(F.col("sls_ord_num").isNotNull())
            .groupBy("sls_ord_num")
            .agg(_sum_or_null("sls_sales").alias("total"),
                 F.year(F.min("sls_order_dt")).alias("order_year")))


def nearest_rank_quantiles(df: DataFrame, group: str, value: str,
                           quantiles: dict[str, Fraction]) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` per ``group``, with ``rows`` and ``total``.

    The p-quantile is the value at 1-based rank ceil(p * n) of the group's
    sorted values.  Equal values are counted before they are put in order, so
    neither a group nor a frequent value is gathered in one task; the ranks
    are running sums of those counts.
    """
    counted = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_k"))
    summed = running_position(counted, [F.col(group).asc_nulls_first(), F.col(value).asc_nulls_first()],
                              "_k", "_pos", "_upto")
    groups = summed.groupBy(F.col(group).alias("_g")).agg(
        F.min(F.col("_upto") - F.col("_k")).alias("_before"), F.sum("_k").alias("rows"),
        F.sum(F.col(value) * F.col("_k")).alias("total"))
    ranked = summed.join(groups, F.col(group).eqNullSafe(F.col("_g")))
    picks = []
    for name, p in quantiles.items():
        target = F.floor((F.col("rows") * p.numerator + p.denominator - 1) / p.denominator)
        picks.append(F.min(F.when(F.col("_upto") - F.col("_before") >= target, F.col(value))).alias(name))
    return ranked.groupBy(group, "rows", "total").agg(*picks)


def order_value_stats(s: DataFrame) -> DataFrame:
    """Orders, total, mean, exact median and 90th percentile of order totals per year."""
    orders = order_totals(s).where("total is not null").withColumnRenamed("total", "order_total")
    stats = nearest_rank_quantiles(orders, "order_year", "order_total",
                                   {"median_order": Fraction(1, 2), "p90_order": Fraction(9, 10)})
    return stats.select("order_year", F.col("rows").alias("orders"), F.col("total").cast("long").alias("total_revenue"),
                        (F.col("total") / F.col("rows")).alias("mean_order"), "median_order", "p90_order")


def product_lifecycle(silver_products: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """Versions, start dates, current cost and sales span and volume per product number."""
    products = (silver_products
                .filter(F.col("prd_key").isNotNull() & (F.col("prd_key") != ""))
                .groupBy(F.upper("prd_key").alias("product_number"))
                .agg(F.count(F.lit(1)).alias("versions"),
                     F.min("prd_start_date").alias("first_start_date"),
                     F.max("prd_start_date").alias("latest_start_date"),
                     F.max_by("prd_cost", F.struct("prd_start_date", "prd_id", "prd_cost"))
                     .alias("latest_cost")))
    sales = (silver_sales.filter(F.col("sls_prd_key").isNotNull())
             .groupBy(F.upper("sls_prd_key").alias("product_number"))
             .agg(F.min("sls_order_dt").alias("first_order_date"),
                  F.max("sls_order_dt").alias("last_order_date"),
                  F.count(F.lit(1)).alias("lines"),
                  _sum_or_null("sls_sales").alias("revenue")))
    joined = products.join(sales, "product_number", "left")
    return joined.select("product_number", "versions", "first_start_date", "latest_start_date",
                         F.col("latest_cost").cast("int"), "first_order_date", "last_order_date",
                         F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
                         "revenue")


def yoy_growth_by_category(s: DataFrame) -> DataFrame:
    """Revenue per subcategory and year with growth over the previous year."""
    per = (s.filter(F.col("sls_order_dt").isNotNull())
           .groupBy(fold(F.col("category_id")).alias("_k"),
                    F.year("sls_order_dt").alias("order_year"))
           .agg(F.min("category_id").alias("category_id"),
                _sum_or_null("sls_sales").alias("revenue")))
    yearly = _spelling(per, "category_id", "_k")
    prev = yearly.select("_k", (F.col("order_year") + 1).alias("order_year"),
                         F.col("revenue").alias("prev_revenue"))
    joined = yearly.join(prev, ["_k", "order_year"], "left")
    growth = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return joined.select("category_id", F.col("order_year").cast("int"), "revenue",
                         F.col("prev_revenue").cast("long"), growth.cast("double").alias("growth"))


def running_revenue_by_country(s: DataFrame) -> DataFrame:
    """Monthly revenue per country with the running total since its first month."""
    per = (s.filter(F.col("sls_order_dt").isNotNull())
           .groupBy(fold(F.col("country")).alias("_k"),
                    month_of(F.col("sls_order_dt")).alias("order_month"))
           .agg(F.min("country").alias("country"),
                F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("revenue")))
    monthly = _spelling(per, "country", "_k")
    w = Window.partitionBy("_k").orderBy("order_month").rowsBetween(Window.unboundedPreceding,
                                                                    Window.currentRow)
    return monthly.select("country", "order_month", "revenue",
                          F.sum("revenue").over(w).cast("long").alias("cumulative_revenue"))


def new_vs_returning_revenue(s: DataFrame) -> DataFrame:
    """Monthly revenue from first-time customers and from returning customers."""
    per = (s.filter(F.col("sls_order_dt").isNotNull())
           .groupBy("customer_key", month_of(F.col("sls_order_dt")).alias("order_month"))
           .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("revenue")))
    first = Window.partitionBy("customer_key")
    tagged = per.withColumn("_new", F.col("order_month") == F.min("order_month").over(first))
    return (tagged.groupBy("order_month")
            .agg(F.count(F.when(F.col("_new"), 1)).alias("new_customers"),
                 F.coalesce(F.sum(F.when(F.col("_new"), F.col("revenue"))), F.lit(0))
                 .cast("long").alias("new_revenue"),
                 F.count(F.when(~F.col("_new"), 1)).alias("returning_customers"),
                 F.coalesce(F.sum(F.when(~F.col("_new"), F.col("revenue"))), F.lit(0))
                 .cast("long").alias("returning_revenue")))


def customer_revenue_pareto(s: DataFrame) -> DataFrame:
    """Customers ranked by revenue with the cumulative share of total revenue."""
    per = (s.groupBy("customer_key")
           .agg(F.first("customer_id").alias("customer_id"),
                _sum_or_null("sls_sales").alias("revenue"))
           .filter(F.col("revenue").isNotNull()))
    ranked = running_position(per, [F.col("revenue").desc(), F.col("customer_key").asc()],
                              "revenue", "position", "_running", total="_total")
    return ranked.select("customer_key", F.col("customer_id").cast("int"), "revenue", "position",
                         F.try_divide("_running", "_total").alias("cumulative_share"))


def landing_latency(raw_sales: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Lines landed per day and how late they are relative to their order date."""
    from cairn.functions import parse_number_date

    order_date = parse_number_date(F.col("sls_order_dt"), "landing_latency.sls_order_dt")
    lines = raw_sales.select(F.to_date("landed_at").alias("landing_date"),
                             order_date.alias("_order"))
    lag = F.datediff("landing_date", "_order")
    return (lines.groupBy("landing_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("_order").isNull(), 1)).alias("undated_lines"),
                 F.avg(lag).alias("mean_lag_days"),
                 F.max(lag).cast("int").alias("max_lag_days"),
                 F.count(F.when(lag > late_after_days, 1)).alias("late_lines")))


# Order years with a column of their own in the country and month comparison.
PIVOT_YEARS = range(2019, 2025)


def sales_by_country_month_pivot(s: DataFrame) -> DataFrame:
    """Revenue per country and calendar month, one column per order year.

    ``revenue_other`` holds all other years and rows without an order date.
    """
    year, sales = F.year("sls_order_dt"), F.col("sls_sales")
    own = [F.sum(F.when(year == y, sales)).cast("long").alias(f"revenue_{y}") for y in PIVOT_YEARS]
    other = F.sum(F.when(~F.coalesce(year.isin(*PIVOT_YEARS), F.lit(False)), sales)).cast("long").alias("revenue_other")
    per = (s.groupBy(fold(F.col("country")).alias("_c"), F.month("sls_order_dt").alias("order_month"))
           .agg(F.min("country").alias("country"), *own, other))
    return _spelling(per, "country", "_c").select("country", "order_month", *(f"revenue_{y}" for y in PIVOT_YEARS),
                                                  "revenue_other")


def order_backlog(silver_sales: DataFrame) -> DataFrame:
    """Lines, orders and value open on each day, and lines past their due date.

    A line is open from its order date up to the day before its ship date.
    Every line adds a change on its first day and one after its last; the
    running sums of all changes are the backlog, so that long open lines cost
    no more than short ones.
    """
    lines = (silver_sales.where("sls_order_dt < sls_ship_dt")
             .select("sls_ord_num", F.col("sls_order_dt").alias("start"), F.col("sls_ship_dt").alias("end"),
                     F.date_add("sls_due_dt", 1).alias("late_from"), F.coalesce("sls_sales", F.lit(0)).cast("long").alias("value")))
    # Of each order's lines only the days that no earlier line covers count.
    earlier = Window.partitionBy("sls_ord_num").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    orders = (lines.where("sls_ord_num is not null").select("sls_ord_num", "start", "end").distinct()
              .select(F.greatest("start", F.max("end").over(earlier)).alias("start"), "end"))
    late = lines.where("late_from is not null").select(F.greatest("start", "late_from").alias("start"), "end")
    measures = ["open_lines", "open_orders", "open_value", "overdue_lines"]

    def changes(spans: DataFrame, **amounts: str) -> DataFrame:
        amount = [F.col(amounts[m]) if m in amounts else F.lit(0).cast("long") for m in measures]
        edges = F.array(F.struct(F.col("start").alias("day"), *(a.alias(m) for a, m in zip(amount, measures))),
                        F.struct(F.col("end").alias("day"), *((-a).alias(m) for a, m in zip(amount, measures))))
        return spans.where(F.col("start") < F.col("end")).select(F.inline(edges))

    one = F.lit(1).cast("long").alias("one")
    daily = (changes(lines.select("*", one), open_lines="one", open_value="value")
             .union(changes(orders.select("*", one), open_orders="one"))
             .union(changes(late.select("*", one), overdue_lines="one"))
             .groupBy("day").agg(*(F.sum(m).alias(m) for m in measures)))
    # One row per calendar day with a change: a window over all of them stays small.
    by_day = Window.orderBy("day")
    running = daily.select("day", F.lead("day").over(by_day).alias("next"), *(F.sum(m).over(by_day).alias(m) for m in measures))
    return (running.where("open_lines > 0")
            .select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), *measures))


def reconcile_sales_revenue(bronze_sales: DataFrame, silver_customers: DataFrame, silver_erp_customers: DataFrame,
                            silver_erp_locations: DataFrame, silver_products: DataFrame, dim_customers: DataFrame,
                            dim_products: DataFrame) -> DataFrame:
    """What becomes of the sales lines' revenue on the way to the fact, by outcome.

    Outcomes, first match wins: the customer is unknown, isn't in the ERP
    master or has no location; the product is unknown or has no category; the
    line is loaded once or repeated.
    """
    def present(df: DataFrame, column: str, flag: str) -> DataFrame:
        return df.select(fold(F.col(column)).alias("number")).where("number is not null").distinct().withColumn(flag, F.lit(True))

    customers = (silver_customers.select(F.col("cst_id").alias("sls_cust_id"), fold(F.col("cst_key")).alias("number"))
                 .join(present(silver_erp_customers, "cid", "in_erp"), "number", "left")
                 .join(present(silver_erp_locations, "cid", "located"), "number", "left")
                 .join(dim_customers.groupBy(F.col("customer_id").alias("sls_cust_id")).agg(F.count("*").alias("as_customer")),
                       "sls_cust_id", "left")
                 .select("sls_cust_id", "in_erp", "located", "as_customer", F.lit(True).alias("customer")))
    products = (present(silver_products, "prd_key", "product")
                .join(dim_products.groupBy(fold(F.col("product_number")).alias("number")).agg(F.count("*").alias("as_product")),
                      "number", "left"))
    # Few distinct keys and amounts: lines are combined before they meet the customers and products.
    repaired, _, _ = repair_sales_measures(F.col("sls_sales"), F.col("sls_quant"), F.col("sls_price"), "silver_sales")
    lines = (bronze_sales.select("sls_cust_id", fold(F.col("sls_prd_key")).alias("number"), F.col("sls_sales").alias("source"),
                                 repaired.alias("silver"))
             .groupBy("sls_cust_id", "number").agg(F.count("*").alias("lines"), F.sum("source").alias("source"),
                                                   F.sum("silver").alias("silver")))
    outcome = (F.when(F.col("customer").isNull(), "customer_unknown").when(F.col("in_erp").isNull(), "customer_not_in_erp")
               .when(F.col("located").isNull(), "customer_not_located").when(F.col("product").isNull(), "product_unknown")
               .when(F.col("as_product").isNull(), "product_uncategorised")
               .when(F.col("as_customer") * F.col("as_product") == 1, "loaded").otherwise("repeated"))
    copies = F.coalesce(F.col("as_customer") * F.col("as_product"), F.lit(0))

    def total(c: Column, name: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name)

    return (lines.join(customers, "sls_cust_id", "left").join(products, "number", "left")
            .groupBy(outcome.alias("outcome"))
            .agg(total(F.col("lines"), "lines"), total(F.col("source"), "source_revenue"), total(F.col("silver"), "silver_revenue"),
                 total(F.col("lines") * copies, "fact_rows"), total(F.col("silver") * copies, "fact_revenue")))
