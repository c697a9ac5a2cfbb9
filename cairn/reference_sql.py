"""Plain SQL statements of what reports and audits return, for cross-checking.

Each runs in DuckDB over views: the raw feeds, or the warehouse tables under
their own names and ``star``, the fact with the dimension columns that reports
use.  The statements say what is wanted and leave out the techniques that the
DataFrame code needs for large tables.
"""

from __future__ import annotations

STAR = """
    SELECT f.*, c.country, c.gender, c.marital_status, c.birthdate, c.customer_id, p.product_line, p.category_id,
           p.subproduct_category, p.product_number, p.product_name
    FROM fact_sales f JOIN dim_customers c USING (customer_key) JOIN dim_products p USING (product_key)"""

OVER_FEEDS: dict[str, str] = {
    "duplicate_sales_lines": """
        SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1""",
    "landing_latency": """
        SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS lines,
               count(*) FILTER (WHERE o IS NULL) AS undated_lines,
               avg(CAST(landed_at AS DATE) - o) AS mean_lag_days,
               max(CAST(landed_at AS DATE) - o) AS max_lag_days,
               count(*) FILTER (WHERE CAST(landed_at AS DATE) - o > 2) AS late_lines
        FROM (SELECT landed_at,
                     CASE WHEN sls_order_dt IS NULL OR sls_order_dt <= 0
                               OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
                          ELSE CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE)
                     END AS o
              FROM crm_sales_details) t
        GROUP BY 1""",
}

OVER_TABLES: dict[str, str] = {
    "current_products": """
        SELECT prd_id, cat_id, prd_key, prd_nm, prd_start_date, prd_cost,
               EXISTS (SELECT 1 FROM silver_erp_categories g WHERE lower(g.id) = lower(p.cat_id))
                   AS category_found
        FROM silver_products p WHERE prd_end_date IS NULL""",
    "revenue_by_country_product_line": """
        SELECT n.country, s.product_line, CAST(sum(sls_sales) AS BIGINT) AS revenue,
               CAST(sum(sls_quant) AS BIGINT) AS quantity,
               count(DISTINCT sls_ord_num) AS orders, count(*) AS lines
        FROM star s
        JOIN (SELECT lower(country) AS k, min(country) AS country FROM star GROUP BY 1) n
          ON lower(s.country) = n.k
        GROUP BY n.country, s.product_line""",
    "monthly_sales": """
        SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
               CAST(sum(sls_sales) AS BIGINT) AS revenue, CAST(sum(sls_quant) AS BIGINT) AS quantity,
               count(DISTINCT sls_ord_num) AS orders, count(DISTINCT customer_key) AS customers,
               count(*) AS lines
        FROM star GROUP BY 1""",
    "shipping_performance": """
        SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS dated_lines,
               avg(sls_ship_dt - sls_order_dt) AS avg_ship_days,
               max(sls_ship_dt - sls_order_dt) AS max_ship_days,
               count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt)
                   AS late_lines,
               count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_lines
        FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
        GROUP BY 1""",
    "customer_rfm": """
        SELECT customer_key, any_value(customer_id) AS customer_id,
               min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
               CAST(DATE '2025-01-01' - max(sls_order_dt) AS INTEGER) AS recency_days,
               count(DISTINCT sls_ord_num) AS frequency,
               CAST(sum(sls_sales) AS BIGINT) AS monetary,
               CAST(sum(sls_sales) AS DOUBLE) / NULLIF(count(DISTINCT sls_ord_num), 0)
                   AS avg_order_value
        FROM star GROUP BY customer_key""",
    "order_value_stats": """
        SELECT order_year, count(*) AS orders, CAST(sum(total) AS BIGINT) AS total_revenue,
               avg(total) AS mean_order,
               max(total) FILTER (WHERE rk = (n + 1) // 2) AS median_order,
               max(total) FILTER (WHERE rk = (9 * n + 9) // 10) AS p90_order
        FROM (SELECT *, row_number() OVER (PARTITION BY order_year ORDER BY total) AS rk,
                     count(*) OVER (PARTITION BY order_year) AS n
              FROM (SELECT sls_ord_num, CAST(sum(sls_sales) AS BIGINT) AS total,
                           year(min(sls_order_dt)) AS order_year
                    FROM star WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num) o
              WHERE total IS NOT NULL) r
        GROUP BY order_year""",
    "running_revenue_by_country": """
        SELECT n.country, m.order_month, m.revenue,
               CAST(sum(m.revenue) OVER (PARTITION BY m.k ORDER BY m.order_month) AS BIGINT)
                   AS cumulative_revenue
        FROM (SELECT lower(country) AS k, CAST(date_trunc('month', sls_order_dt) AS DATE)
                         AS order_month, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
              FROM star WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2) m
        JOIN (SELECT lower(country) AS k, min(country) AS country FROM star
              WHERE sls_order_dt IS NOT NULL GROUP BY 1) n USING (k)""",
    "yoy_growth_by_category": """
        WITH y AS (SELECT lower(category_id) AS k, year(sls_order_dt) AS order_year,
                          CAST(sum(sls_sales) AS BIGINT) AS revenue
                   FROM star WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2),
             n AS (SELECT lower(category_id) AS k, min(category_id) AS category_id FROM star
                   WHERE sls_order_dt IS NOT NULL GROUP BY 1)
        SELECT n.category_id, CAST(y.order_year AS INTEGER) AS order_year, y.revenue,
               p.revenue AS prev_revenue,
               CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
                    ELSE CAST(y.revenue - p.revenue AS DOUBLE) / p.revenue END AS growth
        FROM y JOIN n USING (k)
        LEFT JOIN y p ON p.k = y.k AND p.order_year = y.order_year - 1""",
    "new_vs_returning_revenue": """
        WITH m AS (SELECT customer_key,
                          CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
                          coalesce(sum(sls_sales), 0) AS revenue
                   FROM star WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2),
             f AS (SELECT customer_key, min(order_month) AS first_month FROM m GROUP BY 1)
        SELECT order_month,
               count(*) FILTER (WHERE order_month = first_month) AS new_customers,
               CAST(coalesce(sum(revenue) FILTER (WHERE order_month = first_month), 0) AS BIGINT)
                   AS new_revenue,
               count(*) FILTER (WHERE order_month > first_month) AS returning_customers,
               CAST(coalesce(sum(revenue) FILTER (WHERE order_month > first_month), 0) AS BIGINT)
                   AS returning_revenue
        FROM m JOIN f USING (customer_key) GROUP BY order_month""",
    "repeat_purchase_rate": """
        SELECT order_year, count(*) AS customers,
               count(*) FILTER (WHERE n >= 2) AS repeat_customers,
               CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
        FROM (SELECT year(sls_order_dt) AS order_year, customer_key,
                     count(DISTINCT sls_ord_num) AS n
              FROM star WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2) t
        GROUP BY order_year""",
    "customer_cohort_retention": """
        WITH a AS (SELECT DISTINCT customer_key,
                          CAST(date_trunc('month', sls_order_dt) AS DATE) AS m
                   FROM star WHERE sls_order_dt IS NOT NULL),
             c AS (SELECT customer_key, min(m) AS cohort_month FROM a GROUP BY 1),
             z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
        SELECT c.cohort_month,
               CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
               count(*) AS active_customers, any_value(z.cohort_size) AS cohort_size,
               CAST(count(*) AS DOUBLE) / any_value(z.cohort_size) AS retention
        FROM a JOIN c USING (customer_key) JOIN z USING (cohort_month)
        GROUP BY 1, 2""",
    "sales_by_category": """
        SELECT min(category_id) AS category_id, min(subproduct_category) AS subproduct_category,
               CAST(sum(sls_sales) AS BIGINT) AS revenue, CAST(sum(sls_quant) AS BIGINT) AS quantity,
               count(*) AS lines,
               CAST(sum(sls_sales) AS DOUBLE) / NULLIF(sum(sum(sls_sales)) OVER (), 0)
                   AS revenue_share
        FROM star GROUP BY lower(category_id)""",
    "top_products_per_category": """
        SELECT category_id, product_key, product_number, product_name, revenue,
               CAST(rnk AS INTEGER) AS rank
        FROM (SELECT *, rank() OVER (PARTITION BY lower(category_id) ORDER BY revenue DESC) AS rnk
              FROM (SELECT product_key, any_value(category_id) AS category_id,
                           any_value(product_number) AS product_number,
                           any_value(product_name) AS product_name,
                           CAST(sum(sls_sales) AS BIGINT) AS revenue
                    FROM star GROUP BY product_key) p
              WHERE revenue IS NOT NULL) r
        WHERE rnk <= 5""",
    "customer_revenue_pareto": """
        SELECT customer_key, customer_id, revenue, position,
               CAST(sum(revenue) OVER (ORDER BY position) AS DOUBLE) / sum(revenue) OVER ()
                   AS cumulative_share
        FROM (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_key) AS position
              FROM (SELECT customer_key, any_value(customer_id) AS customer_id,
                           CAST(sum(sls_sales) AS BIGINT) AS revenue
                    FROM star GROUP BY 1) t WHERE revenue IS NOT NULL) r""",
    "sales_by_demographics": """
        SELECT gender, marital_status,
               CASE WHEN birthdate IS NULL OR sls_order_dt IS NULL THEN 'unknown'
                    WHEN date_sub('year', birthdate, sls_order_dt) >= 65 THEN '65+'
                    WHEN date_sub('year', birthdate, sls_order_dt) >= 55 THEN '55-64'
                    WHEN date_sub('year', birthdate, sls_order_dt) >= 45 THEN '45-54'
                    WHEN date_sub('year', birthdate, sls_order_dt) >= 35 THEN '35-44'
                    WHEN date_sub('year', birthdate, sls_order_dt) >= 25 THEN '25-34'
                    ELSE 'under 25' END AS age_band,
               CAST(sum(sls_sales) AS BIGINT) AS revenue, CAST(sum(sls_quant) AS BIGINT) AS quantity,
               count(DISTINCT customer_key) AS customers, count(*) AS lines
        FROM star GROUP BY 1, 2, 3""",
    "product_lifecycle": """
        WITH p AS (SELECT upper(prd_key) AS product_number, count(*) AS versions,
                          min(prd_start_date) AS first_start_date,
                          max(prd_start_date) AS latest_start_date,
                          arg_max(prd_cost, (prd_start_date IS NOT NULL, prd_start_date, prd_id IS NOT NULL,
                                           prd_id, prd_cost)) AS latest_cost
                   FROM silver_products WHERE prd_key IS NOT NULL AND prd_key <> '' GROUP BY 1),
             s AS (SELECT upper(sls_prd_key) AS product_number,
                          min(sls_order_dt) AS first_order_date,
                          max(sls_order_dt) AS last_order_date, count(*) AS lines,
                          CAST(sum(sls_sales) AS BIGINT) AS revenue
                   FROM silver_sales WHERE sls_prd_key IS NOT NULL GROUP BY 1)
        SELECT p.product_number, versions, first_start_date, latest_start_date,
               CAST(latest_cost AS INTEGER) AS latest_cost, first_order_date, last_order_date,
               coalesce(lines, 0) AS lines, revenue
        FROM p LEFT JOIN s USING (product_number)""",
    "sales_at_version_cost": """
        SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_ship_dt,
               s.sls_due_dt, s.sls_sales, s.sls_quant, s.sls_price, p.prd_id, p.cat_id,
               p.prd_cost AS unit_cost,
               CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quant AS BIGINT) * p.prd_cost AS margin
        FROM silver_sales s LEFT JOIN silver_products p
          ON lower(s.sls_prd_key) = lower(p.prd_key) AND p.prd_start_date <= s.sls_order_dt
         AND (p.prd_end_date IS NULL OR s.sls_order_dt <= p.prd_end_date)""",
    "customer_history_scd2": """
        SELECT cst_id, CAST(version AS INTEGER) AS version, cst_create_date AS valid_from,
               CAST(nxt - 1 AS DATE) AS valid_to, is_last AS is_current, cst_key,
               trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
               CASE upper(trim(cst_maritial_status)) WHEN 'S' THEN 'Single'
                    WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_maritial_status,
               CASE upper(trim(cst_gender)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
                    ELSE 'n/a' END AS cst_gender
        FROM (SELECT *,
                     row_number() OVER w AS version, lead(cst_create_date) OVER w AS nxt,
                     row_number() OVER w = count(*) OVER (PARTITION BY cst_id) AS is_last
              FROM (SELECT DISTINCT * FROM bronze_crm_customers
                    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL) d
              WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date,
                           cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                           cst_lastname NULLS FIRST, cst_maritial_status NULLS FIRST,
                           cst_gender NULLS FIRST)) v""",
    "sales_repair_audit": """
        SELECT rule, line_count, total_lines FROM (
            SELECT count(*) AS total_lines,
                   count(*) FILTER (WHERE b.sls_sales IS DISTINCT FROM s.sls_sales) AS sales_changed,
                   count(*) FILTER (WHERE b.sls_quant IS DISTINCT FROM s.sls_quant) AS quantity_changed,
                   count(*) FILTER (WHERE b.sls_price IS DISTINCT FROM s.sls_price) AS price_changed,
                   count(*) FILTER (WHERE b.sls_order_dt IS NOT NULL AND s.sls_order_dt IS NULL)
                       AS order_date_nulled,
                   count(*) FILTER (WHERE b.sls_ship_dt IS NOT NULL AND s.sls_ship_dt IS NULL)
                       AS ship_date_nulled,
                   count(*) FILTER (WHERE b.sls_due_dt IS NOT NULL AND s.sls_due_dt IS NULL)
                       AS due_date_nulled
            FROM (SELECT *, row_number() OVER () AS i FROM bronze_crm_sales) b
            JOIN (SELECT *, row_number() OVER () AS i FROM silver_sales) s USING (i))
        UNPIVOT (line_count FOR rule IN (sales_changed, quantity_changed, price_changed,
                                         order_date_nulled, ship_date_nulled,
                                         due_date_nulled))""",
    "customer_key_crosswalk": """
        WITH c AS (SELECT upper(cst_key) AS k, count(*) AS n FROM silver_customers
                   WHERE cst_key IS NOT NULL GROUP BY 1),
             e AS (SELECT upper(cid) AS k, count(*) AS n FROM silver_erp_customers WHERE cid IS NOT NULL GROUP BY 1),
             l AS (SELECT upper(cid) AS k, count(*) AS n FROM silver_erp_locations
                   WHERE cid IS NOT NULL GROUP BY 1),
             d AS (SELECT upper(customer_number) AS k, count(*) AS n FROM dim_customers GROUP BY 1),
             ids AS (SELECT k FROM c UNION SELECT k FROM e UNION SELECT k FROM l)
        SELECT ids.k AS customer_number, coalesce(c.n, 0) AS crm_rows, coalesce(e.n, 0) AS erp_rows,
               coalesce(l.n, 0) AS location_rows, coalesce(d.n, 0) AS dim_rows
        FROM ids LEFT JOIN c USING (k) LEFT JOIN e USING (k) LEFT JOIN l USING (k)
        LEFT JOIN d USING (k)""",
    "order_backlog": """
        WITH o AS (SELECT unnest(generate_series(sls_order_dt, sls_ship_dt - 1, INTERVAL 1 DAY))::DATE AS day,
                          sls_ord_num, sls_sales, sls_due_dt
                   FROM silver_sales WHERE sls_order_dt < sls_ship_dt)
        SELECT day, count(*) AS open_lines, count(DISTINCT sls_ord_num) AS open_orders,
               coalesce(sum(sls_sales), 0)::BIGINT AS open_value, count(*) FILTER (WHERE sls_due_dt < day) AS overdue_lines
        FROM o GROUP BY day""",
    "sales_by_country_month_pivot": """
        WITH f AS (SELECT min(country) OVER (PARTITION BY lower(country)) AS country, month(sls_order_dt)::INT AS order_month,
                          year(sls_order_dt) AS y, sls_sales AS v
                   FROM fact_sales JOIN dim_customers USING (customer_key))
        SELECT country, order_month, """ + ", ".join(
            f"sum(v) FILTER (WHERE y = {y})::BIGINT AS revenue_{y}" for y in range(2019, 2025)) + """,
               sum(v) FILTER (WHERE y IS NULL OR y NOT BETWEEN 2019 AND 2024)::BIGINT AS revenue_other
        FROM f GROUP BY 1, 2""",
    "reconcile_sales_revenue": """
        WITH c AS (SELECT cst_id, lower(cst_key) AS k FROM silver_customers),
             e AS (SELECT DISTINCT lower(cid) AS k FROM silver_erp_customers), o AS (SELECT DISTINCT lower(cid) AS k FROM silver_erp_locations),
             p AS (SELECT DISTINCT lower(prd_key) AS k FROM silver_products),
             gc AS (SELECT customer_id, count(*) AS n FROM dim_customers GROUP BY 1),
             gp AS (SELECT lower(product_number) AS k, count(*) AS n FROM dim_products GROUP BY 1),
             l AS (SELECT s.sls_sales AS silver, b.sls_sales AS source, coalesce(gc.n * gp.n, 0) AS n,
                          CASE WHEN c.cst_id IS NULL THEN 'customer_unknown' WHEN e.k IS NULL THEN 'customer_not_in_erp'
                               WHEN o.k IS NULL THEN 'customer_not_located' WHEN p.k IS NULL THEN 'product_unknown'
                               WHEN gp.n IS NULL THEN 'product_uncategorised' WHEN gc.n * gp.n = 1 THEN 'loaded'
                               ELSE 'repeated' END AS outcome
                   FROM (SELECT *, row_number() OVER () AS i FROM bronze_crm_sales) b
                   JOIN (SELECT *, row_number() OVER () AS i FROM silver_sales) s USING (i)
                   LEFT JOIN c ON c.cst_id = s.sls_cust_id LEFT JOIN e ON e.k = c.k LEFT JOIN o ON o.k = c.k
                   LEFT JOIN p ON p.k = lower(s.sls_prd_key) LEFT JOIN gp ON gp.k = p.k
                   LEFT JOIN gc ON gc.customer_id = c.cst_id)
        SELECT outcome, count(*) AS lines, coalesce(sum(source), 0)::BIGINT AS source_revenue,
               coalesce(sum(silver), 0)::BIGINT AS silver_revenue, sum(n)::BIGINT AS fact_rows,
               coalesce(sum(silver * n), 0)::BIGINT AS fact_revenue
        FROM l GROUP BY outcome""",
    "resolve_customer_identities": """
        WITH RECURSIVE c AS (SELECT cst_id, NULLIF(lower(cst_key), '') AS k, NULLIF(lower(cst_firstname), '') AS f,
                          NULLIF(lower(cst_lastname), '') AS l FROM silver_customers),
             b AS (SELECT DISTINCT cst_id, f, l, bdate FROM c JOIN silver_erp_customers ON k = lower(cid)),
             pairs AS (SELECT x.cst_id AS a, y.cst_id AS b FROM c x JOIN c y USING (k)
                       UNION SELECT x.cst_id, y.cst_id FROM b x JOIN b y USING (f, l, bdate)),
             reach AS (SELECT cst_id AS a, cst_id AS b FROM c
                       UNION SELECT reach.a, pairs.b FROM reach JOIN pairs ON reach.b = pairs.a)
        SELECT a AS cst_id, min(b) AS person_id, count(*) AS person_ids FROM reach GROUP BY a""",
}
