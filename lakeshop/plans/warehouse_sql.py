"""Reference SQL for the star-schema and analytics jobs.

Each constant states, in plain SQL over views named after the snapshot
tables, what the job of the same name returns.  The tests run it in DuckDB
and compare with the Spark job.  The SQL is written for clarity, not speed.
"""

_PAID = """pay AS (SELECT order_id, min(created_at) AS paid_at FROM payments
             WHERE order_id IS NOT NULL GROUP BY order_id)"""

_LINES = """lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, p.seller_id, o.customer_id, p.category_id,
         o.status_id, i.quantity, i.current_price AS line_price, p.price AS product_price,
         p.cost AS product_cost, o.created_at AS order_created_at
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  JOIN products p ON i.product_id = p.product_id)"""

_SALES = f"""WITH {_PAID}, {_LINES},
sales AS (
  SELECT l.order_item_id, l.order_id, l.product_id, l.seller_id, l.customer_id, l.category_id,
         CAST(strftime(l.order_created_at, '%Y%m%d') AS INTEGER) AS order_date_key,
         l.status_id, l.quantity, l.product_price AS current_price, l.product_cost AS cost,
         CAST(l.quantity * l.product_price AS DECIMAL(18,2)) AS revenue,
         CAST(l.quantity * l.product_price - l.quantity * l.product_cost AS DECIMAL(18,2)) AS profit,
         pay.paid_at AS created_at, l.order_created_at,
         date_trunc('month', CAST(l.order_created_at AS DATE)) AS month
  FROM lines l JOIN pay ON pay.order_id = l.order_id)"""

DIM_PRODUCT = "SELECT product_id, name AS product_name, category_id, seller_id FROM products"
DIM_CATEGORY = "SELECT category_id, category_name FROM categories"
DIM_SELLER = "SELECT seller_id, name AS seller_name FROM sellers"
DIM_CUSTOMER = "SELECT customer_id, name AS customer_name FROM customers"
DIM_ORDER_STATUS = "SELECT status_id, status_name FROM order_statuses"
DIM_REASON = "SELECT reason_id, reason_type, reason_description FROM reasons"
DIM_DATE = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date,
       CAST(dayofmonth(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT CAST(created_at AS DATE) AS d FROM shop_orders WHERE created_at IS NOT NULL)
"""

FACT_SALES = _SALES + """
SELECT order_item_id, order_id, product_id, seller_id, customer_id, category_id, order_date_key,
       status_id, quantity, current_price, cost, revenue, profit, created_at FROM sales"""

FACT_SALES_PER_PAYMENT = f"""WITH {_LINES}
SELECT l.order_item_id, pm.payment_id, l.order_id, l.product_id, l.seller_id, l.customer_id,
       l.category_id, CAST(strftime(l.order_created_at, '%Y%m%d') AS INTEGER) AS order_date_key,
       l.status_id, l.quantity, l.product_price AS current_price, l.product_cost AS cost,
       CAST(l.quantity * l.product_price AS DECIMAL(18,2)) AS revenue,
       CAST(l.quantity * l.product_price - l.quantity * l.product_cost AS DECIMAL(18,2)) AS profit,
       pm.created_at
FROM lines l JOIN payments pm ON pm.order_id = l.order_id"""

FACT_ORDER_REASON = """
SELECT i.order_item_id, r.reason_id, r.order_id, p.seller_id,
       CAST(strftime(o.created_at, '%Y%m%d') AS INTEGER) AS order_date_key, o.status_id
FROM reasons r JOIN shop_orders o ON r.order_id = o.order_id AND o.status_id IN (4, 5)
JOIN order_items i ON i.order_id = o.order_id JOIN products p ON p.product_id = i.product_id"""

PAID_ORDER_LINES = f"""WITH {_PAID}, {_LINES}
SELECT l.order_item_id, l.order_id, l.customer_id, l.status_id, l.seller_id, l.category_id,
       l.order_created_at, l.quantity, l.line_price, l.product_price,
       pay.order_id IS NOT NULL AS paid
FROM lines l LEFT JOIN pay ON pay.order_id = l.order_id"""

SALES_PERFORMANCE = _SALES + """
SELECT CASE GROUPING(seller_id, product_id, category_id)
         WHEN 3 THEN 'seller' WHEN 5 THEN 'product' WHEN 6 THEN 'category'
         WHEN 1 THEN 'seller_product' END AS grouping,
       seller_id, product_id, category_id,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(profit) AS DECIMAL(18,2)) AS profit,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM sales
GROUP BY GROUPING SETS ((seller_id), (product_id), (category_id), (seller_id, product_id))"""

TOP_PRODUCTS = _SALES + """,
per AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units,
               CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue FROM sales GROUP BY product_id),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY units DESC NULLS LAST,
                   revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank FROM per)
SELECT r.rank, r.product_id, p.name AS product_name, r.units, r.revenue
FROM ranked r LEFT JOIN products p ON p.product_id = r.product_id WHERE r.rank <= 20"""

TOP_PRODUCTS_BY_PERIOD = _SALES + """,
per AS (SELECT CAST(month AS DATE) AS period_start, product_id, CAST(sum(quantity) AS BIGINT) AS units,
               CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue FROM sales GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY period_start ORDER BY units DESC NULLS LAST,
                   revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank FROM per)
SELECT period_start, rank, product_id, units, revenue FROM ranked WHERE rank <= 20"""

_SELLER_TOTALS = _SALES + """,
st AS (SELECT seller_id, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
              CAST(sum(profit) AS DECIMAL(18,2)) AS profit, CAST(sum(quantity) AS BIGINT) AS units,
              CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines
       FROM sales GROUP BY seller_id),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id) AS INTEGER) AS rank
        FROM st)"""

TOP_SELLERS = _SELLER_TOTALS + """
SELECT t.rank, t.seller_id, s.name AS seller_name, t.revenue, t.profit, t.units, t.orders
FROM top t LEFT JOIN sellers s ON s.seller_id = t.seller_id WHERE t.rank <= 10"""

TOP_SELLER_MIX = _SELLER_TOTALS + """,
per AS (SELECT seller_id, category_id AS group_id, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
               CAST(sum(quantity) AS BIGINT) AS units
        FROM sales s WHERE EXISTS (SELECT 1 FROM top t WHERE t.rank <= 10 AND t.seller_id IS NOT DISTINCT FROM s.seller_id)
        GROUP BY seller_id, category_id)
SELECT seller_id, group_id, revenue, units,
       CASE WHEN sum(revenue) OVER (PARTITION BY seller_id) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY seller_id) AS DOUBLE)
       END AS share
FROM per"""

SELLER_REVENUE_ORDERS = _SELLER_TOTALS + """
SELECT seller_id, revenue, orders, lines FROM st"""

_CALENDAR = """,
bounds AS (SELECT min(month) AS first_m, max(month) AS last_m FROM sales),
cal AS (SELECT CAST(unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH)) AS DATE) AS month
        FROM bounds)"""

CATEGORY_GROWTH = _SALES + _CALENDAR + """,
cats AS (SELECT DISTINCT category_id FROM sales),
monthly AS (SELECT category_id, CAST(month AS DATE) AS month, count(DISTINCT order_id) AS orders
            FROM sales GROUP BY 1, 2),
filled AS (SELECT c.category_id, cal.month, CAST(coalesce(m.orders, 0) AS BIGINT) AS orders
           FROM cats c CROSS JOIN cal
           LEFT JOIN monthly m ON m.category_id IS NOT DISTINCT FROM c.category_id AND m.month = cal.month),
lagged AS (SELECT *, lag(orders) OVER (PARTITION BY category_id ORDER BY month) AS prev_orders FROM filled)
SELECT category_id, month, orders, prev_orders, orders - prev_orders AS change,
       CASE WHEN prev_orders <> 0 THEN CAST(orders - prev_orders AS DOUBLE) / prev_orders END AS growth
FROM lagged"""

_PERCENTILE = """,
rev AS (SELECT seller_id, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue FROM sales GROUP BY seller_id),
pct AS (SELECT seller_id, revenue,
               CASE WHEN count(*) OVER () <= 1 THEN 0.0
                    ELSE CAST(rank() OVER (ORDER BY revenue ASC NULLS FIRST) - 1 AS DOUBLE)
                         / (count(*) OVER () - 1) END AS percentile
        FROM rev)"""

SELLER_REVENUE_PERCENTILE = _SALES + _PERCENTILE + """
SELECT seller_id, revenue, percentile, percentile >= 0.90 AS top_band FROM pct"""

_MONTHLY = _CALENDAR + """,
sellers_with_sales AS (SELECT DISTINCT seller_id FROM sales),
sm AS (SELECT seller_id, CAST(month AS DATE) AS month, count(DISTINCT order_id) AS orders,
              coalesce(sum(revenue), 0) AS revenue FROM sales GROUP BY 1, 2),
grid AS (SELECT s.seller_id, cal.month,
                (SELECT count(*) FROM cal c2 WHERE c2.month < cal.month) AS x,
                coalesce(sm.orders, 0) AS orders, CAST(coalesce(sm.revenue, 0) AS DOUBLE) AS revenue
         FROM sellers_with_sales s CROSS JOIN cal
         LEFT JOIN sm ON sm.seller_id IS NOT DISTINCT FROM s.seller_id AND sm.month = cal.month),
trend AS (SELECT seller_id, CAST(count(*) AS INTEGER) AS months,
                 coalesce(regr_slope(orders, x), 0.0) AS slope FROM grid GROUP BY seller_id),
stab AS (SELECT seller_id, avg(revenue) AS mean_monthly_revenue,
                stddev_pop(revenue) AS stddev_monthly_revenue,
                CASE WHEN avg(revenue) <> 0 THEN stddev_pop(revenue) / avg(revenue) END AS instability
         FROM grid GROUP BY seller_id)"""

SELLER_ORDER_TREND = _SALES + _MONTHLY + """
SELECT seller_id, months, slope,
       CASE WHEN slope > 1e-12 THEN 'rising' WHEN slope < -1e-12 THEN 'falling' ELSE 'flat' END AS trend
FROM trend"""

SELLER_REVENUE_STABILITY = _SALES + _MONTHLY + """
SELECT seller_id, mean_monthly_revenue, stddev_monthly_revenue, instability FROM stab"""

_RATES = f"""WITH {_LINES},
so AS (SELECT DISTINCT seller_id, order_id, status_id FROM lines),
rr AS (SELECT seller_id, count(*) FILTER (WHERE status_id = 3) AS delivered_orders,
              count(*) FILTER (WHERE status_id = 4) AS returned_orders,
              CAST(count(*) AS BIGINT) AS orders, count(*) FILTER (WHERE status_id = 5) AS cancelled_orders
       FROM so GROUP BY seller_id)"""

RETURN_RATE = _RATES + """
SELECT seller_id, delivered_orders, returned_orders,
       CASE WHEN delivered_orders > 0 THEN CAST(returned_orders AS DOUBLE) / delivered_orders END AS return_rate
FROM rr"""

CANCELLATION_RATE = _RATES + """
SELECT seller_id, orders, cancelled_orders, CAST(cancelled_orders AS DOUBLE) / orders AS cancellation_rate
FROM rr"""

SELLER_SEGMENTS = _SALES + _PERCENTILE + _MONTHLY + """,
so AS (SELECT DISTINCT seller_id, order_id, status_id FROM lines),
rr AS (SELECT seller_id, CASE WHEN count(*) FILTER (WHERE status_id = 3) > 0
              THEN CAST(count(*) FILTER (WHERE status_id = 4) AS DOUBLE)
                   / count(*) FILTER (WHERE status_id = 3) END AS return_rate
       FROM so GROUP BY seller_id),
med AS (SELECT median(instability) AS m FROM stab),
base AS (SELECT p.seller_id, p.percentile, t.slope, s.instability, r.return_rate
         FROM pct p JOIN trend t ON p.seller_id IS NOT DISTINCT FROM t.seller_id JOIN stab s ON p.seller_id IS NOT DISTINCT FROM s.seller_id
         LEFT JOIN rr r ON p.seller_id IS NOT DISTINCT FROM r.seller_id)
SELECT seller_id, percentile, slope, instability, return_rate,
       CASE WHEN coalesce(return_rate > 0.03, false)
                 OR coalesce(percentile < 0.25 AND slope < 0 AND instability > (SELECT m FROM med), false)
              THEN 'Risk'
            WHEN coalesce(percentile >= 0.90 AND slope > 0 AND return_rate < 0.015, false) THEN 'Top'
            WHEN coalesce(percentile >= 0.50 AND return_rate <= 0.03, false) THEN 'Premium'
            ELSE 'Unclassified' END AS segment
FROM base"""

LOYAL_CUSTOMERS = _SALES + """,
per AS (SELECT customer_id, count(DISTINCT order_id) AS orders,
               CAST(sum(revenue) AS DECIMAL(18,2)) AS spend,
               min(order_created_at) AS first_order, max(order_created_at) AS last_order
        FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
ranked AS (SELECT *,
  CASE WHEN count(*) OVER () <= 1 THEN 0.0 ELSE CAST(rank() OVER (ORDER BY orders ASC NULLS FIRST) - 1 AS DOUBLE)
       / (count(*) OVER () - 1) END AS pr_orders,
  CASE WHEN count(*) OVER () <= 1 THEN 0.0 ELSE CAST(rank() OVER (ORDER BY spend ASC NULLS FIRST) - 1 AS DOUBLE)
       / (count(*) OVER () - 1) END AS pr_spend
  FROM per)
SELECT customer_id, CAST(orders AS BIGINT) AS orders, spend,
       CASE WHEN orders > 1 THEN epoch(last_order - first_order) / 86400.0 / (orders - 1) END
         AS mean_days_between,
       coalesce(pr_orders >= 0.8 AND pr_spend >= 0.8, false) AS loyal
FROM ranked"""

CUSTOMER_RETENTION = _SALES + """,
per AS (SELECT customer_id, count(DISTINCT order_id) AS orders FROM sales
        WHERE customer_id IS NOT NULL GROUP BY customer_id),
seg AS (SELECT 'repeat' AS segment, count(*) FILTER (WHERE orders >= 2) AS customers FROM per
        UNION ALL SELECT 'one_time', count(*) FILTER (WHERE orders = 1) FROM per)
SELECT segment, CAST(customers AS BIGINT) AS customers,
       CASE WHEN (SELECT count(*) FROM per) > 0 THEN CAST(customers AS DOUBLE) / (SELECT count(*) FROM per)
            ELSE 0.0 END AS share
FROM seg"""

_REASON_FACT = """WITH rf AS (""" + FACT_ORDER_REASON + """)"""

REASON_BREAKDOWN = _REASON_FACT + """,
r AS (SELECT reason_type, lower(trim(reason_description)) AS cause, order_id FROM reasons
      WHERE reason_id IN (SELECT reason_id FROM rf)),
per AS (SELECT reason_type, cause, count(DISTINCT order_id) AS orders FROM r GROUP BY 1, 2),
pt AS (SELECT reason_type, count(DISTINCT order_id) AS type_orders FROM r GROUP BY 1)
SELECT per.reason_type, cause, CAST(orders AS BIGINT) AS orders,
       CAST(orders AS DOUBLE) / type_orders AS share
FROM per JOIN pt USING (reason_type)"""

STOCKOUT_CANCELLATIONS = _REASON_FACT + """,
rows AS (SELECT rf.seller_id, rf.order_id, r.reason_type, lower(trim(r.reason_description)) AS cause
         FROM rf JOIN reasons r ON r.reason_id = rf.reason_id WHERE rf.status_id = 5)
SELECT seller_id, CAST(count(DISTINCT order_id) AS BIGINT) AS cancelled_orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE reason_type = 'Cancellation'
            AND starts_with(cause, 'out of stock')) AS BIGINT) AS stockout_orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE reason_type = 'Cancellation'
            AND starts_with(cause, 'out of stock')) AS DOUBLE) / count(DISTINCT order_id) AS share
FROM rows GROUP BY seller_id"""

REFUSED_RETURNS = """
SELECT o.customer_id, CAST(count(DISTINCT r.order_id) AS BIGINT) AS returned_orders,
       CAST(count(DISTINCT r.order_id) FILTER (WHERE contains(lower(r.reason_description), 'refused'))
            AS BIGINT) AS refused_orders
FROM reasons r JOIN shop_orders o ON o.order_id = r.order_id AND o.status_id = 4
WHERE r.reason_type = 'Return'
GROUP BY o.customer_id"""

APPROX_DISTINCT_BUYERS_PER_SELLER = _SALES + """
SELECT seller_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers FROM sales GROUP BY seller_id"""

APPROX_ORDER_VALUE_PERCENTILES = _SALES + """,
ov AS (SELECT order_id, CAST(month AS DATE) AS month, sum(revenue) AS value FROM sales GROUP BY 1, 2)
SELECT month, CAST(count(*) AS BIGINT) AS orders,
       CAST(quantile_disc(value, 0.25) AS DECIMAL(18,2)) AS p25,
       CAST(quantile_disc(value, 0.50) AS DECIMAL(18,2)) AS p50,
       CAST(quantile_disc(value, 0.75) AS DECIMAL(18,2)) AS p75,
       CAST(quantile_disc(value, 0.99) AS DECIMAL(18,2)) AS p99
FROM ov GROUP BY month"""

SELLER_RETURN_REASONS = f"""
WITH f AS ({FACT_ORDER_REASON}),
o AS (SELECT DISTINCT f.seller_id, r.reason_type, lower(trim(r.reason_description)) AS cause, f.order_id
      FROM f JOIN reasons r ON r.reason_id = f.reason_id),
total AS (SELECT seller_id, reason_type, count(DISTINCT order_id) AS n FROM o GROUP BY ALL)
SELECT o.seller_id, o.reason_type, o.cause, count(*) AS orders, count(*) / any_value(total.n) AS share
FROM o JOIN total ON total.seller_id IS NOT DISTINCT FROM o.seller_id AND total.reason_type = o.reason_type
GROUP BY o.seller_id, o.reason_type, o.cause"""

CUSTOMER_FIRST_ORDER_COHORTS = _SALES + """,
c AS (SELECT customer_id, CAST(min(month) AS DATE) AS cohort_month, count(DISTINCT order_id) AS n FROM sales
      WHERE customer_id IS NOT NULL AND order_date_key IS NOT NULL GROUP BY customer_id)
SELECT cohort_month, count(*) AS customers, count(*) FILTER (WHERE n > 1) AS repeat_customers,
       count(*) FILTER (WHERE n > 1) / count(*) AS repeat_rate
FROM c GROUP BY cohort_month"""

CATEGORY_REVENUE_SHARE_BY_MONTH = _SALES + _CALENDAR + """,
cats AS (SELECT DISTINCT category_id FROM sales WHERE month IS NOT NULL),
monthly AS (SELECT category_id, CAST(month AS DATE) AS month, sum(revenue) AS revenue FROM sales GROUP BY 1, 2),
filled AS (SELECT c.category_id, cal.month, CAST(coalesce(m.revenue, 0) AS DECIMAL(28,2)) AS revenue
           FROM cats c CROSS JOIN cal
           LEFT JOIN monthly m ON m.category_id IS NOT DISTINCT FROM c.category_id AND m.month = cal.month),
totals AS (SELECT month, CAST(sum(revenue) AS DOUBLE) AS total FROM filled GROUP BY month)
SELECT category_id, month, revenue, CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / total END AS share
FROM filled JOIN totals USING (month)"""
