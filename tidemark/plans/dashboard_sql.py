"""Plain SQL statements of the dashboard queries, with their default parameters.

They restate each query over the raw change logs (registered as views under
their table names) in portable SQL with window functions, and are run on an
independent engine by the tests to cross-check the Spark plans.
"""

# Newest version per id of each shop log, decoded; undecodable values become NULL.
SHOP_STATE_CTES = r"""
order_state AS (
  SELECT id, customer_id, status, region, __deleted,
         CASE WHEN regexp_full_match(total, '-?[0-9]+(\.[0-9]+)?') THEN CAST(total AS DECIMAL(12,2)) END AS total,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
              THEN TRY_CAST(rtrim(created_at, 'Z') AS TIMESTAMP) END AS created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM order_log)
  WHERE rn = 1
),
item_state AS (
  SELECT id, order_id, product_id, quantity, __deleted,
         CASE WHEN regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?') THEN CAST(unit_price AS DECIMAL(10,2)) END AS unit_price
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM order_item_log)
  WHERE rn = 1
),
product_state AS (
  SELECT id, name, category, __deleted
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM product_log)
  WHERE rn = 1
),
customer_state AS (
  SELECT id, name, country, __deleted
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM customer_log)
  WHERE rn = 1
)
"""

_RECENT_EMEA_LINES = (
    "WITH "
    + SHOP_STATE_CTES
    + r""",
recent_lines AS (
  SELECT p.name AS product, p.category, i.order_id, i.quantity, i.unit_price
  FROM item_state i
  JOIN order_state o ON o.id = i.order_id
  JOIN product_state p ON p.id = i.product_id
  WHERE o.__deleted = 'false'
    AND o.created_at >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY
    AND starts_with(o.region, 'EMEA')
)
"""
)

TOP_PRODUCTS_BY_UNITS_SQL = (
    _RECENT_EMEA_LINES
    + """
SELECT product, category, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(quantity * unit_price), 2) AS DOUBLE) AS revenue_eur
FROM recent_lines GROUP BY product, category
ORDER BY units_sold DESC, product, category LIMIT 10
"""
)

TOP_PRODUCTS_BY_REVENUE_SQL = (
    _RECENT_EMEA_LINES
    + """
SELECT product, category, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(quantity * unit_price), 2) AS DOUBLE) AS revenue_eur
FROM recent_lines GROUP BY product, category
ORDER BY revenue_eur DESC, product, category LIMIT 10
"""
)

CATEGORY_REVENUE_SQL = (
    _RECENT_EMEA_LINES
    + """
SELECT category, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(quantity * unit_price), 2) AS DOUBLE) AS revenue_eur
FROM recent_lines GROUP BY category
"""
)

_LIVE_ORDERS_LAST_DAY = (
    "WITH "
    + SHOP_STATE_CTES
    + """,
recent AS (
  SELECT * FROM order_state
  WHERE __deleted = 'false' AND created_at >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 24 HOUR
)
"""
)

ORDERS_TIMESERIES_SQL = (
    _LIVE_ORDERS_LAST_DAY
    + """
SELECT make_timestamp(CAST(floor(epoch_us(created_at) / 60000000) * 60000000 AS BIGINT)) AS bucket_at,
       count(*) AS orders, CAST(round(sum(total), 2) AS DOUBLE) AS revenue_eur
FROM recent GROUP BY 1
"""
)

ORDERS_TIMESERIES_BY_REGION_SQL = (
    _LIVE_ORDERS_LAST_DAY
    + """
SELECT make_timestamp(CAST(floor(epoch_us(created_at) / 60000000) * 60000000 AS BIGINT)) AS bucket_at,
       region, count(*) AS orders, CAST(round(sum(total), 2) AS DOUBLE) AS revenue_eur
FROM recent GROUP BY 1, 2
"""
)

REGIONS_SUMMARY_SQL = (
    _LIVE_ORDERS_LAST_DAY
    + """
SELECT region, count(*) AS orders, CAST(round(sum(total), 2) AS DOUBLE) AS revenue_eur,
       count(DISTINCT customer_id) AS unique_customers,
       CASE WHEN count(total) > 0 THEN
         CAST((CAST(sum(total) * 100 AS HUGEINT) * 2 + count(total)) // (2 * count(total)) AS DOUBLE) / 100
       END AS avg_order_value
FROM recent GROUP BY region
"""
)

STATUS_BREAKDOWN_SQL = (
    _LIVE_ORDERS_LAST_DAY
    + """
SELECT status, count(*) AS orders FROM recent GROUP BY status
"""
)

WINDOW_KPIS_SQL = (
    _LIVE_ORDERS_LAST_DAY
    + """
SELECT count(*) AS orders, coalesce(CAST(round(sum(total), 0) AS DOUBLE), 0.0) AS revenue_eur,
       count(DISTINCT region) AS regions
FROM recent
"""
)

RECENT_ORDERS_BY_REGION_SQL = (
    "WITH "
    + SHOP_STATE_CTES
    + """
SELECT region, count(*) AS orders FROM order_state
WHERE __deleted = 'false' AND created_at > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 5 MINUTE
GROUP BY region
"""
)

LIVE_ORDERS_SQL = (
    "WITH "
    + SHOP_STATE_CTES
    + """
SELECT o.id AS order_id, o.region, o.status, CAST(o.total AS DOUBLE) AS total, o.created_at,
       c.name AS customer_name, c.country
FROM order_state o LEFT JOIN customer_state c ON c.id = o.customer_id
WHERE o.__deleted = 'false' AND o.created_at IS NOT NULL
ORDER BY o.created_at DESC, o.id LIMIT 25
"""
)

TOTALS_SQL = (
    "WITH "
    + SHOP_STATE_CTES
    + """
SELECT (SELECT count(*) FROM customer_state WHERE __deleted = 'false') AS customers,
       (SELECT count(*) FROM product_state WHERE __deleted = 'false') AS products,
       (SELECT count(*) FROM order_state WHERE __deleted = 'false') AS orders,
       (SELECT count(*) FROM item_state WHERE __deleted = 'false') AS order_items
"""
)
