"""Plain SQL statements of the dashboard models and BI charts, over the raw logs and campaigns.

They are written independently of the DataFrame code, in portable SQL with
window functions and lateral unnesting, and are run on a second engine by the
tests to cross-check the Spark plans.
"""

_ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z'"
_NUM = r"'-?[0-9]+(\.[0-9]+)?'"


def _newest(log: str) -> str:
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) rn "
        f"FROM {log}) WHERE rn = 1 AND __deleted = 'false')"
    )


# Live, decoded state of the four logs and the order-line fact built from it.
LIVE_FACT_CTES = f"""
o AS (
  SELECT id, customer_id, status, region,
         CASE WHEN regexp_full_match(total, {_NUM}) THEN CAST(total AS DECIMAL(12,2)) END AS total,
         CASE WHEN regexp_full_match(created_at, {_ISO}) THEN TRY_CAST(rtrim(created_at, 'Z') AS TIMESTAMP) END AS created_at,
         CASE WHEN regexp_full_match(created_at, {_ISO}) THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date
  FROM {_newest('order_log')}
),
i AS (
  SELECT id, order_id, product_id, quantity,
         CASE WHEN regexp_full_match(unit_price, {_NUM}) THEN CAST(unit_price AS DECIMAL(10,2)) END AS unit_price
  FROM {_newest('order_item_log')}
),
p AS (
  SELECT id, sku, name, category, inventory,
         CASE WHEN regexp_full_match(price, {_NUM}) THEN CAST(price AS DECIMAL(10,2)) END AS price
  FROM {_newest('product_log')}
),
c AS (
  SELECT id, email, name, region, country,
         CASE WHEN regexp_full_match(created_at, {_ISO}) THEN TRY_CAST(rtrim(created_at, 'Z') AS TIMESTAMP) END AS created_at,
         CASE WHEN regexp_full_match(created_at, {_ISO}) THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date
  FROM {_newest('customer_log')}
),
fact AS (
  SELECT i.id AS order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price AS unit_price_eur,
         i.quantity * i.unit_price AS line_total_eur, o.customer_id, o.status AS order_status,
         o.region AS order_region, o.total AS order_total_eur, o.created_at AS order_created_at,
         o.created_date AS order_created_date, p.sku AS product_sku, p.name AS product_name,
         p.category AS product_category, p.price AS product_list_price_eur, c.email AS customer_email,
         c.name AS customer_name, c.region AS customer_region, c.country AS customer_country
  FROM i JOIN o ON o.id = i.order_id
  LEFT JOIN p ON p.id = i.product_id
  LEFT JOIN c ON c.id = o.customer_id
)
"""

# The fact with the lowest-id campaign active in the order's region on the order's day.
ATTRIBUTED_FACT_CTES = (
    LIVE_FACT_CTES
    + """,
cr AS (
  SELECT id AS campaign_id, start_date, end_date,
         unnest(CASE WHEN region = 'GLOBAL' THEN ['EMEA', 'AMER', 'APAC', 'LATAM'] ELSE [region] END) AS match_region
  FROM campaigns
),
win AS (
  SELECT f.order_item_id, min(cr.campaign_id) AS campaign_id
  FROM fact f JOIN cr
    ON cr.match_region = split_part(f.order_region, '-', 1)
   AND f.order_created_date BETWEEN cr.start_date AND cr.end_date
  GROUP BY f.order_item_id
),
att AS (
  SELECT f.*, k.id AS campaign_id, k.name AS campaign_name, k.channel AS campaign_channel,
         k.region AS campaign_region, CAST(k.budget_eur AS DECIMAL(12,2)) AS campaign_budget_eur,
         k.start_date AS campaign_start_date, k.end_date AS campaign_end_date, k.id IS NOT NULL AS in_campaign
  FROM fact f LEFT JOIN win w USING (order_item_id) LEFT JOIN campaigns k ON k.id = w.campaign_id
)
"""
)

_FACT_DOUBLES = """order_item_id, order_id, product_id, quantity, CAST(unit_price_eur AS DOUBLE) AS unit_price_eur,
  CAST(line_total_eur AS DOUBLE) AS line_total_eur, customer_id, order_status, order_region,
  CAST(order_total_eur AS DOUBLE) AS order_total_eur, order_created_at, order_created_date, product_sku,
  product_name, product_category, CAST(product_list_price_eur AS DOUBLE) AS product_list_price_eur,
  customer_email, customer_name, customer_region, customer_country"""

ORDERS_ENRICHED_SQL = "WITH " + LIVE_FACT_CTES + f"SELECT {_FACT_DOUBLES} FROM fact"

ORDERS_WITH_CAMPAIGN_SQL = (
    "WITH "
    + ATTRIBUTED_FACT_CTES
    + f"""SELECT {_FACT_DOUBLES}, campaign_id, campaign_name, campaign_channel, campaign_region,
  CAST(campaign_budget_eur AS DOUBLE) AS campaign_budget_eur, in_campaign FROM att"""
)

CUSTOMERS_CLEAN_SQL = (
    "WITH "
    + LIVE_FACT_CTES
    + """
SELECT c.id AS customer_id, c.email AS customer_email, c.name AS customer_name, c.region AS customer_region,
       c.country AS customer_country, c.created_at AS account_created_at, c.created_date AS account_created_date,
       count(o.id) AS lifetime_orders, CAST(coalesce(sum(o.total), 0) AS DOUBLE) AS lifetime_revenue_eur,
       min(o.created_at) AS first_order_at, max(o.created_at) AS latest_order_at,
       CASE WHEN count(o.id) > 0 THEN 1 ELSE 0 END AS has_ordered
FROM c LEFT JOIN o ON o.customer_id = c.id
GROUP BY ALL
"""
)

PRODUCTS_CATALOG_SQL = (
    "WITH "
    + LIVE_FACT_CTES
    + """
SELECT p.id AS product_id, p.sku AS product_sku, p.name AS product_name, p.category AS product_category,
       CAST(p.price AS DOUBLE) AS list_price_eur, p.inventory AS inventory_units,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(i.quantity * i.unit_price), 0) AS DOUBLE) AS gross_revenue_eur,
       count(i.id) AS line_count
FROM p LEFT JOIN i ON i.product_id = p.id
GROUP BY ALL
"""
)

CAMPAIGN_REGIONS_SQL = """
SELECT id AS campaign_id, unnest(CASE WHEN region = 'GLOBAL' THEN ['EMEA', 'AMER', 'APAC', 'LATAM'] ELSE [region] END)
       AS match_region, name, start_date, end_date
FROM campaigns
"""

READ_REFERENCE_TABLE_SQL = """
SELECT id, name, region, country, channel, start_date, end_date, CAST(discount_pct AS DECIMAL(5,2)),
       CAST(budget_eur AS DECIMAL(12,2)), CAST(target_revenue_eur AS DECIMAL(12,2)), status, description
FROM campaigns
"""

KPI_TILES_SQL = (
    "WITH "
    + LIVE_FACT_CTES
    + """
SELECT (SELECT count(*) FROM c) AS customer_count, (SELECT count(*) FROM p) AS product_count,
       (SELECT count(DISTINCT order_id) FROM fact) AS order_count,
       (SELECT coalesce(CAST(sum(line_total_eur) AS DOUBLE), 0.0) FROM fact) AS total_revenue
"""
)

DAILY_ORDERS_SQL = (
    "WITH "
    + LIVE_FACT_CTES
    + """
SELECT order_created_date, count(DISTINCT order_id) AS order_count, CAST(sum(line_total_eur) AS DOUBLE) AS total_revenue
FROM fact GROUP BY 1 ORDER BY 1 NULLS LAST LIMIT 500
"""
)

DAILY_ORDERS_BY_REGION_SQL = (
    "WITH "
    + LIVE_FACT_CTES
    + """, cells AS (
  SELECT order_created_date, order_region, count(DISTINCT order_id) AS n FROM fact GROUP BY 1, 2
)
SELECT * FROM (PIVOT cells ON order_region USING first(n) GROUP BY order_created_date)
ORDER BY order_created_date NULLS LAST LIMIT 2000
"""
)

REVENUE_BY_REGION_SQL = (
    "WITH "
    + LIVE_FACT_CTES
    + """
SELECT order_region, CAST(sum(line_total_eur) AS DOUBLE) AS total_revenue, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM fact GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, order_region LIMIT 20
"""
)

LIFETIME_TOP_UNITS_SQL = (
    "WITH "
    + LIVE_FACT_CTES
    + """
SELECT product_name, product_category, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM fact GROUP BY 1, 2 ORDER BY units_sold DESC NULLS LAST, product_name NULLS LAST, product_category NULLS LAST
LIMIT 10
"""
)

LIFETIME_TOP_REVENUE_SQL = (
    "WITH "
    + LIVE_FACT_CTES
    + """
SELECT product_name, product_category, CAST(sum(line_total_eur) AS DOUBLE) AS total_revenue
FROM fact GROUP BY 1, 2 ORDER BY total_revenue DESC NULLS LAST, product_name NULLS LAST, product_category NULLS LAST
LIMIT 10
"""
)

STATUS_SHARE_SQL = (
    "WITH "
    + LIVE_FACT_CTES
    + """, s AS (SELECT order_status, count(DISTINCT order_id) AS order_count FROM fact GROUP BY 1)
SELECT order_status, order_count, 100.0 * order_count / sum(order_count) OVER () AS pct_of_total
FROM s ORDER BY order_count DESC, order_status LIMIT 50
"""
)

REVENUE_BY_CATEGORY_SQL = (
    "WITH "
    + LIVE_FACT_CTES
    + """
SELECT product_category, CAST(sum(line_total_eur) AS DOUBLE) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS units_sold,
       count(DISTINCT order_id) AS order_count
FROM fact GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, product_category NULLS LAST LIMIT 50
"""
)

REGION_SCORECARD_SQL = (
    "WITH "
    + LIVE_FACT_CTES
    + """
SELECT order_region, count(DISTINCT order_id) AS order_count, CAST(sum(line_total_eur) AS DOUBLE) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(line_total_eur) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value
FROM fact GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, order_region LIMIT 20
"""
)

LATEST_ORDER_HEADERS_SQL = (
    "WITH "
    + LIVE_FACT_CTES
    + """
SELECT DISTINCT order_id, order_status, order_region, CAST(order_total_eur AS DOUBLE) AS order_total_eur,
       order_created_at, customer_name, customer_country
FROM fact ORDER BY order_created_at DESC NULLS LAST, order_id LIMIT 25
"""
)

REVENUE_BY_CAMPAIGN_SQL = (
    "WITH "
    + ATTRIBUTED_FACT_CTES
    + """
SELECT campaign_name, campaign_channel, CAST(sum(line_total_eur) AS DOUBLE) AS total_revenue
FROM att GROUP BY 1, 2
ORDER BY total_revenue DESC NULLS LAST, campaign_name NULLS LAST, campaign_channel NULLS LAST LIMIT 10
"""
)

ATTRIBUTED_VS_ORGANIC_SQL = (
    "WITH "
    + ATTRIBUTED_FACT_CTES
    + """
SELECT order_region,
       CAST(coalesce(sum(line_total_eur) FILTER (WHERE in_campaign), 0) AS DOUBLE) AS attributed_revenue_eur,
       CAST(coalesce(sum(line_total_eur) FILTER (WHERE NOT in_campaign), 0) AS DOUBLE) AS organic_revenue_eur
FROM att GROUP BY 1 ORDER BY order_region NULLS LAST LIMIT 20
"""
)

CAMPAIGN_PERFORMANCE_SQL = (
    "WITH "
    + ATTRIBUTED_FACT_CTES
    + """
SELECT campaign_id, campaign_name, campaign_channel, campaign_region, campaign_start_date AS start_date,
       campaign_end_date AS end_date, CAST(campaign_budget_eur AS DOUBLE) AS budget_eur,
       CAST(sum(line_total_eur) AS DOUBLE) AS attributed_revenue_eur, count(DISTINCT order_id) AS order_count,
       CAST(sum(line_total_eur) AS DOUBLE) / CAST(nullif(max(campaign_budget_eur), 0) AS DOUBLE) AS campaign_roi
FROM att WHERE in_campaign
GROUP BY campaign_id, campaign_name, campaign_channel, campaign_region, campaign_start_date, campaign_end_date,
         campaign_budget_eur
ORDER BY attributed_revenue_eur DESC NULLS LAST, campaign_id LIMIT 50
"""
)
