"""Plain SQL statements of the record readers and the declared marts, for cross-checking.

They read the raw connector records (view ``cdc_records``) and decode the
envelopes with JSON path functions, independently of the DataFrame code.
"""


def _dec(expr: str) -> str:
    """Base64 two's-complement bytes at scale 2 to DECIMAL(38,2)."""
    h = f"hex(from_base64({expr}))"
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL WHEN substr({h}, 1, 1) IN ('8','9','A','B','C','D','E','F') "
        f"THEN CAST(('0x' || {h})::HUGEINT - (CAST(1 AS HUGEINT) << (4 * length({h}))) AS DECIMAL(38,0)) "
        f"ELSE CAST(('0x' || {h})::HUGEINT AS DECIMAL(38,0)) END / 100)::DECIMAL(38,2)"
    )


def _ts(expr: str) -> str:
    return f"make_timestamp(CAST({expr} AS BIGINT))"


def _current(table: str, key: str) -> str:
    """Newest image per key of one replicated table on the capture connector, deletes removed."""
    return f"""
(SELECT * FROM (
  SELECT img, op, row_number() OVER (PARTITION BY CAST(json_extract_string(img, '$.{key}') AS BIGINT)
                                     ORDER BY ts DESC, kafka_offset DESC) AS rn
  FROM (SELECT CASE WHEN json_extract_string(record_value, '$.op') = 'd'
                    THEN json_extract(record_value, '$.before') ELSE json_extract(record_value, '$.after') END AS img,
               json_extract_string(record_value, '$.op') AS op,
               CAST(json_extract_string(record_value, '$.source.ts_ms') AS BIGINT) AS ts, kafka_offset
        FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM cdc_records
              WHERE connector = 'shop-cdc-source' AND topic = 'shopdb.public.{table}')
        WHERE record_value IS NOT NULL)
) WHERE rn = 1 AND op <> 'd')"""


def _j(field: str, cast: str = "VARCHAR") -> str:
    return f"CAST(json_extract_string(img, '$.{field}') AS {cast})"


REPLICA_CTES = f"""
users AS (SELECT {_j('user_id', 'BIGINT')} AS user_id, {_j('first_name')} AS first_name,
                 {_j('last_name')} AS last_name, {_j('email')} AS email, {_j('country')} AS country,
                 {_j('is_active', 'BOOLEAN')} AS is_active FROM {_current('users', 'user_id')}),
products AS (SELECT {_j('product_id', 'BIGINT')} AS product_id, {_j('sku')} AS sku, {_j('name')} AS name,
                    {_j('category')} AS category, {_j('brand')} AS brand,
                    {_dec("json_extract_string(img, '$.unit_price')")} AS unit_price
             FROM {_current('products', 'product_id')}),
orders AS (SELECT {_j('order_id', 'BIGINT')} AS order_id, {_j('user_id', 'BIGINT')} AS user_id,
                  {_dec("json_extract_string(img, '$.total_amount')")} AS total_amount, {_j('status')} AS status,
                  {_ts(_j('created_at', 'BIGINT'))} AS created_at
           FROM {_current('orders', 'order_id')}),
items AS (SELECT {_j('item_id', 'BIGINT')} AS item_id, {_j('order_id', 'BIGINT')} AS order_id,
                 {_j('product_id', 'BIGINT')} AS product_id, {_j('quantity', 'BIGINT')} AS quantity,
                 {_dec("json_extract_string(img, '$.unit_price')")} AS unit_price
          FROM {_current('order_items', 'item_id')}),
shipments AS (SELECT {_j('shipment_id', 'BIGINT')} AS shipment_id, {_j('order_id', 'BIGINT')} AS order_id,
                     {_j('carrier')} AS carrier, {_j('status')} AS status,
                     {_ts(_j('shipped_at', 'BIGINT'))} AS shipped_at, {_ts(_j('delivered_at', 'BIGINT'))} AS delivered_at
              FROM {_current('shipments', 'shipment_id')})
"""

_HALF_UP_MEAN = (
    "CASE WHEN {n} > 0 THEN CAST(((CAST({s} * 100 AS HUGEINT) * 2 + {n}) // (2 * {n})) AS DECIMAL(38,0)) / 100 END"
)

CUSTOMER_360_SQL = (
    "WITH "
    + REPLICA_CTES
    + """,
per_order AS (SELECT order_id, sum(quantity) AS q FROM items GROUP BY 1),
per_user AS (SELECT o.user_id, count(*) AS n, sum(o.total_amount) AS s, sum(p.q) AS q
             FROM orders o LEFT JOIN per_order p USING (order_id) GROUP BY 1)
SELECT u.user_id, first_name, last_name, email, country, is_active, coalesce(n, 0) AS total_orders,
       CAST(coalesce(s, 0) AS DECIMAL(38,2)) AS total_spent, """
    + _HALF_UP_MEAN.format(n="n", s="s")
    + """ AS avg_order_value,
       CAST(coalesce(q, 0) AS BIGINT) AS total_items
FROM users u LEFT JOIN per_user USING (user_id)
"""
)

PRODUCT_PERFORMANCE_SQL = (
    "WITH "
    + REPLICA_CTES
    + """
SELECT p.product_id, sku, name, category, brand, CAST(p.unit_price AS DECIMAL(12,2)) AS unit_price,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS total_units_sold,
       CAST(coalesce(sum(i.quantity * i.unit_price), 0) AS DECIMAL(38,2)) AS total_revenue
FROM products p LEFT JOIN items i USING (product_id)
GROUP BY p.product_id, sku, name, category, brand, p.unit_price
"""
)

FULFILLMENT_METRICS_SQL = (
    "WITH "
    + REPLICA_CTES
    + """,
first_shipment AS (SELECT * FROM shipments s WHERE shipment_id = (SELECT min(shipment_id) FROM shipments t
                                                                 WHERE t.order_id = s.order_id))
SELECT o.order_id, o.user_id, o.status, o.created_at, f.carrier, f.status AS shipment_status, f.shipped_at,
       f.delivered_at, CAST(date_diff('day', CAST(o.created_at AS DATE), CAST(f.delivered_at AS DATE)) AS INTEGER)
       AS delivery_days
FROM orders o LEFT JOIN first_shipment f USING (order_id)
"""
)

REVENUE_SUMMARY_SQL = (
    "WITH "
    + REPLICA_CTES
    + """,
per_user AS (SELECT user_id, count(*) AS n, sum(total_amount) AS s FROM orders GROUP BY 1),
per_country AS (SELECT country, count(*) AS total_customers, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_orders,
                       CAST(coalesce(sum(s), 0) AS DECIMAL(38,2)) AS total_revenue
                FROM users LEFT JOIN per_user USING (user_id) GROUP BY country)
SELECT country, total_customers, total_orders, total_revenue, """
    + _HALF_UP_MEAN.format(n="total_orders", s="total_revenue")
    + """ AS avg_order_value
FROM per_country
"""
)

EXECUTIVE_DASHBOARD_SQL = (
    "WITH "
    + REPLICA_CTES
    + """,
units AS (SELECT p.category, sum(coalesce(i.quantity, 0)) AS u FROM products p LEFT JOIN items i USING (product_id)
          GROUP BY 1),
first_shipment AS (SELECT * FROM shipments s WHERE shipment_id = (SELECT min(shipment_id) FROM shipments t
                                                                 WHERE t.order_id = s.order_id)),
delivery AS (SELECT avg(date_diff('day', CAST(o.created_at AS DATE), CAST(f.delivered_at AS DATE))) AS d
             FROM orders o JOIN first_shipment f USING (order_id) WHERE f.delivered_at IS NOT NULL),
tot AS (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS s, count(*) AS n,
               count(*) FILTER (WHERE status = 'delivered') AS delivered FROM orders)
SELECT (SELECT count(*) FROM users) AS total_customers, tot.s AS total_revenue, """
    + _HALF_UP_MEAN.format(n="tot.n", s="tot.s")
    + """ AS avg_order_value,
       (SELECT category FROM units ORDER BY u DESC, category LIMIT 1) AS top_selling_category,
       (SELECT d FROM delivery) AS avg_delivery_days,
       CASE WHEN tot.n > 0 THEN tot.delivered / tot.n END AS fulfillment_rate
FROM tot
"""
)

READ_CHANGES_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, record_key, record_value, record_ts
FROM cdc_records
WHERE connector = 'shop-cdc-source'
  AND topic IN ('shopdb.public.users', 'shopdb.public.products', 'shopdb.public.orders',
                'shopdb.public.order_items', 'shopdb.public.shipments')
"""

UNWRAP_ENVELOPE_SQL = """
SELECT kafka_partition, kafka_offset,
       CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS key_id, op, source_ts_ms,
       CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS deleted, CAST(img AS VARCHAR) AS image_json
FROM (SELECT kafka_partition, kafka_offset, json_extract_string(record_value, '$.op') AS op,
             CAST(json_extract_string(record_value, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
             CASE WHEN json_extract_string(record_value, '$.op') = 'd' THEN json_extract(record_value, '$.before')
                  ELSE json_extract(record_value, '$.after') END AS img
      FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM cdc_records
            WHERE connector = 'shop-cdc-source' AND topic = 'shopdb.public.orders')
      WHERE record_value IS NOT NULL)
"""

ROUTE_TOPICS_SQL = """
SELECT DISTINCT topic,
       CASE WHEN regexp_full_match(topic, 'staging\\.public\\.(.*)') THEN regexp_replace(topic, '^staging\\.public\\.', '')
            ELSE topic END AS target
FROM cdc_records WHERE topic IS NOT NULL
"""
