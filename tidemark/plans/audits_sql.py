"""Plain SQL statements of the data audits, for cross-checking."""

from tidemark.plans.models_sql import LIVE_FACT_CTES

# Every product version up to the order's time, the newest one's price.
AUDIT_SOLD_PRICES_SQL = (
    "WITH " + LIVE_FACT_CTES + r""",
priced AS (
  SELECT f.order_item_id, f.order_id, f.product_id, f.quantity, f.unit_price_eur AS sold_price,
         arg_max(l.price, (l.__source_ts_ms, l.__seq)) AS text
  FROM fact f LEFT JOIN product_log l ON l.id = f.product_id AND l.__source_ts_ms <= epoch_ms(f.order_created_at)
  GROUP BY ALL),
known AS (
  SELECT *, CASE WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') THEN CAST(text AS DECIMAL(10,2)) END AS list_price
  FROM priced)
SELECT order_item_id, order_id, product_id, quantity, sold_price, list_price, quantity * (sold_price - list_price) AS gap_eur
FROM known
"""
)

# Every (sink, record) pair compared value by value.
AUDIT_REPLICATION_SQL = """
WITH seen AS (
  SELECT r.*, lower(c.connector_class) LIKE '%sink%' AS sink FROM cdc_records r JOIN connectors c USING (connector)
  WHERE topic IS NOT NULL),
written AS (
  SELECT topic, kafka_partition, kafka_offset, min(record_ts) AS ts, list(DISTINCT (record_key, record_value, value_schema)) AS content
  FROM seen WHERE NOT sink GROUP BY ALL),
got AS (
  SELECT connector, topic, kafka_partition, kafka_offset, min(record_ts) AS ts, count(*) AS n,
         list(DISTINCT (record_key, record_value, value_schema)) AS content
  FROM seen WHERE sink GROUP BY ALL),
pairs AS (SELECT DISTINCT connector, topic FROM got),
expected AS (SELECT p.connector, w.* FROM pairs p JOIN written w USING (topic)),
compared AS (
  SELECT connector, topic, e.ts AS source_ts, g.ts AS sink_ts, g.n, len(list_distinct(list_concat(e.content, g.content))) AS contents,
         CAST(floor((epoch_us(g.ts) - epoch_us(e.ts)) / 1000) AS BIGINT) AS delay
  FROM expected e FULL JOIN got g USING (connector, topic, kafka_partition, kafka_offset))
SELECT connector, topic, count(source_ts) AS written, count(*) FILTER (sink_ts IS NULL) AS missing,
       count(*) FILTER (source_ts IS NULL) AS unknown,
       count(*) FILTER (source_ts IS NOT NULL AND sink_ts IS NOT NULL AND contents > 1) AS altered,
       CAST(sum(coalesce(n, 1) - 1) AS BIGINT) AS repeated, quantile_disc(delay, 0.95) AS p95_delay_ms, max(delay) AS max_delay_ms
FROM compared GROUP BY ALL
"""
