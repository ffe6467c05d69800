"""Plain SQL statements of the table-maintenance rules, for cross-checking."""

# First inserted customer per exact e-mail and how many other customers share it.
INSERT_IF_ABSENT_SQL = """
WITH ins AS (SELECT DISTINCT * FROM customer_log WHERE __op IN ('r', 'c'))
SELECT email, arg_min(id, __seq) AS winner_id, count(DISTINCT id) - 1 AS rejected_ids FROM ins GROUP BY email
"""

_LIVE = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) rn
           FROM {t}) WHERE rn = 1 AND __deleted = 'false')"""
_NUM = r"'-?[0-9]+(\.[0-9]+)?'"

RECONCILE_ORDER_TOTALS_SQL = f"""
WITH o AS (SELECT id, CASE WHEN regexp_full_match(total, {_NUM}) THEN CAST(total AS DECIMAL(12,2)) END AS total
           FROM {_LIVE.format(t='order_log')}),
i AS (SELECT order_id, quantity,
             CASE WHEN regexp_full_match(unit_price, {_NUM}) THEN CAST(unit_price AS DECIMAL(10,2)) END AS unit_price
      FROM {_LIVE.format(t='order_item_log')}),
s AS (SELECT order_id, sum(quantity * unit_price) AS line_sum, count(*) FILTER (WHERE unit_price IS NULL) AS unpriced
      FROM i GROUP BY order_id),
r AS (SELECT o.id AS order_id, o.total AS header_total,
             CAST(CASE WHEN coalesce(unpriced, 0) > 0 THEN NULL ELSE coalesce(line_sum, 0) END AS DECIMAL(38,2))
               AS line_total
      FROM o LEFT JOIN s ON s.order_id = o.id)
SELECT order_id, header_total, line_total, CAST(header_total - line_total AS DECIMAL(38,2)) AS gap,
       header_total - line_total = 0 AS matches
FROM r
"""

# Floored running stock with one window per product over its whole sales history.
INVENTORY_LEVELS_SQL = """
WITH opening AS (SELECT id AS product_id, arg_min(inventory, (__source_ts_ms, __seq)) AS opening
                 FROM product_log GROUP BY id),
sales AS (SELECT DISTINCT product_id, __seq AS line_seq, __source_ts_ms, quantity
          FROM order_item_log WHERE __op = 'c'),
run AS (SELECT product_id, line_seq,
               sum(quantity) OVER w AS cum
        FROM sales WINDOW w AS (PARTITION BY product_id ORDER BY __source_ts_ms, line_seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
peak AS (SELECT *, max(cum) OVER (PARTITION BY product_id ORDER BY cum_order
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
         FROM (SELECT r.*, s.__source_ts_ms AS cum_order_ts, row_number() OVER (PARTITION BY r.product_id
                      ORDER BY s.__source_ts_ms, r.line_seq) AS cum_order
               FROM run r JOIN sales s USING (product_id, line_seq)))
SELECT p.product_id, p.line_seq,
       CAST(o.opening - p.cum - least(0, o.opening - greatest(p.peak, 0)) AS BIGINT) AS stock_after
FROM peak p JOIN opening o USING (product_id)
"""

STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT id, status, __source_ts_ms, __seq FROM order_log),
s AS (SELECT lag(status) OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS from_status, status AS to_status
      FROM v)
SELECT from_status, to_status, count(*) AS transitions,
       (from_status, to_status) IN (('pending', 'processing'), ('processing', 'shipped'), ('shipped', 'delivered'),
                                    ('pending', 'cancelled'), ('processing', 'cancelled')) AS allowed
FROM s WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY ALL
"""
