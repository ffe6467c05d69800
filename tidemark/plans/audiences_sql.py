"""Plain SQL statement of the win-back list, for cross-checking."""

from tidemark.plans.models_sql import LIVE_FACT_CTES

# Customers by their latest order, with the best category of all their lines.
WINBACK_AUDIENCE_SQL = (
    "WITH " + LIVE_FACT_CTES + """,
last_orders AS (SELECT customer_id, max(created_at) AS last_order_at FROM o GROUP BY ALL),
units AS (SELECT customer_id, product_category, sum(quantity) AS n FROM fact WHERE product_category IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_category) AS place FROM units)
SELECT c.id AS customer_id, c.email, c.name, c.region, l.last_order_at, r.product_category AS top_category
FROM c JOIN last_orders l ON l.customer_id = c.id LEFT JOIN ranked r ON r.customer_id = c.id AND r.place = 1
WHERE l.last_order_at <= TIMESTAMP '2027-01-01' - INTERVAL 60 DAY
"""
)
