"""Plain SQL statement of the rolling region figures, for cross-checking."""

from tidemark.plans.models_sql import LIVE_FACT_CTES

# Every order repeated for each day whose window holds it.
ROLLING_REGION_FIGURES_SQL = (
    "WITH " + LIVE_FACT_CTES + """,
dated AS (SELECT *, CAST(created_at AS DATE) AS d FROM o WHERE created_at IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM dated),
held AS (
  SELECT day, w AS window_days, dated.* FROM days CROSS JOIN (SELECT unnest([1, 7, 30, 90]) AS w) JOIN dated ON d <= day AND d > day - w)
SELECT day, region, window_days, count(*) AS orders, CAST(round(sum(total), 2) AS DOUBLE) AS revenue_eur,
       count(DISTINCT customer_id) AS unique_customers
FROM held GROUP BY GROUPING SETS ((day, window_days, region), (day, window_days))
"""
)
