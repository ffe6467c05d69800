"""Plain SQL statement of the backlog history, for cross-checking."""

# Every order's newest version before each midnight, counted by region and status.
ORDER_STATUS_HISTORY_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(epoch_ms(min(__source_ts_ms)) AS DATE), CAST(epoch_ms(max(__source_ts_ms)) AS DATE),
                                     INTERVAL 1 DAY)) AS DATE) AS day FROM order_log),
versions AS (
  SELECT id, CAST(epoch_ms(__source_ts_ms) AS DATE) AS day, arg_max((region, status, __deleted), (__source_ts_ms, __seq)) AS v
  FROM order_log GROUP BY ALL),
spans AS (SELECT *, lead(day) OVER (PARTITION BY id ORDER BY day) AS until FROM versions)
SELECT d.day, v[1] AS region, v[2] AS status, count(*) AS orders
FROM days d JOIN spans s ON d.day >= s.day AND (s.until IS NULL OR d.day < s.until)
WHERE v[3] = 'false' GROUP BY ALL
"""
