"""Plain SQL statements of the snapshot jobs, over the raw logs, for cross-checking."""

_ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z'"
_NUM = r"'-?[0-9]+(\.[0-9]+)?'"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_ISO}) THEN TRY_CAST(rtrim({c}, 'Z') AS TIMESTAMP) END"


def _money(c: str, p: int) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUM}) THEN CAST({c} AS DECIMAL({p},2)) END"


# The order log decoded row by row, one row per stream offset, with a validity flag.
DECODE_CHANGES_SQL = f"""
SELECT id, customer_id, status, {_money('total', 12)} AS total, region, {_ts('created_at')} AS created_at,
       {_ts('updated_at')} AS updated_at, __op, __source_ts_ms, __deleted, __seq,
       ({_money('total', 12)}) IS NOT NULL AND ({_ts('created_at')}) IS NOT NULL
       AND ({_ts('updated_at')}) IS NOT NULL AS valid
FROM (SELECT DISTINCT * FROM order_log)
"""


def _table_stats(name: str, log: str, checks: list[str]) -> str:
    bad = " OR ".join([f"({c}) IS NULL" for c in checks] + ["__op NOT IN ('r','c','u','d')"])
    return f"""
SELECT '{name}' AS table_name,
       (SELECT count(DISTINCT __seq) FROM {log}) AS change_rows,
       (SELECT count(DISTINCT __seq) FROM {log} WHERE {bad}) AS rejected_rows,
       count(*) AS keys, count(*) FILTER (WHERE __deleted = 'false') AS live_keys,
       count(*) FILTER (WHERE __deleted <> 'false') AS deleted_keys
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn
      FROM {log} WHERE NOT ({bad})) WHERE rn = 1"""


# Per-table counts of the compacted snapshot: rows read, rejected, and keys of the accepted state.
COMPACT_SHOP_SNAPSHOT_SQL = " UNION ALL ".join(
    [
        _table_stats("customers", "customer_log", [_ts("created_at"), _ts("updated_at")]),
        _table_stats("products", "product_log", [_money("price", 10), _ts("created_at"), _ts("updated_at")]),
        _table_stats("orders", "order_log", [_money("total", 12), _ts("created_at"), _ts("updated_at")]),
        _table_stats("order_items", "order_item_log", [_money("unit_price", 10)]),
    ]
)

# Newest version of each order id, delete markers kept, columns as stored.
LATEST_ROWS_SQL = """
SELECT id, customer_id, status, total, region, created_at, updated_at, __op, __source_ts_ms, __deleted, __seq
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __seq DESC) AS rn FROM order_log)
WHERE rn = 1
"""

# Current orders whose newest version is not a delete.
LIVE_ROWS_SQL = LATEST_ROWS_SQL + " AND __deleted = 'false'"
