"""Plain SQL statements of the replica jobs, for cross-checking."""

_KEY = """CASE {t} WHEN 'users' THEN 'user_id' WHEN 'products' THEN 'product_id' WHEN 'orders' THEN 'order_id'
       WHEN 'order_items' THEN 'item_id' WHEN 'shipments' THEN 'shipment_id' END"""

_CHANGES = """
c AS (SELECT *, json_extract_string(record_value, '$.op') AS op,
             CASE WHEN json_extract_string(record_value, '$.op') = 'd' THEN json_extract(record_value, '$.before')
                  ELSE json_extract(record_value, '$.after') END AS img
      FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM cdc_records
            WHERE connector = '{connector}' AND regexp_full_match(topic, '{prefix}.*'))
      WHERE record_value IS NOT NULL)
"""

# Every appended record of the second-hop replica with its target, op, delete flag and key.
APPEND_REPLICA_SQL = (
    "WITH "
    + _CHANGES.format(connector="warehouse-sink", prefix=r"staging\.public\.")
    + """, t AS (SELECT *, regexp_replace(topic, '^staging\\.public\\.', '') AS target FROM c)
SELECT target, kafka_partition, kafka_offset, op, CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS deleted,
       CAST(json_extract_string(img, '$.' || """
    + _KEY.format(t="target")
    + """) AS BIGINT) AS key_id
FROM t
"""
)

# Rows and distinct keys per replica and table, both replicas receiving every change.
STREAM_REPLICAS_SQL = (
    "WITH "
    + _CHANGES.format(connector="shop-cdc-source", prefix=r"shopdb\.public\.")
    + """, t AS (SELECT *, regexp_replace(topic, '^shopdb\\.public\\.', '') AS table_name FROM c),
s AS (SELECT table_name, count(*) AS rows,
             count(DISTINCT json_extract_string(img, '$.' || """
    + _KEY.format(t="table_name")
    + """)) AS keys FROM t GROUP BY table_name)
SELECT r.replica, s.table_name, s.rows, s.keys FROM s, (SELECT unnest(['staging', 'search']) AS replica) r
"""
)
