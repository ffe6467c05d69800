"""Plain SQL statements of the record-lineage queries, for cross-checking."""

# Per (connector, topic), the first record with a schema by (partition, offset).
FIRST_SCHEMA_PER_TOPIC_SQL = """
SELECT connector, topic, kafka_partition AS first_partition, kafka_offset AS first_offset, value_schema
FROM (SELECT *, row_number() OVER (PARTITION BY connector, topic ORDER BY kafka_partition, kafka_offset) AS rn
      FROM cdc_records WHERE topic IS NOT NULL AND value_schema IS NOT NULL)
WHERE rn = 1
"""

# Job and dataset names of each (connector, topic) pair with a schema.
RESOLVE_DATASETS_SQL = """
WITH pairs AS (SELECT DISTINCT connector, topic FROM cdc_records WHERE topic IS NOT NULL AND value_schema IS NOT NULL),
k AS (SELECT * REPLACE (coalesce(nullif(namespace, ''), 'kafka-connect') AS namespace,
                        coalesce(nullif(bootstrap_servers, ''), 'kafka:9092') AS bootstrap_servers) FROM connectors),
c AS (SELECT p.topic, k.*,
             contains(lower(connector_class), 'sink') AS is_sink,
             starts_with(connector_class, 'io.debezium.') AS is_debezium,
             CASE WHEN len(string_split(p.topic, '.')) >= 3
                  THEN string_split(p.topic, '.')[-2] || '.' || string_split(p.topic, '.')[-1] ELSE p.topic END AS last_two
      FROM pairs p JOIN k USING (connector)),
n AS (SELECT *,
        CASE WHEN source_database <> '' THEN source_database || '.' ELSE '' END ||
        CASE WHEN is_debezium THEN last_two
             WHEN source_prefix <> '' AND contains(topic, '.') THEN substr(topic, strpos(topic, '.') + 1)
             WHEN source_prefix <> '' THEN source_prefix || '.' || topic
             ELSE topic END AS source_name,
        CASE WHEN sink_database <> '' THEN sink_database || '.' ELSE '' END || last_two AS sink_name,
        CASE WHEN source_namespace <> '' THEN source_namespace ELSE namespace END AS source_ns,
        CASE WHEN sink_namespace <> '' THEN sink_namespace ELSE namespace END AS sink_ns,
        'kafka://' || bootstrap_servers AS kafka_ns
      FROM c)
SELECT connector, topic,
       CASE WHEN split_part(reverse(connector_class), '.', 1) <> '' THEN reverse(split_part(reverse(connector_class), '.', 1))
            ELSE 'connect' END || '.' || topic AS job_name,
       CASE WHEN is_sink THEN kafka_ns ELSE source_ns END AS input_namespace,
       CASE WHEN is_sink THEN topic ELSE source_name END AS input_name,
       CASE WHEN is_sink THEN sink_ns ELSE kafka_ns END AS output_namespace,
       CASE WHEN is_sink THEN sink_name ELSE topic END AS output_name
FROM n
"""
