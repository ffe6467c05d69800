"""Plain SQL statements of the BI crawl queries, for cross-checking."""

_PATH_KIND = r"""CASE
  WHEN regexp_full_match(request_path, '/api/v1/org') THEN 'org'
  WHEN regexp_full_match(request_path, '/api/v1/org/projects') THEN 'projects'
  WHEN regexp_full_match(request_path, '/api/v1/projects/[^/]+') THEN 'project'
  WHEN regexp_full_match(request_path, '/api/v1/projects/[^/]+/spaces') THEN 'spaces'
  WHEN regexp_full_match(request_path, '/api/v1/projects/[^/]+/charts') THEN 'charts'
  WHEN regexp_full_match(request_path, '/api/v1/saved/[^/]+') THEN 'chart'
  WHEN regexp_full_match(request_path, '/api/v1/projects/[^/]+/dashboards') THEN 'dashboards'
  WHEN regexp_full_match(request_path, '/api/v1/dashboards/[^/]+') THEN 'dashboard'
  WHEN regexp_full_match(request_path, '/api/v1/projects/[^/]+/explores/[^/]+') THEN 'explore' END"""

_RESPONSES = f"""
r AS (SELECT *, {_PATH_KIND} AS entity,
             CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS jb FROM bi_responses),
k AS (SELECT *, coalesce(json_extract_string(jb, '$.status') = 'ok', false) AS ok,
             dense_rank() OVER (ORDER BY crawl_started_at DESC) AS crawl_rank FROM r)
"""

READ_API_DUMP_SQL = f"""
WITH {_RESPONSES}
SELECT response_id, request_path AS path, entity, ok,
       CASE WHEN NOT ok THEN NULL
            WHEN json_type(jb, '$.results') = 'ARRAY' THEN CAST(json_array_length(jb, '$.results') AS INTEGER)
            WHEN json_type(jb, '$.results') = 'OBJECT' THEN 1 END AS result_count
FROM k
"""

INGESTION_REPORT_SQL = f"""
WITH {_RESPONSES}
SELECT entity, count(*) AS scanned, count(*) FILTER (WHERE NOT ok) AS failed FROM k WHERE crawl_rank = 1 GROUP BY entity
"""

# Charts and dashboards listed by the previous crawl and by no list of the current one.
STALE_ENTITIES_SQL = f"""
WITH {_RESPONSES},
listed AS (
  SELECT crawl_rank, CASE entity WHEN 'charts' THEN 'chart' ELSE 'dashboard' END AS entity_type,
         unnest(CAST(json_extract(jb, '$.results[*].uuid') AS VARCHAR[])) AS uuid
  FROM k WHERE ok AND entity IN ('charts', 'dashboards'))
SELECT DISTINCT entity_type, json_extract_string(uuid, '$') AS uuid FROM listed p WHERE crawl_rank = 2
  AND NOT EXISTS (SELECT 1 FROM listed c WHERE c.crawl_rank = 1 AND c.uuid = p.uuid)
"""

ENTITY_OWNERS_SQL = f"""
WITH {_RESPONSES},
d AS (SELECT json_extract_string(jb, '$.results.uuid') AS uuid,
             nullif(json_extract_string(jb, '$.results.updatedByUser.email'), '') AS email,
             nullif(json_extract_string(jb, '$.results.updatedByUser.userUuid'), '') AS user_id,
             row_number() OVER (PARTITION BY json_extract_string(jb, '$.results.uuid') ORDER BY fetched_at DESC) AS n
      FROM k WHERE ok AND crawl_rank = 1 AND entity IN ('chart', 'dashboard'))
SELECT uuid AS entity_uuid, 'urn:li:corpuser:' || coalesce(email, user_id) AS owner
FROM d WHERE n = 1 AND coalesce(email, user_id) IS NOT NULL
"""

WAREHOUSE_PLATFORMS_SQL = f"""
WITH {_RESPONSES},
p AS (SELECT json_extract_string(jb, '$.results.projectUuid') AS project_uuid,
             json_extract_string(jb, '$.results.warehouseConnection.type') AS warehouse_type,
             row_number() OVER (PARTITION BY json_extract_string(jb, '$.results.projectUuid') ORDER BY fetched_at DESC) n
      FROM k WHERE ok AND crawl_rank = 1 AND entity = 'project')
SELECT project_uuid, warehouse_type,
       CASE WHEN lower(warehouse_type) IN ('bigquery', 'snowflake', 'redshift', 'postgres', 'databricks', 'trino',
                                           'clickhouse', 'duckdb') THEN lower(warehouse_type) ELSE 'lightdash' END
         AS platform,
       coalesce(lower(warehouse_type) NOT IN ('bigquery', 'snowflake', 'redshift', 'postgres', 'databricks', 'trino',
                                              'clickhouse', 'duckdb'), true) AS fallback
FROM p WHERE n = 1
"""

# Listed charts and dashboards with their detail bodies, each by its latest delivery.
BI_ASSET_DETAILS_SQL = rf"""
WITH {_RESPONSES},
c AS (SELECT *, regexp_extract(request_path, '^/api/v1/projects/([^/]+)', 1) AS project FROM k WHERE ok AND crawl_rank = 1),
items AS (SELECT entity, project, fetched_at, unnest(CAST(json_extract(jb, '$.results') AS JSON[])) AS j
          FROM c WHERE entity IN ('spaces', 'charts', 'dashboards')),
listed AS (SELECT entity, j->>'uuid' AS uuid, arg_max((project, j), fetched_at) AS l FROM items GROUP BY ALL),
details AS (SELECT entity, jb->>'$.results.uuid' AS uuid, arg_max(json_extract(jb, '$.results'), fetched_at) AS d
            FROM c WHERE entity IN ('chart', 'dashboard') GROUP BY ALL),
a AS (SELECT d.entity AS kind, d.uuid, l.l[1] AS project, l.l[2] AS s, d.d AS d
      FROM details d JOIN listed l ON l.uuid = d.uuid AND l.entity = d.entity || 's')
SELECT kind AS asset_type, a.uuid, project AS project_uuid, coalesce(d->>'name', '') AS name,
  coalesce(d->>'description', '') AS description,
  'https://bi.example.com/projects/' || project || CASE kind WHEN 'chart' THEN '/saved/' ELSE '/dashboards/' END || a.uuid || '/view' AS url,
  f.uuid AS space_uuid, TRY_CAST(rtrim(d->>'updatedAt', 'Z') AS TIMESTAMP) AS last_modified,
  CASE kind WHEN 'chart' THEN coalesce(d->>'tableName', '') END AS table_name,
  CASE kind WHEN 'chart' THEN coalesce(nullif(d->>'spaceName', ''), s->>'spaceName', '') END AS space_name,
  CASE kind WHEN 'chart' THEN coalesce(nullif(d->>'slug', ''), s->>'slug', '') END AS slug,
  CASE kind WHEN 'dashboard' THEN CAST(coalesce(json_array_length(d, '$.tiles'), 0) AS INTEGER) END AS tile_count
FROM a LEFT JOIN listed f ON f.entity = 'spaces' AND f.uuid = d->>'spaceUuid' AND f.l[1] = project
"""
