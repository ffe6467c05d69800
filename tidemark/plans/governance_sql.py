"""Plain SQL statements of the catalog governance queries, for cross-checking."""

# Dataset and column edges along the four capture hops of each glossary table.
CAPTURE_HOP_LINEAGE_SQL = """
WITH cols AS (SELECT table_name, column_name FROM glossary WHERE entry_kind = 'column'),
hops AS (SELECT unnest([1, 2, 3, 4]) AS hop)
SELECT DISTINCT table_name, hop, CAST(NULL AS VARCHAR) AS "column" FROM cols, hops
UNION ALL
SELECT table_name, hop, column_name FROM cols, hops
WHERE NOT (hop = 1 AND column_name IN ('__op', '__source_ts_ms', '__deleted'))
"""

_DATASET_EDGES = "(SELECT DISTINCT upstream, downstream FROM catalog_edges WHERE upstream_field IS NULL AND downstream_field IS NULL)"

# Downstream neighbours of every dataset that has an outgoing dataset edge.
LINEAGE_NEIGHBORS_SQL = f"SELECT upstream AS urn, downstream AS neighbor FROM {_DATASET_EDGES}"

# Edge counts and field count per catalog dataset.
LINEAGE_HEALTH_SQL = f"""
SELECT d.urn, d.platform, d.name,
       (SELECT count(DISTINCT e.upstream) FROM {_DATASET_EDGES} e WHERE e.downstream = d.urn) AS upstreams,
       (SELECT count(DISTINCT e.downstream) FROM {_DATASET_EDGES} e WHERE e.upstream = d.urn) AS downstreams,
       coalesce(len(d.fields), 0) AS fields
FROM catalog_datasets d
"""

DATASETS_BY_PLATFORM_SQL = "SELECT platform, count(DISTINCT urn) AS datasets FROM catalog_datasets GROUP BY platform"

# Glossary terms on every copy (name ends with .t or .t_mv) of each shop table and its columns.
APPLY_GLOSSARY_SQL = r"""
WITH terms AS (SELECT entry_id AS term_id, parent_id AS node_id FROM glossary WHERE entry_kind = 'term'),
rules AS (SELECT table_name, column_name, unnest(term_ids) AS term_id FROM glossary
          WHERE entry_kind IN ('dataset', 'column')),
copies AS (SELECT urn, platform, fields, regexp_extract(name, '\.([^.]+?)(_mv)?$', 1) AS table_name
           FROM catalog_datasets),
fields AS (SELECT urn, platform, table_name, unnest(fields).field_path AS column_name FROM copies)
SELECT DISTINCT c.urn, CAST(NULL AS VARCHAR) AS "column", r.term_id, t.node_id
FROM copies c JOIN rules r ON r.table_name = c.table_name AND r.column_name IS NULL LEFT JOIN terms t USING (term_id)
UNION
SELECT DISTINCT f.urn, f.column_name, r.term_id, t.node_id
FROM fields f JOIN rules r ON r.table_name = f.table_name AND r.column_name = f.column_name
LEFT JOIN terms t USING (term_id)
WHERE NOT (f.platform = 'postgres' AND f.column_name IN ('__op', '__source_ts_ms', '__deleted'))
"""

# Aspect proposals folded in (proposed_at, proposal_id) order.
MERGE_ASPECTS_SQL = """
WITH p AS (
  SELECT entity_urn, aspect_name, change_mode, proposed_at, proposal_id,
         json_extract_string(payload, '$.description') AS description,
         CAST(json_extract(payload, '$.tags') AS VARCHAR[]) AS tags
  FROM catalog_aspects),
last_upsert AS (SELECT entity_urn, aspect_name, max((proposed_at, proposal_id)) FILTER (WHERE change_mode = 'UPSERT') AS u
                FROM p GROUP BY ALL),
descr AS (SELECT entity_urn, aspect_name,
                 arg_max(description, (proposed_at, proposal_id))
                   FILTER (WHERE change_mode = 'UPSERT' OR description IS NOT NULL) AS description
          FROM p GROUP BY ALL),
tag AS (SELECT p.entity_urn, p.aspect_name, list_sort(list_distinct(flatten(list(p.tags)))) AS tags
        FROM p JOIN last_upsert l USING (entity_urn, aspect_name)
        WHERE l.u IS NULL OR (p.proposed_at, p.proposal_id) >= l.u
        GROUP BY ALL)
SELECT l.entity_urn, l.aspect_name,
       CASE WHEN l.aspect_name = 'editableDatasetProperties' THEN d.description END AS description,
       CASE WHEN l.aspect_name = 'globalTags' THEN coalesce(t.tags, []) END AS tags
FROM last_upsert l LEFT JOIN descr d USING (entity_urn, aspect_name) LEFT JOIN tag t USING (entity_urn, aspect_name)
"""

SIBLING_LINKS_SQL = """
WITH k AS (SELECT urn, platform, env,
                  array_to_string(list_slice(string_split(name, '.'), -2, -1), '.') AS key FROM catalog_datasets)
SELECT DISTINCT o.urn, w.urn AS sibling_urn
FROM k o JOIN k w ON o.key = w.key AND o.env = w.env
WHERE w.platform = 'clickhouse' AND o.platform NOT IN ('clickhouse', 'kafka')
"""

# Each downstream column with the base columns (no incoming column edge) it derives from.
BASE_COLUMN_LINEAGE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT upstream, upstream_field, downstream, downstream_field FROM catalog_edges
  WHERE upstream_field IS NOT NULL AND downstream_field IS NOT NULL),
walk(dataset, field, anc_dataset, anc_field) AS (
  SELECT downstream, downstream_field, upstream, upstream_field FROM e
  UNION
  SELECT w.dataset, w.field, e.upstream, e.upstream_field
  FROM walk w JOIN e ON e.downstream = w.anc_dataset AND e.downstream_field = w.anc_field)
SELECT DISTINCT dataset, field, anc_dataset AS base_dataset, anc_field AS base_field FROM walk w
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.downstream = w.anc_dataset AND e.downstream_field = w.anc_field)
"""

# Base columns counted by the tables on both sides.
BASE_TABLE_LINEAGE_SQL = f"""
SELECT dataset, base_dataset, count(DISTINCT field) AS field_count, count(DISTINCT base_field) AS base_field_count
FROM ({BASE_COLUMN_LINEAGE_SQL}) GROUP BY ALL
"""

# Columns with the term Shop.Personal and what derives from them, by the least number of column edges.
TRACE_PERSONAL_DATA_SQL = f"""
WITH RECURSIVE marked AS (
  SELECT DISTINCT urn, "column" FROM ({APPLY_GLOSSARY_SQL}) WHERE term_id = 'Shop.Personal' AND "column" IS NOT NULL),
walk(urn, "column", hops) AS (
  SELECT urn, "column", 0 FROM marked
  UNION
  SELECT e.downstream, e.downstream_field, w.hops + 1
  FROM walk w JOIN catalog_edges e ON e.upstream = w.urn AND e.upstream_field = w."column" AND e.downstream_field IS NOT NULL
  WHERE w.hops < 30)
SELECT urn, "column", min(hops) = 0 AS marked, min(hops) AS hops, urn IN (SELECT urn FROM catalog_datasets) AS listed
FROM walk GROUP BY urn, "column"
"""
