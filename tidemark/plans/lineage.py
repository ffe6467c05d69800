"""Dataset and column lineage derived from the records each connector sees.

Per (connector, topic), lineage is reported once, from the first record that
has a topic and a value schema; later schema changes are ignored, and nothing
here touches the data records themselves, so a lineage failure can never alter
or stop the data path.

* :func:`first_schema_per_topic`  first (partition, offset) record with a schema.
* :func:`schema_fields`           a Connect schema flattened to ordered, typed fields.
* :func:`resolve_datasets`        job name and input/output dataset names and namespaces.
* :func:`identity_column_lineage` one identity edge per field, input to output.
* :func:`lineage_events`          START, RUNNING and COMPLETE run events as JSON.

Name resolution: a connector is a sink when its class contains "sink" (any
case) and a Debezium connector when its class starts with ``io.debezium.``.
Sinks and Debezium sources keep the last two dot segments of the topic
(prefixed by the configured database); other sources with a prefix drop the
first segment of a dotted topic or else prepend the prefix. The Kafka side is
``kafka://<bootstrap servers>`` / topic. Empty system namespaces fall back to
the connector's namespace.

Run ids are a hash of (namespace, job, topic), so reruns produce the same events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.joins import broadcast_if_small
from tidemark.sources.records import read_records
from tidemark.sources.tables import read_table
from tidemark.sources.workspace import new_run_dir

# Connect logical type names and the lineage type they report.
LOGICAL_TYPES = {
    "org.apache.kafka.connect.data.Decimal": "DECIMAL",
    "io.debezium.data.VariableScaleDecimal": "DECIMAL",
    "org.apache.kafka.connect.data.Date": "DATE",
    "org.apache.kafka.connect.data.Time": "TIME",
    "org.apache.kafka.connect.data.Timestamp": "TIMESTAMP",
}
# Connect physical types reported upper-cased.
PHYSICAL_TYPES = ("int8", "int16", "int32", "int64", "float32", "float64", "boolean", "string", "bytes", "array",
                  "map", "struct")

PRODUCER = "tidemark"
RUN_EVENT_SCHEMA_URL = "https://openlineage.io/spec/2-0-2/OpenLineage.json#/$defs/RunEvent"
SCHEMA_FACET_URL = "https://openlineage.io/spec/facets/1-1-1/SchemaDatasetFacet.json"
COLUMN_FACET_URL = "https://openlineage.io/spec/facets/1-2-0/ColumnLineageDatasetFacet.json"

_FIELD = T.StructType([T.StructField("field", T.StringType()), T.StructField("type", T.StringType()),
                       T.StructField("name", T.StringType())])
_OUTER_FIELD = T.StructType(list(_FIELD.fields) + [T.StructField("fields", T.ArrayType(_FIELD))])
CONNECT_SCHEMA = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("name", T.StringType()),
     T.StructField("fields", T.ArrayType(_OUTER_FIELD))]
)


def first_schema_per_topic(records: DataFrame) -> DataFrame:
    """Per (connector, topic): the record with the lowest (partition, offset) that has a schema.

    The minimum is taken with a partial aggregate, so a topic holding most of
    the records is reduced inside each map task before anything is shuffled.
    """
    usable = records.where(F.col("topic").isNotNull() & F.col("value_schema").isNotNull())
    first = usable.groupBy("connector", "topic").agg(
        F.min(F.struct("kafka_partition", "kafka_offset", "value_schema", "record_ts")).alias("_first")
    )
    return first.select(
        "connector", "topic",
        F.col("_first.kafka_partition").alias("first_partition"),
        F.col("_first.kafka_offset").alias("first_offset"),
        F.col("_first.value_schema").alias("value_schema"),
        F.col("_first.record_ts").alias("first_record_ts"),
    )


def lineage_type(kind: Column, name: Column) -> Column:
    """Lineage type of a Connect field: logical name first, then the physical type, else UNKNOWN."""
    logical = F.coalesce(
        *(F.when(name == k, F.lit(v)) for k, v in LOGICAL_TYPES.items()),
        F.when(name.endswith("MicroTimestamp"), F.lit("TIMESTAMP")),
    )
    physical = F.when(kind.isin(*PHYSICAL_TYPES), F.upper(kind))
    return F.coalesce(logical, physical, F.lit("UNKNOWN"))


def schema_fields(schemas: DataFrame) -> DataFrame:
    """Flatten each first schema to (position, name, type); a NULL or unparsable schema gives none.

    An envelope (a struct with ``before`` and a struct ``after``) reports the
    fields of ``after``; any other struct its own fields; a non-struct schema
    a single field named ``value``.
    """
    s = F.from_json("value_schema", CONNECT_SCHEMA)
    parsed = schemas.select("connector", "topic", s.alias("s"))
    fields = F.col("s.fields")
    is_struct = F.col("s.type") == "struct"
    has_after = F.exists(fields, lambda f: (f["field"] == "after") & (f["type"] == "struct"))
    has_before = F.exists(fields, lambda f: f["field"] == "before")
    after_fields = F.filter(fields, lambda f: f["field"] == "after")[0]["fields"]
    own_fields = F.transform(fields, lambda f: F.struct(f["field"].alias("field"), f["type"].alias("type"),
                                                        f["name"].alias("name")))
    scalar = F.array(F.struct(F.lit("value").alias("field"), F.col("s.type").alias("type"),
                              F.col("s.name").alias("name")))
    effective = (
        F.when(F.col("s").isNull() | F.col("s.type").isNull(), F.array().cast(T.ArrayType(_FIELD)))
        .when(is_struct & has_after & has_before, after_fields)
        .when(is_struct, own_fields)
        .otherwise(scalar)
    )
    exploded = parsed.select("connector", "topic", F.posexplode(F.coalesce(effective, F.array().cast(T.ArrayType(_FIELD))))
                             .alias("position", "f"))
    return exploded.select(
        "connector", "topic", F.col("position").cast("int").alias("position"),
        F.col("f.field").alias("name"), lineage_type(F.col("f.type"), F.col("f.name")).alias("type"),
    )


def _last_two_segments(topic: Column) -> Column:
    parts = F.split(topic, r"\.")
    return F.when(F.size(parts) >= 3, F.substring_index(topic, ".", -2)).otherwise(topic)


def _qualified(database: Column, name: Column) -> Column:
    return F.when(database != "", F.concat_ws(".", database, name)).otherwise(name)


def resolve_datasets(pairs: DataFrame, connectors: DataFrame) -> DataFrame:
    """Job name and input/output datasets of each (connector, topic) pair."""
    defaults = {"namespace": "kafka-connect", "bootstrap_servers": "kafka:9092"}
    unset = {c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(value)) for c, value in defaults.items()}
    conf = broadcast_if_small(connectors.withColumns(unset))
    df = pairs.select("connector", "topic").join(conf, "connector")
    cls = F.col("connector_class")
    sink = F.lower(cls).contains("sink")
    debezium = cls.startswith("io.debezium.")
    topic = F.col("topic")
    prefix = F.col("source_prefix")
    source_base = (
        F.when(debezium, _last_two_segments(topic))
        .when((prefix != "") & topic.contains("."), F.substring(topic, F.instr(topic, ".") + 1, 1 << 30))
        .when(prefix != "", F.concat_ws(".", prefix, topic))
        .otherwise(topic)
    )
    source_name = _qualified(F.col("source_database"), source_base)
    sink_name = _qualified(F.col("sink_database"), _last_two_segments(topic))
    source_ns = F.when(F.col("source_namespace") != "", F.col("source_namespace")).otherwise(F.col("namespace"))
    sink_ns = F.when(F.col("sink_namespace") != "", F.col("sink_namespace")).otherwise(F.col("namespace"))
    kafka_ns = F.concat(F.lit("kafka://"), F.col("bootstrap_servers"))
    simple = F.substring_index(cls, ".", -1)
    job = F.concat_ws(".", F.when(simple != "", simple).otherwise(F.lit("connect")), topic)
    return df.select(
        "connector", "topic", job.alias("job_name"),
        F.when(sink, kafka_ns).otherwise(source_ns).alias("input_namespace"),
        F.when(sink, topic).otherwise(source_name).alias("input_name"),
        F.when(sink, sink_ns).otherwise(kafka_ns).alias("output_namespace"),
        F.when(sink, sink_name).otherwise(topic).alias("output_name"),
        F.col("namespace").alias("job_namespace"),
    )


def identity_column_lineage(datasets: DataFrame, fields: DataFrame) -> DataFrame:
    """One DIRECT/IDENTITY edge per field, from the input dataset's column to the output's."""
    return datasets.join(fields, ["connector", "topic"]).select(
        "connector", "topic", F.col("name").alias("field"), "input_name", "output_name",
        F.lit("DIRECT/IDENTITY").alias("transformation"), "input_namespace", "output_namespace", "position",
    )


def run_id(namespace: Column, job: Column, topic: Column) -> Column:
    """A UUID-shaped id hashed from (namespace, job, topic): stable across reruns."""
    h = F.sha2(F.concat_ws("\u0001", namespace, job, topic), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def lineage_events(first: DataFrame, datasets: DataFrame, fields: DataFrame) -> DataFrame:
    """START, RUNNING and COMPLETE events per (connector, topic), with their JSON payload.

    START carries no datasets; RUNNING and COMPLETE carry the schema facet on
    both datasets and the column-lineage facet on the output. The event time is
    the time of the record the lineage was read from.
    """
    per_topic = fields.groupBy("connector", "topic").agg(
        F.sort_array(F.collect_list(F.struct("position", "name", "type"))).alias("_fields")
    )
    base = datasets.join(first.select("connector", "topic", "first_record_ts"), ["connector", "topic"]).join(
        per_topic, ["connector", "topic"], "left"
    )
    flds = F.coalesce(F.col("_fields"), F.array().cast("array<struct<position:int,name:string,type:string>>"))
    schema_facet = F.struct(
        F.lit(PRODUCER).alias("_producer"), F.lit(SCHEMA_FACET_URL).alias("_schemaURL"),
        F.transform(flds, lambda f: F.struct(f["name"].alias("name"), f["type"].alias("type"))).alias("fields"),
    )
    column_facet = F.struct(
        F.lit(PRODUCER).alias("_producer"), F.lit(COLUMN_FACET_URL).alias("_schemaURL"),
        F.map_from_entries(
            F.transform(
                flds,
                lambda f: F.struct(
                    f["name"],
                    F.struct(
                        F.array(
                            F.struct(
                                F.col("input_namespace").alias("namespace"), F.col("input_name").alias("name"),
                                f["name"].alias("field"),
                                F.array(F.struct(F.lit("DIRECT").alias("type"), F.lit("IDENTITY").alias("subtype"),
                                                 F.lit("Same value in both columns")
                                                 .alias("description"))).alias("transformations"),
                            )
                        ).alias("inputFields")
                    ),
                ),
            )
        ).alias("fields"),
    )
    rid = run_id(F.col("job_namespace"), F.col("job_name"), F.col("topic"))
    events = base.withColumn("event_type", F.explode(F.array(F.lit("START"), F.lit("RUNNING"), F.lit("COMPLETE"))))
    with_io = F.col("event_type") != "START"
    input_ds = F.struct(F.col("input_namespace").alias("namespace"), F.col("input_name").alias("name"),
                        F.struct(schema_facet.alias("schema")).alias("facets"))
    output_ds = F.struct(F.col("output_namespace").alias("namespace"), F.col("output_name").alias("name"),
                         F.struct(schema_facet.alias("schema"), column_facet.alias("columnLineage")).alias("facets"))
    payload = F.struct(
        F.col("event_type").alias("eventType"),
        F.date_format(F.col("first_record_ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("eventTime"),
        F.lit(PRODUCER).alias("producer"), F.lit(RUN_EVENT_SCHEMA_URL).alias("schemaURL"),
        F.struct(rid.alias("runId")).alias("run"),
        F.struct(F.col("job_namespace").alias("namespace"), F.col("job_name").alias("name")).alias("job"),
        # START carries no datasets: the filtered arrays are empty but keep their element type.
        F.filter(F.array(input_ds), lambda _: with_io).alias("inputs"),
        F.filter(F.array(output_ds), lambda _: with_io).alias("outputs"),
    )
    n = F.size(flds)
    return events.select(
        "connector", "topic", "event_type", "job_namespace", "job_name", rid.alias("run_id"),
        F.when(with_io, F.concat_ws("/", "input_namespace", "input_name")).alias("input_dataset"),
        F.when(with_io, F.concat_ws("/", "output_namespace", "output_name")).alias("output_dataset"),
        F.when(with_io, n).cast("int").alias("field_count"),
        F.when(with_io, n).cast("int").alias("column_edges"),
        F.to_json(payload).alias("event_json"),
    )


def lineage_tables(records: DataFrame, connectors: DataFrame) -> dict[str, DataFrame]:
    first = first_schema_per_topic(records)
    fields = schema_fields(first)
    datasets = resolve_datasets(first, connectors)
    return {"first": first, "fields": fields, "datasets": datasets}


def emit_lineage_events(spark: SparkSession, records: DataFrame, connectors: DataFrame, out_dir: str) -> DataFrame:
    """Derive the run events of every (connector, topic) and write them as JSON lines.

    The records are only read. The events go to ``out_dir/events`` one JSON
    object per line; the returned table lists them with their datasets and counts.
    """
    t = lineage_tables(records, connectors)
    events = lineage_events(t["first"], t["datasets"], t["fields"])
    events.select("event_json").write.mode("overwrite").text(f"{out_dir}/events")
    summary = events.drop("event_json")
    summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


# -- entry points over a data folder ------------------------------------------------------


def _inputs(spark: SparkSession, base: str):
    return read_records(spark, base), read_table(spark, base, "connectors")


def first_schema_per_topic_at(spark: SparkSession, base: str) -> DataFrame:
    return first_schema_per_topic(read_records(spark, base)).drop("first_record_ts")


def schema_fields_at(spark: SparkSession, base: str) -> DataFrame:
    return schema_fields(first_schema_per_topic(read_records(spark, base)))


def resolve_datasets_at(spark: SparkSession, base: str) -> DataFrame:
    records, connectors = _inputs(spark, base)
    return resolve_datasets(first_schema_per_topic(records), connectors).drop("job_namespace")


def identity_column_lineage_at(spark: SparkSession, base: str) -> DataFrame:
    records, connectors = _inputs(spark, base)
    t = lineage_tables(records, connectors)
    return identity_column_lineage(t["datasets"], t["fields"]).select(
        "connector", "topic", "field", "input_name", "output_name", "transformation"
    )


def lineage_events_at(spark: SparkSession, base: str) -> DataFrame:
    records, connectors = _inputs(spark, base)
    t = lineage_tables(records, connectors)
    return lineage_events(t["first"], t["datasets"], t["fields"])


def emit_lineage_events_at(spark: SparkSession, base: str) -> DataFrame:
    records, connectors = _inputs(spark, base)
    return emit_lineage_events(spark, records, connectors, new_run_dir(spark, "lineage_events"))
