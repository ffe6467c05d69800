"""Connector records: the Kafka records each connector of the replication chain sees.

A record is (connector, topic, kafka_partition, kafka_offset, record_key,
record_value, value_schema, record_ts). Capture topics carry change envelopes
``{before, after, source, op, ts_ms}`` with an inline Connect schema; money
is Connect ``Decimal`` (base64 big-endian two's complement), times are
epoch microseconds. The same physical record (topic, partition, offset)
appears once per connector that reads or writes it, and about one in a hundred
observations is repeated, so every reader keeps one row per physical record.

Everything here is DataFrame code: one ``from_json`` per record for the
envelope, and a typed ``from_json`` of the row image whose schema is derived
from the Connect schemas the records carry.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.state import latest_rows
from tidemark.sources.tables import read_table

SOURCE_CONNECTOR = "shop-cdc-source"
SOURCE_PREFIX = "shopdb.public."
STAGING_PREFIX = "staging.public."
REPLICATED_TABLES = ("users", "products", "orders", "order_items", "shipments")
# Primary key of each replicated table.
PRIMARY_KEYS = {
    "users": "user_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
    "shipments": "shipment_id",
}
RECORD_ID = ("topic", "kafka_partition", "kafka_offset")

# The envelope with both images kept as JSON text.
ENVELOPE = T.StructType(
    [
        T.StructField("before", T.StringType()),
        T.StructField("after", T.StringType()),
        T.StructField(
            "source",
            T.StructType(
                [
                    T.StructField("db", T.StringType()),
                    T.StructField("schema", T.StringType()),
                    T.StructField("table", T.StringType()),
                    T.StructField("ts_ms", T.LongType()),
                    T.StructField("lsn", T.LongType()),
                ]
            ),
        ),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)


def read_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cdc_records")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per physical record; repeated observations count once."""
    return records.dropDuplicates(list(RECORD_ID))


def read_changes(records: DataFrame, topics: Sequence[str], connector: str = SOURCE_CONNECTOR) -> DataFrame:
    """Records of the listed topics seen by one connector, snapshot then changes, in stream order.

    Tombstones are kept; other connectors, other topics and records without a
    topic are left out. Rows are ordered by topic, partition and offset.
    """
    seen = records.where((F.col("connector") == connector) & F.col("topic").isin(*topics))
    return (
        distinct_records(seen)
        .select("topic", "kafka_partition", "kafka_offset", "record_key", "record_value", "record_ts")
        .orderBy(*RECORD_ID)
    )


def route_topic(topic: Column, regex: str = r"staging\.public\.(.*)", replacement: str = "$1") -> Column:
    """Target name of a topic: ``replacement`` when ``regex`` matches the whole topic, else the topic."""
    anchored = f"^(?:{regex})$"
    return F.when(topic.rlike(anchored), F.regexp_replace(topic, anchored, replacement)).otherwise(topic)


def route_topics(records: DataFrame, regex: str = r"staging\.public\.(.*)", replacement: str = "$1") -> DataFrame:
    """Every distinct topic with the table it routes to."""
    topics = records.where(F.col("topic").isNotNull()).select("topic").distinct()
    return topics.select("topic", route_topic(F.col("topic"), regex, replacement).alias("target"))


def unwrap(records: DataFrame) -> DataFrame:
    """Envelope records to flat change rows; tombstones (NULL value) are dropped.

    Adds op, source_ts_ms (the commit time), deleted ('true' on deletes) and
    image_json: the after image, or the before image of a delete, as JSON text.
    """
    live = records.where(F.col("record_value").isNotNull())
    env = F.from_json("record_value", ENVELOPE)
    parsed = live.withColumn("_env", env)
    op = F.col("_env.op")
    return parsed.select(
        *[c for c in records.columns],
        op.alias("op"),
        F.col("_env.source.ts_ms").alias("source_ts_ms"),
        F.when(op == "d", "true").otherwise("false").alias("deleted"),
        F.when(op == "d", F.col("_env.before")).otherwise(F.col("_env.after")).alias("image_json"),
    ).drop("_env")


def image_key(table: str) -> Column:
    """The primary key of a row image."""
    return F.get_json_object("image_json", f"$.{PRIMARY_KEYS[table]}").cast("long")


def unwrap_envelope(records: DataFrame, table: str = "orders", connector: str = SOURCE_CONNECTOR) -> DataFrame:
    """Change rows of one replicated table as seen by the capture connector."""
    topic = SOURCE_PREFIX + table
    seen = distinct_records(records.where((F.col("connector") == connector) & (F.col("topic") == topic)))
    return unwrap(seen).select(
        "kafka_partition", "kafka_offset", image_key(table).alias("key_id"), "op", "source_ts_ms", "deleted",
        "image_json",
    )


# -- Connect schemas and values --------------------------------------------------------------

_CONNECT_PHYSICAL = {
    "int8": T.ByteType(),
    "int16": T.ShortType(),
    "int32": T.IntegerType(),
    "int64": T.LongType(),
    "float32": T.FloatType(),
    "float64": T.DoubleType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
    "bytes": T.StringType(),
}
DECIMAL_LOGICAL = "org.apache.kafka.connect.data.Decimal"
TIMESTAMP_LOGICALS = ("io.debezium.time.MicroTimestamp", "org.apache.kafka.connect.data.Timestamp")


def connect_decimal(c: Column, scale: int, precision: int = 38) -> Column:
    """Base64 big-endian two's-complement bytes (Connect Decimal) to DECIMAL(precision, scale).

    Values of any length decode exactly if they fit; others are NULL. A negative
    number's bits are inverted, which gives its size less one. The size is read
    in parts of 32 bits and gets its decimal point as text.
    """
    digits = F.hex(F.unbase64(c))
    negative = digits.rlike("^[89A-F]")
    size = F.when(negative, F.translate(digits, "0123456789ABCDEF", "FEDCBA9876543210")).otherwise(digits)
    size = F.regexp_replace(size, "^0+", "")
    padded = F.lpad(size, 32, "0")
    units = F.when(negative, 1).otherwise(0).cast("decimal(38,0)")
    for part in range(4):
        value = F.conv(F.substring(padded, 8 * part + 1, 8), 16, 10).cast("decimal(10,0)")
        weight = F.lit(Decimal(2 ** (96 - 32 * part)))
        units = F.try_add(units, F.try_multiply(value, weight)).cast("decimal(38,0)")
    text = F.lpad(units.cast("string"), F.greatest(F.length(units.cast("string")), F.lit(scale + 1)), F.lit("0"))
    whole = F.substring(text, F.lit(1), F.length(text) - scale)
    number = F.concat(F.when(negative, "-").otherwise(""), whole, F.lit("."), F.substring(text, F.length(text) - scale + 1, F.lit(scale)))
    return F.when(F.length(size) <= 32, number.try_cast(T.DecimalType(precision, scale)))


def image_fields(value_schema: str) -> list[dict]:
    """Fields of the row image of an envelope schema (the ``after`` struct), as Connect JSON."""
    schema = json.loads(value_schema)
    for f in schema.get("fields", []):
        if f.get("field") == "after" and f.get("type") == "struct":
            return f.get("fields", [])
    return schema.get("fields", []) if schema.get("type") == "struct" else []


def union_image_fields(schemas: Iterable[str]) -> list[dict]:
    """The additive union of image fields over schema versions, in first-seen order."""
    seen: dict[str, dict] = {}
    for s in schemas:
        for f in image_fields(s):
            seen.setdefault(f["field"], f)
    return list(seen.values())


def typed_image(image_json: Column, fields: list[dict]) -> Column:
    """Parse a row image with the types its Connect schema declares."""
    wire = T.StructType([T.StructField(f["field"], _CONNECT_PHYSICAL.get(f["type"], T.StringType())) for f in fields])
    parsed = F.from_json(image_json, wire)
    cols = []
    for f in fields:
        v = parsed[f["field"]]
        name = f.get("name")
        if name == DECIMAL_LOGICAL:
            scale = int(f.get("parameters", {}).get("scale", "0"))
            precision = int(f.get("parameters", {}).get("connect.decimal.precision", "38"))
            v = connect_decimal(v, scale, max(precision, scale + 1))
        elif name in TIMESTAMP_LOGICALS:
            v = F.timestamp_micros(v) if name.endswith("MicroTimestamp") else F.timestamp_millis(v)
        cols.append(v.alias(f["field"]))
    return F.struct(*cols)


def carried_schemas(records: DataFrame) -> list[str]:
    """Distinct value schemas of a set of records (a handful of versions per topic), in a stable order."""
    rows = records.where(F.col("value_schema").isNotNull()).select("value_schema").distinct().collect()
    return sorted(r.value_schema for r in rows)


def schemas_by_topic(records: DataFrame, connector: str = SOURCE_CONNECTOR) -> dict[str, list[str]]:
    """Distinct value schemas of every topic a connector saw, in one small job."""
    rows = (
        records.where((F.col("connector") == connector) & F.col("value_schema").isNotNull())
        .select("topic", "value_schema").distinct().collect()
    )
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r.topic, []).append(r.value_schema)
    return out


def replicated_changes(records: DataFrame, table: str, connector: str = SOURCE_CONNECTOR, topic: str | None = None,
                       schemas: list[str] | None = None) -> DataFrame:
    """Typed change rows of one replicated table: row image columns plus capture metadata.

    ``schemas`` are the topic's carried schema versions when already known.
    """
    topic = topic or SOURCE_PREFIX + table
    seen = distinct_records(records.where((F.col("connector") == connector) & (F.col("topic") == topic)))
    fields = union_image_fields(sorted(schemas) if schemas is not None else carried_schemas(seen))
    return typed_changes(seen, fields)


def typed_changes(records: DataFrame, fields: list[dict]) -> DataFrame:
    """Unwrapped records with the row image's declared columns next to the capture metadata."""
    return unwrap(records).select(
        typed_image(F.col("image_json"), fields).alias("_row"),
        "op", "source_ts_ms", "deleted", "kafka_partition", "kafka_offset",
    ).select("_row.*", "op", "source_ts_ms", "deleted", "kafka_partition", "kafka_offset")


def current_table(records: DataFrame, table: str, connector: str = SOURCE_CONNECTOR,
                  schemas: list[str] | None = None) -> DataFrame:
    """Current rows of a replicated table: newest per key by source time then offset, deletes removed."""
    seen = records.where((F.col("connector") == connector) & (F.col("topic") == SOURCE_PREFIX + table))
    # Repeated records need no step of their own: only the newest row of each key is kept.
    changes = typed_changes(seen, union_image_fields(sorted(schemas) if schemas is not None else carried_schemas(seen)))
    newest = latest_rows(changes, [PRIMARY_KEYS[table]], "source_ts_ms", "kafka_offset")
    return newest.where(F.col("op") != "d").drop("op", "source_ts_ms", "deleted", "kafka_partition", "kafka_offset")


# -- entry points over a data folder ------------------------------------------------------


def read_changes_at(spark: SparkSession, base: str) -> DataFrame:
    return read_changes(read_records(spark, base), [SOURCE_PREFIX + t for t in REPLICATED_TABLES])


def unwrap_envelope_at(spark: SparkSession, base: str) -> DataFrame:
    return unwrap_envelope(read_records(spark, base))


def route_topics_at(spark: SparkSession, base: str) -> DataFrame:
    return route_topics(read_records(spark, base))


# -- Kafka ----------------------------------------------------------------------------------

# A value written by the Connect JSON converter with schemas enabled.
CONNECT_JSON = T.StructType([T.StructField("schema", T.StringType()), T.StructField("payload", T.StringType())])


def records_from_kafka_rows(kafka_rows: DataFrame, connector: str) -> DataFrame:
    """Map rows of Spark's Kafka source (topic, partition, offset, key, value, timestamp) to records.

    Values are Connect JSON with an embedded schema (``{schema, payload}``): the
    payload becomes ``record_value`` and the schema ``value_schema``. A NULL
    value (a tombstone) stays NULL. Works on batch and streaming DataFrames.
    """
    value = F.col("value").cast("string")
    env = F.from_json(value, CONNECT_JSON)
    return kafka_rows.select(
        F.lit(connector).alias("connector"), "topic",
        F.col("partition").cast("int").alias("kafka_partition"), F.col("offset").cast("long").alias("kafka_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.when(value.isNotNull(), F.coalesce(env["payload"], value)).alias("record_value"),
        env["schema"].alias("value_schema"),
        F.col("timestamp").alias("record_ts"),
    )


def kafka_record_stream(spark: SparkSession, bootstrap_servers: str, topic_pattern: str, connector: str,
                        starting_offsets: str = "earliest") -> DataFrame:
    """Connector records read as a stream from Kafka (needs the Spark Kafka connector on the classpath)."""
    rows = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribePattern", topic_pattern)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return records_from_kafka_rows(rows, connector)
