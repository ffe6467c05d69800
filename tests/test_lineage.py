"""Record lineage: SQL cross-checks, and the connector unit cases restated as table rows."""

from __future__ import annotations

import json

import pytest
from conftest import assert_same_rows, data_dir
from pyspark.sql import functions as F

from tidemark.plans import lineage
from tidemark.plans import lineage_sql as sql


@pytest.mark.parametrize(
    "fn,statement",
    [(lineage.first_schema_per_topic_at, sql.FIRST_SCHEMA_PER_TOPIC_SQL),
     (lineage.resolve_datasets_at, sql.RESOLVE_DATASETS_SQL)],
    ids=["first_schema_per_topic", "resolve_datasets"],
)
def test_matches_sql(spark, fn, statement):
    base = data_dir("0.01")
    assert_same_rows(fn(spark, base), statement, base)


def _schema(fields, name=None):
    s = {"type": "struct", "optional": False, "fields": fields}
    if name:
        s["name"] = name
    return json.dumps(s)


def _f(field, kind, logical=None):
    d = {"field": field, "type": kind, "optional": True}
    if logical:
        d["name"] = logical
    return d


def _fields_of(spark, schema):
    df = spark.createDataFrame([("c", "t", schema)], "connector string, topic string, value_schema string")
    return [(r.name, r.type) for r in lineage.schema_fields(df).orderBy("position").collect()]


def test_struct_fields_in_order(spark):
    s = _schema([_f("id", "int32"), _f("name", "string"), _f("email", "string"), _f("age", "int32")])
    assert _fields_of(spark, s) == [("id", "INT32"), ("name", "STRING"), ("email", "STRING"), ("age", "INT32")]


def test_envelope_reports_after_fields(spark):
    inner = [_f("id", "int32"), _f("name", "string"), _f("amount", "float64")]
    env = _schema([
        {"field": "before", "type": "struct", "fields": inner, "optional": True},
        {"field": "after", "type": "struct", "fields": inner, "optional": True},
        _f("op", "string"),
    ])
    assert _fields_of(spark, env) == [("id", "INT32"), ("name", "STRING"), ("amount", "FLOAT64")]


def test_null_and_scalar_schemas(spark):
    assert _fields_of(spark, None) == []
    assert _fields_of(spark, json.dumps({"type": "string", "optional": False})) == [("value", "STRING")]
    assert _fields_of(spark, "{not json") == []


def test_logical_types(spark):
    s = _schema([
        _f("price", "bytes", "org.apache.kafka.connect.data.Decimal"),
        _f("day", "int32", "org.apache.kafka.connect.data.Date"),
        _f("at", "int64", "org.apache.kafka.connect.data.Timestamp"),
        _f("us", "int64", "io.debezium.time.MicroTimestamp"),
        _f("odd", "weird"),
    ])
    assert _fields_of(spark, s) == [("price", "DECIMAL"), ("day", "DATE"), ("at", "TIMESTAMP"), ("us", "TIMESTAMP"),
                                    ("odd", "UNKNOWN")]


def _resolve(spark, cls, topic, prefix="", source_db="", sink_db="", namespace="kafka-connect", servers="kafka:9092"):
    conf = spark.createDataFrame(
        [("c", cls, namespace, "", prefix, source_db, "", sink_db, servers)],
        "connector string, connector_class string, namespace string, source_namespace string, source_prefix string, "
        "source_database string, sink_namespace string, sink_database string, bootstrap_servers string",
    )
    pairs = spark.createDataFrame([("c", topic)], "connector string, topic string")
    return lineage.resolve_datasets(pairs, conf).first()


@pytest.mark.parametrize(
    "cls,topic,kw,side,expected",
    [
        ("io.debezium.connector.postgresql.PostgresConnector", "inventory.public.customers", {}, "input", "public.customers"),
        ("io.debezium.connector.postgresql.PostgresConnector", "public.customers", {}, "input", "public.customers"),
        ("io.debezium.connector.postgresql.PostgresConnector", "a.b.c.schema.table", {}, "input", "schema.table"),
        ("com.example.FileSource", "customers", {"prefix": "public"}, "input", "public.customers"),
        ("io.debezium.connector.jdbc.JdbcSinkConnector", "customers", {}, "output", "customers"),
        ("io.debezium.connector.postgresql.PostgresConnector", "x.public.customers", {"source_db": "ecommerce"},
         "input", "ecommerce.public.customers"),
    ],
)
def test_dataset_names(spark, cls, topic, kw, side, expected):
    row = _resolve(spark, cls, topic, **kw)
    assert getattr(row, f"{side}_name") == expected


def test_job_name_and_kafka_side(spark):
    row = _resolve(spark, "io.debezium.connector.postgresql.PostgresConnector", "shop.public.orders")
    assert row.job_name == "PostgresConnector.shop.public.orders"
    assert (row.output_namespace, row.output_name) == ("kafka://kafka:9092", "shop.public.orders")
    assert row.input_namespace == "kafka-connect"


def test_run_ids_shared_within_topic_and_distinct_across(spark):
    base = data_dir("0.01")
    ev = lineage.lineage_events_at(spark, base)
    per_pair = ev.groupBy("connector", "topic").agg(F.count_distinct("run_id")).collect()
    assert all(r[2] == 1 for r in per_pair)
    assert ev.select("run_id").distinct().count() == len(per_pair)
    again = sorted(r.run_id for r in lineage.lineage_events_at(spark, base).collect())
    assert again == sorted(r.run_id for r in ev.collect())
    edges = lineage.identity_column_lineage_at(spark, base)
    running = ev.where("event_type = 'RUNNING'").groupBy().sum("column_edges").first()[0]
    assert running == edges.count()


def test_empty_connector_settings_take_their_defaults(spark):
    row = _resolve(spark, "example.SearchSink", "shop.public.orders", namespace="", servers="")
    assert (row.input_namespace, row.output_namespace) == ("kafka://kafka:9092", "kafka-connect")
