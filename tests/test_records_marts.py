"""Connector records and marts: SQL cross-checks, Connect decimals, and hand-computed cases."""

from __future__ import annotations

import base64
import json
from decimal import Decimal

import pytest
from conftest import assert_same_rows, data_dir
from pyspark.sql import functions as F

from tidemark.plans import marts
from tidemark.plans import marts_sql as sql
from tidemark.sources import records

CASES = [
    (records.read_changes_at, sql.READ_CHANGES_SQL),
    (records.unwrap_envelope_at, sql.UNWRAP_ENVELOPE_SQL),
    (records.route_topics_at, sql.ROUTE_TOPICS_SQL),
    (marts.customer_360_at, sql.CUSTOMER_360_SQL),
    (marts.product_performance_at, sql.PRODUCT_PERFORMANCE_SQL),
    (marts.fulfillment_metrics_at, sql.FULFILLMENT_METRICS_SQL),
    (marts.revenue_summary_at, sql.REVENUE_SUMMARY_SQL),
    (marts.executive_dashboard_at, sql.EXECUTIVE_DASHBOARD_SQL),
]


@pytest.mark.parametrize("fn,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, statement):
    base = data_dir("0.01")
    assert_same_rows(fn(spark, base), statement, base)


def _b64(n: int, width: int) -> str:
    return base64.b64encode(n.to_bytes(width, "big", signed=True)).decode()


@pytest.mark.parametrize("cents,width", [(0, 1), (1796, 2), (-1, 1), (-12345, 3), (99999999999, 8), (-(2**63), 8)])
def test_connect_decimal_round_trip(spark, cents, width):
    df = spark.createDataFrame([(_b64(cents, width),)], "v string")
    got = df.select(records.connect_decimal(F.col("v"), 2).alias("d")).first().d
    assert got == Decimal(cents) / 100


def test_refresh_marts_writes_all_five(spark, scratch_dir):
    import os

    base = data_dir("0.01")
    out = os.path.join(scratch_dir, "marts")
    row = marts.refresh_marts(spark, records.read_records(spark, base), out).collect()
    assert len(row) == 1
    for name in ("customer_360", "product_performance", "fulfillment_metrics", "revenue_summary", "executive_dashboard"):
        assert spark.read.parquet(os.path.join(out, name)).count() > 0
    assert row == marts.executive_dashboard_at(spark, base).collect()


def test_route_topics_is_anchored(spark):
    df = spark.createDataFrame([("staging.public.users",), ("x.staging.public.users",), ("stagingXpublic.users",)], "topic string")
    got = {r.topic: r.target for r in records.route_topics(df).collect()}
    assert got == {"staging.public.users": "users", "x.staging.public.users": "x.staging.public.users",
                   "stagingXpublic.users": "stagingXpublic.users"}


def test_kafka_rows_map_to_records(spark):
    import datetime as dt

    # Made-up Kafka rows: one Connect JSON value with its schema, and one tombstone.
    value = json.dumps({"schema": {"type": "struct", "fields": [{"field": "id", "type": "int64"}]},
                        "payload": {"before": None, "after": {"id": 7}, "op": "c", "source": {"ts_ms": 5}}})
    rows = spark.createDataFrame(
        [("shopdb.public.users", 0, 10, b'{"id": 7}', value.encode(), dt.datetime(2026, 1, 1)),
         ("shopdb.public.users", 0, 11, b'{"id": 7}', None, dt.datetime(2026, 1, 1))],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    recs = records.records_from_kafka_rows(rows, "shop-cdc-source").orderBy("kafka_offset").collect()
    assert recs[0].record_key == '{"id": 7}'
    assert json.loads(recs[0].record_value)["after"] == {"id": 7}
    assert json.loads(recs[0].value_schema)["fields"][0]["field"] == "id"
    assert recs[1].record_value is None and recs[1].value_schema is None
    changes = records.unwrap(spark.createDataFrame(recs)).collect()
    assert [(c.op, c.source_ts_ms) for c in changes] == [("c", 5)]


def test_connect_decimals_of_any_length(spark):
    import base64
    from decimal import Decimal

    units = [0, 1, -1, 127, -128, 255, -256, 2**63 - 1, -(2**63), 2**64, -(2**71) - 5, 2**119 - 1, -(2**119), 10**38 - 1, 1 - 10**38]
    encoded = [(str(u), base64.b64encode(u.to_bytes(size, "big", signed=True)).decode())
               for u in units for size in {u.bit_length() // 8 + 1, 17}]
    # These have more than 38 digits.
    encoded += [("", base64.b64encode(u.to_bytes(17, "big", signed=True)).decode()) for u in (10**38, -(10**38), 2**130)]
    rows = spark.createDataFrame(encoded, "units string, value string")
    for r in rows.withColumn("decoded", records.connect_decimal(F.col("value"), 2)).collect():
        assert r.decoded == (Decimal(r.units + "e-2") if r.units else None)
