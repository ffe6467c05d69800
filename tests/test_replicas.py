"""Replica jobs: SQL cross-checks, stream over several batches and a restart, additive schemas."""

from __future__ import annotations

import json
import os

from conftest import assert_same_rows, data_dir, rows_of_spark
from pyspark.sql import functions as F

from tidemark.sources.records import PRIMARY_KEYS, read_records
from tidemark.streaming import replicas
from tidemark.streaming import replicas_sql as sql


def test_append_replica_matches_sql(spark, scratch_dir):
    base = data_dir("0.01")
    out = replicas.append_replica(spark, read_records(spark, base), os.path.join(scratch_dir, "append"))
    assert_same_rows(out, sql.APPEND_REPLICA_SQL, base)


def test_stream_replicas_batches_and_restart(spark, scratch_dir):
    base = data_dir("0.01")
    records = read_records(spark, base)
    landing = os.path.join(scratch_dir, "records-landing")
    work = os.path.join(scratch_dir, "records-work")
    records.where(F.col("kafka_offset") % 3 != 0).repartition(4).write.parquet(os.path.join(landing, "a"))
    replicas.run_replica_stream(spark, os.path.join(landing, "*"), work, max_files=1)
    # The second drop repeats every record once more, as a redelivery would.
    records.repartition(3).write.parquet(os.path.join(landing, "b"))
    job = replicas.run_replica_stream(spark, os.path.join(landing, "*"), work, max_files=2)
    assert_same_rows(job.summary(list(PRIMARY_KEYS)), sql.STREAM_REPLICAS_SQL, base)


def _envelope(fields, values, op="c"):
    schema = {"type": "struct", "fields": [
        {"field": "before", "type": "struct", "optional": True, "fields": fields},
        {"field": "after", "type": "struct", "optional": True, "fields": fields},
        {"field": "source", "type": "struct", "fields": [{"field": "ts_ms", "type": "int64"}]},
        {"field": "op", "type": "string"}]}
    value = {"before": None, "after": values, "source": {"ts_ms": 1}, "op": op}
    return json.dumps(value), json.dumps(schema)


def test_new_column_is_added_and_old_rows_read_null(spark, scratch_dir):
    old_fields = [{"field": "user_id", "type": "int64"}, {"field": "email", "type": "string"}]
    new_fields = old_fields + [{"field": "tier", "type": "string", "optional": True}]
    v1, s1 = _envelope(old_fields, {"user_id": 1, "email": "a@x"})
    v2, s2 = _envelope(new_fields, {"user_id": 2, "email": "b@x", "tier": "gold"})
    rows = [("warehouse-sink", "staging.public.users", 0, 1, None, v1, s1, None),
            ("warehouse-sink", "staging.public.users", 0, 2, None, v2, s2, None)]
    schema = ("connector string, topic string, kafka_partition int, kafka_offset long, record_key string, "
              "record_value string, value_schema string, record_ts timestamp")
    root = os.path.join(scratch_dir, "evolve")
    replicas.append_replica(spark, spark.createDataFrame(rows[:1], schema), root, batch_id=0)
    replicas.append_replica(spark, spark.createDataFrame(rows, schema), root, batch_id=1)
    table = replicas.read_replica(spark, root, "users")
    got = rows_of_spark(table.select("user_id", "tier"))
    assert got == [(1, None), (2, "gold")]
