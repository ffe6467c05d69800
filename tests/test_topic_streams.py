"""The topic and warehouse streams against plain loops, for several batch splits and stops."""

from __future__ import annotations

import base64
import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.errors import StreamingQueryException

from tidemark.plans.shop import LOG_OF, state_of
from tidemark.sources.records import PRIMARY_KEYS
from tidemark.sources.tables import read_table
from tidemark.streaming import topic_state, warehouse_feed
from tidemark.streaming.batch_table import BatchTable
from tidemark.streaming.shop_state import read_stream


def table_rows(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def split(spark, base: str, name: str, folder: str, parts: int) -> str:
    read_table(spark, base, name).repartition(parts, "kafka_offset").write.parquet(folder)
    return folder


def amount(value) -> Decimal | None:
    text = "" if value is None else str(value)
    return Decimal(text).quantize(Decimal("0.01")) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def landed(base: str) -> tuple[set[tuple], int]:
    """The final state of the four tables and the number of rejected records, row by row."""
    newest: dict[tuple, tuple] = {}
    rejected = set()

    def offer(table, order, row):
        key = (table, row["id"])
        if key not in newest or order > newest[key][0]:
            newest[key] = (order, row)

    for table, log in LOG_OF.items():
        for row in table_rows(base, log):
            offer(table, (row["__source_ts_ms"], 0, row["__seq"]), row)
    for record in table_rows(base, "topic_records"):
        if record["record_value"] is None:
            continue
        try:
            row = json.loads(record["record_value"])
            offer(record["topic"].split(".")[-1], (row["__source_ts_ms"] + 0, 1, record["kafka_offset"]), {"id": row["id"] + 0} | row)
        except (ValueError, KeyError, TypeError):
            rejected.add((record["topic"], record["kafka_partition"], record["kafka_offset"]))
    rows = set()
    for (table, key), (order, row) in newest.items():
        money = topic_state.AMOUNTS[table]
        status = row.get("status") if table == "orders" else None
        rows.add((table, key, row.get("__deleted") == "true", order[0], order[1] == 1, status, amount(row.get(money)) if money else None))
    return rows, len(rejected)


def start_of(spark, base: str) -> dict:
    return {name: state_of(read_table(spark, base, log), name) for name, log in LOG_OF.items()}


@pytest.mark.parametrize("parts, stopped", [(1, None), (4, "before"), (4, "after")])
def test_topics_land_once_whatever_the_batches(spark, scratch_dir, monkeypatch, parts, stopped):
    """``stopped``: the job fails inside its second batch, before or after that batch wrote the orders."""
    base = data_dir("0.001")
    source = split(spark, base, "topic_records", os.path.join(scratch_dir, f"topics-{parts}-{stopped}"), parts)
    root = os.path.join(scratch_dir, f"landed-{parts}-{stopped}")
    if stopped:
        write = BatchTable.write

        def fail(table, rows, batch_id):
            failing = batch_id == 1 and table.root.endswith("orders")
            if not failing or stopped == "after":
                write(table, rows, batch_id)
            if failing:
                raise RuntimeError("stopped")

        with monkeypatch.context() as patched:
            patched.setattr(BatchTable, "write", fail)
            with pytest.raises(StreamingQueryException):
                topic_state.land_topic_changes(spark, start_of(spark, base), source, root, max_files=1)
    job = topic_state.land_topic_changes(spark, start_of(spark, base), source, root, max_files=1)
    rows, rejected = landed(base)
    assert {tuple(r) for r in job.summary().collect()} == rows
    assert job.rejected().count() == rejected > 0


def test_rejected_records_name_the_reason(spark):
    # Values made up for this test.
    values = {
        '{"id": 1, "__source_ts_ms": 5, "more": {"a": 1}}': None, '{"id": 1, "__source_ts_': "no complete", "[1]": "no complete",
        "7": "no complete", "": "no complete", '{"id": "x", "__source_ts_ms": 5}': "no complete", '{"__source_ts_ms": 5}': "no id",
        '{"id": 1, "__source_ts_ms": null}': "no commit time",
    }
    rows = [("shop.public.orders", 0, i, None, v, None) for i, v in enumerate([*values, None])]
    rows.append(("shop.public.other", 0, 99, None, '{"id": 1, "__source_ts_ms": 5}', None))
    records = spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset long, record_key string, record_value string, record_ts timestamp"
    )
    found = {r.kafka_offset: r.reason for r in topic_state.read_images(records).collect()}
    assert found.pop(99) == "unknown table" and len(found) == len(values)
    for i, reason in enumerate(values.values()):
        assert found[i] is None if reason is None else found[i].startswith(reason)


def fed(base: str) -> set[tuple]:
    """Versions and newest change of every source row, record by record."""
    records = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r for r in table_rows(base, "cdc_records")
               if r["connector"] == "shop-cdc-source" and (r["topic"] or "").startswith("shopdb.public.") and r["record_value"]}
    versions: dict[tuple, list] = {}
    for record in records.values():
        value = json.loads(record["record_value"])
        table = record["topic"].split(".")[-1]
        image = value["before"] if value["op"] == "d" else value["after"]
        versions.setdefault((table, image[PRIMARY_KEYS[table]]), []).append(
            (value["source"]["ts_ms"], record["kafka_offset"], value["op"], image.get(warehouse_feed.MONEY_FIELDS.get(table))))
    rows = set()
    for key, changes in versions.items():
        time, _, op, money = max(changes, key=lambda c: c[:2])
        cents = None if money is None else Decimal(int.from_bytes(base64.b64decode(money), "big", signed=True)) / 100
        rows.add((*key, len(changes), op, time, cents))
    return rows


def test_two_hops_with_stops_between_them(spark, scratch_dir):
    base = data_dir("0.001")
    source = split(spark, base, "cdc_records", os.path.join(scratch_dir, "feed-source"), 3)
    root = os.path.join(scratch_dir, "feed")
    warehouse_feed.load_warehouse(spark, root)  # nothing is staged yet
    assert warehouse_feed.read_replica(spark, root).count() == 0
    warehouse_feed.stage_changes(read_stream(spark, source, 1), root)  # stops before the second hop
    warehouse_feed.load_warehouse(spark, root)
    # All records are sent once more, and the second hop runs twice.
    read_table(spark, base, "cdc_records").coalesce(1).write.mode("append").parquet(source)
    warehouse_feed.feed_warehouse(read_stream(spark, source, 1), root)
    warehouse_feed.load_warehouse(spark, root)
    warehouse = warehouse_feed.read_replica(spark, root)
    assert warehouse.count() == warehouse_feed.read_replica(spark, root, "staging").count()
    assert {tuple(r) for r in warehouse_feed.versions_per_key(warehouse).collect()} == fed(base)
    # A field that the users gain later is a column of the replica, null in older rows.
    users = warehouse_feed.replica_table(warehouse, "users")
    assert users.count() == warehouse.where("table_name = 'users'").count()
    assert set(users.columns) > {"user_id", "email", "op", "source_ts_ms"}


def test_warehouse_feed_of_repeated_and_missing_values(spark):
    base = data_dir("odd")
    assert {tuple(r) for r in warehouse_feed.feed_warehouse_replica_at(spark, base).collect()} == fed(base)
