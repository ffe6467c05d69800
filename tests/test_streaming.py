"""Streaming jobs equal their batch definitions for any micro-batch split and across restarts."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir, rows_of_spark
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tidemark.functions import bucket_start
from tidemark.operators.state import live_rows
from tidemark.plans.shop import decode_orders
from tidemark.sources.tables import read_if_exists, read_table
from tidemark.streaming import batch_table, shop_state
from tidemark.streaming.shop_state import run_order_metrics, run_order_state


def _split_log(spark, scratch, name, parts):
    """Write the order log as ``parts`` files, shuffled so that late versions arrive late."""
    log = read_table(spark, data_dir("0.01"), "order_log")
    folder = os.path.join(scratch, name)
    log.withColumn("_part", F.pmod(F.xxhash64("__seq"), F.lit(parts))).repartition(parts, "_part").drop(
        "_part").write.mode("overwrite").parquet(folder)
    return folder, log


def _batch_orders(log):
    d = decode_orders(live_rows(log))
    return d.select("id", "customer_id", "status", "total", "region", "created_at",
                    F.col("version_ts_ms"), F.col("version_seq"))


def _batch_metrics(log, seconds):
    d = decode_orders(live_rows(log)).where(F.col("created_at").isNotNull())
    return d.groupBy(bucket_start("created_at", seconds).alias("bucket_at"), "region").agg(
        F.count(F.lit(1)).alias("orders"), F.round(F.sum(F.coalesce("total", F.lit(0))), 2).cast("double").alias("r"))


@pytest.mark.parametrize("parts,per_trigger", [(1, None), (5, 1), (8, 3)])
def test_stream_equals_batch(spark, scratch_dir, parts, per_trigger):
    folder, log = _split_log(spark, scratch_dir, f"split-{parts}-{per_trigger}", parts)
    work = os.path.join(scratch_dir, f"work-{parts}-{per_trigger}")
    orders = run_order_state(spark, folder, work, max_files=per_trigger)
    assert rows_of_spark(orders) == rows_of_spark(_batch_orders(log))
    metrics = run_order_metrics(spark, folder, work, bucket_seconds=60, max_files=per_trigger)
    assert rows_of_spark(metrics) == rows_of_spark(_batch_metrics(log, 60))


def test_restart_and_merged_batches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(batch_table, "MERGE_EVERY", 2)
    log = read_table(spark, data_dir("0.01"), "order_log")
    landing = os.path.join(scratch_dir, "landing")
    work = os.path.join(scratch_dir, "work-restart")
    source = os.path.join(landing, "*")
    for drop, rows in enumerate((log.where("__seq % 2 = 0"), log.where("__seq % 2 = 1"))):
        rows.repartition(3).write.parquet(os.path.join(landing, str(drop)))
        orders = run_order_state(spark, source, work, max_files=1 + drop)
        metrics = run_order_metrics(spark, source, work, bucket_seconds=300, max_files=1 + drop)
    assert os.path.isdir(os.path.join(work, "orders", "merged", "batch=3"))
    assert rows_of_spark(orders) == rows_of_spark(_batch_orders(log))
    assert rows_of_spark(metrics) == rows_of_spark(_batch_metrics(log, 300))


@pytest.mark.parametrize("written_first", [False, True])
def test_batch_is_replayed_after_a_failure(spark, scratch_dir, monkeypatch, written_first):
    """The job stops inside its second batch, before or after the batch's rows are written."""
    folder, log = _split_log(spark, scratch_dir, f"replay-{written_first}", 3)
    work = os.path.join(scratch_dir, f"work-replay-{written_first}")
    write = batch_table.BatchTable.write

    def fail(table, rows, batch_id):
        if batch_id != 1 or written_first:
            write(table, rows, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    for run, batch in ((run_order_state, _batch_orders(log)), (run_order_metrics, _batch_metrics(log, 60))):
        with monkeypatch.context() as patched:
            patched.setattr(batch_table.BatchTable, "write", fail)
            with pytest.raises(StreamingQueryException):
                run(spark, folder, work, max_files=1)
        assert rows_of_spark(run(spark, folder, work, max_files=1)) == rows_of_spark(batch)


def test_metrics_handle_a_batch_as_a_whole(spark, scratch_dir):
    """Calling Python for every order took longer than all other work."""
    folder, log = _split_log(spark, scratch_dir, "whole-batches", 2)
    root = os.path.join(scratch_dir, "work-whole-batches")
    shares, sums = (make(spark, os.path.join(root, make.__name__)) for make in (shop_state.share_table, shop_state.metric_table))
    writer = shop_state.keep_order_metrics(shop_state.read_stream(spark, folder, 1), shares, sums)
    query = writer.option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    steps = [step for step in query.recentProgress if step["numInputRows"]]
    assert steps and not any(step["stateOperators"] for step in steps)
    assert rows_of_spark(shop_state.order_metrics(sums)) == rows_of_spark(_batch_metrics(log, 60))


def test_only_a_missing_folder_counts_as_empty(spark, scratch_dir):
    assert read_if_exists(spark, os.path.join(scratch_dir, "nothing-here")) is None
    broken = os.path.join(scratch_dir, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as file:
        file.write("corrupted on purpose for this test")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_exists(spark, broken)


def test_lineage_stream_reports_each_topic_once(spark, scratch_dir):
    from tidemark.plans import lineage
    from tidemark.streaming.lineage_stream import run_lineage_stream

    base = data_dir("0.01")
    records = read_table(spark, base, "cdc_records")
    connectors = read_table(spark, base, "connectors")
    landing = os.path.join(scratch_dir, "lineage-landing")
    work = os.path.join(scratch_dir, "lineage-work")
    records.repartition(4, "kafka_offset").write.parquet(os.path.join(landing, "a"))
    run_lineage_stream(spark, os.path.join(landing, "*"), connectors, work, max_files=1)
    # Redelivered records in a later drop must not report a topic again.
    records.repartition(2).write.parquet(os.path.join(landing, "b"))
    job = run_lineage_stream(spark, os.path.join(landing, "*"), connectors, work, max_files=1)
    cols = ["connector", "topic", "event_type", "job_name", "run_id", "input_dataset", "output_dataset", "field_count"]
    streamed = job.events().select(*cols)
    batch = lineage.lineage_events_at(spark, base).select(*cols)
    assert streamed.count() == batch.count()
    assert rows_of_spark(streamed) == rows_of_spark(batch)
