"""Snapshot jobs: validation counts, idempotent publishing, views and the six-query refresh."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, data_dir, rows_of_spark
from pyspark.sql import functions as F

from tidemark.plans import snapshot
from tidemark.plans import snapshot_sql as sql
from tidemark.plans.shop import Shop, read_shop, state_of
from tidemark.sources.reference import read_campaigns


def test_decode_changes_matches_sql(spark):
    base = data_dir("0.01")
    assert_same_rows(snapshot.decode_changes_at(spark, base), sql.DECODE_CHANGES_SQL, base)


def test_compact_snapshot_counts_and_rerun(spark, scratch_dir):
    base = data_dir("odd")
    root = os.path.join(scratch_dir, "snap-odd")
    logs = snapshot.read_shop_logs(spark, base)
    first = snapshot.compact_shop_snapshot(spark, logs, root)
    assert_same_rows(first, sql.COMPACT_SHOP_SNAPSHOT_SQL, base)
    version = snapshot.latest_version(spark, root)
    again = snapshot.compact_shop_snapshot(spark, logs, root)
    assert sorted(first.collect()) == sorted(again.collect())
    manifest = spark.read.parquet(os.path.join(root, "_manifest"))
    assert manifest.select("version").distinct().count() == 1
    assert snapshot.latest_version(spark, root) == version
    quarantined = spark.read.parquet(os.path.join(root, "quarantine", f"v={version}", "orders"))
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_snapshot_holds_the_accepted_state(spark, scratch_dir):
    base = data_dir("0.01")
    root = os.path.join(scratch_dir, "snap-0.01")
    logs = snapshot.read_shop_logs(spark, base)
    snapshot.compact_shop_snapshot(spark, logs, root)
    accepted = logs["orders"].where(snapshot.rejection_reason("orders").isNull())
    assert rows_of_spark(snapshot.read_snapshot(spark, root).orders) == rows_of_spark(state_of(accepted, "orders"))


def test_publish_views_counts(spark):
    base = data_dir("0.01")
    shop = read_shop(spark, base)
    counts = {r.view_name: r.row_count for r in snapshot.publish_dashboard_views(spark, shop, read_campaigns(spark, base)).collect()}
    assert counts["orders_with_campaign"] == counts["orders_enriched"]
    live = shop.live()
    assert counts["customers_clean"] == live.customers.count()
    assert counts["products_catalog"] == live.products.count()
    assert spark.table("orders_enriched").count() == counts["orders_enriched"]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_dashboard_refresh_follows_the_logs(spark, scratch_dir, sf):
    """Each refresh equals the single queries over the logs so far, also after new rows arrive."""
    logs = snapshot.read_shop_logs(spark, data_dir(sf))
    root = os.path.join(scratch_dir, f"refresh-{sf}")
    half = logs["orders"].agg(F.max("__seq")).first()[0] // 2
    for orders in (logs["orders"].where(F.col("__seq") <= half), logs["orders"], logs["orders"]):
        arrived = logs | {"orders": orders}
        found = snapshot.dashboard_refresh(snapshot.refresh_shop_state(spark, arrived, root))
        single = snapshot.dashboard_refresh(Shop(*(state_of(log, name) for name, log in arrived.items())))
        assert rows_of_spark(found) == rows_of_spark(single)
    assert found.select("query").distinct().count() == 6


def test_refresh_counts_rows_that_land_late(spark, scratch_dir):
    """A later file brings only rows with lower stream offsets; the state takes them in."""
    base, folder = data_dir("0.001"), os.path.join(scratch_dir, "late-orders")
    root = os.path.join(scratch_dir, "late-state")
    log = spark.read.parquet(os.path.join(base, "order_log.parquet"))
    for rows in (log.where("__seq % 3 > 0 OR __seq > 100"), log.where("__seq % 3 = 0 AND __seq <= 100")):
        rows.write.mode("append").parquet(folder)
        logs = snapshot.read_shop_logs(spark, base) | {"orders": spark.read.parquet(folder)}
        shop = snapshot.refresh_shop_state(spark, logs, root)
        assert rows_of_spark(shop.orders) == rows_of_spark(state_of(logs["orders"], "orders"))
