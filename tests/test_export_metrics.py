"""JSON export round trip and the generic metric query."""

from __future__ import annotations

import os

from conftest import data_dir, rows_of_spark
from pyspark.sql import functions as F

from tidemark.plans import bi, models, snapshot
from tidemark.plans.shop import read_shop


def test_json_lines_round_trip(spark, scratch_dir):
    shop = read_shop(spark, data_dir("0.01"))
    fact = models.orders_enriched(shop)
    path = os.path.join(scratch_dir, "fact-json")
    snapshot.write_json(fact, path)
    lines = spark.read.text(path)
    assert lines.count() == fact.count()
    back = spark.read.schema(fact.schema).option("timestampFormat", snapshot.JSON_TIMESTAMP_FORMAT).json(path)
    assert rows_of_spark(back) == rows_of_spark(fact)


def test_json_export_takes_little_room(spark, scratch_dir):
    lines = spark.range(20_000).selectExpr("id AS order_item_id", "id % 7 AS quantity", "'pending' AS order_status")
    packed, plain = (os.path.join(scratch_dir, f"json-{name}") for name in ("packed", "plain"))
    snapshot.write_json(lines, packed)
    snapshot.write_json(lines, plain, compression="none")

    def size(path):
        return sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path) if name.startswith("part-"))

    assert 4 * size(packed) < size(plain)
    assert rows_of_spark(spark.read.text(packed)) == rows_of_spark(spark.read.text(plain))


def test_metric_query_filters_sorts_and_limits(spark):
    shop = read_shop(spark, data_dir("0.01"))
    fact = models.order_lines(shop)
    out = bi.metric_query(fact, ["order_status"], ["order_count", "units_sold"],
                          filters=[F.col("order_region") == "AMER"], sorts=[("units_sold", True)], limit=2).collect()
    assert len(out) <= 2
    full = (fact.where("order_region = 'AMER'").groupBy("order_status")
            .agg(F.sum("quantity").alias("u")).orderBy(F.col("u").desc(), "order_status").limit(2).collect())
    assert [(r.order_status, r.units_sold) for r in out] == [(r.order_status, r.u) for r in full]


def test_metric_query_pivot_cells_match_groups(spark):
    shop = read_shop(spark, data_dir("0.01"))
    fact = models.order_lines(shop)
    wide = bi.metric_query(fact, ["product_category"], ["order_count"], pivot="order_status", limit=None)
    long = {(r.product_category, r.order_status): r.n for r in
            fact.groupBy("product_category", "order_status").agg(F.count_distinct("order_id").alias("n")).collect()}
    statuses = [c for c in wide.columns if c != "product_category"]
    for row in wide.collect():
        for s in statuses:
            assert row[s] == long.get((row.product_category, s))


def test_metric_query_returns_every_group_and_sorts_pivots(spark):
    fact = models.order_lines(read_shop(spark, data_dir("0.01")))
    assert bi.metric_query(fact, ["order_id"], ["units_sold"]).count() == fact.select("order_id").distinct().count() > 500
    wide = bi.metric_query(fact, ["product_category"], ["units_sold"], sorts=[("units_sold", True)], pivot="order_status")
    largest = [max(v for v in row[1:] if v is not None) for row in wide.collect()]
    assert largest == sorted(largest, reverse=True)
