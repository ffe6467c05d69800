"""The backlog history and the stored catalog state, against SQL and plain loops."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import assert_same_rows, data_dir, rows_of_spark
from pyspark.sql import functions as F

from tidemark.operators.state import live_rows
from tidemark.plans import backlog, backlog_sql
from tidemark.sources.tables import read_table


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_backlog_matches_sql_and_ends_with_the_live_orders(spark, sf):
    base = data_dir(sf)
    history = backlog.order_status_history_at(spark, base).cache()
    assert_same_rows(history, backlog_sql.ORDER_STATUS_HISTORY_SQL, base)
    last = history.where(F.col("day") == history.agg(F.max("day")).first()[0]).drop("day")
    live = live_rows(read_table(spark, base, "order_log")).groupBy("region", "status").agg(F.count(F.lit(1)).alias("orders"))
    assert rows_of_spark(last) == rows_of_spark(live)


def test_backlog_day_by_day(spark):
    day = 86_400_000
    # Made-up versions: two on one day, a late row, a gap, and a delete.
    rows = [(1, "r", "new", 5, "false", 1), (1, "r", "paid", 9, "false", 2), (1, "r", "sent", 3 * day, "false", 3),
            (2, "r", "new", day, "false", 5), (2, "r", "new", 4 * day, "true", 6), (1, "r", "packed", 2 * day, "false", 7)]
    log = spark.createDataFrame(rows, "id long, region string, status string, __source_ts_ms long, __deleted string, __seq long")
    got = {(r.day.day - 1, r.status): r.orders for r in backlog.order_status_history(log).collect()}
    assert got == {(0, "paid"): 1, (1, "paid"): 1, (1, "new"): 1, (2, "packed"): 1, (2, "new"): 1,
                   (3, "sent"): 1, (3, "new"): 1, (4, "sent"): 1}
