"""Newest version per key on a hand-made order log: ties, deletes, late versions, copies."""

from __future__ import annotations

from decimal import Decimal

from tidemark.operators.state import latest_rows, live_rows
from tidemark.plans.shop import decode_orders

# Made-up change rows: (id, status, total, commit time, offset, deleted).
ROWS = [
    (1, "pending", "0.00", 100, 1, "false"),    # inserted with a zero total
    (1, "pending", "50.00", 100, 2, "false"),   # same commit; the higher offset wins
    (2, "pending", "20.00", 110, 3, "false"),
    (2, "pending", "20.00", 120, 4, "true"),    # deleted; must not come back
    (3, "cancelled", "30.00", 140, 5, "false"),  # still counts as revenue
    (3, "pending", "30.00", 130, 6, "false"),   # a late, older version; loses
    (3, "pending", "30.00", 130, 6, "false"),   # a redelivered copy
]
SCHEMA = ("id long, status string, total string, __source_ts_ms long, __seq long, __deleted string, "
          "customer_id long, region string, created_at string, updated_at string, __op string")


def _log(spark, rows):
    return spark.createDataFrame(
        [r + (9, "AMER", "2026-06-01T00:00:00Z", "2026-06-01T00:00:00Z", "u") for r in rows], SCHEMA
    )


def test_latest_and_live(spark):
    log = _log(spark, ROWS)
    latest = {r.id: (r.status, r.total, r["__deleted"]) for r in latest_rows(log).collect()}
    assert latest == {1: ("pending", "50.00", "false"), 2: ("pending", "20.00", "true"),
                      3: ("cancelled", "30.00", "false")}
    live = decode_orders(live_rows(log)).collect()
    assert sorted(r.id for r in live) == [1, 3]
    assert sum(r.total for r in live) == Decimal("80.00")


def test_row_order_and_copies_do_not_matter(spark):
    forward = sorted(tuple(r) for r in latest_rows(_log(spark, ROWS)).collect())
    backward = sorted(tuple(r) for r in latest_rows(_log(spark, list(reversed(ROWS)) * 3).repartition(5)).collect())
    assert forward == backward


def test_delete_filter_only_after_newest_version(spark):
    # Filtering deletes first would revive order 2 from its older, undeleted version.
    log = _log(spark, ROWS)
    revived = latest_rows(log.where("__deleted = 'false'")).where("id = 2").count()
    assert revived == 1
    assert live_rows(log).where("id = 2").count() == 0
