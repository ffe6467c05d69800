"""Table-maintenance rules: SQL cross-checks and brute-force checks on made-up rows."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from conftest import assert_same_rows, data_dir

from tidemark.plans import maintenance as m
from tidemark.plans import maintenance_sql as sql
from tidemark.plans.shop import read_shop
from tidemark.sources.tables import read_table

CASES = [
    (m.insert_if_absent_at, sql.INSERT_IF_ABSENT_SQL),
    (m.reconcile_order_totals_at, sql.RECONCILE_ORDER_TOTALS_SQL),
    (m.inventory_levels_at, sql.INVENTORY_LEVELS_SQL),
    (m.status_transitions_at, sql.STATUS_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("fn,statement", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, fn, statement, sf):
    base = data_dir(sf)
    assert_same_rows(fn(spark, base), statement, base)


def test_inventory_chunks_match_a_sequential_loop(spark):
    rng = random.Random(7)
    products = [(p, 100 + p, 1, 0, rng.randint(0, 30)) for p in range(1, 4)]
    # Made-up sales, including restocks (negative quantities) and repeated offsets.
    sales, seq = [], 1000
    for _ in range(300):
        seq += 1
        sales.append((rng.randint(1, 3), rng.choice([1, 2, 3, 5, -4]), rng.randint(0, 50_000), seq))
    sales += sales[:10]
    plog = spark.createDataFrame(
        [(p, inv, ts, s, "r") for p, _, ts, s, inv in products],
        "id long, inventory int, __source_ts_ms long, __seq long, __op string",
    )
    ilog = spark.createDataFrame(
        [(p, q, ts, s, "c") for p, q, ts, s in sales],
        "product_id long, quantity int, __source_ts_ms long, __seq long, __op string",
    )
    got = {(r.product_id, r.line_seq): r.stock_after for r in m.inventory_levels(plog, ilog, chunk_ms=997).collect()}
    want = {}
    for pid, _, _, _, inv in products:
        stock = inv
        for p, q, ts, s in sorted(set(sales), key=lambda x: (x[2], x[3])):
            if p == pid:
                stock = max(0, stock - q)
                want[(pid, s)] = stock
    assert got == want


def test_insert_if_absent_keeps_target_and_first_newcomer(spark):
    target = spark.createDataFrame([(1, "a@x")], "id long, email string")
    incoming = spark.createDataFrame([(2, "b@x", 5), (3, "b@x", 4), (4, "a@x", 1)], "id long, email string, __seq long")
    got = sorted(tuple(r) for r in m.insert_if_absent(target, incoming, "email").select("id", "email").collect())
    assert got == [(1, "a@x"), (3, "b@x")]


def test_repricing_rounds_half_up_and_keeps_unlisted(spark):
    # Made-up live products: (id, price); one price did not decode.
    products = spark.createDataFrame(
        [(1, Decimal("1.00")), (2, Decimal("19.99")), (3, None), (4, Decimal("2.50"))],
        "id long, price decimal(10,2)",
    )
    factors = spark.createDataFrame([(1, 10.005), (3, 1.5), (4, 0.333)], "product_id long, factor double")
    got = {r.product_id: (r.old_price, r.new_price) for r in m.apply_repricing(products, factors).collect()}
    assert got == {
        1: (Decimal("1.00"), Decimal("10.01")),
        2: (Decimal("19.99"), Decimal("19.99")),
        3: (None, None),
        4: (Decimal("2.50"), Decimal("0.83")),
    }


def test_status_transitions_across_chunks_match_a_loop(spark):
    rng = random.Random(11)
    statuses = ["pending", "processing", "shipped", "delivered", "cancelled"]
    # Made-up versions of three orders, with many versions each spread over many chunks.
    rows, seq = [], 0
    for _ in range(400):
        seq += 1
        rows.append((rng.randint(1, 3), rng.choice(statuses), rng.randint(0, 20_000), seq))
    log = spark.createDataFrame(rows, "id long, status string, __source_ts_ms long, __seq long")
    got = {(r.from_status, r.to_status): r.transitions for r in m.status_transitions(log, chunk_ms=701).collect()}
    want = {}
    for oid in (1, 2, 3):
        history = [s for i, s, ts, q in sorted(rows, key=lambda x: (x[2], x[3])) if i == oid]
        for a, b in zip(history, history[1:]):
            if a != b:
                want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_new_prices_row_by_row(spark, sf):
    base = data_dir(sf)
    factors = {}
    for r in read_table(spark, base, "price_factors").collect():
        if r.factor is not None:
            factors[r.product_id] = max(r.factor, factors.get(r.product_id, r.factor))
    found = m.apply_repricing_at(spark, base).collect()
    assert len(found) == read_shop(spark, base).live().products.count()
    for r in found:
        listed = r.old_price is not None and r.product_id in factors
        new = (r.old_price * factors[r.product_id]).quantize(Decimal("0.01"), ROUND_HALF_UP) if listed else r.old_price
        assert r.new_price == new
