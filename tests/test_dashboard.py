"""Dashboard queries: cross-checked against plain SQL, plus hand-made version cases."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir
from pyspark.sql import functions as F

from tidemark.plans import dashboard as q
from tidemark.plans import dashboard_sql as sql
from tidemark.plans.shop import read_shop

CASES = [
    ("top_products_by_units", sql.TOP_PRODUCTS_BY_UNITS_SQL),
    ("top_products_by_revenue", sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("category_revenue", sql.CATEGORY_REVENUE_SQL),
    ("orders_timeseries", sql.ORDERS_TIMESERIES_SQL),
    ("orders_timeseries_by_region", sql.ORDERS_TIMESERIES_BY_REGION_SQL),
    ("regions_summary", sql.REGIONS_SUMMARY_SQL),
    ("status_breakdown", sql.STATUS_BREAKDOWN_SQL),
    ("window_kpis", sql.WINDOW_KPIS_SQL),
    ("recent_orders_by_region", sql.RECENT_ORDERS_BY_REGION_SQL),
    ("live_orders", sql.LIVE_ORDERS_SQL),
    ("totals", sql.TOTALS_SQL),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, statement, sf):
    base = data_dir(sf)
    df = getattr(q, f"{name}_at")(spark, base)
    assert_same_rows(df, statement, base)


def test_wider_window_and_all_regions(spark):
    base = data_dir("0.01")
    shop = read_shop(spark, base)
    wide = q.top_products_by_units(shop, days=365, region="", limit=100).collect()
    groups = q.category_revenue(shop, days=365, region="").count()
    assert 0 < len(wide) <= 100 and groups > 0
    assert [r.units_sold for r in wide] == sorted((r.units_sold for r in wide), reverse=True)


def test_parameters_clamp(spark):
    base = data_dir("0.01")
    shop = read_shop(spark, base)
    assert q.top_products_by_units(shop, limit=10_000).count() <= 100
    assert q.top_products_by_units(shop, limit="junk").count() <= 10
    buckets = q.orders_timeseries(shop, hours=1, bucket_seconds=1).select("bucket_at").collect()
    assert all(r.bucket_at.second % 10 == 0 for r in buckets)
