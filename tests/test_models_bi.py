"""Models and BI charts: cross-checked against plain SQL, plus the attribution laws."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir
from pyspark.sql import functions as F

from tidemark.plans import bi, models
from tidemark.plans import models_sql as sql
from tidemark.plans.shop import read_shop
from tidemark.sources import reference
from tidemark.sources.reference import read_campaigns

CASES = [
    (models.orders_enriched_at, sql.ORDERS_ENRICHED_SQL),
    (models.orders_with_campaign_at, sql.ORDERS_WITH_CAMPAIGN_SQL),
    (models.customers_clean_at, sql.CUSTOMERS_CLEAN_SQL),
    (models.products_catalog_at, sql.PRODUCTS_CATALOG_SQL),
    (models.campaign_regions_at, sql.CAMPAIGN_REGIONS_SQL),
    (reference.read_reference_table_at, sql.READ_REFERENCE_TABLE_SQL),
    (bi.kpi_tiles_at, sql.KPI_TILES_SQL),
    (bi.daily_orders_at, sql.DAILY_ORDERS_SQL),
    (bi.daily_orders_by_region_at, sql.DAILY_ORDERS_BY_REGION_SQL),
    (bi.revenue_by_region_at, sql.REVENUE_BY_REGION_SQL),
    (bi.lifetime_top_units_at, sql.LIFETIME_TOP_UNITS_SQL),
    (bi.lifetime_top_revenue_at, sql.LIFETIME_TOP_REVENUE_SQL),
    (bi.status_share_at, sql.STATUS_SHARE_SQL),
    (bi.revenue_by_category_at, sql.REVENUE_BY_CATEGORY_SQL),
    (bi.region_scorecard_at, sql.REGION_SCORECARD_SQL),
    (bi.latest_order_headers_at, sql.LATEST_ORDER_HEADERS_SQL),
    (bi.revenue_by_campaign_at, sql.REVENUE_BY_CAMPAIGN_SQL),
    (bi.attributed_vs_organic_at, sql.ATTRIBUTED_VS_ORGANIC_SQL),
    (bi.campaign_performance_at, sql.CAMPAIGN_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("fn,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, statement, sf):
    base = data_dir(sf)
    assert_same_rows(fn(spark, base), statement, base)


def test_attribution_keeps_grain_and_splits_revenue(spark):
    base = data_dir("0.01")
    shop, campaigns = read_shop(spark, base), read_campaigns(spark, base)
    fact = models.orders_enriched(shop)
    attributed = models.orders_with_campaign(shop, campaigns)
    assert attributed.count() == fact.count()
    assert attributed.select("order_item_id").distinct().count() == fact.count()
    split = bi.attributed_vs_organic(shop, campaigns).agg(
        F.sum(F.col("attributed_revenue_eur") + F.col("organic_revenue_eur"))
    ).first()[0]
    total = bi.kpi_tiles(shop).first().total_revenue
    assert split == pytest.approx(total, rel=1e-9)


def test_overlapping_campaigns_lowest_id_wins(spark):
    import datetime as dt

    campaigns = spark.createDataFrame(
        [
            (5, "later id", "EMEA", "email", dt.date(2026, 1, 1), dt.date(2026, 12, 31), 100.0),
            (3, "lower id", "GLOBAL", "social", dt.date(2026, 6, 1), dt.date(2026, 6, 30), 0.0),
            (1, "backwards", "EMEA", "tv", dt.date(2026, 7, 1), dt.date(2026, 6, 1), 10.0),
        ],
        "id long, name string, region string, channel string, start_date date, end_date date, budget_eur double",
    ).withColumn("budget_eur", F.col("budget_eur").cast("decimal(12,2)"))
    days = models.campaign_days(campaigns)
    june = days.where("match_region = 'EMEA' AND day = DATE'2026-06-15'").first()
    assert june.campaign_id == 3
    july = days.where("match_region = 'EMEA' AND day = DATE'2026-07-01'").first()
    assert july.campaign_id == 5
    assert days.where("match_region = 'LATAM'").count() == 30
