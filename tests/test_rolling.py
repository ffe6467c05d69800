"""The rolling region figures against SQL, the dashboard's region summary, and a history built in steps."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, data_dir, rows_of_spark
from pyspark.sql import functions as F

from tidemark.plans import dashboard, rolling, rolling_sql
from tidemark.plans.shop import read_shop
from tidemark.sources.tables import read_table


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_matches_sql(spark, sf):
    assert_same_rows(rolling.rolling_region_figures_at(spark, data_dir(sf)), rolling_sql.ROLLING_REGION_FIGURES_SQL, data_dir(sf))


def test_history_in_steps_equals_the_dashboard_and_a_fresh_start(spark, tmp_path):
    base = data_dir("0.001")
    log = read_table(spark, base, "order_log")
    history = rolling.RegionHistory(spark, str(tmp_path / "history"))
    # Late and changed orders fall into later parts; the last part is given twice.
    middle = log.agg(F.percentile_approx("__seq", 0.5)).first()[0]
    for part in (log.where(F.col("__seq") <= middle), log.where(F.col("__seq") > middle), log.where(F.col("__seq") > middle)):
        history.update(part)
    figures = history.figures().cache()
    assert rows_of_spark(figures) == rows_of_spark(rolling.rolling_region_figures_at(spark, base))
    day = figures.agg(F.max("day")).first()[0]
    midnight = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
    for days in (1, 7, 30):
        last = figures.where((F.col("day") == F.lit(day)) & (F.col("window_days") == days) & F.col("region").isNotNull())
        summary = dashboard.regions_summary(read_shop(spark, base), hours=days * 24, as_of=midnight)
        columns = ["region", "orders", "revenue_eur", "unique_customers"]
        assert rows_of_spark(last.select(*columns)) == rows_of_spark(summary.select(*columns))
