"""BI charts over the dashboard models, through one generic metric query.

:func:`metric_query` groups a model by named dimensions and computes named
metrics, with optional filters, sorts, a row limit and a pivot. Metrics are
declared once in :func:`metric_columns` as aggregate Columns over the DECIMAL fact,
so every chart shares one definition of "revenue" or "orders":

* ``order_count`` distinct order ids; ``customer_count``/``unique_customers``
  distinct customer ids; ``product_count`` distinct product ids.
* ``total_revenue`` the sum of line totals over every status.
* ``units_sold`` the sum of quantities.
* ``average_order_value`` total revenue / distinct orders.
* ``attributed_revenue_eur`` / ``organic_revenue_eur`` revenue of lines with and
  without a campaign.
* ``campaign_roi`` attributed revenue / the campaign budget, counted once.

The chart functions below are calls of :func:`metric_query` with the chart's
dimensions, metrics, sort and limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.models import attributed_lines, order_lines
from tidemark.plans.shop import Shop, read_shop
from tidemark.sources.reference import read_campaigns
from tidemark.sources.workspace import shared_root


def _revenue() -> Column:
    return F.sum("line_total_eur")


def metric_columns() -> dict[str, Column]:
    """The named metrics, as aggregate Columns over the order-line fact."""
    return {
        "order_count": F.count_distinct("order_id"),
        "customer_count": F.count_distinct("customer_id"),
        "unique_customers": F.count_distinct("customer_id"),
        "product_count": F.count_distinct("product_id"),
        "total_revenue": _revenue().cast("double"),
        "units_sold": F.sum("quantity").cast("long"),
        "average_order_value": (_revenue().cast("double") / F.count_distinct("order_id")),
        "attributed_revenue_eur": F.coalesce(F.sum(F.when(F.col("in_campaign"), F.col("line_total_eur"))), F.lit(0))
        .cast("double"),
        "organic_revenue_eur": F.coalesce(F.sum(F.when(~F.col("in_campaign"), F.col("line_total_eur"))), F.lit(0))
        .cast("double"),
        "campaign_roi": F.try_divide(
            _revenue().cast("double"), F.nullif(F.max("campaign_budget_eur"), F.lit(0)).cast("double")
        ),
    }


def metric_query(
    model: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    filters: Sequence[Column] = (),
    sorts: Sequence[tuple[str, bool]] = (),
    limit: int | None = None,
    pivot: str | None = None,
) -> DataFrame:
    """Group ``model`` by ``dimensions`` and compute ``metrics``.

    ``sorts`` is a list of (field, descending); the remaining dimensions are
    appended ascending so that ties never depend on the plan. Descending sorts
    put NULLs last, ascending ones put them last too. With ``pivot``, each
    distinct value of that column becomes one column per metric; a pivot takes
    a single metric, and a sort by that metric goes by the largest cell of a row.
    """
    df = model
    for f in filters:
        df = df.where(f)
    if pivot:
        if len(metrics) != 1:
            raise ValueError("a pivoted metric query takes exactly one metric")
        cells = df.groupBy(*dimensions, pivot).agg(metric_columns()[metrics[0]].alias("_cell"))
        # Finding the columns and filling them both read the grouped cells, so those are computed once.
        shared_root(df.sparkSession)
        out = cells.checkpoint().groupBy(*dimensions).pivot(pivot).agg(F.first("_cell"))
        largest = F.array_max(F.array(*(F.col(f"`{c}`") for c in out.columns[len(dimensions):])))
    else:
        catalog = metric_columns()
        out = df.groupBy(*dimensions).agg(*(catalog[m].alias(m) for m in metrics))
    fields = [(largest if pivot and f == metrics[0] else F.col(f), desc) for f, desc in sorts]
    order = [f.desc_nulls_last() if desc else f.asc_nulls_last() for f, desc in fields]
    named = {f for f, _ in sorts}
    order += [F.col(d).asc_nulls_last() for d in dimensions if d not in named]
    if order:
        out = out.orderBy(*order)
    return out.limit(limit) if limit else out


def kpi_tiles(shop: Shop) -> DataFrame:
    """Four tiles: live customers, live products, orders and revenue of the fact."""
    live = shop.live()
    fact = metric_query(order_lines(shop), [], ["order_count", "total_revenue"], limit=None)
    return (
        live.customers.agg(F.count(F.lit(1)).alias("customer_count"))
        .crossJoin(live.products.agg(F.count(F.lit(1)).alias("product_count")))
        .crossJoin(fact)
        .select("customer_count", "product_count", "order_count",
                F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"))
    )


def daily_orders(shop: Shop) -> DataFrame:
    """Orders and revenue per order day over the whole history, first 500 days."""
    return metric_query(
        order_lines(shop), ["order_created_date"], ["order_count", "total_revenue"],
        sorts=[("order_created_date", False)], limit=500,
    )


def daily_orders_by_region(shop: Shop) -> DataFrame:
    """Distinct orders per day, one column per order region; at most 2000 days."""
    return metric_query(
        order_lines(shop), ["order_created_date"], ["order_count"],
        sorts=[("order_created_date", False)], limit=2000, pivot="order_region",
    )


def revenue_by_region(shop: Shop) -> DataFrame:
    return metric_query(
        order_lines(shop), ["order_region"], ["total_revenue", "order_count", "unique_customers"],
        sorts=[("total_revenue", True)], limit=20,
    )


def lifetime_top_units(shop: Shop) -> DataFrame:
    return metric_query(
        order_lines(shop), ["product_name", "product_category"], ["units_sold"],
        sorts=[("units_sold", True)], limit=10,
    )


def lifetime_top_revenue(shop: Shop) -> DataFrame:
    return metric_query(
        order_lines(shop), ["product_name", "product_category"], ["total_revenue"],
        sorts=[("total_revenue", True)], limit=10,
    )


def status_share(shop: Shop) -> DataFrame:
    """Orders per status and each status's percentage of the orders of all statuses."""
    counts = metric_query(order_lines(shop), ["order_status"], ["order_count"], limit=None)
    # The window runs over the per-status aggregate, a handful of rows.
    return (
        counts.withColumn(
            "pct_of_total",
            (F.col("order_count") * 100.0 / F.sum("order_count").over(Window.partitionBy())).cast("double"),
        )
        .orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_last())
        .limit(50)
    )


def revenue_by_category(shop: Shop) -> DataFrame:
    return metric_query(
        order_lines(shop), ["product_category"], ["total_revenue", "units_sold", "order_count"],
        sorts=[("total_revenue", True)], limit=50,
    )


def region_scorecard(shop: Shop) -> DataFrame:
    return metric_query(
        order_lines(shop), ["order_region"],
        ["order_count", "total_revenue", "unique_customers", "average_order_value"],
        sorts=[("total_revenue", True)], limit=20,
    )


def latest_order_headers(shop: Shop) -> DataFrame:
    """The 25 newest orders of the fact, one header row each.

    Every header column depends on the order alone, so the distinct headers of
    the fact are the live orders that have a live line. The 25 newest are picked
    first (a top-k per partition, then a merge) and only those are joined to
    their customer; the line fact itself is never materialised.
    """
    live = shop.live()
    with_lines = live.orders.join(live.order_items.select(F.col("order_id").alias("id")), "id", "left_semi")
    newest = (
        with_lines.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())
        .limit(25)
        .select(
            F.col("id").alias("order_id"), F.col("status").alias("order_status"),
            F.col("region").alias("order_region"), F.col("total").cast("double").alias("order_total_eur"),
            F.col("created_at").alias("order_created_at"), "customer_id",
        )
    )
    customers = live.customers.select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
        F.col("country").alias("customer_country"),
    )
    return (
        newest.join(customers, "customer_id", "left")
        .drop("customer_id")
        .orderBy(F.col("order_created_at").desc_nulls_last(), F.col("order_id").asc())
    )


def revenue_by_campaign(shop: Shop, campaigns: DataFrame) -> DataFrame:
    return metric_query(
        attributed_lines(shop, campaigns), ["campaign_name", "campaign_channel"], ["total_revenue"],
        sorts=[("total_revenue", True)], limit=10,
    )


def attributed_vs_organic(shop: Shop, campaigns: DataFrame) -> DataFrame:
    return metric_query(
        attributed_lines(shop, campaigns), ["order_region"], ["attributed_revenue_eur", "organic_revenue_eur"],
        sorts=[("order_region", False)], limit=20,
    )


def campaign_performance(shop: Shop, campaigns: DataFrame) -> DataFrame:
    out = metric_query(
        attributed_lines(shop, campaigns),
        ["campaign_id", "campaign_name", "campaign_channel", "campaign_region",
         "campaign_start_date", "campaign_end_date", "campaign_budget_eur"],
        ["total_revenue", "order_count", "campaign_roi"],
        filters=[F.col("in_campaign")],
        sorts=[("total_revenue", True), ("campaign_id", False)], limit=50,
    )
    return out.select(
        "campaign_id", "campaign_name", "campaign_channel", "campaign_region",
        F.col("campaign_start_date").alias("start_date"), F.col("campaign_end_date").alias("end_date"),
        F.col("campaign_budget_eur").cast("double").alias("budget_eur"),
        F.col("total_revenue").alias("attributed_revenue_eur"), "order_count", "campaign_roi",
    )


def revenue_by_category_and_status(shop: Shop) -> DataFrame:
    """Example of a pivoted metric query: line revenue per category, one column per order status."""
    return metric_query(
        order_lines(shop), ["product_category"], ["total_revenue"],
        sorts=[("product_category", False)], pivot="order_status",
    )


# -- entry points over a data folder ------------------------------------------------------


def metric_query_at(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_category_and_status(read_shop(spark, base))


def kpi_tiles_at(spark: SparkSession, base: str) -> DataFrame:
    return kpi_tiles(read_shop(spark, base))


def daily_orders_at(spark: SparkSession, base: str) -> DataFrame:
    return daily_orders(read_shop(spark, base))


def daily_orders_by_region_at(spark: SparkSession, base: str) -> DataFrame:
    return daily_orders_by_region(read_shop(spark, base))


def revenue_by_region_at(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_region(read_shop(spark, base))


def lifetime_top_units_at(spark: SparkSession, base: str) -> DataFrame:
    return lifetime_top_units(read_shop(spark, base))


def lifetime_top_revenue_at(spark: SparkSession, base: str) -> DataFrame:
    return lifetime_top_revenue(read_shop(spark, base))


def status_share_at(spark: SparkSession, base: str) -> DataFrame:
    return status_share(read_shop(spark, base))


def revenue_by_category_at(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_category(read_shop(spark, base))


def region_scorecard_at(spark: SparkSession, base: str) -> DataFrame:
    return region_scorecard(read_shop(spark, base))


def latest_order_headers_at(spark: SparkSession, base: str) -> DataFrame:
    return latest_order_headers(read_shop(spark, base))


def revenue_by_campaign_at(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_campaign(read_shop(spark, base), read_campaigns(spark, base))


def attributed_vs_organic_at(spark: SparkSession, base: str) -> DataFrame:
    return attributed_vs_organic(read_shop(spark, base), read_campaigns(spark, base))


def campaign_performance_at(spark: SparkSession, base: str) -> DataFrame:
    return campaign_performance(read_shop(spark, base), read_campaigns(spark, base))
