"""The live dashboard's questions over the shop's current state.

Each query takes a :class:`~tidemark.plans.shop.Shop` (built from change logs
or read from a compacted snapshot) and the dashboard's parameters. Parameters
are clamped the way the dashboard API clamps them. ``as_of`` stands in for
"now"; windows keep ``created_at >= as_of - span`` and have no upper bound.

Semantics kept on purpose:

* The newest version is chosen first, then deleted orders are dropped.
* The product rankings test only the order's delete flag: lines and products
  that were deleted later still count.
* Cancelled orders count as revenue.
* Products are grouped by (name, category), not by id.
* Header revenue (the order's ``total``) feeds the time series and the region
  summary; line revenue (quantity x unit price) feeds the product views.
* Ties in top-k lists are broken by the group keys (or order id), ascending.

Every ``*_at(spark, base)`` function runs the query with its defaults over the
change logs under ``base``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import bucket_start, clamp, mean_half_up, round_money, within_window
from tidemark.operators.state import latest_rows
from tidemark.plans.shop import Shop, decode_customers, read_shop
from tidemark.sources.tables import read_table

DAY = 86_400
HOUR = 3_600


def _orders_in_window(shop: Shop, seconds: int, as_of, region: str = "") -> DataFrame:
    orders = shop.orders.where(~F.col("deleted") & within_window("created_at", as_of, seconds))
    if region:
        orders = orders.where(F.col("region").startswith(F.lit(region)))
    return orders


def _lines_of_recent_orders(shop: Shop, days, region: str, as_of) -> DataFrame:
    """Lines (deleted or not) of live orders in the window and region, with their product."""
    days = clamp(days, 30, 1, 365)
    orders = _orders_in_window(shop, days * DAY, as_of, region).select(F.col("id").alias("order_id"))
    items = shop.order_items.select("order_id", "product_id", "quantity", "unit_price")
    products = shop.products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product"), "category"
    )
    return items.join(orders, "order_id").join(products, "product_id")


def _product_ranking(shop: Shop, days, region: str, limit, as_of, by: str) -> DataFrame:
    limit = clamp(limit, 10, 1, 100)
    lines = _lines_of_recent_orders(shop, days, region, as_of)
    ranked = lines.groupBy("product", "category").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        round_money(F.sum(F.col("quantity") * F.col("unit_price"))).alias("revenue_eur"),
    )
    return ranked.orderBy(F.col(by).desc(), F.col("product").asc(), F.col("category").asc()).limit(limit)


def top_products_by_units(shop: Shop, days=30, region: str = "EMEA", limit=10, as_of=None) -> DataFrame:
    """Best sellers by units in the last ``days`` for orders whose region starts with ``region``."""
    return _product_ranking(shop, days, region, limit, as_of, "units_sold")


def top_products_by_revenue(shop: Shop, days=30, region: str = "EMEA", limit=10, as_of=None) -> DataFrame:
    """Best sellers by line revenue in the last ``days`` and ``region``."""
    return _product_ranking(shop, days, region, limit, as_of, "revenue_eur")


def orders_timeseries(shop: Shop, hours=24, bucket_seconds=60, region: str = "", as_of=None) -> DataFrame:
    """Orders and header revenue per epoch-aligned bucket; empty buckets are absent."""
    hours = clamp(hours, 24, 1, 720)
    bucket = clamp(bucket_seconds, 60, 10, 3600)
    orders = _orders_in_window(shop, hours * HOUR, as_of, region)
    return (
        orders.groupBy(bucket_start("created_at", bucket).alias("bucket_at"))
        .agg(F.count(F.lit(1)).alias("orders"), round_money(F.sum("total")).alias("revenue_eur"))
        .orderBy("bucket_at")
    )


def orders_timeseries_by_region(shop: Shop, hours=24, bucket_seconds=60, as_of=None) -> DataFrame:
    """Orders and header revenue per bucket and region (as stored), all regions."""
    hours = clamp(hours, 24, 1, 720)
    bucket = clamp(bucket_seconds, 60, 10, 3600)
    orders = _orders_in_window(shop, hours * HOUR, as_of)
    return (
        orders.groupBy(bucket_start("created_at", bucket).alias("bucket_at"), "region")
        .agg(F.count(F.lit(1)).alias("orders"), round_money(F.sum("total")).alias("revenue_eur"))
        .orderBy("bucket_at", "region")
    )


def regions_summary(shop: Shop, hours=24, as_of=None) -> DataFrame:
    """Per region: orders, header revenue, distinct customers and mean order value."""
    hours = clamp(hours, 24, 1, 720)
    orders = _orders_in_window(shop, hours * HOUR, as_of)
    return (
        orders.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total").alias("_revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count("total").alias("_priced"),
        )
        .select(
            "region",
            "orders",
            round_money("_revenue").alias("revenue_eur"),
            "unique_customers",
            mean_half_up("_revenue", "_priced").alias("avg_order_value"),
        )
        .orderBy(F.col("orders").desc(), "region")
    )


def live_orders(shop: Shop, limit=25, customer_log: DataFrame | None = None) -> DataFrame:
    """Newest live orders with the customer's name and country (deleted customers still named).

    The limit is applied before the customer lookup. When the raw customer log
    is given, only the rows of the (at most 200) customers needed are reduced
    to their newest version, instead of the whole log.
    """
    limit = clamp(limit, 25, 1, 200)
    newest = (
        shop.orders.where(~F.col("deleted") & F.col("created_at").isNotNull())
        .orderBy(F.col("created_at").desc(), F.col("id").asc())
        .limit(limit)
        .select(
            F.col("id").alias("order_id"), "region", "status",
            F.col("total").cast("double").alias("total"), "created_at", "customer_id",
        )
    )
    if customer_log is not None:
        wanted = F.broadcast(newest.select(F.col("customer_id").alias("id")).distinct())
        customers = decode_customers(latest_rows(customer_log.join(wanted, "id", "left_semi")))
    else:
        customers = shop.customers
    customers = customers.select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "country"
    )
    return (
        newest.join(customers, "customer_id", "left")
        .select("order_id", "region", "status", "total", "created_at", "customer_name", "country")
        .orderBy(F.col("created_at").desc(), F.col("order_id").asc())
    )


def totals(shop: Shop) -> DataFrame:
    """One row: live customers, products, orders and order lines."""
    live = shop.live()

    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name))

    return (
        n(live.customers, "customers")
        .crossJoin(n(live.products, "products"))
        .crossJoin(n(live.orders, "orders"))
        .crossJoin(n(live.order_items, "order_items"))
    )


def status_breakdown(shop: Shop, hours=24, as_of=None) -> DataFrame:
    """Orders per status in the last ``hours``."""
    hours = clamp(hours, 24, 1, 720)
    return (
        _orders_in_window(shop, hours * HOUR, as_of)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("orders").desc(), "status")
    )


def category_revenue(shop: Shop, days=30, region: str = "EMEA", as_of=None) -> DataFrame:
    """Per category: distinct orders, units and line revenue in the window and region."""
    lines = _lines_of_recent_orders(shop, days, region, as_of)
    return (
        lines.groupBy("category")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").cast("long").alias("units_sold"),
            round_money(F.sum(F.col("quantity") * F.col("unit_price"))).alias("revenue_eur"),
        )
        .orderBy(F.col("revenue_eur").desc(), "category")
    )


def window_kpis(shop: Shop, hours=24, as_of=None) -> DataFrame:
    """One row: orders, header revenue in whole euros, distinct regions; zeros when empty."""
    hours = clamp(hours, 24, 1, 720)
    return _orders_in_window(shop, hours * HOUR, as_of).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.round(F.sum("total"), 0).cast("double"), F.lit(0.0)).alias("revenue_eur"),
        F.count_distinct("region").alias("regions"),
    )


def recent_orders_by_region(shop: Shop, minutes: int = 5, as_of=None) -> DataFrame:
    """Orders per region created strictly after ``as_of - minutes``."""
    recent = shop.orders.where(~F.col("deleted") & within_window("created_at", as_of, minutes * 60, strict=True))
    return recent.groupBy("region").agg(F.count(F.lit(1)).alias("orders")).orderBy(F.col("orders").desc(), "region")


# -- entry points over a data folder ------------------------------------------------------


def top_products_by_units_at(spark: SparkSession, base: str) -> DataFrame:
    return top_products_by_units(read_shop(spark, base))


def top_products_by_revenue_at(spark: SparkSession, base: str) -> DataFrame:
    return top_products_by_revenue(read_shop(spark, base))


def orders_timeseries_at(spark: SparkSession, base: str) -> DataFrame:
    return orders_timeseries(read_shop(spark, base))


def orders_timeseries_by_region_at(spark: SparkSession, base: str) -> DataFrame:
    return orders_timeseries_by_region(read_shop(spark, base))


def regions_summary_at(spark: SparkSession, base: str) -> DataFrame:
    return regions_summary(read_shop(spark, base))


def live_orders_at(spark: SparkSession, base: str) -> DataFrame:
    return live_orders(read_shop(spark, base), customer_log=read_table(spark, base, "customer_log"))


def totals_at(spark: SparkSession, base: str) -> DataFrame:
    return totals(read_shop(spark, base))


def status_breakdown_at(spark: SparkSession, base: str) -> DataFrame:
    return status_breakdown(read_shop(spark, base))


def category_revenue_at(spark: SparkSession, base: str) -> DataFrame:
    return category_revenue(read_shop(spark, base))


def window_kpis_at(spark: SparkSession, base: str) -> DataFrame:
    return window_kpis(read_shop(spark, base))


def recent_orders_by_region_at(spark: SparkSession, base: str) -> DataFrame:
    return recent_orders_by_region(read_shop(spark, base))
