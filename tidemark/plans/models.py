"""The dashboard models: an order-line fact, two dimensions and an attributed fact.

* :func:`order_lines`      live lines whose order is live, with order, product and
                            customer attributes; money kept as DECIMAL.
* :func:`orders_enriched`  the published fact: :func:`order_lines` with money as DOUBLE.
* :func:`customers_clean`  live customers with lifetime order figures.
* :func:`products_catalog` live products with lifetime sales figures.
* :func:`campaign_regions` each campaign once per region it can match.
* :func:`orders_with_campaign` the fact with at most one campaign per line.

Money is summed in DECIMAL and turned into DOUBLE only at the output, so
results do not depend on how rows were partitioned.

Attribution gives a line the campaign whose match region equals the order
region before the first '-' and whose inclusive date range contains the order
date; among several, the lowest campaign id. The campaign table is expanded to
one winner per (region, day) first; that table is bounded by regions x calendar
days, its size is checked before it is broadcast, and the fact is joined to it
on an equality, so the fact is never shuffled for attribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import broadcast_if_small
from tidemark.plans.shop import Shop, read_shop
from tidemark.sources.reference import read_campaigns

# The regions a GLOBAL campaign stands for.
GLOBAL_REGIONS = ("EMEA", "AMER", "APAC", "LATAM")

ORDERS_ENRICHED_COLUMNS = (
    "order_item_id", "order_id", "product_id", "quantity", "unit_price_eur", "line_total_eur",
    "customer_id", "order_status", "order_region", "order_total_eur", "order_created_at",
    "order_created_date", "product_sku", "product_name", "product_category",
    "product_list_price_eur", "customer_email", "customer_name", "customer_region", "customer_country",
)
MONEY_COLUMNS = ("unit_price_eur", "line_total_eur", "order_total_eur", "product_list_price_eur")


def order_lines(shop: Shop) -> DataFrame:
    """Live lines of live orders, left-joined to live products and customers (DECIMAL money)."""
    live = shop.live()
    items = live.order_items.select(
        F.col("id").alias("order_item_id"), "order_id", "product_id", "quantity",
        F.col("unit_price").alias("unit_price_eur"),
        (F.col("quantity") * F.col("unit_price")).alias("line_total_eur"),
    )
    orders = live.orders.select(
        F.col("id").alias("order_id"), "customer_id",
        F.col("status").alias("order_status"), F.col("region").alias("order_region"),
        F.col("total").alias("order_total_eur"), F.col("created_at").alias("order_created_at"),
        F.col("created_date").alias("order_created_date"),
    )
    products = live.products.select(
        F.col("id").alias("product_id"), F.col("sku").alias("product_sku"),
        F.col("name").alias("product_name"), F.col("category").alias("product_category"),
        F.col("price").alias("product_list_price_eur"),
    )
    customers = live.customers.select(
        F.col("id").alias("customer_id"), F.col("email").alias("customer_email"),
        F.col("name").alias("customer_name"), F.col("region").alias("customer_region"),
        F.col("country").alias("customer_country"),
    )
    return (
        items.join(orders, "order_id", "inner")
        .join(products, "product_id", "left")
        .join(customers, "customer_id", "left")
        .select(*ORDERS_ENRICHED_COLUMNS)
    )


def _as_doubles(df: DataFrame, money_columns) -> DataFrame:
    return df.select(*(F.col(c).cast("double").alias(c) if c in money_columns else F.col(c) for c in df.columns))


def orders_enriched(shop: Shop) -> DataFrame:
    """The order-line fact with money as DOUBLE; one row per live line of a live order."""
    return _as_doubles(order_lines(shop), MONEY_COLUMNS)


def customers_clean(shop: Shop) -> DataFrame:
    """Live customers with lifetime orders, header revenue and first and latest order times."""
    live = shop.live()
    per_customer = live.orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lifetime_orders"),
        F.sum("total").alias("_revenue"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("latest_order_at"),
    )
    customers = live.customers.select(
        F.col("id").alias("customer_id"), F.col("email").alias("customer_email"),
        F.col("name").alias("customer_name"), F.col("region").alias("customer_region"),
        F.col("country").alias("customer_country"), F.col("created_at").alias("account_created_at"),
        F.col("created_date").alias("account_created_date"),
    )
    n = F.coalesce(F.col("lifetime_orders"), F.lit(0)).cast("long")
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id", "customer_email", "customer_name", "customer_region", "customer_country",
        "account_created_at", "account_created_date",
        n.alias("lifetime_orders"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("double").alias("lifetime_revenue_eur"),
        "first_order_at", "latest_order_at",
        F.when(n > 0, 1).otherwise(0).cast("int").alias("has_ordered"),
    )


def products_catalog(shop: Shop) -> DataFrame:
    """Live products with units sold, gross line revenue and line count over live lines."""
    live = shop.live()
    per_product = live.order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("_units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"),
        F.count(F.lit(1)).alias("_lines"),
    )
    products = live.products.select(
        F.col("id").alias("product_id"), F.col("sku").alias("product_sku"),
        F.col("name").alias("product_name"), F.col("category").alias("product_category"),
        F.col("price").cast("double").alias("list_price_eur"), F.col("inventory").alias("inventory_units"),
    )
    return products.join(per_product, "product_id", "left").select(
        "product_id", "product_sku", "product_name", "product_category", "list_price_eur", "inventory_units",
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("double").alias("gross_revenue_eur"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("line_count"),
    )


def campaign_regions(campaigns: DataFrame) -> DataFrame:
    """One row per (campaign, region it can match); GLOBAL stands for the four regions."""
    match = F.when(
        F.col("region") == "GLOBAL", F.array(*(F.lit(r) for r in GLOBAL_REGIONS))
    ).otherwise(F.array(F.col("region")))
    return campaigns.select(
        F.col("id").alias("campaign_id"), F.explode(match).alias("match_region"),
        "name", "start_date", "end_date",
    )


def campaign_days(campaigns: DataFrame) -> DataFrame:
    """The winning campaign per (match region, day): lowest id among those active that day.

    Backwards ranges are skipped (they match nothing). The result has at most
    one row per region and calendar day.
    """
    regions = campaign_regions(campaigns).where(F.col("start_date") <= F.col("end_date"))
    days = regions.select(
        "match_region", "campaign_id", F.explode(F.sequence("start_date", "end_date")).alias("day")
    )
    return days.groupBy("match_region", "day").agg(F.min("campaign_id").alias("campaign_id"))


def attributed_lines(shop: Shop, campaigns: DataFrame) -> DataFrame:
    """:func:`order_lines` plus the winning campaign's attributes (DECIMAL money)."""
    # One size check, on the joined winners; the inner join is left to adaptive execution.
    details = campaigns.select(
        F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"),
        F.col("channel").alias("campaign_channel"), F.col("region").alias("campaign_region"),
        F.col("budget_eur").alias("campaign_budget_eur"),
        F.col("start_date").alias("campaign_start_date"), F.col("end_date").alias("campaign_end_date"),
    )
    winners = campaign_days(campaigns).join(details, "campaign_id")
    winners = broadcast_if_small(winners)
    lines = order_lines(shop).withColumn("_match_region", F.split_part(F.col("order_region"), F.lit("-"), F.lit(1)))
    joined = lines.join(
        winners,
        (lines["_match_region"] == winners["match_region"]) & (lines["order_created_date"] == winners["day"]),
        "left",
    )
    return joined.select(
        *ORDERS_ENRICHED_COLUMNS,
        "campaign_id", "campaign_name", "campaign_channel", "campaign_region", "campaign_budget_eur",
        "campaign_start_date", "campaign_end_date",
        F.col("campaign_id").isNotNull().alias("in_campaign"),
    )


ORDERS_WITH_CAMPAIGN_COLUMNS = ORDERS_ENRICHED_COLUMNS + (
    "campaign_id", "campaign_name", "campaign_channel", "campaign_region", "campaign_budget_eur", "in_campaign",
)


def orders_with_campaign(shop: Shop, campaigns: DataFrame) -> DataFrame:
    """The attributed fact: every line of :func:`orders_enriched`, with at most one campaign."""
    return _as_doubles(
        attributed_lines(shop, campaigns).select(*ORDERS_WITH_CAMPAIGN_COLUMNS),
        MONEY_COLUMNS + ("campaign_budget_eur",),
    )


# -- entry points over a data folder ------------------------------------------------------


def orders_enriched_at(spark: SparkSession, base: str) -> DataFrame:
    return orders_enriched(read_shop(spark, base))


def customers_clean_at(spark: SparkSession, base: str) -> DataFrame:
    return customers_clean(read_shop(spark, base))


def products_catalog_at(spark: SparkSession, base: str) -> DataFrame:
    return products_catalog(read_shop(spark, base))


def campaign_regions_at(spark: SparkSession, base: str) -> DataFrame:
    return campaign_regions(read_campaigns(spark, base))


def orders_with_campaign_at(spark: SparkSession, base: str) -> DataFrame:
    return orders_with_campaign(read_shop(spark, base), read_campaigns(spark, base))
