"""Mailing lists: customers chosen by what they ordered, and when."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import as_of_micros
from tidemark.plans.models import customers_clean
from tidemark.plans.shop import Shop, read_shop


def winback_audience(shop: Shop, as_of: datetime | str | None = None, days: int = 60) -> DataFrame:
    """Customers whose latest live order is at least ``days`` old, with the category they bought most units of.

    Customers who never ordered are left out. Ties go to the category that comes first. Only the orders of
    customers on the list are joined with their lines.
    """
    bound = F.timestamp_micros(F.lit(as_of_micros(as_of) - days * 86_400_000_000))
    lapsed = customers_clean(shop).where(F.col("latest_order_at") <= bound).select(
        "customer_id", F.col("customer_email").alias("email"), F.col("customer_name").alias("name"),
        F.col("customer_region").alias("region"), F.col("latest_order_at").alias("last_order_at"),
    )
    live = shop.live()
    orders = live.orders.select(F.col("id").alias("order_id"), "customer_id").join(lapsed.select("customer_id"), "customer_id", "left_semi")
    products = live.products.where("category IS NOT NULL").select(F.col("id").alias("product_id"), "category")
    lines = live.order_items.select("order_id", "product_id", "quantity").join(orders, "order_id").join(products, "product_id")
    units = lines.groupBy("customer_id", "category").agg(F.sum("quantity").alias("units"))
    first = F.min(F.struct((-F.col("units")).alias("rank"), "category"))["category"]
    return lapsed.join(units.groupBy("customer_id").agg(first.alias("top_category")), "customer_id", "left")


def winback_audience_at(spark: SparkSession, base: str) -> DataFrame:
    return winback_audience(read_shop(spark, base))
