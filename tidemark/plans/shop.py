"""Typed current state of the four shop tables, built from their change logs.

The logs carry wire values as strings. The decoders here turn them into
typed columns (money as DECIMAL, instants as TIMESTAMP); a value that does not
decode becomes NULL instead of failing the job.

``Shop`` bundles the state of the four tables. Build it from logs with
:func:`shop_state` (newest version per key, delete markers kept as the boolean
``deleted``) and narrow it with :meth:`Shop.live`. The dashboard queries
read deleted lines and products on purpose, the models never do, so both
views are offered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import iso_date, iso_timestamp, money
from tidemark.operators.state import latest_rows
from tidemark.sources.tables import read_table

CAPTURE_COLUMNS = ("__op", "__source_ts_ms", "__deleted", "__seq")


def _capture() -> list:
    return [
        (F.col("__deleted") == "true").alias("deleted"),
        F.col("__source_ts_ms").alias("version_ts_ms"),
        F.col("__seq").alias("version_seq"),
    ]


def decode_customers(log: DataFrame) -> DataFrame:
    return log.select(
        "id", "email", "name", "region", "country",
        iso_timestamp("created_at").alias("created_at"),
        iso_date("created_at").alias("created_date"),
        iso_timestamp("updated_at").alias("updated_at"),
        *_capture(),
    )


def decode_products(log: DataFrame) -> DataFrame:
    return log.select(
        "id", "sku", "name", "category",
        money("price", 10, 2).alias("price"),
        "inventory",
        iso_timestamp("created_at").alias("created_at"),
        iso_timestamp("updated_at").alias("updated_at"),
        *_capture(),
    )


def decode_orders(log: DataFrame) -> DataFrame:
    return log.select(
        "id", "customer_id", "status",
        money("total", 12, 2).alias("total"),
        "region",
        iso_timestamp("created_at").alias("created_at"),
        iso_date("created_at").alias("created_date"),
        iso_timestamp("updated_at").alias("updated_at"),
        *_capture(),
    )


def decode_order_items(log: DataFrame) -> DataFrame:
    return log.select(
        "id", "order_id", "product_id", "quantity",
        money("unit_price", 10, 2).alias("unit_price"),
        *_capture(),
    )


DECODERS = {
    "customers": decode_customers,
    "products": decode_products,
    "orders": decode_orders,
    "order_items": decode_order_items,
}
LOG_OF = {
    "customers": "customer_log",
    "products": "product_log",
    "orders": "order_log",
    "order_items": "order_item_log",
}


@dataclass(frozen=True)
class Shop:
    """Current state of the shop: one typed row per key, ``deleted`` marks delete markers."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def live(self) -> Shop:
        """Only keys whose newest version is not a delete."""
        keep = ~F.col("deleted")
        return Shop(*(t.where(keep) for t in (self.customers, self.products, self.orders, self.order_items)))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def state_of(log: DataFrame, table: str) -> DataFrame:
    """Newest version per id of one shop log, decoded; undecodable values are NULL."""
    return DECODERS[table](latest_rows(log))


def shop_state(
    customer_log: DataFrame, product_log: DataFrame, order_log: DataFrame, order_item_log: DataFrame
) -> Shop:
    return Shop(
        state_of(customer_log, "customers"),
        state_of(product_log, "products"),
        state_of(order_log, "orders"),
        state_of(order_item_log, "order_items"),
    )


def read_shop(spark: SparkSession, base: str) -> Shop:
    """Shop state straight from the four change logs under ``base``."""
    return shop_state(*(read_table(spark, base, LOG_OF[t]) for t in DECODERS))
