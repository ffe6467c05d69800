"""Declared marts over the replicated source tables.

The replication chain copies users, products, orders, order_items and
shipments. The current rows of each come from the capture connector's records
(:func:`tidemark.sources.records.current_table`). The marts:

* :func:`customer_360`         per user: orders, amount spent, mean order value, items.
* :func:`product_performance`  per product: units sold and line revenue.
* :func:`fulfillment_metrics`  per order: its shipment and days to delivery.
* :func:`revenue_summary`      per user country: customers, orders, revenue, mean order.
* :func:`executive_dashboard`  one row of headline figures over the four above.

Non-additive figures (distinct counts, means, the budget-free top category)
are computed at the grain they belong to: items are rolled up to orders first,
then orders to users, so a user's items are never counted once per order line.
Means are exact and rounded half-up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import mean_half_up_decimal
from tidemark.sources.records import SOURCE_PREFIX, current_table, read_records, schemas_by_topic
from tidemark.sources.workspace import new_run_dir

MONEY = "decimal(38,2)"


TABLES = ("users", "products", "orders", "order_items", "shipments")


class Replica:
    """Current rows of the five replicated tables, each built on first use."""

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = load
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._load(name)
        return self._tables[name]

    users = property(lambda self: self.table("users"))
    products = property(lambda self: self.table("products"))
    orders = property(lambda self: self.table("orders"))
    order_items = property(lambda self: self.table("order_items"))
    shipments = property(lambda self: self.table("shipments"))


def replica_from_records(records: DataFrame) -> Replica:
    """Replicated tables from the capture connector's records; the schema versions of all
    topics are fetched once, on first use."""
    known: dict[str, dict[str, list[str]]] = {}

    def load(table: str) -> DataFrame:
        if "topics" not in known:
            known["topics"] = schemas_by_topic(records)
        return current_table(records, table, schemas=known["topics"].get(SOURCE_PREFIX + table, []))

    return Replica(load)


def _utc_day(ts: str):
    """Days since the epoch of a timestamp, in UTC whatever the session zone."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")


def customer_360(r: Replica) -> DataFrame:
    items_per_order = r.order_items.groupBy("order_id").agg(F.sum("quantity").alias("_items"))
    orders = r.orders.join(items_per_order, "order_id", "left")
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("total_amount").alias("_spent"),
        F.sum("_items").alias("_items"),
    )
    n = F.coalesce(F.col("_orders"), F.lit(0)).cast("long")
    spent = F.coalesce(F.col("_spent"), F.lit(0)).cast(MONEY)
    return r.users.join(per_user, "user_id", "left").select(
        F.col("user_id").cast("long").alias("user_id"), "first_name", "last_name", "email", "country", "is_active",
        n.alias("total_orders"), spent.alias("total_spent"),
        mean_half_up_decimal(spent, n).alias("avg_order_value"),
        F.coalesce(F.col("_items"), F.lit(0)).cast("long").alias("total_items"),
    )


def product_performance(r: Replica) -> DataFrame:
    per_product = r.order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("_units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"),
    )
    return r.products.join(per_product, "product_id", "left").select(
        F.col("product_id").cast("long").alias("product_id"), "sku", "name", "category", "brand",
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("total_units_sold"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
    )


def fulfillment_metrics(r: Replica) -> DataFrame:
    first_shipment = r.shipments.groupBy("order_id").agg(F.min("shipment_id").alias("shipment_id"))
    shipment = r.shipments.join(first_shipment, ["order_id", "shipment_id"]).select(
        "order_id", "carrier", F.col("status").alias("shipment_status"), "shipped_at", "delivered_at"
    )
    out = r.orders.join(shipment, "order_id", "left")
    return out.select(
        F.col("order_id").cast("long").alias("order_id"), F.col("user_id").cast("long").alias("user_id"),
        "status", "created_at", "carrier", "shipment_status", "shipped_at", "delivered_at",
        F.when(F.col("delivered_at").isNotNull(), _utc_day("delivered_at") - _utc_day("created_at"))
        .cast("int")
        .alias("delivery_days"),
    )


def revenue_summary(r: Replica) -> DataFrame:
    per_user = r.orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_spent"))
    users = r.users.join(per_user, "user_id", "left")
    per_country = users.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("_spent"), F.lit(0)).cast(MONEY).alias("total_revenue"),
    )
    return per_country.select(
        "country", "total_customers", "total_orders", "total_revenue",
        mean_half_up_decimal("total_revenue", "total_orders").alias("avg_order_value"),
    )


def executive_dashboard(r: Replica, products: DataFrame, fulfillment: DataFrame) -> DataFrame:
    """One row of headline figures; ``products`` and ``fulfillment`` are the marts above."""
    customers = r.users.agg(F.count(F.lit(1)).alias("total_customers"))
    orders = r.orders.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.count(F.lit(1)).alias("_orders"),
        F.count(F.when(F.col("status") == "delivered", 1)).alias("_delivered"),
    )
    top = (
        products.groupBy("category")
        .agg(F.sum("total_units_sold").alias("_units"))
        .orderBy(F.col("_units").desc(), F.col("category").asc_nulls_last())
        .limit(1)
        .select(F.col("category").alias("top_selling_category"))
    )
    delivery = fulfillment.agg(F.avg("delivery_days").cast("double").alias("avg_delivery_days"))
    # A global aggregate yields exactly one row (NULL when there are no products).
    top_one = top.agg(F.max("top_selling_category").alias("top_selling_category"))
    # Every side is a single-row aggregate; the cross joins combine one row each.
    return customers.crossJoin(top_one).crossJoin(orders).crossJoin(delivery).select(
        "total_customers", "total_revenue",
        mean_half_up_decimal("total_revenue", "_orders").alias("avg_order_value"),
        "top_selling_category", "avg_delivery_days",
        F.when(F.col("_orders") > 0, F.col("_delivered") / F.col("_orders")).cast("double").alias("fulfillment_rate"),
    )


def refresh_marts(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild all five marts from one consistent state and write them under ``out_dir``.

    The current replicated tables are written first and the marts are computed
    from those files, so every mart sees the same state and a lost executor
    recomputes from the written tables, not from the raw records.
    """
    state = replica_from_records(records)
    for name in TABLES:
        state.table(name).write.mode("overwrite").parquet(f"{out_dir}/state/{name}")
    r = Replica(lambda t: spark.read.parquet(f"{out_dir}/state/{t}"))
    marts = {
        "customer_360": customer_360(r),
        "product_performance": product_performance(r),
        "fulfillment_metrics": fulfillment_metrics(r),
        "revenue_summary": revenue_summary(r),
    }
    for name, df in marts.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    written = {n: spark.read.parquet(f"{out_dir}/{n}") for n in marts}
    executive_dashboard(r, written["product_performance"], written["fulfillment_metrics"]).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/executive_dashboard")
    return spark.read.parquet(f"{out_dir}/executive_dashboard")


# -- entry points over a data folder ------------------------------------------------------


def _replica(spark: SparkSession, base: str) -> Replica:
    return replica_from_records(read_records(spark, base))


def customer_360_at(spark: SparkSession, base: str) -> DataFrame:
    return customer_360(_replica(spark, base))


def product_performance_at(spark: SparkSession, base: str) -> DataFrame:
    return product_performance(_replica(spark, base))


def fulfillment_metrics_at(spark: SparkSession, base: str) -> DataFrame:
    return fulfillment_metrics(_replica(spark, base))


def revenue_summary_at(spark: SparkSession, base: str) -> DataFrame:
    return revenue_summary(_replica(spark, base))


def executive_dashboard_at(spark: SparkSession, base: str) -> DataFrame:
    r = _replica(spark, base)
    return executive_dashboard(r, product_performance(r), fulfillment_metrics(r))


def refresh_marts_at(spark: SparkSession, base: str) -> DataFrame:
    return refresh_marts(spark, read_records(spark, base), new_run_dir(spark, "marts"))
