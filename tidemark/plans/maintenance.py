"""Business rules of the shop's write path, applied to change logs as table operators.

* :func:`insert_if_absent`       keep the first row per unique key; later ones are rejected.
* :func:`reconcile_order_totals` header total against the sum of the lines.
* :func:`inventory_levels`       running stock per product, floored at zero at every step.
* :func:`status_transitions`     observed status changes, flagged against the allowed flow.
* :func:`apply_repricing`        price factors applied to listed products, rounded to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.shop import read_shop
from tidemark.sources.tables import read_table

# The allowed order status changes: the forward flow, and cancelling before shipping.
ALLOWED_TRANSITIONS = (
    ("pending", "processing"),
    ("processing", "shipped"),
    ("shipped", "delivered"),
    ("pending", "cancelled"),
    ("processing", "cancelled"),
)
# Per-key histories (stock, status) are processed in chunks of this many milliseconds of commit time.
HISTORY_CHUNK_MS = 3_600_000


def first_per_key(incoming: DataFrame, key: str, seq: str = "__seq") -> DataFrame:
    """The first incoming row (lowest ``seq``) of every key."""
    w = Window.partitionBy(key).orderBy(F.col(seq).asc())
    return incoming.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str, seq: str = "__seq") -> DataFrame:
    """Insert-or-ignore: ``target`` plus the first incoming row of each key not already there."""
    fresh = first_per_key(incoming, key, seq).join(target.select(key).distinct(), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def email_winners(customer_log: DataFrame) -> DataFrame:
    """Per exact e-mail, the customer inserted first, and how many other customers the unique
    e-mail constraint would have turned away."""
    inserts = customer_log.where(F.col("__op").isin("r", "c"))
    return inserts.groupBy("email").agg(
        F.min_by("id", "__seq").alias("winner_id"),
        (F.count_distinct("id") - 1).cast("long").alias("rejected_ids"),
    )


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Live orders with their header total, the sum of their live lines and the gap.

    ``orders`` and ``items`` are live, decoded states. A line with an
    undecodable price makes the line total unknown (NULL).
    """
    per_order = items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_sum"),
        F.count(F.when(F.col("unit_price").isNull(), 1)).alias("_unpriced"),
    )
    joined = orders.select(F.col("id").alias("order_id"), F.col("total").alias("header_total")).join(
        per_order, "order_id", "left"
    )
    line_total = F.when(F.coalesce(F.col("_unpriced"), F.lit(0)) > 0, F.lit(None)).otherwise(
        F.coalesce(F.col("_sum"), F.lit(0))
    ).cast("decimal(38,2)")
    out = joined.select("order_id", F.col("header_total").cast("decimal(12,2)").alias("header_total"),
                        line_total.alias("line_total"))
    gap = (F.col("header_total") - F.col("line_total")).cast("decimal(38,2)")
    return out.select("order_id", "header_total", "line_total", gap.alias("gap"), (gap == 0).alias("matches"))


def inventory_levels(product_log: DataFrame, order_item_log: DataFrame, chunk_ms: int = HISTORY_CHUNK_MS) -> DataFrame:
    """Stock of each product after each sale line, never below zero at any step.

    Opening stock is the inventory of the product's first captured row. Sales
    are inserted lines (one per stream offset) in (commit time, offset) order.
    With s_k = opening - (quantities up to k), the floored stock is
    ``s_k - min(0, min over j <= k of s_j)``.

    A best-selling product can own a large share of all lines, so its history
    is not sorted in one task: lines are cut into chunks of commit time, each
    chunk computes its local running sum and running maximum, and a small table
    of chunk totals (one row per product and chunk) supplies each chunk's
    prefix.
    """
    opening = product_log.groupBy(F.col("id").alias("product_id")).agg(
        F.min(F.struct("__source_ts_ms", "__seq", "inventory")).alias("_first")
    ).select("product_id", F.col("_first.inventory").cast("long").alias("opening"))
    sales = (
        order_item_log.where(F.col("__op") == "c")
        .dropDuplicates(["__seq"])
        .select("product_id", F.col("__seq").alias("line_seq"), "__source_ts_ms",
                F.col("quantity").cast("long").alias("qty"))
        .withColumn("chunk", F.floor(F.col("__source_ts_ms") / F.lit(chunk_ms)))
    )
    local = Window.partitionBy("product_id", "chunk").orderBy("__source_ts_ms", "line_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sales = sales.withColumn("c", F.sum("qty").over(local)).withColumn("m", F.max("c").over(local))
    chunks = sales.groupBy("product_id", "chunk").agg(F.sum("qty").alias("total"), F.max("c").alias("peak"))
    earlier = Window.partitionBy("product_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("prefix", F.coalesce(F.sum("total").over(earlier), F.lit(0))).withColumn(
        "prefix_peak_end", F.col("prefix") + F.col("peak")
    ).withColumn("prior_max", F.coalesce(F.max("prefix_peak_end").over(earlier), F.lit(0)))
    joined = sales.join(chunks.select("product_id", "chunk", "prefix", "prior_max"), ["product_id", "chunk"]).join(
        opening, "product_id"
    )
    cumulative = F.col("prefix") + F.col("c")
    running_max = F.greatest(F.col("prior_max"), F.col("prefix") + F.col("m"), F.lit(0))
    stock = F.col("opening") - cumulative - F.least(F.lit(0), F.col("opening") - running_max)
    return joined.select("product_id", "line_seq", stock.cast("long").alias("stock_after"))


def status_transitions(order_log: DataFrame, chunk_ms: int = HISTORY_CHUNK_MS) -> DataFrame:
    """Observed status changes per (from, to) with whether the flow allows them.

    Each order's versions (a redelivered one repeats its status, which is no change) are read in (commit time,
    offset) order; a transition is a version whose status differs from the
    previous one. Versions are windowed per (order, chunk of commit time), and
    the first version of a chunk takes its predecessor from a small table of
    each chunk's last status, so an order with an enormous history is still
    spread over many tasks.
    """
    versions = (
        order_log.select("id", "status", "__source_ts_ms", "__seq")
        .withColumn("chunk", F.floor(F.col("__source_ts_ms") / F.lit(chunk_ms)))
    )
    local = Window.partitionBy("id", "chunk").orderBy("__source_ts_ms", "__seq")
    versions = versions.withColumn("_prev", F.lag("status").over(local))
    chunks = versions.groupBy("id", "chunk").agg(
        F.max_by("status", F.struct("__source_ts_ms", "__seq")).alias("_last")
    )
    previous_chunk = Window.partitionBy("id").orderBy("chunk")
    carried = chunks.withColumn("_carried", F.lag("_last").over(previous_chunk)).select("id", "chunk", "_carried")
    steps = (
        versions.join(carried, ["id", "chunk"])
        .withColumn("from_status", F.coalesce(F.col("_prev"), F.col("_carried")))
        .where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status")))
    )
    allowed = F.lit(False)
    for a, b in ALLOWED_TRANSITIONS:
        allowed = allowed | ((F.col("from_status") == a) & (F.col("to_status") == b))
    return (
        steps.groupBy("from_status", F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
        .withColumn("allowed", allowed)
    )


def apply_repricing(products: DataFrame, factors: DataFrame) -> DataFrame:
    """New price = round half-up(price x factor, 2) for listed products; others keep their price.

    ``products`` is the live, decoded product state; ``factors`` is (product_id, factor).
    A product that is listed more than once takes its highest factor.
    """
    f = factors.groupBy("product_id").agg(F.max("factor").cast("decimal(12,6)").alias("factor"))
    joined = products.select(F.col("id").alias("product_id"), F.col("price").alias("old_price")).join(
        f, "product_id", "left"
    )
    new = F.when(F.col("factor").isNotNull() & F.col("old_price").isNotNull(),
                 F.round(F.col("old_price") * F.col("factor"), 2)).otherwise(F.col("old_price"))
    return joined.select("product_id", F.col("old_price").cast("decimal(10,2)").alias("old_price"),
                         new.cast("decimal(10,2)").alias("new_price"))


# -- entry points over a data folder ------------------------------------------------------


def insert_if_absent_at(spark: SparkSession, base: str) -> DataFrame:
    return email_winners(read_table(spark, base, "customer_log"))


def reconcile_order_totals_at(spark: SparkSession, base: str) -> DataFrame:
    live = read_shop(spark, base).live()
    return reconcile_order_totals(live.orders, live.order_items)


def inventory_levels_at(spark: SparkSession, base: str) -> DataFrame:
    return inventory_levels(read_table(spark, base, "product_log"), read_table(spark, base, "order_item_log"))


def status_transitions_at(spark: SparkSession, base: str) -> DataFrame:
    return status_transitions(read_table(spark, base, "order_log"))


def apply_repricing_at(spark: SparkSession, base: str) -> DataFrame:
    return apply_repricing(read_shop(spark, base).live().products, read_table(spark, base, "price_factors"))
