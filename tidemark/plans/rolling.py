"""Daily history of orders, revenue and exact distinct customers per region over rolling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import round_money
from tidemark.operators.state import latest_rows
from tidemark.plans.shop import decode_orders
from tidemark.sources.tables import read_table
from tidemark.sources.workspace import new_run_dir
from tidemark.streaming.batch_table import BatchTable

WINDOW_DAYS = (1, 7, 30, 90)
VERSION = ["version_ts_ms", "version_seq"]
ORDERS = "id long, version_ts_ms long, version_seq long, deleted boolean, region string, customer_id long, day int, total decimal(12,2)"
VISIT = ["region", "customer_id", "day"]
VISITS = "region string, customer_id long, day int, orders long, priced long, revenue decimal(38,2)"


def _add_up(visits: DataFrame) -> DataFrame:
    """One row per region, customer and day; additions and withdrawals cancel out."""
    sums = visits.groupBy(*VISIT).agg(
        F.sum("orders").alias("orders"), F.sum("priced").alias("priced"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    return sums.where("orders <> 0 OR priced <> 0 OR revenue <> 0")


def _newest(orders: DataFrame) -> DataFrame:
    return latest_rows(orders, version=VERSION[0], seq=VERSION[1])


def rolling_figures(visits: DataFrame) -> DataFrame:
    """Figures of every day and window from what each customer ordered per region and day.

    What was ordered on a day enters each window on that day and leaves it when the window has passed. A customer
    leaves on the day of their next order, if that comes first, and enters again with it, so each counts once. The
    sums of these steps, a few per day and region, are then added up over time. Region null stands for all regions.
    """
    # A row without a region belongs to the total only.
    regions = F.explode(F.array_distinct(F.array("region", F.lit(None)))).alias("region")
    visits = _add_up(visits.select(regions, *(c for c in visits.columns if c != "region")))
    following = F.lead("day").over(Window.partitionBy("region", "customer_id").orderBy("day"))
    span = F.explode(F.array(*map(F.lit, WINDOW_DAYS))).alias("window_days")
    spans = visits.withColumn("next", following).select("*", span, F.col("customer_id").isNotNull().cast("int").alias("known"))
    end = F.col("day") + F.col("window_days")

    def step(day, sign: int, figures: bool, customers: bool):
        amounts = [F.col(c) * sign if figures else F.lit(0).cast("long") for c in ("orders", "priced")]
        revenue = (F.col("revenue") * sign if figures else F.lit(0)).cast("decimal(38,2)")
        seen = F.col("known") * sign if customers else F.lit(0)
        return F.struct(
            day.alias("day"), amounts[0].alias("orders"), amounts[1].alias("priced"), revenue.alias("revenue"), seen.alias("customers")
        )

    steps = F.array(step(F.col("day"), 1, True, True), step(end, -1, True, False), step(F.least("next", end), -1, False, True))
    key, sums = ["region", "window_days"], ["orders", "priced", "revenue", "customers"]
    changes = spans.select(*key, F.inline(steps)).groupBy(*key, "day").agg(*(F.sum(c).alias(c) for c in sums))
    over_time = Window.partitionBy(*key).orderBy("day")
    running = changes.select(*key, "day", F.lead("day").over(over_time).alias("next"), *(F.sum(c).over(over_time).alias(c) for c in sums))
    last = visits.agg(F.max("day").alias("last_day"))
    held = running.where("orders > 0").crossJoin(F.broadcast(last)).where("day <= last_day")
    until = F.least(F.col("next") - 1, "last_day")
    return held.withColumn("day", F.explode(F.sequence("day", until))).select(
        F.date_from_unix_date("day").alias("day"), "region", "window_days", "orders",
        F.when(F.col("priced") > 0, round_money("revenue")).alias("revenue_eur"), F.col("customers").alias("unique_customers"),
    )


class RegionHistory:
    """Stored order versions and daily figures under ``root``, which each run extends.

    A run adds only the orders that it was given and the figures that they change: an order's old contribution is
    taken back, on whatever day it was, and its new one added. Rows given again, or late, change nothing. Runs follow
    one another; a run that failed half-way is made good by giving the same rows again.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.orders = BatchTable(spark, f"{root}/orders", ORDERS, _newest)
        self.visits = BatchTable(spark, f"{root}/visits", VISITS, _add_up)

    def update(self, order_log: DataFrame) -> None:
        """Take in new rows of the order log."""
        decoded = decode_orders(latest_rows(order_log)).withColumn("day", F.unix_date("created_date"))
        new = decoded.select(*self.orders.read().columns)
        old = self.orders.read().join(new.select("id"), "id", "left_semi")
        merged = _newest(old.unionByName(new))
        signed = merged.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
        counted = signed.where("NOT deleted AND day IS NOT NULL").select(
            *VISIT, F.col("sign").cast("long").alias("orders"), (F.col("total").isNotNull().cast("long") * F.col("sign")).alias("priced"),
            (F.coalesce("total", F.lit(0)) * F.col("sign")).cast("decimal(38,2)").alias("revenue"),
        )
        # The orders come last: until they are written, the next run takes this one's place.
        batch = self.orders.next_batch()
        self.visits.write(_add_up(counted), batch)
        self.orders.write(merged, batch)

    def figures(self) -> DataFrame:
        return rolling_figures(self.visits.read())


def rolling_region_figures_at(spark: SparkSession, base: str) -> DataFrame:
    history = RegionHistory(spark, new_run_dir(spark, "region_history"))
    history.update(read_table(spark, base, "order_log"))
    return history.figures()
