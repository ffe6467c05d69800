"""How the order backlog developed: orders per region and status at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table


def order_status_history(order_log: DataFrame) -> DataFrame:
    """Orders per (day, region, status) at the end of each UTC day of the log.

    An order's last version of a day holds from that day to its next one. Each such interval adds one order
    on its first day and takes it away on the day it ends, so no order is repeated for the days in between;
    the sums of these steps are then added up over time. Days without a step keep the count before. Changes
    count on the day they were committed, however late they arrive.
    """
    day = F.to_date(F.timestamp_millis("__source_ts_ms"))
    version = F.struct("__source_ts_ms", "__seq", "region", "status", (F.col("__deleted") == "false").alias("live"))
    daily = order_log.groupBy("id", F.unix_date(day).alias("day")).agg(F.max(version).alias("version"))
    ends = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    intervals = daily.withColumn("end", ends).where("version.live").select("day", "end", "version.region", "version.status")
    steps = intervals.select(
        "region", "status", F.inline(F.array(
            F.struct(F.col("day").alias("day"), F.lit(1).alias("step")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("step"))
        ))
    )
    changes = steps.where("day IS NOT NULL").groupBy("region", "status", "day").agg(F.sum("step").alias("change"))
    over_time = Window.partitionBy("region", "status").orderBy("day")
    last = order_log.agg(F.unix_date(F.max(day)).alias("last_day"))
    counts = changes.select(
        "region", "status", "day", F.sum("change").over(over_time).alias("orders"), F.lead("day").over(over_time).alias("next")
    ).where("orders > 0").crossJoin(F.broadcast(last))
    until = F.coalesce(F.col("next") - 1, F.col("last_day"))
    return counts.select(F.explode(F.sequence("day", until)).alias("day"), "region", "status", "orders").select(
        F.date_from_unix_date("day").alias("day"), "region", "status", "orders"
    )


def order_status_history_at(spark: SparkSession, base: str) -> DataFrame:
    return order_status_history(read_table(spark, base, "order_log"))
