"""Streaming jobs over the order change stream: current orders and live order metrics.

Both remember what they know of each order, along with the stream's progress:

* the order state keeps the highest (commit time, offset) per order in Spark's state store,
  so a late older version never replaces a newer one, a redelivered row changes nothing, and
  a deleted order keeps its marker, which a late update cannot revive;
* the metrics keep a table of what each order last added to its (time bucket, region).
  A newer version takes that back and adds the order's new contribution. Each micro-batch is one
  join with that table, so no order is handled on its own.

Each micro-batch writes only what it changed. Stops, restarts and replayed batches
give the result of one undisturbed run, for any split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter

from tidemark.functions import bucket_start, clamp
from tidemark.operators.state import latest_rows
from tidemark.plans.shop import decode_orders
from tidemark.sources.tables import table_path
from tidemark.sources.workspace import new_run_dir
from tidemark.streaming.batch_table import BatchTable

ORDER_COLUMNS = (
    "id long, version_ts_ms long, version_seq long, customer_id long, status string, total decimal(12,2), "
    "region string, created_at timestamp, deleted boolean"
)
CONTRIBUTION = "bucket long, region string, orders long, cents long"
# The newest version of an order with what it adds, and what the version before it added.
ORDER_SHARE = f"id long, version struct<ts: long, seq: long>, added struct<{CONTRIBUTION}>, taken_back struct<{CONTRIBUTION}>"


def stream_path(path: str) -> str:
    """A glob matching exactly ``path``, so a file stream can read a single table file or folder."""
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The Parquet files under ``path`` as a stream, at most ``max_files`` in a micro-batch."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(path)


def order_table(spark: SparkSession, root: str) -> BatchTable:
    """Newest version of every order, delete markers included."""
    return BatchTable(spark, root, ORDER_COLUMNS, lambda rows: latest_rows(rows, ["id"], "version_ts_ms", "version_seq"))


def metric_table(spark: SparkSession, root: str) -> BatchTable:
    """Order count and revenue in cents per (bucket, region), added up over all changes."""

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("bucket", "region").agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))

    return BatchTable(spark, root, CONTRIBUTION, add_up)


def keep_order_state(order_log: DataFrame, table: BatchTable) -> DataStreamWriter:
    """A stream that writes the newest version of each order that a micro-batch touches."""
    version = F.struct(
        "version_ts_ms", "version_seq", "customer_id", "status", "total", "region", "created_at", "deleted"
    )
    newest = decode_orders(order_log).groupBy("id").agg(F.max(version).alias("newest")).select("id", "newest.*")
    return newest.writeStream.outputMode("update").foreachBatch(table.write)


def share_table(spark: SparkSession, root: str) -> BatchTable:
    """What the newest version of every order adds to the metrics."""
    return BatchTable(spark, root, ORDER_SHARE, _newest_shares)


def _newest_shares(shares: DataFrame) -> DataFrame:
    others = [F.col(f"newest.{name}").alias(name) for name in ("version", "added", "taken_back")]
    return shares.groupBy("id").agg(F.max(F.struct("version", "added", "taken_back")).alias("newest")).select("id", *others)


def order_shares(order_log: DataFrame, seconds: int) -> DataFrame:
    """What the newest version of each order in the log adds to which (bucket, region)."""
    counted = ~F.col("deleted") & F.col("created_at").isNotNull()
    added = F.struct(
        F.coalesce(bucket_start("created_at", seconds).cast("long"), F.lit(0)).alias("bucket"), "region",
        F.when(counted, 1).otherwise(0).cast("long").alias("orders"),
        F.when(counted, F.coalesce((F.col("total") * 100).cast("long"), F.lit(0))).otherwise(0).alias("cents"),
    )
    return _newest_shares(decode_orders(order_log).select(
        "id", F.struct(F.col("version_ts_ms").alias("ts"), F.col("version_seq").alias("seq")).alias("version"),
        added.alias("added"), F.lit(None).cast(f"struct<{CONTRIBUTION}>").alias("taken_back"),
    ))


def keep_order_metrics(order_log: DataFrame, shares: BatchTable, table: BatchTable,
                       bucket_seconds: int = 60) -> DataStreamWriter:
    """A stream that writes by how much a micro-batch changes each (bucket, region)."""
    seconds = clamp(bucket_seconds, 60, 10, 3600)

    def write(rows: DataFrame, batch_id: int) -> None:
        newest = order_shares(rows, seconds)
        if batch_id:
            known = shares.read(before=batch_id, own=False).select(
                F.col("id").alias("known_id"), F.col("version").alias("known_version"), F.col("added").alias("known_added")
            )
            newer = F.col("known_version").isNull() | (F.col("version") > F.col("known_version"))
            newest = newest.join(known, F.col("id").eqNullSafe(F.col("known_id")), "left").where(newer).select(
                "id", "version", "added", F.col("known_added").alias("taken_back")
            )
        shares.write(newest, batch_id)
        written = shares.added_by(batch_id)
        less = written.where("taken_back IS NOT NULL").select("taken_back.*").withColumns(
            {"orders": -F.col("orders"), "cents": -F.col("cents")}
        )
        table.write(table.reduce(written.select("added.*").unionByName(less)), batch_id)

    return order_log.writeStream.foreachBatch(write)


def live_orders(table: BatchTable) -> DataFrame:
    """Orders whose newest version is not a delete."""
    return table.read().where(~F.col("deleted")).select(
        "id", "customer_id", "status", "total", "region", "created_at", "version_ts_ms", "version_seq"
    )


def order_metrics(table: BatchTable) -> DataFrame:
    """Orders and header revenue per (bucket, region); empty buckets are absent."""
    revenue = (F.col("cents").cast("decimal(20,0)") / 100).cast("double")
    return table.read().where(F.col("orders") > 0).select(
        F.timestamp_seconds("bucket").alias("bucket_at"), "region", "orders", revenue.alias("revenue_eur")
    )


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all that has arrived since the last run, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run_order_state(spark: SparkSession, source: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Bring the order state under ``work_dir`` up to date with the log at ``source``; the live orders."""
    table = order_table(spark, f"{work_dir}/orders")
    drain(keep_order_state(read_stream(spark, source, max_files), table), f"{work_dir}/orders_checkpoint")
    return live_orders(table)


def run_order_metrics(spark: SparkSession, source: str, work_dir: str, bucket_seconds: int = 60,
                      max_files: int | None = None) -> DataFrame:
    """Bring the metrics under ``work_dir`` up to date with the log at ``source``; orders per (bucket, region)."""
    root = f"{work_dir}/order_metrics"
    shares, table = share_table(spark, f"{root}/orders"), metric_table(spark, f"{root}/sums")
    drain(keep_order_metrics(read_stream(spark, source, max_files), shares, table, bucket_seconds), f"{root}/checkpoint")
    return order_metrics(table)


# -- entry points over a data folder ------------------------------------------------------


def stream_shop_state_at(spark: SparkSession, base: str) -> DataFrame:
    return run_order_state(spark, stream_path(table_path(base, "order_log")), new_run_dir(spark, "order_state"))


def stream_order_metrics_at(spark: SparkSession, base: str) -> DataFrame:
    return run_order_metrics(spark, stream_path(table_path(base, "order_log")), new_run_dir(spark, "order_metrics"))
