"""Insert-only replicas of the change topics, in batch and as a stream.

Each change record becomes its flat row image (after, or before for a delete)
plus op, source time and delete flag, and is appended to the replica table of
its topic's target name. There is no key: an update adds a row. Columns are
typed from the Connect schemas the records carry, and a column that appears in
a later schema is simply added; older files read it as NULL (``mergeSchema``).

Every write goes to a folder named after its batch, replacing only that
folder, and rows whose (topic, partition, offset) are already in the replica
are left out. A replayed batch therefore rewrites its own output and never
appends a record twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.records import (
    PRIMARY_KEYS,
    RECORD_ID,
    SOURCE_CONNECTOR,
    carried_schemas,
    distinct_records,
    route_topic,
    typed_image,
    union_image_fields,
    unwrap,
)
from tidemark.sources.tables import read_if_exists, table_path
from tidemark.sources.workspace import new_run_dir
from tidemark.streaming.shop_state import stream_path

REPLICAS = ("staging", "search")
META = ("topic", "kafka_partition", "kafka_offset", "op", "source_ts_ms", "deleted")


def change_rows(records: DataFrame, regex: str, replacement: str = "$1") -> DataFrame:
    """One row per physical record (tombstones dropped) with its image and routed target table."""
    return unwrap(distinct_records(records)).withColumn("target", route_topic(F.col("topic"), regex, replacement))


def _existing(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    known = read_if_exists(spark, path, "topic string, kafka_partition int, kafka_offset long")
    return None if known is None else known.where(F.col("batch") != batch_id).select(*RECORD_ID)


def append_changes(spark: SparkSession, rows: DataFrame, root: str, batch_id: int) -> list[str]:
    """Append the change rows of one batch to ``root/<target>``; returns the targets written.

    Targets and schema versions are collected to the driver: a handful of
    table names and schema strings per batch.
    """
    targets = [r.target for r in rows.select("target").distinct().collect()]
    for target in targets:
        part = rows.where(F.col("target") == target)
        fields = union_image_fields(carried_schemas(part))
        typed = part.select(typed_image(F.col("image_json"), fields).alias("_row"), *META).select("_row.*", *META)
        path = f"{root}/{target}"
        seen = _existing(spark, path, batch_id)
        if seen is not None:
            # Only offsets at or above the batch's lowest of a topic partition can repeat one of its records;
            # the bounds reach the Parquet scan, so older row groups of the replica are skipped.
            lows = part.groupBy("topic", "kafka_partition").agg(F.min("kafka_offset").alias("low")).collect()
            seen = seen.where(reduce(or_, (
                (F.col("topic") == r.topic) & (F.col("kafka_partition") == r.kafka_partition) & (F.col("kafka_offset") >= r.low)
                for r in lows
            )))
            typed = typed.join(seen, list(RECORD_ID), "left_anti")
        typed.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return targets


def read_replica(spark: SparkSession, root: str, target: str) -> DataFrame:
    """A replica table with every column any of its files has (older rows read new ones as NULL)."""
    return spark.read.option("mergeSchema", "true").parquet(f"{root}/{target}")


def append_replica(
    spark: SparkSession, records: DataFrame, root: str, connector: str = "warehouse-sink",
    prefix_regex: str = r"staging\.public\.(.*)", batch_id: int = 0,
) -> DataFrame:
    """Append the second-hop topics seen by ``connector`` to one replica table per target.

    Returns one row per appended record: target, partition, offset, op, delete
    flag and the image's primary key. Without a matching record there are none.
    """
    seen = records.where((F.col("connector") == connector) & F.col("topic").rlike(f"^(?:{prefix_regex})$"))
    rows = change_rows(seen, prefix_regex).persist()
    try:
        targets = append_changes(spark, rows, root, batch_id)
    finally:
        rows.unpersist()
    out = spark.createDataFrame(
        [], "target string, kafka_partition int, kafka_offset long, op string, deleted string, key_id long"
    )
    for t in targets:
        key = PRIMARY_KEYS.get(t)
        df = read_replica(spark, root, t).select(
            F.lit(t).alias("target"), "kafka_partition", "kafka_offset", "op", "deleted",
            (F.col(key).cast("long") if key else F.lit(None).cast("long")).alias("key_id"),
        )
        out = out.unionByName(df)
    return out


class ReplicaStreamJob:
    """Fan the capture topics out to the staging and search replicas, batch by batch."""

    def __init__(self, spark: SparkSession, root: str, regex: str = r"shopdb\.public\.(.*)"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.regex = regex

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = change_rows(batch, self.regex).persist()
        try:
            for replica in REPLICAS:
                append_changes(self.spark, rows, f"{self.root}/{replica}", batch_id)
        finally:
            rows.unpersist()

    def run(self, source: DataFrame, checkpoint: str):
        return (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def summary(self, tables: Sequence[str]) -> DataFrame:
        """Per (replica, table): change rows appended and distinct primary keys."""
        out = self.spark.createDataFrame([], "replica string, table_name string, rows long, keys long")
        for replica in REPLICAS:
            for t in tables:
                df = read_if_exists(self.spark, f"{self.root}/{replica}/{t}")
                if df is None:
                    continue
                key = PRIMARY_KEYS[t]
                row = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")).select(
                    F.lit(replica).alias("replica"), F.lit(t).alias("table_name"), "rows", "keys"
                )
                out = out.unionByName(row)
        return out


def run_replica_stream(spark: SparkSession, source_path: str, work_dir: str, connector: str = SOURCE_CONNECTOR,
                       max_files: int | None = None) -> ReplicaStreamJob:
    """Drain the connector records at ``source_path`` into the replicas under ``work_dir``."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    source = reader.parquet(source_path).where(
        (F.col("connector") == connector) & F.col("topic").startswith("shopdb.public.")
    )
    job = ReplicaStreamJob(spark, f"{work_dir}/replicas")
    job.run(source, f"{work_dir}/checkpoint").awaitTermination()
    return job


# -- entry points over a data folder ------------------------------------------------------


def append_replica_at(spark: SparkSession, base: str) -> DataFrame:
    from tidemark.sources.records import read_records

    return append_replica(spark, read_records(spark, base), new_run_dir(spark, "append_replica"))


def stream_replicas_at(spark: SparkSession, base: str) -> DataFrame:
    job = run_replica_stream(spark, stream_path(table_path(base, "cdc_records")), new_run_dir(spark, "replicas"))
    return job.summary(list(PRIMARY_KEYS))
