"""Lineage events emitted as connector records stream in, once per (connector, topic).

Each micro-batch keeps the records that have a topic and a schema, takes the
first one per (connector, topic) by (partition, offset), and drops the pairs
already reported in earlier batches (a left anti join against the table of
seen pairs). Events for the new pairs are built exactly as in the batch job
and written with the pairs, both into folders named after the batch. A replayed
batch rewrites its own folders; the anti join ignores them, so a pair is
reported once however the stream is split or restarted.

The records themselves are only read: a failure here cannot alter or stop the
data path, which runs as its own query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.lineage import first_schema_per_topic, lineage_events, resolve_datasets, schema_fields
from tidemark.sources.tables import read_if_exists, read_table, table_path
from tidemark.sources.workspace import new_run_dir
from tidemark.streaming.shop_state import stream_path

PAIR = ("connector", "topic")


class LineageStreamJob:
    def __init__(self, spark: SparkSession, root: str, connectors: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.connectors = connectors

    def _seen(self, batch_id: int) -> DataFrame | None:
        seen = read_if_exists(self.spark, f"{self.root}/seen", "connector string, topic string")
        return None if seen is None else seen.where(F.col("batch") != batch_id).select(*PAIR)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        first = first_schema_per_topic(batch)
        seen = self._seen(batch_id)
        if seen is not None:
            first = first.join(seen, list(PAIR), "left_anti")
        first = first.persist()
        try:
            events = lineage_events(first, resolve_datasets(first, self.connectors), schema_fields(first))
            events.write.mode("overwrite").parquet(f"{self.root}/events/batch={batch_id}")
            first.select(*PAIR).write.mode("overwrite").parquet(f"{self.root}/seen/batch={batch_id}")
        finally:
            first.unpersist()

    def run(self, source: DataFrame, checkpoint: str):
        return (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def events(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/events").drop("batch")


def run_lineage_stream(spark: SparkSession, source_path: str, connectors: DataFrame, work_dir: str,
                       max_files: int | None = None) -> LineageStreamJob:
    """Drain the records at ``source_path`` and report lineage for every new (connector, topic)."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    job = LineageStreamJob(spark, f"{work_dir}/lineage", connectors)
    job.run(reader.parquet(source_path), f"{work_dir}/checkpoint").awaitTermination()
    return job


def stream_lineage_events_at(spark: SparkSession, base: str) -> DataFrame:
    job = run_lineage_stream(
        spark, stream_path(table_path(base, "cdc_records")), read_table(spark, base, "connectors"),
        new_run_dir(spark, "lineage_stream"),
    )
    return job.events().drop("event_json")
