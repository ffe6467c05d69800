"""Keep the current state of the shop tables up to date from their change topics.

Each topic carries the row images of one table as flat JSON. The job starts from the tables as
they are, then applies what arrives: the highest commit time wins, at the same commit time a
record beats what the table started with, and a later record an earlier one. Deleted rows keep
their marker, so a late update cannot bring them back.

Every micro-batch has two outputs, each in a folder of its own that a replay replaces: the newest
version of every row it touches, per table, and the records that were rejected, with the
reason. So a stop at any point loses and repeats nothing, and a batch costs as much as it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.state import latest_rows
from tidemark.plans.shop import DECODERS, LOG_OF, state_of
from tidemark.sources.tables import read_if_exists, read_table, table_path
from tidemark.sources.workspace import new_run_dir
from tidemark.streaming.batch_table import BatchTable
from tidemark.streaming.shop_state import drain, read_stream, stream_path

# Fields of the row images. Only ids and commit times must be whole numbers; what else does not decode is null.
TEXT_FIELDS = (
    "__op", "__deleted", "email", "name", "region", "country", "sku", "category", "price", "inventory", "customer_id",
    "status", "total", "order_id", "product_id", "quantity", "unit_price", "created_at", "updated_at",
)
CAST_FIELDS = {"inventory": "int", "quantity": "int", "customer_id": "long", "order_id": "long", "product_id": "long"}
ROW_IMAGE = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("id", "__source_ts_ms")]
    + [T.StructField(name, T.StringType()) for name in (*TEXT_FIELDS, "_broken")]
)
RECORD = ("topic", "kafka_partition", "kafka_offset", "record_key", "record_value", "record_ts")
AMOUNTS = {"customers": None, "products": "price", "orders": "total", "order_items": "unit_price"}


def read_images(records: DataFrame) -> DataFrame:
    """Topic records with their ``table_name``, the parsed ``image`` and, if they are rejected, the ``reason``.

    Records without a value (tombstones) are left out.
    """
    image = F.from_json("record_value", ROW_IMAGE, {"columnNameOfCorruptRecord": "_broken"})
    parsed = records.where("record_value IS NOT NULL").select(
        *RECORD, F.substring_index("topic", ".", -1).alias("table_name"), image.alias("image")
    )
    whole = F.col("record_value").rlike(r"(?s)^\s*\{.*\}\s*$") & F.col("image._broken").isNull()
    reason = (
        F.when(~F.coalesce(F.col("table_name").isin(*DECODERS), F.lit(False)), "unknown table")
        .when(F.get_json_object("record_value", "$").isNull() | ~F.coalesce(whole, F.lit(False)), "no complete JSON object with whole numbers")
        .when(F.col("image.id").isNull(), "no id")
        .when(F.col("image.__source_ts_ms").isNull(), "no commit time")
    )
    return parsed.withColumn("reason", reason)


def decode_images(images: DataFrame, table: str) -> DataFrame:
    """The accepted images of one table with the columns of its current state."""
    rows = images.where((F.col("table_name") == table) & F.col("reason").isNull()).select(
        "image.*", F.col("kafka_offset").alias("__seq")
    )
    typed = rows.withColumns({name: F.col(name).try_cast(kind) for name, kind in CAST_FIELDS.items()})
    return DECODERS[table](typed).withColumn("from_topic", F.lit(True)).withColumn(
        "deleted", F.coalesce("deleted", F.lit(False))
    )


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row per id: by commit time, then records before started rows, then the later one."""
    ordered = rows.withColumn("_order", F.struct("from_topic", "version_seq"))
    return latest_rows(ordered, ["id"], "version_ts_ms", "_order").drop("_order")


class TopicStateJob:
    """The state of the four shop tables under ``root``, and the stream that changes it."""

    def __init__(self, spark: SparkSession, root: str, start: dict[str, DataFrame]) -> None:
        """``start`` has the current rows of each table, delete markers included; only the first run reads them."""
        self.spark, self.root = spark, root
        rows = {name: table.withColumn("from_topic", F.lit(False)) for name, table in start.items()}
        self.tables = {
            name: BatchTable(spark, f"{root}/{name}", table.schema.toDDL().replace(" NOT NULL", ""), newest_rows)
            for name, table in rows.items()
        }
        if read_if_exists(spark, f"{root}/started", "tables string") is None:
            for name, table in rows.items():
                self.tables[name].start(table)
            spark.createDataFrame([(",".join(rows),)], "tables string").write.parquet(f"{root}/started")

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Write what one micro-batch changes, and what it rejects."""
        images = read_images(records).persist()
        try:
            rejected = images.where("reason IS NOT NULL").select(*RECORD, "reason")
            rejected.write.mode("overwrite").parquet(f"{self.root}/rejected/batch={batch_id}")
            for name, table in self.tables.items():
                table.write(newest_rows(decode_images(images, name)), batch_id)
        finally:
            images.unpersist()

    def run(self, records: DataFrame) -> None:
        """Apply all records that arrived since the last run, then stop."""
        drain(records.writeStream.foreachBatch(self.apply), f"{self.root}/checkpoint")

    def rejected(self) -> DataFrame:
        """Rejected records with the reason; records that arrived twice are listed once."""
        schema = "topic string, kafka_partition int, kafka_offset long, record_key string, record_value string, record_ts timestamp, reason string"
        found = read_if_exists(self.spark, f"{self.root}/rejected", schema)
        found = self.spark.createDataFrame([], schema) if found is None else found.drop("batch")
        return found.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])

    def summary(self) -> DataFrame:
        """Every row of the four tables: its version, whether it is deleted, order status and amount."""
        parts = []
        for name, table in self.tables.items():
            amount = F.col(AMOUNTS[name]) if AMOUNTS[name] else F.lit(None)
            status: Column = F.col("status") if name == "orders" else F.lit(None)
            parts.append(table.read().select(
                F.lit(name).alias("table_name"), "id", "deleted", "version_ts_ms", "from_topic",
                status.cast("string").alias("status"), amount.cast("decimal(12,2)").alias("amount"),
            ))
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole


def land_topic_changes(spark: SparkSession, start: dict[str, DataFrame], source: str, root: str,
                       max_files: int | None = None) -> TopicStateJob:
    """Bring the state under ``root`` up to date with the topic records at ``source``."""
    job = TopicStateJob(spark, root, start)
    job.run(read_stream(spark, source, max_files))
    return job


# -- entry points over a data folder ------------------------------------------------------


def land_topic_changes_at(spark: SparkSession, base: str) -> DataFrame:
    start = {name: state_of(read_table(spark, base, log), name) for name, log in LOG_OF.items()}
    source = stream_path(table_path(base, "topic_records"))
    return land_topic_changes(spark, start, source, new_run_dir(spark, "topic_state")).summary()
