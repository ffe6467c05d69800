"""Carry source changes into the warehouse in two hops: source topics, staging replica, warehouse replica.

Both hops are streams that append files, and the second reads what the first wrote. Spark's file
sink records which files belong to finished batches, and its file source reads only those. So
each change reaches the warehouse exactly once, wherever either hop stops, and the hops may
also run side by side.

A replica has one row per change and no key: nothing is overwritten. Rows keep their image as it was
sent, with the schema it came with. A column that a topic gains later is therefore in both
replicas from its first value on, without a change to the running streams; :func:`replica_table`
gives a table with every column that any of its rows has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter

from tidemark.sources.records import (
    PRIMARY_KEYS,
    RECORD_ID,
    SOURCE_CONNECTOR,
    SOURCE_PREFIX,
    carried_schemas,
    connect_decimal,
    typed_image,
    union_image_fields,
    unwrap,
)
from tidemark.sources.tables import read_if_exists, table_path
from tidemark.sources.workspace import new_run_dir
from tidemark.streaming.shop_state import drain, read_stream, stream_path

REPLICA = (
    "topic string, kafka_partition int, kafka_offset long, op string, source_ts_ms long, deleted string, "
    "image_json string, value_schema string, table_name string"
)
MONEY_FIELDS = {"orders": "total_amount", "products": "unit_price", "order_items": "unit_price"}


def staged_changes(records: DataFrame, connector: str = SOURCE_CONNECTOR, repeats_within: str | None = None) -> DataFrame:
    """The changes of the source topics, one row per physical record; values that do not parse are dropped.

    The stream remembers every record it has seen. With ``repeats_within`` (such as "7 days") it remembers
    only those of that time; a record that arrives later than that is then dropped.
    """
    seen = records.where(
        (F.col("connector") == connector) & F.col("topic").startswith(SOURCE_PREFIX) & F.col("record_value").isNotNull()
    )
    if repeats_within:
        seen = seen.withWatermark("record_ts", repeats_within)
    once = seen.dropDuplicates([*RECORD_ID, "record_ts"] if repeats_within else list(RECORD_ID))
    table = F.substring(F.col("topic"), len(SOURCE_PREFIX) + 1, 1000)
    return unwrap(once).where("op IS NOT NULL AND image_json IS NOT NULL").withColumn("table_name", table).select(
        *[column.split()[0] for column in REPLICA.split(", ")]
    )


def append_to(changes: DataFrame, folder: str) -> DataStreamWriter:
    """A stream that appends changes to the replica in ``folder``, one sub-folder per table."""
    return changes.writeStream.format("parquet").outputMode("append").partitionBy("table_name").option("path", folder)


def feed_warehouse(records: DataFrame, root: str) -> None:
    """Append what has arrived to the staging replica, then what is new there to the warehouse replica."""
    stage_changes(records, root)
    load_warehouse(records.sparkSession, root)


def stage_changes(records: DataFrame, root: str) -> None:
    drain(append_to(staged_changes(records), f"{root}/staging"), f"{root}/staging_checkpoint")


def load_warehouse(spark: SparkSession, root: str) -> None:
    """The second hop. It reads the staging replica alone; without one there is nothing to do."""
    if read_if_exists(spark, f"{root}/staging", REPLICA) is not None:
        staged = spark.readStream.schema(REPLICA).parquet(f"{root}/staging")
        drain(append_to(staged, f"{root}/warehouse"), f"{root}/warehouse_checkpoint")


def read_replica(spark: SparkSession, root: str, replica: str = "warehouse") -> DataFrame:
    """All rows of a replica (``staging`` or ``warehouse``) as they were sent."""
    found = read_if_exists(spark, f"{root}/{replica}", REPLICA)
    return spark.createDataFrame([], REPLICA) if found is None else found


def replica_table(replica: DataFrame, table: str) -> DataFrame:
    """The rows of one table with typed columns: all that any of its schemas names, null in rows without them."""
    rows = replica.where(F.col("table_name") == table)
    fields = union_image_fields(carried_schemas(rows))
    capture = [*RECORD_ID, "op", "source_ts_ms", "deleted"]
    return rows.select(typed_image(F.col("image_json"), fields).alias("_row"), *capture).select("_row.*", *capture)


def versions_per_key(replica: DataFrame) -> DataFrame:
    """Per row of the source: how many versions the replica has, and kind, time and amount of the newest."""

    def field_of(fields: dict[str, str]):
        value = F.lit(None).cast("string")
        for table, field in fields.items():
            value = F.when(F.col("table_name") == table, F.get_json_object("image_json", f"$.{field}")).otherwise(value)
        return value

    keyed = replica.select(
        "table_name", field_of(PRIMARY_KEYS).cast("long").alias("key_id"), "op", "source_ts_ms", "kafka_offset",
        field_of(MONEY_FIELDS).alias("money"),
    )
    counts = keyed.groupBy("table_name", "key_id").agg(
        F.count(F.lit(1)).alias("versions"), F.max(F.struct("source_ts_ms", "kafka_offset", "op", "money")).alias("last")
    )
    return counts.select(
        "table_name", "key_id", "versions", F.col("last.op").alias("last_op"), F.col("last.source_ts_ms").alias("last_ts_ms"),
        connect_decimal(F.col("last.money"), 2).alias("amount"),
    )


# -- entry points over a data folder ------------------------------------------------------


def feed_warehouse_replica_at(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "warehouse_feed")
    feed_warehouse(read_stream(spark, stream_path(table_path(base, "cdc_records"))), root)
    return versions_per_key(read_replica(spark, root))
