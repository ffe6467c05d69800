"""Session settings for running the jobs on large inputs.

The library never changes a session's settings by itself; these are the
values it is designed around, for a caller to apply when building a session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from runtime sizes (broadcasting small filtered
# sides), splits skewed shuffle partitions and merges small ones; shuffle output is
# sized by bytes rather than by a fixed partition count.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def with_recommended_settings(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_SETTINGS` (and an initial shuffle width) to a session builder."""
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(shuffle_partitions))
    return builder
