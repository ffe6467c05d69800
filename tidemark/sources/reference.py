"""The campaign reference table: small, slow-changing, read directly (never through a change log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

# Declared types of the campaign table, in column order.
CAMPAIGN_TYPES = (
    ("id", "bigint"),
    ("name", "string"),
    ("region", "string"),
    ("country", "string"),
    ("channel", "string"),
    ("start_date", "date"),
    ("end_date", "date"),
    ("discount_pct", "decimal(5,2)"),
    ("budget_eur", "decimal(12,2)"),
    ("target_revenue_eur", "decimal(12,2)"),
    ("status", "string"),
    ("description", "string"),
)


def typed_campaigns(raw: DataFrame) -> DataFrame:
    """Every campaign row with the declared column types; nothing is filtered out."""
    return raw.select(*(F.col(c).cast(t).alias(c) for c, t in CAMPAIGN_TYPES))


def read_campaigns(spark: SparkSession, base: str) -> DataFrame:
    return typed_campaigns(read_table(spark, base, "campaigns"))


def read_reference_table_at(spark: SparkSession, base: str) -> DataFrame:
    return read_campaigns(spark, base)
