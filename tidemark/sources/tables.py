"""Reading the landed tables of a data folder.

Every table is a Parquet file or directory named ``<table>.parquet`` under one
base folder. Readers return lazy DataFrames; column pruning and filters are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHOP_LOGS = ("customer_log", "product_log", "order_log", "order_item_log")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(base, name))


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, None if there is no such folder; any other error is raised.

    Without a schema the table has every column that any of its files has.
    """
    reader = spark.read.schema(schema) if schema else spark.read.option("mergeSchema", "true")
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_tables(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}
