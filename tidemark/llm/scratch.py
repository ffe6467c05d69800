"""Intermediate results, written once to the cluster's shared folder and read back."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.workspace import new_run_dir


class Scratch:
    """A new folder for one run of a job.

    A table read back has a short plan and no inferred constraints, which would
    grow with every round of an iterative job, and it survives lost executors.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.folder, self.numbers = spark, new_run_dir(spark, job), count(1)

    def save(self, table: DataFrame, compression: str | None = None) -> DataFrame:
        path = f"{self.folder}/{next(self.numbers)}"
        table.write.parquet(path, compression=compression)
        return self.spark.read.schema(table.schema).parquet(path)
