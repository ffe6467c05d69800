"""A table that a stream's micro-batches add rows to, one folder for each batch.

A batch that is replayed after a failure replaces its own folder, so its rows
count once. What a batch writes depends on that batch alone. Now and then the
rows so far are reduced (to the newest version of a key, or to sums) and kept as
one merged folder, so readers need only that one and the batches after it. A table
may start with the rows of an existing one, which count as merged before the first batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_if_exists

MERGE_EVERY = 100
START = -1


class BatchTable:
    """Rows of ``schema`` under ``root``; ``reduce`` keeps what readers need of them."""

    def __init__(self, spark: SparkSession, root: str, schema: str, reduce: Callable[[DataFrame], DataFrame]) -> None:
        self.spark, self.root, self.schema, self.reduce = spark, root, schema, reduce

    def start(self, rows: DataFrame) -> None:
        """Begin with ``rows``, which must be reduced already."""
        rows.write.mode("overwrite").parquet(f"{self.root}/merged/batch={START}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id}")
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            self.read(before=batch_id).write.mode("overwrite").parquet(f"{self.root}/merged/batch={batch_id}")

    def added_by(self, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/changes/batch={batch_id}")

    def next_batch(self) -> int:
        """Number after the last batch that added rows."""
        newest = self._batches("changes").agg(F.max("batch")).first()[0]
        return 0 if newest is None else newest + 1

    def _batches(self, folder: str) -> DataFrame:
        found = read_if_exists(self.spark, f"{self.root}/{folder}", self.schema)
        return self.spark.createDataFrame([], f"{self.schema}, batch int") if found is None else found

    def read(self, before: int | None = None, own: bool = True) -> DataFrame:
        """The reduced rows of all batches.

        ``before`` leaves out merged folders from that batch on and, without ``own``, what the batch
        itself added, which a failed first try may have left.
        """
        changes, merged = self._batches("changes"), self._batches("merged")
        if before is not None:
            merged = merged.where(F.col("batch") < before)
            changes = changes if own else changes.where(F.col("batch") < before)
        newest = merged.agg(F.max("batch")).first()[0]
        if newest is not None:
            changes = changes.where(F.col("batch") > newest).unionByName(merged.where(F.col("batch") == newest))
        return self.reduce(changes.drop("batch"))
