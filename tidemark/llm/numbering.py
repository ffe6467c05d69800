"""Place numbers for the rows of a table in a given order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch


def number_rows(rows: DataFrame, order: list[Column], scratch: Scratch) -> DataFrame:
    """Add ``place``: 0, 1, 2, ... without gaps in the given order; equal rows are numbered in any order.

    The rows are range-partitioned, sorted and written once, each with its place
    in its own partition. What comes before a partition is summed from one count per partition,
    which is all that is broadcast. ``rows`` is read twice (the ranges are sampled), so pass a saved table.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    saved = scratch.save(ordered.withColumn("_row", F.monotonically_increasing_id()))
    # The upper bits of the id are the partition's number, the lower 33 the row's place in it.
    part = F.shiftright("_row", 33)
    counts = saved.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    starts = counts.select("_part", before.alias("_before"))
    placed = saved.withColumn("_part", part).join(F.broadcast(starts), "_part")
    place = F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("place", place).drop("_row", "_part", "_before")
