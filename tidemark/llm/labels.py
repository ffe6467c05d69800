"""Bounded training samples: labelled texts picked by a hash of their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS, allowed: Column | None = None
) -> DataFrame:
    """The rows of ``docs`` with a label, about ``max_rows`` of them at most, as (doc_id, text, label).

    Rows are taken by a hash of their id, so the sample does not depend on how
    the tables are laid out. An id with several labels counts as the highest.
    ``allowed`` narrows the ids that may be learned from. The sample's ids are
    broadcast; their number is bounded by ``max_rows``.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if allowed is not None:
        known = known.where(allowed)
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    chosen = chosen.groupBy("doc_id").agg(F.max(label).alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
