"""Current state of a change log: the newest version of every key.

A change log holds one row per captured change. Readers of a versioned table
keep, per key, the row with the highest version, ties broken by the stream
offset. Both are ordered descending, so an insert and its same-commit update
resolve to the update, a redelivered copy changes nothing, and a late older
version never beats a newer one.

``row_number() = 1`` over a key-partitioned window is planned by Spark as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so a
key with millions of versions is cut to one row per map task before it is
shuffled: a hot key does not land whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION = "__source_ts_ms"
SEQUENCE = "__seq"
DELETED = "__deleted"


def latest_rows(
    changes: DataFrame,
    keys: Sequence[str] = ("id",),
    version: str = VERSION,
    seq: str = SEQUENCE,
) -> DataFrame:
    """Newest row per key by (version, seq) descending; delete markers are kept."""
    order = [F.col(version).desc_nulls_last(), F.col(seq).desc_nulls_last()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return changes.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def live_rows(
    changes: DataFrame,
    keys: Sequence[str] = ("id",),
    version: str = VERSION,
    seq: str = SEQUENCE,
    deleted: str = DELETED,
) -> DataFrame:
    """:func:`latest_rows`, then only keys whose newest version is not a delete.

    The delete filter runs after the newest version is chosen; filtering first
    would let an older version of a deleted key come back.
    """
    return latest_rows(changes, keys, version, seq).where(F.col(deleted) == F.lit("false"))
