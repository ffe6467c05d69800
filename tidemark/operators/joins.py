"""Join helpers that keep broadcasts honest.

A side is broadcast only after its row count is measured and found under a
bound; otherwise the join is left to the planner (sort-merge, or a broadcast
chosen by adaptive execution from runtime statistics). Measuring costs one
small job on the already-reduced side, which is cheap for the lookup and
dimension tables these helpers are meant for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may have; a few hundred thousand narrow rows stay well under
# the executor memory a broadcast is allowed to take.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
