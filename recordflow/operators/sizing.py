"""Broadcasting a frame only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a frame may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is an action over a frame derived from small inputs (an offsets
    log, per-partition aggregates, a commit log); past the bound the join falls
    back to a shuffle, which Spark's adaptive execution can still split for skew.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
