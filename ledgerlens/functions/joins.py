"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key sets up to this many rows are shipped to every task instead of shuffling the other side.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(keys: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``keys`` for a broadcast join when it holds at most ``max_rows`` rows.

    The optimizer sizes a filtered or semi-joined key set from its unfiltered input, so a
    small batch of keys derived from a large table would otherwise make the big side of
    the join shuffle.  Counting stops after ``max_rows + 1`` rows; beyond the bound the
    keys are returned unmarked and Spark keeps a shuffle join.
    """
    if keys.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(keys)
    return keys
