"""Joins that hold at any size: small sides are counted before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a join side of short rows for broadcast if it has at most ``max_rows`` rows.

    A larger side is left as it is: Spark then shuffles both sides and splits
    partitions that a frequent key has made large.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
