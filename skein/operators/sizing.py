"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast after a size check.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``df`` holds at most ``max_rows`` rows, else leave the join shuffled.

    The count runs one small job; callers use this for aggregates whose size
    is bounded by their grouping keys (consumer groups times partitions, time
    buckets), never for raw data.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
