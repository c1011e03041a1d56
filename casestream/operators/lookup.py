"""Joins against lookups whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound for broadcasting a lookup: a few million short rows fit comfortably
# in every executor's memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; counts no further than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the row count is proven below ``max_rows``.

    Larger inputs are returned unhinted, so the planner falls back to a shuffle join (and
    adaptive execution may still pick a broadcast from runtime sizes).
    """
    return F.broadcast(df) if fits(df, max_rows) else df
