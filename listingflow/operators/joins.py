"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have and still be broadcast. Rows of the sides this package
# broadcasts are a few short strings and counters, so this stays in the tens
# of megabytes per executor.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The side is cached and counted first, so the count is exact and the join
    reuses the cached rows; what stays cached is at most ``max_rows`` short
    rows. A larger side is released from the cache at once and returned
    unmarked, so it is joined by shuffle, where adaptive execution can still
    split skewed keys.
    """
    df = df.persist()
    if fits_broadcast(df, max_rows):
        return F.broadcast(df)
    df.unpersist()
    return df
