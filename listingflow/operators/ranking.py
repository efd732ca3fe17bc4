"""Consecutive numbering over a global order without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here the rows are range-partitioned and sorted by the order, each row gets its
position inside its partition, and per-partition row counts (one small row per
partition, so a bounded broadcast) give each partition its starting offset.
The sorted rows are checkpointed first, so both uses see the same partitions
and an executor loss cannot reshuffle them differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.session import checkpoint_root


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                     start: Column | int = 1) -> DataFrame:
    """Adds ``rank_col``: ``start``, ``start + 1``, ... following ``order``.

    ``order`` must be a total order (end it with a unique key) for the ranks to
    be deterministic. ``start`` may be a literal or a one-row column expression
    such as a scalar subquery result joined in beforehand.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_mono", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    # monotonically_increasing_id is (partition index << 33) + row index.
    sorted_rows = sorted_rows.withColumn(
        "_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    start_col = F.lit(start) if isinstance(start, int) else start
    ranked = sorted_rows.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return (ranked.withColumn(rank_col, (start_col + F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_mono", "_local", "_offset"))
