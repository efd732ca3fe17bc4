"""Keeping derived columns computed once per row.

Spark pushes a filter below the projections that feed it by substituting
each column with the expression that computes it. For cheap columns that is
a gain; for columns built from many regular expressions, JSON parses or
lambda functions it repeats the whole computation inside the filter. The
barrier below ends such a chain: the columns of its input are computed once
and the rows above refer to them as plain values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plan_barrier(df: DataFrame) -> DataFrame:
    """The same rows, with a generator between them and later operators.

    A one-element ``inline`` is a generator, which pushed-down filters and
    collapsed projections cannot pass.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
