"""Helpers for embedding columns."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """False for NULL vectors and those with a NULL, NaN or infinite component."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    return F.coalesce(whole, F.lit(False))


def stack(column: pd.Series, width: int, kind: type = np.float64) -> np.ndarray:
    """Rows of a matrix from a column of arrays; shorter arrays end in zeros."""
    rows = np.zeros((len(column), width), kind)
    for i, values in enumerate(column):
        rows[i, :len(values)] = values
    return rows


def in_blocks(df: DataFrame, rows_per_block: int, salt: str, *key: str) -> tuple[Column, int]:
    """A block number for each row of ``df`` and how many blocks there are."""
    blocks = max(1, math.ceil(df.count() / rows_per_block))
    return F.pmod(F.xxhash64(F.lit(salt), *key), F.lit(blocks)).cast("int"), blocks
