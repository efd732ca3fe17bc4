"""Compact summaries for very large inputs: distinct-count sketches and a
Bloom filter for the seen test.

The Bloom filter is built with a Spark aggregation: every key sets ``k`` bit
positions (double hashing with Spark's ``xxhash64`` and ``hash``), and the
bits are OR-ed together per 64-bit word. Only the word table, whose size is
fixed by the expected key count and the false-positive rate, reaches the
driver; it is checked against a size bound and then broadcast. Probing
computes the same positions in the JVM and tests the bits in Arrow batches.
A filter never misses a member, so a key it reports absent is surely absent.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.session import ship_package

# The largest filter that may be broadcast: 128 MiB of bits, enough for about
# 110 million keys at a 0.5% false-positive rate.
MAX_FILTER_BITS = 1 << 30


def bloom_size(expected: int, fpp: float) -> tuple[int, int]:
    """Bits and hash count for ``expected`` keys at false-positive rate ``fpp``."""
    n = max(expected, 1)
    bits = max(64, int(math.ceil(-n * math.log(fpp) / (math.log(2) ** 2))))
    bits = (bits + 63) // 64 * 64
    hashes = max(1, int(round(bits / n * math.log(2))))
    return bits, hashes


def bloom_positions(key: Column, bits: int, hashes: int) -> Column:
    """The ``hashes`` bit positions of a key, as an array of longs."""
    h1 = F.pmod(F.xxhash64(key), F.lit(bits))
    h2 = F.pmod(F.hash(key).cast("long"), F.lit(bits))
    return F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)),
                       lambda i: F.pmod(h1 + i.cast("long") * h2, F.lit(bits)))


def build_bloom(keys: DataFrame, key: str, bits: int, hashes: int) -> np.ndarray:
    """Set the bits of every key; returns the filter as an array of uint64 words."""
    if bits > MAX_FILTER_BITS:
        raise ValueError(f"a filter of {bits} bits is over the broadcast bound")
    words = (keys.select(F.explode(bloom_positions(F.col(key), bits, hashes)).alias("pos"))
             .groupBy((F.col("pos") / 64).cast("long").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(pos % 64 as int))")).alias("mask")))
    table = np.zeros(bits // 64, dtype=np.uint64)
    arrow = words.toArrow()
    if arrow.num_rows:
        index = arrow.column("word").to_numpy().astype(np.int64)
        table[index] = arrow.column("mask").to_numpy().astype(np.int64).view(np.uint64)
    return table


def might_contain(key: Column, table, bits: int, hashes: int) -> Column:
    """True when the filter may hold the key; false means surely absent.

    ``table`` is a broadcast variable holding the filter words.
    """

    @F.pandas_udf(T.BooleanType())
    def _probe(positions: pd.Series) -> pd.Series:
        if len(positions) == 0:
            return pd.Series([], dtype=bool)
        words = table.value
        p = np.stack(positions.to_numpy()).astype(np.int64)
        bitset = (words[p // 64] >> (p % 64).astype(np.uint64)) & np.uint64(1)
        return pd.Series(bitset.all(axis=1))

    # Non-deterministic in name only: it keeps the probe where it is written
    # rather than copied into filters pushed below the key's computation.
    _probe = _probe.asNondeterministic()
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    return _probe(bloom_positions(key, bits, hashes))
