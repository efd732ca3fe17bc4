"""Anchors: positions in a text that equal strings choose alike.

Every stretch of ``reach`` bytes holds an anchor whose 64 bytes have the
smallest hash of the stretch. Two equal stretches therefore have anchors of the
same hash, wherever they stand, and meet when anchors are grouped by hash.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

ANCHOR_BYTES = 64
SLICE_BYTES = 1 << 16

_M = 0x9E3779B97F4A7C15
_BYTE_HASH = np.random.default_rng(2).integers(1, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    factors = np.full(SLICE_BYTES + 8192, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each place of ``data``."""
    count = len(data) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    found = np.empty(count, np.uint64)
    for start in range(0, count, SLICE_BYTES):
        part = data[start:start + SLICE_BYTES + width - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_HASH[part] * _powers(_M)[:len(part)], out=sums[1:])
        own = (sums[width:] - sums[:-width]) * _powers(pow(_M, -1, 1 << 64))[:len(part) - width + 1]
        own ^= own >> np.uint64(32)
        own *= np.uint64(_M)
        found[start:start + len(own)] = own
    return found


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1:width - 1 + count])


def find_anchors(data: np.ndarray, reach: int) -> tuple[np.ndarray, ...]:
    """Hash, first stretch, last stretch and number of places of each anchor.

    Each stretch of ``reach`` bytes, named by where it starts, belongs to
    exactly one anchor. An anchor serves as long as it is a smallest one, so
    runs of one repeated word don't make an anchor at every place; the number
    of places tells how often its 64 bytes stand in the stretches it serves.
    """
    hashes = rolling_hashes(data, ANCHOR_BYTES)
    width = reach - ANCHOR_BYTES + 1
    names, rows = [], []
    if len(hashes) >= width:
        lowest = _sliding_minimum(hashes, width)
        edges = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, [len(lowest)]]).tolist()
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            # A run of one smallest value ends early where its anchor drops out
            # and an equal one takes over.
            hits = low + np.flatnonzero(hashes[low:high - 1 + width] == lowest[low])
            while low < high:
                end = min(high, int(hits[np.searchsorted(hits, low + width) - 1]) + 1)
                inside = np.searchsorted(hits, end - 1 + width) - np.searchsorted(hits, low)
                names.append(lowest[low])
                rows.append((low, end - 1, inside))
                low = end
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    return np.array(names, np.uint64), *columns
