"""Word-shingle sets of texts as arrays of 64-bit hashes.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return, with A-Z lower-cased. A document's set holds
its distinct runs of five consecutive words; a text of one to four words has
its whole word sequence as the only member, and a text without words has none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
# Bytes hashed at once; a longer text is cut at white space into such slices.
SLICE_BYTES = 1 << 16

_M = np.uint64(0x9E3779B97F4A7C15)
_M_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_HASH = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
# A-Z hash like a-z.
_BYTE_HASH[65:91] = _BYTE_HASH[97:123]


@lru_cache(maxsize=4)
def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base)]), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _M
    return x ^ (x >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text, in order.

    A word's hash is its part of a running polynomial over the slice, divided
    by the power at which the word starts, so it doesn't depend on the place.
    """
    found, start = [], 0
    while start < len(text):
        end = min(len(text), start + SLICE_BYTES)
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        data = np.frombuffer(text, np.uint8, end - start, start)
        size = 1 << max(SLICE_BYTES, len(data)).bit_length()
        edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
        begins, ends = edges[::2], edges[1::2]
        if len(begins):
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_BYTE_HASH[data] * _powers(_M, size)[:len(data)], out=sums[1:])
            own = (sums[ends] - sums[begins]) * _powers(_M_INVERSE, size)[begins]
            found.append(_mix(own + (ends - begins).astype(np.uint64)))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct shingle hashes of one UTF-8 text."""
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    width = min(SHINGLE_WORDS, len(hashes))
    windows = len(hashes) - width + 1
    rolled = np.full(windows, width, np.uint64)
    for i in range(width):
        rolled = _mix(rolled) + hashes[i:i + windows]
    return np.unique(_mix(rolled))
