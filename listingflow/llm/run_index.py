"""A run-length index: long repeats from the ends of Burrows-Wheeler runs.

In repetitive text the transform has few runs. The longest match of a suffix
with its neighbour in suffix order only needs to be measured where a run of the
transform begins or ends: anywhere else it is one less than that of the place
before. So the samples at run ends give the matching statistics of all places.
"""

from __future__ import annotations

import numpy as np


# Symbols that are compared at once. A byte is its value plus one; zero stands behind each segment.
_SYMBOLS, _BITS = 7, 9


def _words(text: np.ndarray) -> np.ndarray:
    """The symbols from each place as one number that sorts like them."""
    padded = np.concatenate([text, np.zeros(_SYMBOLS, text.dtype)])
    found = np.zeros(len(text), np.uint64)
    for i in range(_SYMBOLS):
        found = (found << np.uint64(_BITS)) | padded[i:i + len(text)]
    return found


def suffix_order(words: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` bytes, by prefix doubling.

    Only suffixes that still tie are sorted again.
    """
    n = len(words)
    order = np.argsort(words)
    starts = np.concatenate([[True], words[order][1:] != words[order][:-1]])
    group = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    rank = np.zeros(n + depth, np.int64)
    rank[order] = group + 1
    known = _SYMBOLS
    while known < depth:
        tied = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        if not len(tied):
            break
        places = order[tied]
        own, later = group[tied], rank[places + known]
        again = np.argsort(own * (n + 1) + later)
        places, own, later = places[again], own[again], later[again]
        order[tied] = places
        fresh = np.concatenate([[True], (own[1:] != own[:-1]) | (later[1:] != later[:-1])])
        starts[tied] = fresh
        group[tied] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        rank[places] = group[tied] + 1
        known *= 2
    return order


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes ``a`` and ``b`` share, up to ``most``."""
    shared = np.zeros(len(a), np.int64)
    going = np.flatnonzero(most > 0)
    while len(going):
        at, to = a[going] + shared[going], b[going] + shared[going]
        inside = (at < len(words)) & (to < len(words))
        going, at, to = going[inside], at[inside], to[inside]
        differs = words[at] ^ words[to]
        same = differs == 0
        # The highest differing bit tells how many leading symbols agree.
        bits = np.frexp((differs[~same] >> np.uint64(11)).astype(float))[1] + 11
        bits = np.where(differs[~same] < (1 << 11), np.frexp(differs[~same].astype(float))[1], bits)
        shared[going[~same]] += (_SYMBOLS * _BITS - bits) // _BITS
        shared[going[same]] += _SYMBOLS
        going = going[same]
        going = going[shared[going] < most[going]]
    return np.minimum(shared, most)


def matching_statistics(segments: list[bytes]) -> np.ndarray:
    """The longest match elsewhere from each place of the joined segments.

    A symbol that no text can hold stands behind each segment; matches end before it.
    """
    ends = np.cumsum([len(s) + 1 for s in segments]) - 1
    text = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8).astype(np.uint16) + 1
    text[ends] = 0
    room = np.repeat(ends, [len(s) + 1 for s in segments]) - np.arange(len(text))
    words = _words(text)
    order = suffix_order(words, 1 << (max(map(len, segments)) + 1).bit_length())
    transform = text[order - 1]
    run_starts = np.flatnonzero(np.concatenate([[True], transform[1:] != transform[:-1]]))
    # The first place has nothing before it, so it and its neighbours are measured too.
    odd = np.flatnonzero(np.isin(order, [0]) | np.isin(order, ends + 1))
    best = np.zeros(len(text), np.int64)
    for samples, step in ((run_starts, -1), (np.append(run_starts[1:], len(text)) - 1, 1)):
        samples = np.unique(np.concatenate([samples, odd, odd - step]))
        samples = samples[(samples >= 0) & (samples < len(text))]
        samples = samples[(samples + step >= 0) & (samples + step < len(text))]
        a, b = order[samples], order[samples + step]
        reach = np.zeros(len(text), np.int64)
        reach[a] = _common(words, a, b, np.minimum(room[a], room[b])) + a
        best = np.maximum(best, np.maximum.accumulate(reach) - np.arange(len(text)))
    return best
