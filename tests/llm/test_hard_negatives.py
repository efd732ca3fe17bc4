"""Hard negatives against a plain search over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from listingflow.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, values array<long>, curve string, block int, name string"


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = mining.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def plainly(rows: list[tuple], anchors: list[int]) -> list[tuple]:
    usable = {r[0]: r for r in rows if None not in r[:3] and None not in r[2]}

    def score(a: int, b: int) -> int:
        return sum(x * y for x, y in zip(usable[a][2], usable[b][2]))

    found = []
    for anchor in (a for a in dict.fromkeys(anchors) if a in usable):
        order = sorted((v for v in usable if v != anchor), key=lambda v: (-score(anchor, v), v))
        same = [v for v in order if usable[v][1] == usable[anchor][1]]
        for positive in same[:mining.POSITIVES]:
            best = score(anchor, positive)
            fits = [v for v in order if usable[v][1] != usable[anchor][1]
                    and 50 * best <= 100 * score(anchor, v) <= 95 * best][:mining.NEGATIVES]
            found += [(anchor, positive, rank, v, best, score(anchor, v)) for rank, v in enumerate(fits, 1)]
    return sorted(found)


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(mining, "CHUNK_ANCHORS", 4)
    monkeypatch.setattr(mining, "PACK_ZONES", 3)
    draw = np.random.default_rng(5)
    rows = [(i, int(draw.integers(0, 3)), draw.integers(-4, 9, 6).tolist(), "x", 1, "y") for i in range(150)]
    rows += [(i, 1, [3, 3, 3], "x", 1, "y") for i in range(200, 240)]  # many ties
    rows += [(300, None, [1] * 6, "x", 1, "y"), (301, 1, None, "x", 1, "y"), (302, 1, [1, None], "x", 1, "y"),
             (None, 1, [9] * 6, "x", 1, "y"), (303, 2, [], "x", 1, "y"), (304, 7, [5] * 6, "x", 1, "y")]
    anchors = [0, 3, 3, 50, 200, 201, 300, 303, 304, 999]
    found = mining.hard_negatives(spark.createDataFrame(rows + rows[:5], SCHEMA),
                                  spark.createDataFrame([(a, 1) for a in anchors], "vec_id long, label int"))
    assert sorted(map(tuple, found.collect())) == plainly(rows, anchors)


def test_zones_far_from_a_window_are_not_read():
    """Two zones far apart: only the near one can hold scores of the window."""
    import pandas as pd
    zones = pd.DataFrame({"block": [0, 1], "first_label": 1, "last_label": 1,
                          "low": [mining._packed(np.array(v)) for v in ([0, 0], [90, 90])],
                          "high": [mining._packed(np.array(v)) for v in ([9, 9], [99, 99])]})
    asks = pd.DataFrame({"vec_id": [1], "label": 2, "values": [[1, 1]], "chunk": 0, "name": 0, "low": 5, "high": 20})
    assert mining._chooser(2, False, False)(asks, zones)["block"].tolist() == [0]
    assert mining._chooser(2, True, False)(asks, zones)["block"].tolist() == []


@pytest.mark.parametrize("rows", [[], [(1, 1, [1, 2], "x", 1, "y")]])
def test_too_few_rows_give_an_empty_result(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert mining.hard_negatives(vectors, vectors).count() == 0
