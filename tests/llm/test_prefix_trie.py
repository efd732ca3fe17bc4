"""The prefix trie and subtree sums against plain versions. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from listingflow.llm import prefix_trie as tries
from listingflow.llm import subtrees

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def random_forest(seed: int, n: int) -> np.ndarray:
    draw = random.Random(seed)
    shape = draw.choice([lambda i: i - 1, lambda i: draw.randint(max(0, i - 5), i - 1), lambda i: draw.randint(0, i - 1)])
    return np.array([-1 if i == 0 or draw.random() < 0.05 else shape(i) for i in range(n)])


@pytest.mark.parametrize("seed", range(30))
def test_sums_in_arrays_equal_plain_sums(seed):
    parents = random_forest(seed, 1 + seed * 7)
    values = np.random.default_rng(seed).integers(0, 100, (len(parents), 2))
    weights, want = np.ones(len(parents), int), values.copy()
    for i in range(len(parents) - 1, 0, -1):
        if parents[i] >= 0:
            want[parents[i]] += want[i]
            weights[parents[i]] += weights[i]
    assert (subtrees.sums_in_arrays(parents, weights, values) == want).all()


def plain_trie(rows: list[tuple], members: list[int]) -> list[tuple]:
    turns: dict[int, list] = {c: [] for c in members}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((-1 if turn is None else turn, role or "", text or ""))
    turns = {c: tuple(t[1:] for t in sorted(found)) for c, found in turns.items()}
    nodes: dict[tuple, list] = {}
    for conv_id in sorted(turns):
        for depth in range(len(turns[conv_id]) + 1):
            nodes.setdefault(turns[conv_id][:depth], []).append(conv_id)
    found = []
    for node, convs in nodes.items():
        below = [other for other in nodes if other[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if turns[c] == node)
        found.append((convs[0], len(node), nodes[node[:-1]][0] if node else None, len(convs),
                      sum(other[:-1] == node for other in nodes if other),
                      sum(not any(o[:-1] == other for o in nodes if o) for other in below),
                      sum((len(nodes[other]) - 1) * len(other[-1][1].split()) for other in below if other),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found)


@pytest.mark.parametrize("limit", [4, 8192])
def test_trie_equals_a_plain_one(spark, monkeypatch, limit):
    """With small limits, components are split by joins and long conversations go in runs."""
    monkeypatch.setattr(subtrees, "COMPONENT_NODES", limit)
    monkeypatch.setattr(tries, "RUN_TURNS", limit)
    monkeypatch.setattr(tries, "RUN_IDS", limit)
    draw = random.Random(7)
    rows = [(c, t, ("user", "assistant")[t % 2], draw.choice(["yes", "no no", "a b c"]), "x", 1)
            for c in range(12) for t in range(draw.randint(1, 5))]
    rows += [(20, t, "user", f"word {t % 3}", "x", 1) for t in range(40)]  # one long conversation and a copy that goes on
    rows += [(21, t, "user", f"word {t % 3}", "x", 1) for t in range(43)]
    rows += [(30, None, None, None, "x", 1), (30, 1, "user", "", "x", 1), (31, None, "", "", "x", 1),
             (None, 0, "user", "lost", "x", 1)]
    rows += [(c, 0, "user", "the same words", "x", 1) for c in range(40, 60)]
    members = spark.createDataFrame([(70,), (71,), (0,), (None,)], "conv_id long")
    found = tries.prefix_trie(spark.createDataFrame(rows, SCHEMA), members).collect()
    assert sorted(map(tuple, found)) == plain_trie(rows, [70, 71, 0])


def test_empty_table_gives_empty_result(spark):
    assert tries.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
