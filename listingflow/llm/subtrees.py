"""Sums over all subtrees of a forest, by centroid decomposition.

A centroid is the lightest node that still carries half of its component's weight.
Taking it out leaves components of at most half the weight, so a few rounds suffice
however deep the forest is. What hangs below a centroid is added up once and given to
each node on the way from the centroid to the top of its component.

Large components are split with joins. Those that fit a task are gathered there, many
together, and finished in arrays by the same steps.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.tables import saved

# Components of at most so many nodes are finished within a task.
COMPONENT_NODES = 8192


def _tops(parents: np.ndarray) -> np.ndarray:
    """The top of each node's component; nodes without a parent (-1) are tops."""
    up = np.where(parents < 0, np.arange(len(parents)), parents)
    while (up[up] != up).any():
        up = up[up]
    return up


def sums_in_arrays(parents: np.ndarray, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` over the subtree of each node.

    ``weights`` are those of whole subtrees, and each node weighs at least one.
    """
    parents, weights, sums = parents.copy(), weights.copy(), np.zeros_like(values)
    waiting, tops = np.ones(len(parents), bool), _tops(parents)
    while waiting.any():
        heavy = np.flatnonzero(waiting & (2 * weights >= weights[tops]))
        heavy = heavy[np.lexsort((weights[heavy], tops[heavy]))]
        centroids = heavy[np.append(True, tops[heavy][1:] != tops[heavy][:-1])]
        above = parents[centroids]
        chosen = np.zeros(len(parents), bool)
        chosen[centroids] = True
        below = (parents >= 0) & chosen[parents]
        children, owners = np.flatnonzero(below), parents[below]
        parents[below] = -1
        parents[centroids] = -1
        tops = _tops(parents)
        totals = np.zeros_like(values)
        np.add.at(totals, tops[waiting], values[waiting])
        np.add.at(totals, owners, totals[children])
        waiting[centroids] = False
        sums[centroids] += totals[centroids]
        while (climbing := above >= 0).any():  # one step a turn, all components at once
            centroids, above = centroids[climbing], above[climbing]
            sums[above] += totals[centroids]
            weights[above] -= weights[centroids]
            above = parents[above]
    return sums


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """The sum of each column of ``values`` over the subtree of each node.

    ``nodes`` has ``node``, ``parent`` (NULL for tops), ``depth``, ``path`` (one that runs
    through the node), ``weight`` (that of its whole subtree, where each node weighs at least one) and whole
    numbers ``values``. ``paths`` lists ``path``, ``depth``, ``node`` and ``parent``, from depth 0, for
    all paths. All nodes of depth 0 are tops. Returns ``node`` and the sums under the names of ``values``.
    """
    sums = [f"_{name}" for name in values]
    columns = ["node", "parent", "depth", "path", "weight", *values]
    tops = F.when(F.col("depth") == 0, F.col("node"))
    first = paths.where("depth = 0").select("path", F.col("node").alias("top"))
    rest = nodes.select(*columns, *[F.lit(0).cast("long").alias(name) for name in sums])
    rest = saved(rest.join(first, "path").withColumn("top", F.coalesce(tops, "top")), "forest")
    ready, done = [], []
    while True:
        large = saved(rest.groupBy("top").agg(F.count(F.lit(1)).alias("size"), F.max("weight").alias("whole"))
                      .where(F.col("size") > COMPONENT_NODES).drop("size"), "large")
        ready.append(rest.join(large, "top", "left_anti"))
        if large.isEmpty():
            break
        inside = rest.join(large, "top")
        lightest = F.min_by(F.struct("node", "path", "depth", "weight"), "weight")
        centroids = saved(inside.where(2 * F.col("weight") >= F.col("whole")).groupBy("top")
                          .agg(lightest.alias("centroid")), "centroids")
        # Nodes from each centroid up, and the child of the centroid that others hang from.
        trail = (paths.join(centroids.select("top", "centroid", F.col("centroid.path").alias("path")), "path")
                 .where(F.col("depth") <= F.col("centroid.depth")).select("top", "node", F.lit(True).alias("_above")))
        step = paths.select("path", (F.col("depth") - 1).alias("_from"), F.col("parent").alias("_owner"),
                            F.col("node").alias("_child"))
        placed = inside.drop("whole").join(centroids, "top")
        below = ((placed["path"] == step["path"]) & (F.col("centroid.depth") == F.col("_from"))
                 & (F.col("centroid.node") == F.col("_owner")) & (F.col("depth") > F.col("centroid.depth")))
        placed = saved(placed.join(step, below, "left").drop(step["path"]).drop("_from", "_owner")
                       .join(trail, ["top", "node"], "left"), "placed")
        is_centroid = F.col("node") == F.col("centroid.node")
        totals = (placed.where(F.col("_child").isNotNull() | is_centroid).groupBy("top")
                  .agg(*[F.sum(name).alias(f"_total{name}") for name in values]))
        above = F.col("_above").isNotNull()
        moved = placed.join(totals, "top").select(
            *[c for c in columns if c != "weight"],
            F.when(above & ~is_centroid, F.col("weight") - F.col("centroid.weight")).otherwise(F.col("weight")).alias("weight"),
            *[(F.col(own) + F.when(above, F.col(f"_total{name}")).otherwise(0)).alias(own)
              for own, name in zip(sums, values, strict=True)],
            F.coalesce("_child", "top").alias("top"), is_centroid.alias("_done"))
        moved = saved(moved, "moved")
        done.append(moved.where("_done"))
        rest = moved.where("NOT _done").drop("_done")

    left = ready[0]
    for part in ready[1:]:
        left = left.unionByName(part)
    left = saved(left, "components")
    shards = max(1, math.ceil(left.count() / COMPONENT_NODES))

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        places = pd.Index(frame["node"])
        parents = np.where(frame["node"] == frame["top"], -1, places.get_indexer(frame["parent"]))
        own = frame[list(values)].to_numpy(np.int64)
        totals = frame[sums].to_numpy(np.int64) + sums_in_arrays(parents, frame["weight"].to_numpy(np.int64), own)
        return pd.DataFrame({"node": frame["node"], **dict(zip(values, totals.T, strict=True))})

    schema = ", ".join([f"node {nodes.schema['node'].dataType.simpleString()}", *[f"{name} long" for name in values]])
    found = left.groupBy(F.pmod(F.xxhash64("top"), F.lit(shards))).applyInPandas(finish, schema)
    for part in done:
        found = found.union(part.select("node", *[F.col(own).alias(name) for own, name in zip(sums, values, strict=True)]))
    return found
