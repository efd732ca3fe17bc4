"""Near-duplicate embeddings with an inverted file and product quantisation.

Unit vectors lie in the list of their nearest centroid; what is left of them is coded
in subspaces. A query visits a fixed number of lists near it, so the work grows in
proportion to the input. There it reads approximate distances from small tables, and
computes the exact cosine for vectors that may be near enough. Each vector's own
coding error widens its test, so coding never hides a link in a list that is visited.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.components import connected_components
from listingflow.llm.tables import read_corpus, saved
from listingflow.llm.vectors import is_finite, stack

LEAST_COSINE = 0.95
# At most so many vectors are gathered to fit the centroids and codes.
TRAINING_VECTORS = 20_000
VECTORS_PER_LIST, LEVEL_CENTRES = 500, 1024
# Lists that a vector looks for its links in. Links are so short that nearly all stay within two.
PROBES = 6
ENCODED_ROWS = 512
SUBSPACES, CODES, FIT_ROUNDS = 8, 64, 8
BLOCK_VECTORS = 2048
_SLACK = 1e-6


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between all rows and centres."""
    return np.maximum(0, (rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1))


def _k_means(rows: np.ndarray, k: int) -> np.ndarray:
    random = np.random.default_rng(0)
    centres = rows[random.permutation(len(rows))[:k]].copy()
    for _ in range(FIT_ROUNDS):
        nearest = _distances(rows, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return np.unique(centres, axis=0)


@dataclass
class Quantiser:
    """Centroids of the lists, level by level, and the codebook of each subspace.

    Each level splits what the one before leaves of a vector, so the number of lists can
    grow with the input although the centroids are fitted on a bounded sample.
    """

    levels: list[np.ndarray]
    books: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> Quantiser:
        levels, rest = [], rows
        while lists > 1 or not levels:
            centres = _k_means(rest, min(lists, LEVEL_CENTRES))
            rest = rest - centres[_distances(rest, centres).argmin(axis=1)]
            levels.append(centres)
            lists = math.ceil(lists / len(centres)) if len(centres) > 1 else 1
        return cls(levels, [_k_means(part, CODES) for part in np.array_split(rest, SUBSPACES, axis=1)])

    def lists(self, rows: np.ndarray, count: int) -> np.ndarray:
        """The numbers of up to ``count`` lists near each row, the nearest first."""
        found, rest = np.zeros((len(rows), 1), np.int64), rows[:, None]
        for centres in self.levels:
            every = _distances(rest.reshape(-1, rows.shape[1]), centres).reshape(len(rows), -1)
            best = np.argsort(every, axis=1, kind="stable")[:, :count]
            before, centre = np.divmod(best, len(centres))
            found = np.take_along_axis(found, before, axis=1) * len(centres) + centre
            rest = np.take_along_axis(rest, before[:, :, None], axis=1) - centres[centre]
        return found

    def centre(self, number: int) -> np.ndarray:
        """The centre of a list."""
        total = np.zeros(self.levels[0].shape[1])
        for centres in reversed(self.levels):
            number, at = divmod(number, len(centres))
            total += centres[at]
        return total

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each row."""
        own = self.lists(rows, 1)[:, 0]
        names, at = np.unique(own, return_inverse=True)
        rest = rows - np.array([self.centre(name) for name in names.tolist()]).reshape(-1, rows.shape[1])[at]
        codes, missed = [], np.zeros(len(rows))
        for part, book in zip(np.array_split(rest, SUBSPACES, axis=1), self.books, strict=True):
            distance = _distances(part, book)
            codes.append(distance.argmin(axis=1))
            missed += distance.min(axis=1)
        return own, np.stack(codes, axis=1).astype(np.uint8), np.sqrt(missed)

    def near(self, queries: np.ndarray, number: int, codes: np.ndarray, errors: np.ndarray,
             radius: float) -> np.ndarray:
        """Which coded vectors of a list may lie within ``radius`` of each query."""
        total = np.zeros((len(queries), len(codes)))
        parts = np.array_split(queries - self.centre(number), SUBSPACES, axis=1)
        for i, (part, book) in enumerate(zip(parts, self.books, strict=True)):
            total += _distances(part, book)[:, codes[:, i]]
        return np.sqrt(total) <= radius + errors + _SLACK


def _spanning(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each linked row and column of a link matrix, the smallest name it reaches."""
    rows, columns = np.nonzero(links)
    names = dict(zip(left.tolist(), left.tolist(), strict=True)) | dict(zip(right.tolist(), right.tolist(), strict=True))
    keys = np.array(sorted(names))
    a, b = np.searchsorted(keys, left[rows]), np.searchsorted(keys, right[columns])
    lowest, before = np.arange(len(keys)), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        np.minimum.at(lowest, b, lowest[a])
        lowest = lowest[lowest]
    touched = np.unique(np.concatenate([a, b]))
    return keys[touched], keys[lowest[touched]]


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Link ``vectors (vec_id, embedding)`` whose cosine is ``least_cosine`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (true for
    that id). Vectors that are NULL, empty, zero or not finite link with nothing. Vectors
    of different length are as if the shorter ended in zeros. Repeated rows
    and copies link with each other and get a row each.

    All links returned are real. One can be missed if neither vector's list is among the ``PROBES``
    lists near the other; of the links in clustered data, fewer than one in ten thousand are.
    Equal vectors are one node with a count, lists are searched in blocks of
    bounded size, and a block returns counts and a spanning forest of its
    links, never the pairs.
    """
    usable = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"))
    nodes = saved(rows.where("embedding IS NOT NULL").groupBy("embedding")
                  .agg(F.count(F.lit(1)).alias("copies"))
                  .select(F.xxhash64("embedding").alias("node"), "embedding", "copies"), "nodes")
    size, width = nodes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    labelled = rows.withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding"))).drop("embedding")
    if not size:
        return labelled.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                               F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    def units(column: pd.Series) -> np.ndarray:
        matrix = stack(column, width)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    sample = nodes.orderBy(F.xxhash64("node", F.lit("sample"))).limit(TRAINING_VECTORS).select("embedding").toPandas()
    model = Quantiser.fit(units(sample["embedding"]), math.ceil(size / VECTORS_PER_LIST))
    radius = math.sqrt(2 - 2 * least_cosine)

    @F.pandas_udf("list long, probes array<long>, codes binary, error double")
    def place(column: pd.Series) -> pd.DataFrame:
        found = [pd.DataFrame({"list": [], "probes": [], "codes": [], "error": []})]
        for start in range(0, len(column), ENCODED_ROWS):
            matrix = units(column.iloc[start:start + ENCODED_ROWS])
            own, codes, errors = model.encode(matrix)
            found.append(pd.DataFrame({"list": own, "probes": model.lists(matrix, PROBES).tolist(),
                                       "codes": [c.tobytes() for c in codes], "error": errors}))
        return pd.concat(found[1:] or found)

    index = saved(nodes.withColumn("at", place("embedding")).select("node", "embedding", "copies", "at.*"), "index")
    stored = index.select("node", "embedding", "copies", "list", "codes", "error")
    asked = index.select(F.col("node").alias("query"), F.col("embedding").alias("vector"),
                         F.explode("probes").alias("list"))

    def in_parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias(name))

    sizes = saved(in_parts(stored, "parts").join(in_parts(asked, "blocks"), "list"), "sizes")

    def dealt(df: DataFrame, name: str, own: str, other: str) -> DataFrame:
        return (df.join(sizes, "list").withColumn(own, F.pmod(F.xxhash64(name), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select(*df.columns, F.col("part").alias(f"{name}_part"), F.col("block").alias(f"{name}_block"))
                .groupBy("list", f"{name}_part", f"{name}_block"))

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(stored) or not len(asked):
            return pd.DataFrame({"a": [], "b": [], "n": []}).astype(np.int64)
        known, queries = units(stored["embedding"]), units(asked["vector"])
        codes = np.frombuffer(b"".join(stored["codes"]), np.uint8).reshape(len(stored), -1)
        near = model.near(queries, int(stored["list"].iloc[0]), codes, stored["error"].to_numpy(), radius)
        left, right = asked["query"].to_numpy(), stored["node"].to_numpy()
        near &= left[:, None] != right
        at, to = np.nonzero(near)
        for i in range(0, len(at), 1 << 16):  # exact cosines of the candidates
            a, b = at[i:i + (1 << 16)], to[i:i + (1 << 16)]
            near[a, b] = np.einsum("ij,ij->i", queries[a], known[b]) >= least_cosine
        names, roots = _spanning(near, left, right)
        return pd.concat([pd.DataFrame({"a": names, "b": roots, "n": 0}),
                          pd.DataFrame({"a": left, "b": left, "n": near @ stored["copies"].to_numpy()})])

    found = saved(dealt(stored, "node", "part", "block").cogroup(dealt(asked, "query", "block", "part"))
                  .applyInPandas(search, "a long, b long, n long"), "links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    roots = connected_components(found.select("a", "b"))
    groups = (nodes.select("node", "copies").join(counts, "node", "left").join(roots, "node", "left")
              .select("node", F.coalesce("root", "node").alias("root"),
                      (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    joined = saved(labelled.join(groups, "node", "left"), "groups")
    smallest = joined.where("root IS NOT NULL").groupBy("root").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return joined.join(smallest, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return link_vectors(read_corpus(spark, data_dir, "embeddings"))
