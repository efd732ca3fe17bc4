"""Exact top-k inner-product search with MaxScore pruning.

Dimensions play the part of query terms, and a shard's column of values is a
term's posting list. The largest product a dimension can add within the shard
bounds it. Dimensions that can add most are summed for every vector; the rest
only for vectors that could still reach the k-th best score found so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.llm.tables import read_corpus, saved
from listingflow.llm.vectors import in_blocks, is_finite, stack

TOP_K = 5
SCALE = 256
QUERY_STEP = 50
SHARD_VECTORS, BLOCK_QUERIES = 8192, 2048
# Share of the dimensions summed for all vectors, and how many are probed at a time.
ESSENTIAL_SHARE, PROBE_DIMENSIONS = 0.25, 8


def _best(matrix: np.ndarray, ids: np.ndarray, lowest: np.ndarray, highest: np.ndarray,
          query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of one query's ``k`` best vectors of a shard, its own id left out.

    ``matrix`` has a row for each dimension.
    """
    bounds = np.maximum(query * lowest, query * highest)
    order = np.argsort(-(bounds - np.minimum(query * lowest, query * highest)), kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    done = max(1, int(len(order) * ESSENTIAL_SHARE)) if len(order) else 0
    scores = query[order[:done]] @ matrix[order[:done]]
    alive = np.flatnonzero(ids != query_id)
    if len(alive) > k:
        first = alive[np.argpartition(-scores[alive], k - 1)[:k]]
        floor = (query @ matrix[:, first]).min()
        alive = alive[scores[alive] + rest[done] >= floor]
    scores = scores[alive]
    while done < len(order):
        more = order[done:done + PROBE_DIMENSIONS]
        scores = scores + query[more] @ matrix[np.ix_(more, alive)]
        done += len(more)
        if len(alive) > k:
            competitive = scores + rest[done] >= floor
            alive, scores = alive[competitive], scores[competitive]
    top = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][top], scores[top]


def _search_shard(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            width = max(vectors["values"].map(len).max(), queries["values"].map(len).max())
            matrix, wanted = stack(vectors["values"], width, np.int64), stack(queries["values"], width, np.int64)
            largest = [int(np.abs(m).max(initial=0)) for m in (matrix, wanted)]
            if width * largest[0] * largest[1] < 1 << 53:  # doubles hold such sums exactly
                matrix, wanted = matrix.astype(float), wanted.astype(float)
            matrix = np.ascontiguousarray(matrix.T)
            ids = vectors["vec_id"].to_numpy()
            for query_id, query in zip(queries["vec_id"], wanted, strict=True):
                best, scores = _best(matrix, ids, matrix.min(axis=1), matrix.max(axis=1), query, query_id, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": best, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame(
            {c: np.empty(0, np.int64) for c in ("query_id", "vec_id", "score")})
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``.

    Both have ``vec_id`` and integer arrays ``values``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and the inner product ``score``; ties go to the
    smaller id, and a query never finds its own id. Repeated rows count once,
    rows without an id take no part, and shorter arrays are as if they ended
    in zeros. Sums must fit in 64 bits.

    Queries meet the vectors in blocks of bounded size, and only ``k`` rows per
    query leave a shard.
    """
    vectors = saved(vectors.where("vec_id IS NOT NULL").select("vec_id", "values").distinct(), "vectors")
    queries = saved(queries.where("vec_id IS NOT NULL").select("vec_id", "values").distinct(), "queries")
    shard, shards = in_blocks(vectors, SHARD_VECTORS, "shard", "vec_id")
    block, blocks = in_blocks(queries, BLOCK_QUERIES, "block", "vec_id")
    spread = (vectors.withColumn("shard", shard)
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (queries.withColumn("block", block)
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    found = (spread.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(_search_shard(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    scaled = (read_corpus(spark, data_dir, "embeddings").where(is_finite("embedding"))
              .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("values")))
    return top_k(scaled, scaled.where(F.col("vec_id") % QUERY_STEP == 0))
