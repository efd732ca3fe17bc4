"""A quality classifier: gradient-boosted histogram trees over text statistics.

The trees are grown in NumPy on a bounded sample of labelled rows and kept as
flat arrays (split feature, split bin and leaf value by node number), so a
batch of documents walks all trees level by level without any per-row code.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.shingles import word_hashes
from listingflow.llm.tables import id_fold, read_corpus

# At most so many labelled rows are gathered to grow the trees.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS = 80, 4, 64
LEARNING_RATE, LEAF_WEIGHT = 0.15, 1.0
GOOD_SCORE = 0.3
HELD_OUT_FOLD, FOLDS = 0, 5

STATISTICS = ("bytes", "words", "word_length", "upper", "digits", "punctuation", "symbols",
              "non_ascii", "spaces", "line_words", "distinct_words", "top_word", "repeats",
              "distinct_pairs", "distinct_lines", "stops", "distinct_bytes")


def _byte_kinds() -> np.ndarray:
    """Which of seven kinds each byte value is, as a 256 x 7 table."""
    byte = np.arange(256)
    char = np.array([chr(b) for b in byte])
    return np.stack([(byte >= 65) & (byte <= 90), (byte >= 48) & (byte <= 57),
                     np.isin(char, list(",;:'\"()!?-")), np.isin(char, list("#$%&*+/<=>@[\\]^_`{|}~")),
                     byte >= 128, np.isin(byte, [9, 10, 11, 12, 13, 32]), char == "."],
                    axis=1).astype(float)


_KINDS = _byte_kinds()


def text_statistics(text: str | None) -> list[float]:
    """The numbers of ``STATISTICS`` for one whole text; zeros if it has no words."""
    data = (text or "").encode()
    return statistics_of(data, word_hashes(data))


def statistics_of(data: bytes, words: np.ndarray) -> list[float]:
    """The same from the UTF-8 text and the hashes of its words."""
    if not len(words):
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, digits, punctuation, symbols, high, spaces, stops = counts @ _KINDS / len(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    _, word_counts = np.unique(words, return_counts=True)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    return [np.log1p(len(data)), np.log1p(len(words)), len(data) / len(words), upper, digits,
            punctuation, symbols, high, spaces, len(words) / len(lines),
            len(word_counts) / len(words), word_counts.max() / len(words),
            np.count_nonzero(words[1:] == words[:-1]) / len(words),
            len(np.unique(pairs)) / max(1, len(pairs)), len(set(lines)) / len(lines), stops,
            np.count_nonzero(counts)]


def _statistics_of(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(text) for text in texts]).reshape(-1, len(STATISTICS))


class BoostedTrees:
    """Boosted complete binary trees of fixed depth for a 0/1 label."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        share = float(np.clip(labels.mean(), 0.001, 0.999)) if len(labels) else 0.5
        self.start = float(np.log(share / (1 - share)))
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = (np.quantile(rows, quantiles, axis=0).T if len(rows)
                      else np.zeros((rows.shape[1], BINS - 1)))
        inner = 2 ** DEPTH - 1
        self.features = np.zeros((TREES, inner), np.int64)
        self.bins = np.full((TREES, inner), BINS, np.int64)
        self.leaves = np.zeros((TREES, inner + 1))
        if not len(rows):
            return
        binned, total = self._binned(rows), np.full(len(rows), self.start)
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-total))
            total += self._grow(tree, binned, labels - chance, chance * (1 - chance))

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edge, column) for edge, column
                         in zip(self.edges, rows.T, strict=True)], axis=1)

    def _grow(self, tree: int, binned: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Grow one tree from per-node histograms; returns what it adds to each row."""
        n, width = binned.shape
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, nodes = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            shape = (nodes, width, BINS)
            sums = [np.bincount(cell.ravel(), np.repeat(v, width), np.prod(shape)).reshape(shape)
                    .cumsum(axis=2) for v in (slope, weight)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = (g ** 2 / (h + LEAF_WEIGHT) + (all_g - g) ** 2 / (all_h - h + LEAF_WEIGHT)
                    - all_g ** 2 / (all_h + LEAF_WEIGHT)).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            self.features[tree, first:first + nodes] = best // BINS
            self.bins[tree, first:first + nodes] = np.where(gain.max(axis=1) > 1e-9, best % BINS, BINS)
            node = self._step(tree, binned, node)
        leaf = node - (2 ** DEPTH - 1)
        sums = [np.bincount(leaf, v, 2 ** DEPTH) for v in (slope, weight)]
        self.leaves[tree] = LEARNING_RATE * sums[0] / (sums[1] + LEAF_WEIGHT)
        return self.leaves[tree][leaf]

    def _step(self, tree: int, binned: np.ndarray, node: np.ndarray) -> np.ndarray:
        value = binned[np.arange(len(binned)), self.features[tree, node]]
        return 2 * node + 1 + (value > self.bins[tree, node])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        binned, total = self._binned(rows), np.full(len(rows), self.start)
        for tree in range(TREES):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = self._step(tree, binned, node)
            total += self.leaves[tree][node - (2 ** DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def train_quality(documents: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Learn from ``labels (doc_id, quality)`` and the texts they belong to.

    Of more than ``TRAINING_ROWS`` labels, those first in hash order are taken;
    that bound lets them be sent to every scan task. NULL labels are left out.
    """
    sample = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS))

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_statistics_of(texts)))

    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "quality", statistics("text").alias("row")).toPandas())
    rows = rows.sort_values(["doc_id", "quality"])
    return BoostedTrees(np.array(rows["row"].tolist()).reshape(-1, len(STATISTICS)),
                        rows["quality"].to_numpy(float))


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.3 up).

    Columns of those names are replaced. NULL and empty texts are scored like
    any other, from statistics that are all zero.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_statistics_of(texts)))

    kept = [c for c in documents.columns if c not in ("score", "predicted")]
    return (documents.select(*kept, score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned outside the held-out fold."""
    documents = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    fold = id_fold("doc_id", FOLDS)
    model = train_quality(documents, labels.where(fold != HELD_OUT_FOLD))
    rows = documents.select("doc_id", (fold == HELD_OUT_FOLD).alias("held_out"), "text")
    return score_quality(rows, model).drop("text")
