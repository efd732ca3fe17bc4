"""Mixing a corpus to target shares of its domains, with soft membership.

A classifier learned from the labelled table gives every document its chances
of belonging to each domain. Document rates (how often to use a document) then
follow from least squares: the expected tokens of each domain should match its
target, and no rate is negative. Projected gradient steps need only the totals
by domain from the whole corpus, a handful of numbers a step.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.quality import STATISTICS, BoostedTrees, statistics_of
from listingflow.llm.shingles import word_hashes
from listingflow.llm.tables import read_corpus, saved

log = logging.getLogger(__name__)

DOMAINS = ("clean", "poor", "toxic")
# Shares of tokens to aim for. Clean text keeps its tokens; the others shrink around it.
TARGET_SHARES = {"clean": 0.97, "poor": 0.03, "toxic": 0.0}
ANCHOR = "clean"
# At most so many labelled rows are gathered to train on.
TRAINING_ROWS = 20_000
WORD_BUCKETS = 1 << 18
# The fit ends once every domain is so close to its target, as a share of its own tokens.
TOLERANCE = 0.005
# After so many steps the rates are written out, so that their expression stays short.
STEPS_PER_TABLE = 16


def _buckets(words: np.ndarray) -> np.ndarray:
    return np.unique(words >> np.uint64(46)).astype(np.int64)


class DomainClassifier:
    """Boosted trees per domain over text statistics and tell-tale words.

    ``counts`` tells how many texts of each domain hold each bucket of words, ``sizes`` how many
    texts there were. The trees are grown from other texts, so they see honest word scores.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        sizes = sizes[:, None]
        others, rest = counts.sum(axis=0) - counts, sizes.sum() - sizes
        odds = np.log((counts + 0.5) / (sizes + 1)) - np.log((others + 0.5) / (rest + 1))
        self.weights = (odds * counts / (counts + 5)).astype(np.float32)
        self.trees: list[BoostedTrees] = []

    def grow(self, rows: np.ndarray, domains: np.ndarray) -> None:
        """Grow the trees from the ``statistics`` of labelled texts."""
        self.trees = [BoostedTrees(rows, (domains == d).astype(float)) for d in range(len(DOMAINS))]

    def statistics(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of words and the numbers that the trees look at."""
        sizes, rows = [], []
        for text in texts:
            data = (text or "").encode()
            words = word_hashes(data)
            own = self.weights[:, _buckets(words)].max(axis=1, initial=0)
            sizes.append(len(words))
            rows.append(statistics_of(data, words) + own.tolist())
        return np.array(sizes, np.int64), np.array(rows).reshape(-1, len(STATISTICS) + len(DOMAINS))

    def posteriors(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of words and its chance of each domain; chances add up to one."""
        sizes, rows = self.statistics(texts)
        chances = np.stack([trees.score(rows) for trees in self.trees], axis=1)
        return sizes, chances / chances.sum(axis=1, keepdims=True)


def train_domains(documents: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Learn the domains from ``labels (doc_id, quality, toxic)``.

    Toxic rows are ``toxic``, other rows of quality 0 ``poor``, the rest ``clean``; rows with
    a NULL label are left out. Of more than ``TRAINING_ROWS`` rows, those first in hash
    order are taken. One half of them teaches which words tell a domain apart, the other grows the trees.
    Texts stay in the tasks; only counts and statistics are gathered. Without labels all
    domains are equally likely.
    """
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0)
    sample = (labels.where("quality IS NOT NULL AND toxic IS NOT NULL AND doc_id IS NOT NULL")
              .select("doc_id", domain.alias("domain"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(TRAINING_ROWS))
    rows = saved(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        F.xxhash64("doc_id", F.lit("order")).alias("order"), "domain", "text"), "labelled")
    for_words = F.col("order") % 2 == 0

    @F.pandas_udf("array<long>")
    def buckets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _buckets(word_hashes((text or "").encode())))

    sizes, counts = np.zeros(len(DOMAINS)), np.zeros((len(DOMAINS), WORD_BUCKETS))
    for row in rows.where(for_words).groupBy("domain").count().collect():
        sizes[row["domain"]] = row["count"]
    found = (rows.where(for_words).select("domain", F.explode(buckets("text")).alias("bucket"))
             .groupBy("domain", "bucket").count().toPandas())
    counts[found["domain"], found["bucket"]] = found["count"]
    classifier = DomainClassifier(counts, sizes)

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(classifier.statistics(texts)[1]))

    found = (rows.where(~for_words).select("order", "domain", statistics("text").alias("row")).toPandas()
             .sort_values(["order", "domain"]))
    classifier.grow(np.array(found["row"].tolist()).reshape(-1, len(STATISTICS) + len(DOMAINS)),
                    found["domain"].to_numpy(int))
    return classifier


def _fitted(members: DataFrame, shares: dict[str, float]) -> DataFrame:
    """``members`` with the ``rate`` that brings each domain's expected tokens to its target.

    Texts that most likely belong to the anchor are used once, and those of domains with
    target zero never. The rates of all others follow from projected gradient steps. A domain's
    error is measured against what these texts can still change, which makes a full step safe.
    """
    fitted = [name for name in DOMAINS if name != ANCHOR and shares[name] > 0]
    likely = F.greatest(*DOMAINS)
    unwanted = F.greatest(F.lit(-1.0), *[F.col(name) for name in DOMAINS if shares[name] == 0])
    fixed = F.when(F.col(ANCHOR) == likely, 1.0).when(unwanted == likely, 0.0)
    members = members.withColumn("rate", F.coalesce(fixed, F.lit(1.0)))
    rate, steps, before = F.col("rate"), 0, None
    while True:
        used = F.col("tokens") * rate
        free = F.when(fixed.isNull() & (rate > 0), F.col("tokens"))
        row = members.agg(F.sum(F.col(ANCHOR) * used), *[F.sum(F.col(name) * used) for name in fitted],
                          *[F.sum(F.col(name) * free) for name in fitted]).first()
        anchor, *sums = [value or 0.0 for value in row]
        now, movable = np.array(sums).reshape(2, -1)
        target = anchor / shares[ANCHOR] * np.array([shares[name] for name in fitted])
        missed = np.abs(now - target) / np.maximum(target, 1e-300)
        if missed.max(initial=0) <= TOLERANCE or not anchor:
            break
        if not movable.any() or (before is not None and np.abs(now - before).max() <= 1e-4 * TOLERANCE * target.min()):
            log.warning("target shares are out of reach; tokens miss them by %s",
                        ", ".join(f"{name} {value:.3g}" for name, value in zip(fitted, missed, strict=True)))
            break
        slopes = np.divide(now - target, movable, out=np.zeros_like(now), where=movable > 0)
        slope = sum((F.col(name) * float(value) for name, value in zip(fitted, slopes, strict=True)), F.lit(0.0))
        rate = F.coalesce(fixed, F.greatest(F.lit(0.0), rate - slope))
        before, steps = now, steps + 1
        if steps % STEPS_PER_TABLE == 0:
            members, rate = saved(members.withColumn("rate", rate), "rates"), F.col("rate")
    return members.withColumn("rate", rate)


def mix_domains(documents: DataFrame, classifier: DomainClassifier,
                shares: dict[str, float] | None = None, text: str = "text") -> DataFrame:
    """``documents`` with ``tokens``, a chance for each domain, ``rate`` and ``copies``.

    ``tokens`` counts words. ``copies`` is the rate in whole numbers: the part
    behind the point is the chance of one copy more, drawn from a hash of the
    row, so a repeated run draws alike. Drawn totals differ from fitted ones by chance, less so in
    a larger corpus. Columns of these names are replaced. ``text`` names the column with the texts.

    NULL and empty texts have no tokens and so don't move the totals; they get
    a rate like any other. Targets that can't be met are approached as far as the rates
    allow, and a warning is logged. An empty table gives an empty result.
    """
    added = ("tokens", *DOMAINS, "rate", "copies")
    kept = [c for c in documents.columns if c not in added]
    hashable = [c for c, kind in documents.dtypes if "map<" not in kind and "variant" not in kind]

    @F.pandas_udf(f"tokens long, {', '.join(f'{name} double' for name in DOMAINS)}")
    def classify(texts: pd.Series) -> pd.DataFrame:
        tokens, chances = classifier.posteriors(texts)
        return pd.DataFrame({"tokens": tokens, **dict(zip(DOMAINS, chances.T, strict=True))})

    members = saved(documents.select(*kept, F.xxhash64(*hashable).alias("_draw"), classify(text).alias("_is"))
                    .select(*kept, "_draw", "_is.*"), "domains")
    whole = F.floor("rate")
    draw = F.pmod(F.xxhash64("_draw", F.lit("draw")), F.lit(1 << 20)) / (1 << 20)
    copies = whole + (draw < F.col("rate") - whole).cast("int")
    return _fitted(members, shares or TARGET_SHARES).withColumn("copies", copies.cast("int")).drop("_draw")


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain chances, rate and copies of every document."""
    documents = read_corpus(spark, data_dir, "documents")
    classifier = train_domains(documents, read_corpus(spark, data_dir, "labels"))
    return mix_domains(documents.select("doc_id", "text"), classifier).drop("text")
