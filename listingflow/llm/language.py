"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent runs of one to three letters of a language,
in order of frequency. A document's own list is compared with each profile:
every n-gram costs the number of places it is out of place, or the profile's
whole length if the profile lacks it. The language with the least cost wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.llm.tables import id_fold, read_corpus

PROFILE_SIZE = 400
UNKNOWN = "und"
HELD_OUT_FOLD, FOLDS = 1, 3
# Characters counted at once; longer texts are counted slice by slice.
SLICE_CHARS = 1 << 18
# A code point takes 21 bits, so three fit in one 64-bit number.
_BITS = 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point that is a letter, and 0 for the others."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)), np.int32)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(keys, return_inverse=True)
    return grams, np.bincount(at, counts, len(grams)).astype(np.int64)


def _pieces(text: str | None) -> Iterator[str]:
    """The text in lower case, in pieces that end where a word does."""
    end, text = 0, text or ""
    while end < len(text):
        start, end = end, end + SLICE_CHARS
        while end < len(text) and text[end].isalpha():
            end += 1
        yield text[start:end].lower()


def _count_piece(piece: str) -> tuple[np.ndarray, np.ndarray]:
    points = np.zeros(len(piece) + 2, np.int64)
    points[1:-1] = _letters()[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)]
    letter = points != 0
    points = points[np.concatenate([[True], letter[1:] | letter[:-1]])]
    pairs = (points[:-1] << _BITS) | points[1:]
    triples = ((pairs[:-1] << _BITS) | points[2:])[points[1:-1] != 0]
    return np.unique(np.concatenate([points[points != 0], pairs, triples]), return_counts=True)


def _sum_parts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return _sum_by_key(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of a text in ascending order, and their counts.

    Letters are lower-cased; anything else separates words. N-grams of two and
    three also see the edges of words.
    """
    return _sum_parts([_count_piece(piece) for piece in _pieces(text)])


def _count_together(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts. Short texts are joined and counted at once."""
    parts, joined, chars = [], [], 0
    for piece in (piece for text in texts for piece in _pieces(text)):
        if joined and chars + len(piece) > SLICE_CHARS:
            parts.append(_count_piece("\n".join(joined)))
            joined, chars = [], 0
        joined.append(piece)
        chars += len(piece) + 1
    return _sum_parts([*parts, _count_piece("\n".join(joined))])


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: dict[str, list[int]] = {}
        for row, lang in enumerate(batch.column("lang").to_pylist()):
            rows.setdefault(lang, []).append(row)
        for lang, own in rows.items():
            grams, counts = _count_together(batch.column("text")[row].as_py() for row in own)
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                   pa.array(counts)], ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled (text, lang)``.

    N-grams are counted over every whole text. Only ``PROFILE_SIZE`` numbers a
    language reach the driver. Rows without a language don't count.
    """
    counts = (labelled.where("lang IS NOT NULL").select("lang", "text")
              .mapInArrow(_count_by_language, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE_SIZE)
    rows = top.select("lang", "gram", "place").toPandas().sort_values(["lang", "place"])
    return {lang: part["gram"].to_numpy(np.int64) for lang, part in rows.groupby("lang")}


class _Profiles:
    """Profiles of all languages in one table: a row for each n-gram, a column for each language."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = sorted(profiles)
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
        # The last row is for n-grams that no profile has.
        self.places = np.full((len(self.grams) + 1, len(self.names)), -1, np.int32)
        for i, name in enumerate(self.names):
            self.places[np.searchsorted(self.grams, profiles[name]), i] = np.arange(len(profiles[name]))

    def best(self, text: str | None) -> tuple[str, float]:
        grams, counts = count_ngrams(text)
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        own = grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = self.places[np.where(self.grams[at] == own, at, -1)]
        moved = np.abs(places - np.arange(len(own))[:, None])
        costs = np.where(places < 0, PROFILE_SIZE, moved).sum(axis=0) / len(own)
        least = int(np.argmin(costs))
        return self.names[least], float(1 - costs[least] / PROFILE_SIZE)


def identify_language(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) for each text.

    Columns of those names that are already there are replaced. A NULL text
    or one without any letter gives ``und`` and 0, and so does every text if
    there are no profiles. Ties go to the language first in the alphabet.
    """
    known = _Profiles(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.best(text) for text in texts], columns=["lang_pred", "score"])

    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    found = documents.select(*kept, identify("text").alias("_found"))
    return found.select(*kept, "_found.lang_pred", "_found.score")


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with profiles learned outside the held-out fold."""
    documents = read_corpus(spark, data_dir, "documents")
    fold = id_fold("doc_id", FOLDS)
    profiles = learn_profiles(documents.where(fold != HELD_OUT_FOLD))
    return identify_language(
        documents.select("doc_id", (fold == HELD_OUT_FOLD).alias("held_out"), "text"),
        profiles).drop("text")
