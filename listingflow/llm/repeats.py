"""Removing long strings that the corpus repeats, to the byte.

Equal strings choose equal anchors, so all copies of a string meet in one
shard. There a run-length index of the gathered stretches tells for each place
how long its longest match elsewhere is. Only stretches around anchors that
occur twice or more are gathered; text that nothing repeats never is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.anchors import find_anchors, rolling_hashes
from listingflow.llm.run_index import matching_statistics
from listingflow.llm.tables import read_corpus, saved

REPEAT_BYTES = 400
# Stretches indexed together in one task, about half a megabyte.
SHARD_STRETCHES = 1000
# An anchor with more stretches than a task should hold is settled by hashes instead.
MOST_STRETCHES = 8192


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last place of each run of true flags."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _text_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(key, *find_anchors(np.frombuffer(text.as_py(), np.uint8), REPEAT_BYTES))
                 for key, text in zip(batch.column("key").to_pylist(), batch.column("text").cast(pa.binary()),
                                      strict=True)]
        keys = [key for key, names, *_ in found for _ in names]
        columns = [np.concatenate([row[i] for row in found]) for i in (1, 2, 3, 4)] if found else [np.empty(0, int)] * 4
        yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(columns[0].view(np.int64)),
                               *[pa.array(column, pa.int64()) for column in columns[1:]]],
                              ["key", "anchor", "first", "last", "places"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each repeated anchor of a text answers for."""
    for batch in batches:
        rows = [(key, a["anchor"], a["n"], a["first"], text[a["first"]:a["last"] + REPEAT_BYTES])
                for key, raw, anchors in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(),
                                             batch.column("anchors").to_pylist(), strict=True)
                for text in [raw.encode()] for a in anchors]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                              ["key", "anchor", "n", "first", "stretch"])


def _search(shard: pd.DataFrame) -> pd.DataFrame:
    """Spans of a shard's texts that lie in repeated strings."""
    # Copies of a stretch repeat as a whole and are indexed once.
    names, stretches = pd.factorize(shard["stretch"])
    lengths = np.array([len(s) for s in stretches]) + 1
    offsets = np.cumsum(lengths) - lengths
    copied = np.repeat(np.bincount(names) > 1, lengths)
    room = np.repeat(offsets + lengths - 1, lengths) - np.arange(len(copied))
    repeated = (matching_statistics(list(stretches)) >= REPEAT_BYTES) | (copied & (room >= REPEAT_BYTES))
    low, high = _runs(repeated)
    at = np.searchsorted(offsets, low, "right") - 1
    runs = pd.DataFrame({"name": at, "low": low - offsets[at], "high": high - offsets[at]})
    found = pd.DataFrame({"name": names, "key": shard["key"], "first": shard["first"]}).merge(runs, on="name")
    return pd.DataFrame({"key": found["key"], "begin": found["first"] + found["low"],
                         "end": found["first"] + found["high"] - 1 + REPEAT_BYTES})


def _string_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every string of a crowded anchor."""
    for batch in batches:
        for i in range(batch.num_rows):
            hashes = rolling_hashes(np.frombuffer(batch.column("stretch")[i].as_py(), np.uint8), REPEAT_BYTES)
            begin = np.arange(len(hashes), dtype=np.int64) + batch.column("first")[i].as_py()
            yield pa.record_batch([pa.array([batch.column("key")[i].as_py()] * len(hashes), pa.binary()),
                                   pa.array(hashes.view(np.int64)), pa.array(begin)], ["key", "string", "begin"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the spans from each text."""
    for batch in batches:
        removed, spans, digests = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data = np.frombuffer(text.encode(), np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, [s["begin"] for s in found], 1)
            np.add.at(depth, [s["end"] for s in found], -1)
            gone = np.cumsum(depth)[:-1] > 0
            low, high = _runs(gone)
            removed.append(int(gone.sum()))
            spans.append([{"begin": int(a), "end": int(b)} for a, b in zip(low, high, strict=True)])
            digests.append(hashlib.sha256(data[~gone].tobytes()).hexdigest())
        yield pa.record_batch([batch.column("key"), pa.array(removed, pa.int64()),
                               pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                               pa.array(digests, pa.string())], ["key", "n_removed", "spans", "kept_sha256"])


def find_repeats(documents: DataFrame) -> DataFrame:
    """Where texts hold strings of 400 bytes that also start anywhere else.

    Takes ``documents`` with ``doc_id`` and ``text``. Returns one row per input
    row: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (begin and end of each
    maximal run of such bytes, in the UTF-8 text) and ``kept_sha256`` of the rest.

    A NULL text counts as empty. A text that stands in two rows repeats as a
    whole, if it has 400 bytes. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = documents.select("doc_id", text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("key"))
    sizes = saved(documents.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"),
                                   F.sha2(F.col("text").cast("binary"), 256).alias("whole_sha256")), "sizes")
    long_texts = documents.where(F.octet_length("text") >= REPEAT_BYTES).select("key", "text")
    anchors = saved(long_texts.mapInArrow(_text_anchors, "key binary, anchor long, first long, last long, places long")
                    .distinct(), "anchors")
    # A string can also start twice within the stretches of one anchor.
    common = (anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum("places").alias("places"))
              .where("places > 1").select("anchor", "n"))
    repeated = (anchors.join(common, "anchor").groupBy("key")
                .agg(F.collect_list(F.struct("anchor", "n", "first", "last")).alias("anchors")))
    texts = saved(long_texts.dropDuplicates(["key"]).join(repeated, "key"), "texts")

    pieces = texts.mapInArrow(_stretches, "key binary, anchor long, n long, first long, stretch binary")
    total = texts.agg(F.sum(F.size("anchors"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(max(1, math.ceil(total / SHARD_STRETCHES))))
    indexed = (pieces.where(F.col("n") <= MOST_STRETCHES).select("key", "first", "stretch", shard.alias("shard"))
               .groupBy("shard").applyInPandas(_search, "key binary, begin long, end long"))
    strings = pieces.where(F.col("n") > MOST_STRETCHES).mapInArrow(
        _string_hashes, "key binary, string long, begin long")
    twice = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    crowded = strings.join(twice, "string").select("key", "begin", (F.col("begin") + REPEAT_BYTES).alias("end"))

    spans = indexed.union(crowded).groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    cut = texts.select("key", "text").join(spans, "key").mapInArrow(
        _cut, "key binary, n_removed long, spans array<struct<begin:long,end:long>>, kept_sha256 string")

    copies = sizes.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= REPEAT_BYTES)
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.col("n_bytes").alias("end")))
    none = F.expr("cast(array() as array<struct<begin:long,end:long>>)")
    return sizes.join(copies, "key").join(cut, "key", "left").select(
        "doc_id", "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, all_of_it).otherwise(F.coalesce("spans", none)).alias("spans"),
        F.when(whole, F.sha2(F.lit("").cast("binary"), 256)).otherwise(
            F.coalesce("kept_sha256", "whole_sha256")).alias("kept_sha256"))


def corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated text, and a digest of what is left."""
    found = find_repeats(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
