"""Near-duplicate documents by circulant MinHash.

Two permutations of the 32-bit universe make the whole signature: the first
scatters a document's shingles, the second, circularly shifted by 0, 1, 2, ...
places, gives one coordinate per shift (the smallest image). Documents that
agree in all coordinates of a band share a bucket, and the true Jaccard
similarity on full shingle sets decides every link inside a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.components import connected_components
from listingflow.llm.shingles import shingle_set
from listingflow.llm.tables import read_corpus, saved

# A pair at the threshold shares none of 32 bands of 4 coordinates with
# probability (1 - 0.75**4)**32, about 5 in a million.
BANDS = 32
BAND_WIDTH = 4
LINK_PERCENT = 75
# Distinct texts compared in one task at a time.
BLOCK_TEXTS = 2048

_SHIFTS = np.arange(BANDS * BAND_WIDTH, dtype=np.uint32)[:, None]
_SCATTER = np.uint32(0x7FEB352D), np.uint32(0x846CA68B)
_PERMUTE = np.uint32(0x21F0AAAD), np.uint32(0xD35A2D97)


def _permutation(x: np.ndarray, factors: tuple[np.uint32, np.uint32]) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, applied in place."""
    x *= factors[0]
    x ^= x >> np.uint32(15)
    x *= factors[1]
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a non-empty shingle set."""
    items = (shingles >> np.uint64(32)).astype(np.uint32)
    items = _permutation(items, _SCATTER)
    items ^= items >> np.uint32(16)
    lowest = np.full(len(_SHIFTS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(items), 256):
        shifted = items[None, i:i + 256] + _SHIFTS
        np.minimum(lowest, _permutation(shifted, _PERMUTE).min(axis=1), out=lowest)
    return lowest


def _band_keys(lowest: np.ndarray) -> list[int]:
    rows = lowest.reshape(BANDS, BAND_WIDTH)
    return [xxhash.xxh3_64_intdigest(row.tobytes(), band) - (1 << 63)
            for band, row in enumerate(rows)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set fingerprint and band keys of each text."""
    for batch in batches:
        sizes, prints, bands = [], [], []
        for text in batch.column("text").cast(pa.binary()):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            prints.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            bands.append(_band_keys(signature(shingles)) if len(shingles) else None)
        yield pa.record_batch([batch.column("doc_id"), batch.column("_text_hash"),
                               pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                               pa.array(bands, pa.list_(pa.int64()))],
                              ["doc_id", "_text_hash", "n_shingles", "set_id", "bands"])


def _links_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links that join the texts of one block into its components.

    A text is compared with the whole block in one pass: the intersections are
    sums over a lookup table of its shingles. This goes on until all texts not
    yet compared are in one component. They need no more links among
    themselves, so the components found don't depend on the order of rows.
    """
    block = block.drop_duplicates("set_id", ignore_index=True)
    names, group = np.unique(block["component"].to_numpy(), return_inverse=True)
    links = []
    if len(names) > 1:
        sets = [shingle_set(text.encode()) for text in block["text"]]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        known, items = np.unique(np.concatenate(sets), return_inverse=True)
        table = np.zeros(len(known), np.int64)
        waiting = np.ones(len(sets), bool)
        while len(outside := np.flatnonzero(waiting & (group != np.bincount(group[waiting]).argmax()))):
            i = outside[0]
            waiting[i] = False
            own = items[starts[i]:starts[i] + sizes[i]]
            table[own] = 1
            shared = np.add.reduceat(table[items], starts)
            table[own] = 0
            linked = 100 * shared >= LINK_PERCENT * (sizes + sizes[i] - shared)
            for other in np.unique(group[linked]):
                if other != group[i]:
                    links.append((block["set_id"][i], block["set_id"][np.argmax(linked & (group == other))]))
                    group[group == other] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype=object)


def _links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links among ``members (bucket, set_id, component)``, bucket by bucket.

    Buckets of more than ``BLOCK_TEXTS`` texts are cut into blocks, and each
    pair of blocks is its own group, so no task holds more than two blocks.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("set_id", F.lit("block")), F.col("blocks")).cast("int")
    paired = (members.join(sizes, "bucket").withColumn("blocks", blocks).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("bucket", "set_id", "component", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    return (paired.join(texts, "set_id").groupBy("bucket", "low", "high")
            .applyInPandas(_links_in_block, "a binary, b binary"))


def _keyed(documents: DataFrame) -> DataFrame:
    """With ``_row_id`` and ``_text_hash``, which tell texts apart where an id is missing or repeated."""
    return documents.withColumns({"_row_id": F.coalesce("doc_id", F.lit(-1)).cast("long"),
                                  "_text_hash": F.xxhash64("text")})


def _grouped(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``_text_hash``, ``n_shingles`` and the ``root`` of its group for each row.

    Documents with equal shingle sets are one node from the start, so copies
    never meet in a bucket. First each bucket's members are compared around
    the bucket's smallest node, then every bucket that still holds several
    components is searched in full.
    """
    documents = _keyed(documents.select("doc_id", "text"))
    sketches = saved(
        documents.select("doc_id", "_text_hash", "text").mapInArrow(
            _sketch, "doc_id long, _text_hash long, n_shingles long, set_id binary, bands array<long>"),
        "sketches")
    nodes = sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(-1)).alias("_row_id"), "_text_hash")).alias("source"),
        F.first("bands").alias("bands"))
    in_bands = nodes.select("set_id", "source", F.explode("bands").alias("bucket"))
    shared = (in_bands.groupBy("bucket").agg(F.min("set_id").alias("pivot"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    members = saved(in_bands.join(shared, "bucket"), "buckets")

    wanted = members.select("set_id", "source.*").distinct()
    texts = saved(wanted.join(documents.drop("doc_id"), ["_row_id", "_text_hash"])
                  .dropDuplicates(["set_id"]).select("set_id", "text"), "texts")
    stars = members.where("set_id != pivot").select("pivot", "set_id").distinct()
    stars = stars.union(stars.select("pivot", F.col("pivot").alias("set_id")).distinct())
    first = saved(_links(stars.select(F.col("pivot").alias("bucket"), "set_id",
                                      F.col("set_id").alias("component")), texts), "links")

    roots = connected_components(first)
    labelled = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "bucket", "set_id", F.coalesce("root", "set_id").alias("component"))
    # Near copies share many buckets; one of those with the same members is enough.
    members_hash = F.struct(*[F.bit_xor(F.xxhash64("set_id", F.lit(i))) for i in range(2)]).alias("members")
    mixed = (labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            members_hash)
             .where("low != high").groupBy("members").agg(F.min("bucket").alias("bucket")).select("bucket"))
    second = saved(_links(labelled.join(mixed, "bucket"), texts), "links")

    roots = connected_components(first.union(second)).withColumnRenamed("node", "set_id")
    return (sketches.drop("bands").join(roots, "set_id", "left")
            .select("doc_id", "_text_hash", "n_shingles", F.coalesce("root", "set_id").alias("root")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose word shingles overlap by three quarters or more.

    Takes ``documents`` with ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id reachable over links) and ``kept`` (true for that id).

    Repeated rows each get a row and share a group. Texts that are NULL, empty
    or only white space have no shingles, link with nothing and are kept. An
    empty table gives an empty result.
    """
    rows = _grouped(documents)
    smallest = rows.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.coalesce("smallest", "doc_id")
    return (rows.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row left of each group: that of the smallest id.

    Of repeated rows one stays; a row without an id stays only if its group
    has no row with one. Texts without words are in no group and all stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(-1)).alias("_row_id"),
                           "_text_hash")).alias("first")
    kept = _grouped(documents).where("root IS NOT NULL").groupBy("root").agg(first).select(
        "first._row_id", "first._text_hash")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keys = ["_row_id", "_text_hash"]
    chosen = _keyed(documents.where(has_words)).join(kept, keys, "left_semi").dropDuplicates(keys)
    return chosen.select(*documents.columns).union(documents.where(~has_words))


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))
