"""Packing tokenized documents into fixed-length training sequences.

How many pieces there are of each length decides the whole packing, and that
is at most 2048 numbers at any corpus size. The driver turns them into a plan
of fillings ("so many sequences hold lengths 1500, 500 and 48"). Each piece
then finds its own place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.llm.tables import read_corpus, saved

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "word_bpe_49k.json"
# Distinct words whose ids a Python worker remembers; later ones are encoded anew.
WORD_CACHE = 500_000
# Unseen words encoded in one call.
WORDS_PER_CALL = 50
# About as much text is tokenized at once; a text is never divided.
TEXT_BYTES = 4 << 20
# Marks that end a word, after a plain letter or digit. Special tokens end with ">", so it isn't one.
LAST_MARKS = r"([0-9A-Za-zÀ-ÖØ-öø-ÿ])([!-/:-=?@\[-`{-~]+)(\s|$)"


class WordTokenizer:
    """Token ids of whole texts from remembered ids of their words.

    For tokenizers that drop white space and never join text across it, the
    ids of a text are those of its words in order, and most words repeat.
    Marks after a word have ids of their own, so a word is encoded once whatever
    follows it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}

    def _encode(self, words: list[str]) -> list[bytes]:
        runs = [words[i:i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        found = []
        for run in runs:
            code = self.tokenizer.encode(" ".join(run), add_special_tokens=False)
            lengths = np.fromiter(map(len, run), np.int64, len(run)) + 1
            raw = np.array(code.ids, "<u4").tobytes()
            begins = np.fromiter(map(itemgetter(0), code.offsets), np.int64, len(raw) // 4)
            cuts = (4 * np.searchsorted(begins, np.cumsum(lengths) - lengths)).tolist() + [len(raw)]
            found += [raw[low:high] for low, high in pairwise(cuts)]
        return found

    def encode_batch(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit token ids of each text; NULL counts as empty."""
        apart = pc.replace_substring_regex(texts.fill_null(""), LAST_MARKS, r"\1 \2\3")
        split = pc.ascii_split_whitespace(apart)
        places = split.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        coded = [self.known.get(word) for word in words]
        unseen = [i for i, ids in enumerate(coded) if ids is None]
        found = self._encode([words[i] for i in unseen]) if unseen else []
        for i, ids in zip(unseen, found, strict=True):
            coded[i] = ids
        if len(self.known) + len(found) <= WORD_CACHE:
            self.known.update((words[i], coded[i]) for i in unseen)
        ids = pa.array(coded, pa.large_binary()).take(places.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary()))
        return joined.to_pylist()


@lru_cache(maxsize=1)
def _tokenizer(name: str) -> WordTokenizer:
    return WordTokenizer(SparkFiles.get(name))


def token_pieces(documents: DataFrame, tokenizer_path: str, keep_ids: bool = True) -> DataFrame:
    """Tokenize whole texts and cut those over a sequence's length into pieces.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers) and, if asked for, the ``ids``. Each document ends with id 0, so
    a NULL or empty text is one piece of one token.
    """
    context = documents.sparkSession.sparkContext
    if not any(str(f).endswith("/" + os.path.basename(tokenizer_path)) for f in context.listFiles):
        context.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    step = 4 * SEQUENCE_TOKENS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0))
            cuts = np.flatnonzero(np.diff(sizes // TEXT_BYTES)) + 1
            for low, high in pairwise(np.unique([0, *cuts, batch.num_rows]).tolist()):
                part = batch.slice(low, high - low)
                coded = _tokenizer(name).encode_batch(part.column("text"))
                rows = [(doc, i, raw[at:at + step])
                        for doc, ids in zip(part.column("doc_id").to_pylist(), coded, strict=True)
                        for raw in [ids + end] for i, at in enumerate(range(0, len(raw), step))]
                docs, pieces, raws = zip(*rows, strict=True)
                numbers = np.array(pieces, np.int64)
                columns = [pa.array(docs, pa.int64()), pa.array(numbers.astype(np.int32)),
                           pa.array(numbers * SEQUENCE_TOKENS),
                           pa.array([len(raw) // 4 for raw in raws], pa.int64()),
                           pa.array([zlib.crc32(raw) for raw in raws], pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array([np.frombuffer(raw, "<i4") for raw in raws], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.record_batch(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, schema + (", ids array<int>" if keep_ids else ""))


def _exact_filling(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``; the longest first."""
    def pair(total: int) -> tuple[int, int] | None:
        longer = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (left[longer] > 0) & (left[total - longer] > (longer == total - longer))
        return (int(longer[fits.argmax()]), total - int(longer[fits.argmax()])) if fits.any() else None

    if left[gap]:
        return (gap,)
    if gap > 1 and (found := pair(gap)):
        return found
    for first in np.flatnonzero(left[:max(0, gap - 1)])[::-1]:
        left[first] -= 1
        found = pair(gap - int(first))
        left[first] += 1
        if found:
            return int(first), *found
    return None


def plan_fillings(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Fillings as ``(lengths, how many sequences)`` for ``counts`` by length.

    The longest remaining piece opens a sequence. Whenever one to three other
    lengths fill its gap exactly, as many sequences as the counts allow are
    made that way at once; otherwise the longest piece that fits goes in.
    """
    left, plan = counts.copy(), []
    capacity = len(counts) - 1
    for longest in range(capacity, 0, -1):
        while left[longest]:
            filling, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                more = _exact_filling(left, gap)
                if not more:
                    fitting = np.flatnonzero(left[:gap + 1])
                    if not len(fitting):
                        break
                    more = (int(fitting[-1]),)
                for length in more:
                    left[length] -= 1
                filling += more
                gap -= sum(more)
            again = min(int(left[length]) // n for length, n in Counter(filling).items())
            for length in filling:
                left[length] -= again
            plan.append((tuple(filling), again + 1))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Sorted rows of sort key, first rank, pieces a sequence, first sequence, offset and length."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length, n in Counter(filling).items():
            rows.append((_rank_key(length, used[length]), used[length], n, sequence, offset, length))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


def _rank_key(length, rank):
    return length * (1 << 50) + rank


def pack(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each one goes.

    Pieces of one length may be a large share of all, so ranks within a length
    are counted by hashed parts of it and then added up.
    """
    pieces = saved(pieces, "pieces")
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(SEQUENCE_TOKENS + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row a length
        counts[row["length"]] = row["n"]
    places = _places(plan_fillings(counts))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(inside)).join(starts, ["length", "part"])
              .withColumn("rank", F.col("first") + F.col("rank") - 1))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = places[np.searchsorted(places[:, 0], _rank_key(length, rank).to_numpy(), "right") - 1]
        since = rank.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + since // row[:, 2],
                             "offset": row[:, 4] + since % row[:, 2] * row[:, 5]})

    columns = [c for c in pieces.columns if c != "part"]
    return (ranked.select(*columns, place("length", "rank").alias("_place"))
            .select(*columns, "_place.sequence_id", "_place.offset"))


def pack_documents(documents: DataFrame, tokenizer_path: str, keep_ids: bool = True) -> DataFrame:
    """Tokenize ``documents`` and pack them into sequences of at most 2048 tokens.

    One row per piece, as ``token_pieces`` gives it, with ``sequence_id`` and
    ``offset``. Rows with a NULL or repeated ``doc_id`` are packed like any
    other; an empty table gives an empty result; other columns are ignored.
    """
    return pack(token_pieces(documents, tokenizer_path, keep_ids))


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences; the tokenizer is read from ``$TOKENIZER_DIR``."""
    return pack_documents(read_corpus(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), keep_ids=False)
