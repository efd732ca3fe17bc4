"""Hard negatives: vectors of other labels that score nearly as well as an anchor's positives.

Vectors are laid out along a Hilbert curve within their label and stored in blocks, each
with the smallest and largest value of every dimension (its zone). Interval arithmetic on
a zone bounds the inner product of an anchor with everything in the block, and so tells
which blocks can hold scores that the anchor's windows ask for. Only those are read.
"""

from __future__ import annotations

from collections.abc import Callable
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.llm.tables import saved
from listingflow.llm.vectors import stack
from listingflow.operators.ranking import with_global_rank

POSITIVES, NEGATIVES = 5, 3
# Negatives score between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
BLOCK_VECTORS, CHUNK_ANCHORS, PACK_ZONES = 4096, 1024, 4096
# Windows whose scores a task holds at a time.
TASK_WINDOWS = 512
# The curve runs through the dimensions that vary most.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
# Inner products stay within the whole numbers that doubles hold exactly.
FURTHEST = 1 << 53

_BLOCK = "block long, first_label long, last_label long, low binary, high binary, ids binary, labels binary, matrix binary"
_ASKS = ("vec_id", "label", "values", "chunk", "name", "low", "high")
_FOUND = "anchor_id long, name long, vec_id long, score long"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``points`` on the Hilbert curve; coordinates have ``bits`` bits."""
    axes = list(points.astype(np.int64).T)
    for bit in range(bits - 1, 0, -1):  # undo the turns of each smaller cube
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):  # Gray code over the axes
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ flips) >> bit) & 1)
    return keys


def _packed(numbers: np.ndarray) -> bytes:
    """An array of whole numbers as bytes, in the narrowest type that holds it."""
    smallest = np.promote_types(*[np.min_scalar_type(int(end)) for end in (numbers.min(initial=0), numbers.max(initial=0))])
    held = BytesIO()
    np.save(held, numbers.astype(smallest if smallest.kind in "iu" else np.int64))
    return held.getvalue()


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.load(BytesIO(data)).astype(kind)


def _along_curve(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``curve`` column that is close for vectors that are close."""
    spread = (rows.select(F.posexplode("values")).groupBy("pos")
              .agg(F.min("col").alias("low"), F.max("col").alias("high"), F.variance("col").alias("varies"))
              .orderBy(F.desc_nulls_last("varies"), "pos").limit(CURVE_DIMENSIONS).collect())
    low, high = (np.array([row[end] for row in spread], float) for end in ("low", "high"))
    places = [F.coalesce(F.get("values", F.lit(row["pos"])), F.lit(0)) for row in spread]

    @F.pandas_udf("long")
    def key(column: pd.Series) -> pd.Series:
        cells = (stack(column, len(low)) - low) / np.maximum(high - low, 1) * ((1 << CURVE_BITS) - 1)
        return pd.Series(hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS))

    return rows.withColumn("curve", key(F.array(*places)) if spread else F.lit(0).cast("long"))


def _in_order(rows: DataFrame, name: str, size: int) -> DataFrame:
    """``rows`` with a number ``name`` for each ``size`` neighbours on the curve."""
    ranked = with_global_rank(rows, [F.col("label"), F.col("curve"), F.col("vec_id")], "_place", start=0)
    return ranked.withColumn(name, F.floor(F.col("_place") / size)).drop("_place", "curve")


def _stored_blocks(rows: DataFrame, width: int) -> DataFrame:
    """One row per block: its zone, and its ids, labels and vectors by id."""
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        matrix, labels = stack(frame["values"], width, np.int64), frame["label"].to_numpy()
        return pd.DataFrame([(frame["block"].iloc[0], labels.min(), labels.max(), _packed(matrix.min(axis=0)),
                              _packed(matrix.max(axis=0)), _packed(frame["vec_id"].to_numpy()), _packed(labels),
                              _packed(matrix))], columns=[field.split()[0] for field in _BLOCK.split(", ")])

    return saved(rows.groupBy("block").applyInPandas(pack, _BLOCK), "blocks")


def _bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each vector with anything between ``low`` and ``high``."""
    plus, minus = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T


def _chooser(width: int, same_label: bool, first_look: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Which of some zones each chunk of anchors must read."""
    def choose(asks: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        if not len(asks) or not len(zones):
            return pd.DataFrame({"chunk": [], "block": []}).astype(np.int64)
        low, high = (np.stack([_unpacked(data, float) for data in zones[end]]) for end in ("low", "high"))
        least, most = _bounds(stack(asks["values"], width), low, high)
        label = asks["label"].to_numpy()[:, None]
        first, last = zones["first_label"].to_numpy(), zones["last_label"].to_numpy()
        suits = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
        fits = suits & (least <= asks["high"].to_numpy()[:, None]) & (most >= asks["low"].to_numpy()[:, None])
        if first_look:  # the one block that promises most to most of the chunk, whose anchors are neighbours
            votes = np.bincount(np.where(fits, most, -np.inf).argmax(axis=1)[fits.any(axis=1)], minlength=len(zones))
            fits = (votes == votes.max()) & (np.cumsum(votes == votes.max()) == 1) & fits
        return pd.DataFrame({"chunk": asks["chunk"].iloc[0], "block": zones["block"][fits.any(axis=0)]})
    return choose


def _reader(width: int, k: int, same_label: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` best scores of a block inside each window of a chunk of anchors."""
    def read(asks: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64),) * 4]
        if len(asks) and len(stored):
            block = stored.iloc[0]
            ids, labels, matrix = _unpacked(block["ids"]), _unpacked(block["labels"]), _unpacked(block["matrix"], float)
            for start in range(0, len(asks), TASK_WINDOWS):
                part = asks.iloc[start:start + TASK_WINDOWS]
                anchor, label, least, most, name = (part[c].to_numpy()[:, None] for c in
                                                    ("vec_id", "label", "low", "high", "name"))
                scores = stack(part["values"], width) @ matrix.T
                fits = (scores >= least) & (scores <= most)
                fits &= (labels == label) & (ids != anchor) if same_label else labels != label
                many = np.flatnonzero(np.count_nonzero(fits, axis=1) > k)
                if len(many):  # leave out what is below the k-th best
                    inside = np.where(fits[many], scores[many], -np.inf)
                    fits[many] &= inside >= np.partition(inside, -k, axis=1)[:, -k, None]
                window, row = np.nonzero(fits)
                order = np.lexsort((ids[row], -scores[window, row], window))
                window, row = window[order], row[order]
                best = np.arange(len(window)) - np.searchsorted(window, window) < k
                window, row = window[best], row[best]
                found.append((anchor[window, 0], name[window, 0], ids[row], scores[window, row].astype(np.int64)))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)]
        return pd.DataFrame(dict(zip(("anchor_id", "name", "vec_id", "score"), columns, strict=True)))
    return read


def _each(count: int) -> Column:
    """A row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def _best_in_windows(asks: DataFrame, blocks: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in each window (``low`` to ``high``) of each anchor, with their ``rank``.

    The block that promises most to a chunk of anchors is read first. Its ``k``-th score raises
    a window's lower end, and then every block that may still hold something in the window is read.
    """
    zones = blocks.select("block", "first_label", "last_label", "low", "high",
                          F.floor(F.col("block") / PACK_ZONES).alias("pack"))
    packs = (blocks.agg(F.max("block")).first()[0] or 0) // PACK_ZONES + 1
    chunks = (asks.agg(F.max("chunk")).first()[0] or 0) + 1

    def look(asks: DataFrame, first_look: bool) -> DataFrame:
        met = asks.withColumn("pack", _each(packs))
        offered = zones.withColumn("chunk", _each(chunks))
        pairs = (met.groupBy("chunk", "pack").cogroup(offered.groupBy("chunk", "pack"))
                 .applyInPandas(_chooser(width, same_label, first_look), "chunk long, block long"))
        pairs = saved(pairs, "chosen")
        wanted = asks.join(pairs, "chunk").groupBy("chunk", "block")
        read = blocks.join(pairs, "block").groupBy("chunk", "block")
        found = wanted.cogroup(read).applyInPandas(_reader(width, k, same_label), _FOUND)
        order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "vec_id")
        return saved(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "found")

    floor = (look(asks, True).where(F.col("rank") == k)
             .select(F.col("anchor_id").alias("vec_id"), "name", F.col("score").alias("_floor")))
    raised = asks.join(floor, ["vec_id", "name"], "left").withColumn("low", F.greatest("low", "_floor"))
    return look(raised.select(*_ASKS), False)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of an anchor's ``positives`` best positives.

    ``vectors`` has ``vec_id``, ``label`` and ``values``, an array of whole numbers;
    ``anchors`` has the ``vec_id`` of rows to mine for. Positives are the other rows of the anchor's
    label with the highest inner products. Negatives are the rows of other labels that score
    highest from 50 to 95 percent of the positive's score. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a NULL in any of the three columns, or in
    the array, take no part. Of rows with the same id, the one with the smallest label and then the
    smallest vector counts. Shorter arrays are as if they ended in zeros. Other columns don't
    matter. Inner products must stay below 2**53. An empty table gives an empty result.
    """
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("values", lambda x: x.isNotNull())
    rows = (vectors.where(whole).groupBy("vec_id")
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"),
                                F.col("values").cast("array<long>").alias("values"))).alias("_row"))
            .select("vec_id", "_row.*"))
    rows = saved(_along_curve(saved(rows, "vectors")), "curve")
    width = rows.agg(F.max(F.size("values"))).first()[0] or 0
    blocks = _stored_blocks(_in_order(rows, "block", BLOCK_VECTORS), width)
    mined = saved(_in_order(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"),
                            "chunk", CHUNK_ANCHORS), "anchors")

    everything = mined.select("*", F.lit(0).cast("long").alias("name"), F.lit(-FURTHEST).alias("low"),
                              F.lit(FURTHEST).alias("high")).select(*_ASKS)
    best = _best_in_windows(everything, blocks, width, positives, same_label=True).select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("name"), F.col("score").alias("positive_score"))
    score = F.col("positive_score")
    windows = mined.join(best, "vec_id").select(
        "*", F.ceil(score * LEAST_PERCENT / 100).alias("low"), F.floor(score * MOST_PERCENT / 100).alias("high"))
    windows = saved(windows.where("low <= high").select(*_ASKS), "windows")
    found = _best_in_windows(windows, blocks, width, negatives, same_label=False)
    return (found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(best.withColumnRenamed("vec_id", "anchor_id"), ["anchor_id", "name"])
            .select("anchor_id", F.col("name").alias("positive_id"), "rank", "negative_id",
                    "positive_score", "negative_score"))
