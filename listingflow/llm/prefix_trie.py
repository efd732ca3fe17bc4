"""The trie of conversations that begin alike, and what sharing their beginnings saves.

Conversations with the same first turns share a node for each of these turns. Work on
a shared prefix (say, a model's cached states) is needed once per node instead of once
per conversation; the trie tells how many words that saves below each node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.llm.subtrees import subtree_sums
from listingflow.llm.tables import saved
from listingflow.operators.ranking import with_global_rank

WORD = r"[^\x20\x09-\x0D]+"
# Long conversations are worked through in runs of so many turns.
RUN_TURNS = 4096
# Ids are joined to text in runs of so many numbers.
RUN_IDS = 4096


def _node(depth: Column, *prints: Column) -> Column:
    return F.md5(F.concat_ws(":", depth, *prints).cast("binary"))


def _paths(conversations: DataFrame, members: DataFrame) -> DataFrame:
    """The nodes that each conversation passes, from the root (depth 0) down.

    A node's name comes from fingerprints of the turns up to it, each mixed with its
    place and combined by XOR. So prefixes can be named in runs, without gathering a conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    prints = ("first", "second")
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("first"),
        F.xxhash64(F.lit(1), role, text).alias("second"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    ranked = with_global_rank(turns, [F.col("conv_id"), F.asc_nulls_first("turn"), *map(F.col, prints)], "_place")
    sizes = ranked.groupBy("conv_id").agg(F.min("_place").alias("_start"), F.count(F.lit(1)).alias("length"))
    turns = ranked.join(sizes, "conv_id").withColumn("depth", F.col("_place") - F.col("_start") + 1)
    turns = saved(turns.select(
        "conv_id", "length", "depth", "words", F.floor((F.col("depth") - 1) / RUN_TURNS).alias("run"),
        *[F.xxhash64("depth", name).alias(name) for name in prints]), "turns")

    runs = turns.groupBy("conv_id", "run").agg(*[F.bit_xor(name).alias(name) for name in prints])
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    carried = runs.select("conv_id", "run", *[F.bit_xor(name).over(earlier).alias(f"_{name}") for name in prints]).where("run > 0")
    within = Window.partitionBy("conv_id", "run").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    passed = turns.select("*", *[F.bit_xor(name).over(within).alias(f"_own_{name}") for name in prints]).join(
        carried, ["conv_id", "run"], "left")
    here = [F.col(f"_own_{name}").bitwiseXOR(F.coalesce(f"_{name}", F.lit(0))) for name in prints]
    before = [so_far.bitwiseXOR(F.col(name)) for so_far, name in zip(here, prints, strict=True)]
    below = passed.select("conv_id", "length", "depth", "words", _node(F.col("depth"), *here).alias("node"),
                          _node(F.col("depth") - 1, *before).alias("parent"))

    everyone = (members.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
                .join(sizes.select("conv_id", "length"), "conv_id", "full"))
    zero = F.lit(0).cast("long")
    roots = everyone.select("conv_id", F.coalesce("length", zero).alias("length"), zero.alias("depth"),
                            F.lit(0).alias("words"), _node(zero, zero, zero).alias("node"),
                            F.lit(None).cast("string").alias("parent"))
    return saved(below.union(roots), "paths")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the runs of each node, which follow each other."""
    node, digest = None, None
    for batch in batches:
        ready = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if name == node:
                digest.update(f",{ids}".encode())
                continue
            if node is not None:
                ready.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(ids.encode())
        if ready:
            yield pa.record_batch(list(map(list, zip(*ready, strict=True))), ["node", "ends_sha256"])
    if node is not None:
        yield pa.record_batch([[node], [digest.hexdigest()]], ["node", "ends_sha256"])


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the sorted ids of the conversations that end at each node."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    runs = (paths.where("depth = length").groupBy("node", F.floor(F.col("conv_id") / RUN_IDS).alias("run"))
            .agg(ids.alias("ids")))
    return (runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
            .mapInArrow(_digests, "node string, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the ``conversations (conv_id, turn, role, text)``.

    Returns ``conv_id`` (the smallest of the conversations that begin so), ``depth`` (turns; the
    root has none), ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in the subtree, itself included), ``saved_tokens`` (words that need no second
    reading, over the subtree: all conversations but one share a node's last turn) and
    ``ends_sha256``, a digest of the ids of the conversations that end here.

    Turns go by ``turn``, NULL first; turns of the same number have a fixed order. NULL roles and
    texts are empty, repeated rows are turns of their own, and rows without ``conv_id``
    take no part. ``members`` may name conversations without turns, which end at the root. Other columns
    don't matter. Without any conversation the result is empty.
    """
    members = conversations if members is None else members
    paths = _paths(conversations, members)
    nodes = saved(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")), "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie")

    own = nodes.select("node", "parent", "depth", F.col("conv_id").alias("path"), "weight",
                       (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    steps = paths.select(F.col("conv_id").alias("path"), "depth", "node", "parent")
    sums = subtree_sums(own, steps, ("n_leaves", "saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return (nodes.join(sums, "node").join(parents, "parent", "left").join(_end_digests(paths), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", nobody).alias("ends_sha256")))
