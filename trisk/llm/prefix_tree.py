"""The tree of conversation prefixes: which openings are shared, and what sharing them would save.

Every distinct sequence of first turns is a node below the sequence one turn
shorter. Totals over subtrees are found by time-forward processing: nodes are
sorted from the deepest level up, and each sends its totals to its parent
through a priority queue that spills to disk. Conversations are first sorted
by their turns and dealt to shards, so most nodes have their whole subtree in
one shard. The few that do not are processed last, from the totals of the
subtrees that the shards completed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisk.llm.common import stored
from trisk.llm.fingerprints import mixed
from trisk.llm.spilling import SpillingQueue
from trisk.runtime import parameter_table

# Distinct conversations per shard, and most shards.
SHARD, MAX_SHARDS = 1000, 4096
# Turns by which conversations are sorted before they are dealt to shards.
SORTED_TURNS = 32
# Conversation ids per piece of an id list; a power of two.
IDS = 4096

PATHS = "conv_id bigint, a bigint, b bigint, turns_a array<bigint>, turns_b array<bigint>, sizes array<bigint>"
NODE = "depth bigint, a bigint, b bigint, parent_a bigint, parent_b bigint, conv_id bigint, n_convs bigint, size bigint"
TOTALS = ("depth bigint, a bigint, b bigint, parent_a bigint, parent_b bigint, conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved_tokens bigint, parent_conv_id bigint")


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running hashes over the turns of each conversation; each stands for a node. The root is 0, 0."""
    for batch in batches:
        rows = []
        for conv, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
            turns = turns.values
            place = np.arange(1, len(turns) + 1, dtype=np.uint64)
            keys = [np.cumsum(mixed(mixed(turns.field(side).to_numpy().view(np.uint64)) + place), dtype=np.uint64)
                    .view(np.int64) for side in ("a", "b")]
            keys = [np.concatenate([[0], k]) for k in keys]
            sizes = np.concatenate([[0], turns.field("size").to_numpy()])
            rows.append((conv, int(keys[0][-1]), int(keys[1][-1]), *keys, sizes))
        columns = list(zip(*rows)) or [[]] * 6
        types = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["conv_id", "a", "b", "turns_a", "turns_b", "sizes"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: the nodes on its way from the root, and the bytes of each turn's text."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    each = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct("turn", F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
                 F.octet_length(said[1]).cast("bigint").alias("size")).alias("said"))
    if conversations is not None:
        each = each.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(None).cast(each.schema["said"].dataType).alias("said")))
    # Null turns sort first, and null structs are not collected.
    whole = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    return stored(whole.mapInArrow(_paths, PATHS), "paths")


def prefix_nodes(paths: DataFrame, shard_size: int = SHARD) -> DataFrame:
    """Every node once, with the ``shard`` that holds all of its conversations, or null if there are several."""
    distinct = stored(paths.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("turns_a").alias("turns_a"),
        F.first("turns_b").alias("turns_b"), F.first("sizes").alias("sizes")), "distinct_paths")
    shards = min(MAX_SHARDS, distinct.count() // shard_size + 1)
    dealt = (distinct.withColumn("opening", F.slice("turns_a", 1, SORTED_TURNS))
             .repartitionByRange(shards, "opening", "a", "b")
             .withColumn("shard", F.spark_partition_id()))
    steps = dealt.select("shard", "conv_id", "n_convs", F.posexplode(F.arrays_zip(
        F.col("turns_a").alias("a"), F.col("turns_b").alias("b"), F.col("sizes").alias("size"),
        F.concat(F.array(F.lit(None).cast("bigint")), "turns_a").alias("parent_a"),
        F.concat(F.array(F.lit(None).cast("bigint")), "turns_b").alias("parent_b"))).alias("depth", "at"))
    # The parents are one place behind, so the last entry has no node.
    steps = steps.select("shard", "conv_id", "n_convs", F.col("depth").cast("bigint").alias("depth"), "at.*").where(
        "a IS NOT NULL")
    nodes = steps.groupBy("depth", "a", "b").agg(
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.min("size").alias("size"),
        F.min("shard").alias("first"), F.max("shard").alias("last"))
    return stored(nodes.withColumn("shard", F.when(F.col("first") == F.col("last"), F.col("first")))
                  .drop("first", "last"), "nodes")


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Time-forward pass over the nodes of each shard, sorted from the deepest level up.

    A node waits in the queue until its parent comes, which then tells it the
    parent's conversation. Nodes whose parent is not in the shard leave
    without it.
    """
    waiting, shard, done = SpillingQueue(), None, []
    names = [part.split()[0] for part in TOTALS.split(", ")]

    def out() -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * len(names)
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    def leave(until: tuple | None) -> None:
        while (first := waiting.peek()) is not None and (until is None or first[:3] < until):
            done.append((*waiting.pop()[3:], None))

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in
                   ("shard", "depth", "a", "b", "parent_a", "parent_b", "conv_id", "n_convs", "size",
                    "n_children", "n_leaves", "saved_tokens")]
        for home, depth, a, b, parent_a, parent_b, conv, n_convs, size, children, leaves, saved in zip(*columns):
            if home != shard:
                leave(None)
                shard = home
            here = (-depth, a, b)
            leave(here)
            while (first := waiting.peek()) is not None and first[:3] == here:
                child = waiting.pop()[3:]
                children, leaves, saved = children + 1, leaves + child[8], saved + child[9]
                done.append((*child, conv))
            node = (depth, a, b, parent_a, parent_b, conv, n_convs, children, leaves or 1, saved + (n_convs - 1) * size)
            if parent_a is None:
                done.append((*node, None))
            else:
                waiting.push((1 - depth, parent_a, parent_b, *node))
            if len(done) >= 10_000:
                yield out()
    leave(None)
    yield out()


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Add ``n_children, n_leaves, saved_tokens`` and ``parent_conv_id`` to every node."""
    def run(some: DataFrame) -> DataFrame:
        return (some.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "a", "b")
                .mapInArrow(_totals, TOTALS))

    zero = [F.lit(0).cast("bigint").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
    inside = stored(run(nodes.where("shard IS NOT NULL").select("*", *zero)), "shard_totals")
    # Nodes over several shards: at most one conversation's length for each border between two shards.
    over = nodes.where("shard IS NULL").drop("shard")
    key = [F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    subtrees = (inside.where("parent_conv_id IS NULL AND parent_a IS NOT NULL").groupBy(*key)
                .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                     F.sum("saved_tokens").alias("saved_tokens")))
    merged = over.join(subtrees, ["a", "b"], "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"])
    upper = run(merged.withColumn("shard", F.lit(0)))
    parents = parameter_table(over.select(*[F.col(c).alias(f"parent_{c}") for c in ("a", "b", "conv_id")]))
    named = (inside.withColumnRenamed("parent_conv_id", "known").join(parents, ["parent_a", "parent_b"], "left")
             .withColumn("parent_conv_id", F.coalesce("known", "parent_conv_id")).drop("known"))
    return named.unionByName(upper)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the id lists of each node, piece by piece."""
    node, digest, done = None, None, []

    def out() -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 3
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          names=["a", "b", "ends_sha256"])

    for batch in batches:
        for a, b, ids in zip(*[batch.column(c).to_pylist() for c in ("a", "b", "ids")]):
            if (a, b) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        if len(done) > 10_000:
            yield out()
    if node:
        done.append((*node, digest.hexdigest()))
    yield out()


def end_digests(paths: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: a digest of the ascending ids of the conversations that end at each node."""
    pieces = (paths.groupBy("a", "b", F.shiftright("conv_id", IDS.bit_length() - 1).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")
            .mapInArrow(_digests, "a bigint, b bigint, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = SHARD) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored. Turns
    follow their number, null first; equal numbers follow in a fixed order. A null role or
    text counts as empty, repeated rows are turns of their own, and rows without ``conv_id``
    are left out. ``conversations`` names conversations that may have no turn.

    Returns ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id``, ``n_convs``
    (conversations that begin so), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (bytes of text that sharing all prefixes in the subtree
    would save) and ``ends_sha256`` (of the comma-joined ids that end here).
    An empty table gives no rows.
    """
    paths = conversation_paths(turns, conversations)
    totals = subtree_totals(prefix_nodes(paths, shard_size))
    nothing = hashlib.sha256(b"").hexdigest()
    return (totals.join(end_digests(paths), ["a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
