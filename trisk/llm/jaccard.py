"""Near-duplicate documents: all links of word-shingle sets with a Jaccard similarity of 0.75 or more.

1. Every distinct shingle set gets minhash keys. Sets that share a key and
   whose minhash signatures agree enough form candidate groups. Sets of
   similarity 0.75 are missed with a chance below 1e-8.
2. Each candidate group is cut by hash into tiles of bounded size. Within a tile,
   sets are sorted by size and meet only those of the size band that a link allows.
   Hashed bitmaps bound the overlap of two sets from above by bit counts, and
   only pairs that may reach the threshold are intersected exactly.
3. Links between tiles: sets that did not join the main part of their group
   meet all tiles of the group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisk.llm.common import stored
from trisk.llm.fingerprints import mixed, shingles
from trisk.operators.components import connected_components

SHINGLE = 5
# A link needs 100 * intersection >= PERCENT * union.
PERCENT = 75

# Minhash values per set. The first ones, in pairs, are the keys.
VALUES, KEYS = 96, 24
# Share of equal signature bytes that a candidate needs. At a similarity of 0.75
# fewer than this many agree with a chance of 3e-9.
AGREEMENT = 0.45
# Candidate groups above this size are refined by further signature bytes.
MAX_GROUP = 5000
REFINEMENTS = 3
# Shingles per tile.
TILE = 250_000
# Most bits of a bitmap.
MAX_BITS = 1 << 16

_RNG = np.random.default_rng(20240301)
_FACTOR = _RNG.integers(0, 2 ** 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSET = _RNG.integers(0, 2 ** 63, VALUES, dtype=np.uint64)

MARKS = ("row binary, doc_id bigint, n_shingles bigint, node binary, "
         "keys array<bigint>, signature binary")


def minhash(items: np.ndarray) -> np.ndarray:
    """Smallest hashed item under each of the hash functions."""
    low = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(items), 512):
        np.minimum(low, (items[i:i + 512, None] * _FACTOR + _OFFSET).min(axis=0), out=low)
    return low


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(KEYS, dtype=np.uint64)
    for batch in batches:
        sizes, nodes, keys, signatures = [], [], [], []
        for text in batch.column("text").cast(pa.binary()):
            items = shingles(text.as_py(), SHINGLE)
            sizes.append(len(items))
            if not len(items):
                nodes.append(None)
                keys.append([])
                signatures.append(None)
                continue
            low = minhash(items)
            pairs = low[:2 * KEYS].reshape(KEYS, 2)
            nodes.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
            keys.append(mixed(mixed(pairs[:, 0] + band) ^ pairs[:, 1]).view(np.int64))
            signatures.append(low.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([
            batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()),
            pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
            pa.array(signatures, pa.binary())],
            names=["row", "doc_id", "n_shingles", "node", "keys", "signature"])


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of equal key, from batches sorted by it. Only one group is held at a time."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        column = table.column(key).combine_chunks()
        ends = np.flatnonzero(np.asarray(pc.not_equal(column[1:], column[:-1]))) + 1
        start = 0
        if held and held[-1].column(key)[-1] != column[0]:
            yield pa.concat_tables(held)
            held = []
        for end in ends.tolist():
            yield pa.concat_tables([*held, table.slice(start, end - start)])
            held, start = [], end
        held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held)


def star_links(links: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    """Links ``a, b`` that connect the same nodes, each directly with the smallest one that it reaches.

    Sets are compared one after the other, which gives long chains. The search for components needs more
    rounds for those than for stars.
    """
    lower: dict[bytes, bytes] = {}

    def lowest(node: bytes) -> bytes:
        while lower.setdefault(node, node) != node:
            lower[node] = lower[lower[node]]
            node = lower[node]
        return node

    for a, b in links:
        low, high = sorted((lowest(a), lowest(b)))
        lower[high] = low
    ends = [(node, lowest(node)) for node in lower if lower[node] != node]
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in ends], pa.binary()),
                                       pa.array([b for _, b in ends], pa.binary())], names=["a", "b"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets of one key whose signatures agree, enough to connect them."""
    links = []
    for group in _groups(batches, "key"):
        if len(group) < 2:
            continue
        nodes = group.column("node").to_pylist()
        rows = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(-1, VALUES)
        part = np.arange(len(nodes))
        for i in range(1, len(nodes)):
            other = np.flatnonzero(part[:i] != part[i])
            # Most sets of a large group agree with the one before.
            for near in ([i - 1], other):
                near = np.asarray(near)[part[near] != part[i]]
                for j in near[(rows[near] == rows[i]).mean(axis=1) >= AGREEMENT].tolist():
                    if part[j] != part[i]:
                        links.append((nodes[i], nodes[j]))
                        part[part == part[i]] = part[j]
                if (part[:i] == part[i]).all():
                    break
        if len(links) > 10_000:
            yield star_links(links)
            links = []
    yield star_links(links)


def candidate_links(nodes: DataFrame) -> DataFrame:
    """Links that connect all sets which may be similar: ``a, b``.

    A group with very many sets is divided by further signature bytes. What is
    still large after that agrees in so many of them that it is linked as it is.
    """
    members = nodes.select("node", F.explode("keys").alias("key"))
    found = []
    for depth in range(REFINEMENTS + 1):
        sizes = members.groupBy("key").count().where("count > 1")
        shared = stored(members.join(sizes, "key"), "shared_keys")
        usual = shared.where(F.col("count") <= MAX_GROUP).select("key", "node").join(
            nodes.select("node", "signature"), "node")
        found.append(usual.repartition("key").sortWithinPartitions("key")
                     .mapInArrow(_agreeing, "a binary, b binary"))
        large = shared.where(F.col("count") > MAX_GROUP)
        if large.isEmpty():
            break
        if depth == REFINEMENTS:
            lowest = large.groupBy("key").agg(F.min("node").alias("b"))
            found.append(large.join(lowest, "key").select(F.col("node").alias("a"), "b"))
            break
        start = 2 * KEYS + depth * 2 * KEYS // REFINEMENTS
        finer = F.array(*[F.xxhash64("key", F.substring("signature", 1 + (start + 2 * i) % VALUES, 2),
                                     F.lit(i)) for i in range(KEYS)])
        members = (large.select("key", "node").join(nodes.select("node", "signature"), "node")
                   .select("node", F.explode(finer).alias("key")))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set, each item setting the bit of its hash."""
    bits = min(MAX_BITS, 1 << max(6, (4 * max(map(len, sets)) - 1).bit_length()))
    rows = np.zeros((len(sets), bits // 64), np.uint64)
    for row, items in zip(rows, sets):
        at = items % np.uint64(bits)
        np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return rows


def tile_links(sets: list[np.ndarray], parts: list) -> list[tuple[int, int]]:
    """Links that connect all sets of one tile which are similar, directly or through others.

    ``parts`` names the part to which each set is known to belong; sets of one
    part are not compared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    names: dict = {}
    part = np.array([names.setdefault(parts[i], len(names)) for i in order])
    bits, links = bitmaps(sets), []

    def join(i: int, j: int) -> None:
        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * shared >= PERCENT * (sizes[i] + sizes[j] - shared):
            links.append((order[i], order[j]))
            part[part == part[i]] = part[j]

    for i in range(1, len(sets)):
        first = np.searchsorted(sizes, -(-PERCENT * sizes[i] // 100))
        if first < i and part[i - 1] != part[i]:
            join(i, i - 1)
        near = np.arange(first, i)
        near = near[part[near] != part[i]]
        if not len(near):
            continue
        # An item without its bit in the other bitmap is missing from the other set.
        bound = np.minimum(sizes[i] - np.bitwise_count(bits[i] & ~bits[near]).sum(axis=1, dtype=np.int64),
                           sizes[near] - np.bitwise_count(bits[near] & ~bits[i]).sum(axis=1, dtype=np.int64))
        for j in near[(100 + PERCENT) * bound >= PERCENT * (sizes[i] + sizes[near])].tolist():
            if part[j] != part[i]:
                join(i, j)
    return links


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in _groups(batches, "tile"):
        nodes = tile.column("node").to_pylist()
        sets = [shingles(t.as_py(), SHINGLE) for t in tile.column("text").cast(pa.binary())]
        links = tile_links(sets, tile.column("part").to_pylist())
        yield star_links([(nodes[i], nodes[j]) for i, j in links])


def verified_links(tiles: DataFrame) -> DataFrame:
    return stored(tiles.select("tile", "node", "part", "text").repartition("tile")
                  .sortWithinPartitions("tile").mapInArrow(_verified, "a binary, b binary"), "similar")


def similar_sets(members: DataFrame, tile: int = TILE) -> DataFrame:
    """Links that connect all similar sets within each candidate group.

    ``members`` holds ``component, node, n_shingles, n_docs, text``.
    """
    groups = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / tile).cast("int").alias("blocks"),
        F.max_by("node", F.struct("n_docs", "node")).alias("centre"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cut = members.join(groups, "component").withColumn("block", block)
    # The most copied set is in every tile of its group, as most others derive from it.
    first = (cut.withColumn("block", F.explode(F.when(
        F.col("node") == F.col("centre"), F.sequence(F.lit(0), F.col("blocks") - 1))
        .otherwise(F.array("block"))))
        .withColumn("tile", F.xxhash64("component", "block")).withColumn("part", F.col("node")))
    links = verified_links(first)
    divided = cut.where("blocks > 1")
    if divided.isEmpty():
        return links
    parts = connected_components(links).withColumnRenamed("component", "part")
    placed = stored(divided.join(parts, "node", "left")
                    .withColumn("part", F.coalesce("part", "node")), "parts")
    main = (placed.groupBy("component", "part").count().groupBy("component")
            .agg(F.max_by("part", F.struct("count", "part")).alias("main")))
    placed = placed.join(main, "component")
    rest = (placed.where("part != main").groupBy("component")
            .agg(F.ceil(F.sum("n_shingles") / tile).cast("int").alias("rest_blocks")))
    turn = F.pmod(F.xxhash64("node", F.lit(1)), F.col("rest_blocks"))
    placed = placed.join(rest, "component")
    # Tile (r, b) holds block r of the rest and block b of the whole group.
    as_rest = placed.where("part != main").select(
        "component", "node", "part", "text", turn.alias("r"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("b"))
    as_any = placed.select("component", "node", "part", "text",
                           F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)).alias("r"),
                           F.col("block").alias("b"))
    second = as_rest.unionByName(as_any).dropDuplicates(["component", "r", "b", "node"]).withColumn(
        "tile", F.xxhash64("component", "r", "b"))
    # The parts found so far are stars already.
    return parts.select(F.col("node").alias("a"), F.col("part").alias("b")).unionByName(verified_links(second))


def row_id() -> Column:
    """Identifies a row by its id and text."""
    # Missing parts leave the separators in place, so they cannot be taken for the other part.
    text = F.when(F.col("text").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), "text"))
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\t"), text)))


def similarity_groups(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """``row, doc_id, n_shingles, component`` of every row; ``component`` is null without words."""
    keyed = docs.select(row_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    marks = stored(keyed.mapInArrow(_mark, MARKS), "marks")
    nodes = stored(marks.where("node IS NOT NULL").groupBy("node").agg(
        F.first("keys").alias("keys"), F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles"), F.min("row").alias("row"),
        F.count("*").alias("n_docs")), "sets")
    groups = stored(connected_components(candidate_links(nodes)), "groups")
    members = stored(groups.join(nodes.drop("keys", "signature"), "node")
                     .join(keyed.select("row", "text"), "row")
                     .dropDuplicates(["node"]), "members")
    parts = connected_components(similar_sets(members, tile))
    return (marks.select("row", "doc_id", "n_shingles", "node").join(parts, "node", "left")
            .withColumn("component", F.coalesce("component", "node")).drop("node"))


def near_duplicates(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that is reachable through links.
    Texts without words are linked with nothing. Rows without id are
    compared like any other and get the component of their text, which is
    null if no id is in it.
    """
    grouped = similarity_groups(docs, tile)
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "component", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("component").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; columns unchanged.

    Documents without words stay. Rows that repeat an id with its text stay once.
    """
    grouped = similarity_groups(docs, tile)
    first = (grouped.where("component IS NOT NULL").groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
             .select(F.col("first.row").alias("_row")))
    kept = first.unionByName(grouped.where("component IS NULL").select(F.col("row").alias("_row")).distinct())
    return (docs.withColumn("_row", row_id()).join(kept, "_row").dropDuplicates(["_row"])
            .select(docs.columns))
