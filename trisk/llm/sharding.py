"""Reproducible shuffle into shards: a Feistel permutation of global row numbers.

Rows are numbered in an order that depends only on their contents. A keyed
permutation of ``0 .. n-1`` then gives every row its place in the shuffled
corpus, from which shard and slot follow by arithmetic. Shards differ by at
most one row, and a reader can compute where any row number went.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisk.llm.common import with_columns

HALF_ROUNDS = 6
# Numbering blocks: rows are numbered within hashed blocks, whose offsets are summed.
BLOCKS = 4096


def feistel(number: Column, left: int, right: int, seed: int) -> Column:
    """Permute ``0 .. left*right-1``: split into two digits and shift each by a hash of the other."""
    a = F.floor(number / F.lit(right)).cast("bigint")
    b = F.pmod(number, F.lit(right))
    for step in range(HALF_ROUNDS):
        key = F.lit(seed * 1_000_003 + step)
        if step % 2 == 0:
            a = F.pmod(a + F.pmod(F.xxhash64(b, key), F.lit(left)), F.lit(left))
        else:
            b = F.pmod(b + F.pmod(F.xxhash64(a, key), F.lit(right)), F.lit(right))
    return a * F.lit(right) + b


def permuted(number: Column, rows: int, seed: int) -> Column:
    """Place of row ``number`` in a keyed shuffle of ``rows`` rows.

    The digits span slightly more than ``rows`` numbers. A result outside is
    permuted again until it falls inside (cycle walking). At most
    ``left*right - rows`` numbers lie outside, so that many steps always
    suffice; for large inputs 32 steps fail with a chance below ``rows**-15``.
    """
    left = max(1, math.isqrt(max(0, rows - 1)) + 1)
    right = max(1, -(-rows // left))
    walks = min(32, left * right - rows)
    first = feistel(number, left, right, seed)
    if walks == 0:
        return first
    return F.aggregate(
        F.array_repeat(F.lit(0), walks), first,
        lambda at, _: F.when(at < rows, at).otherwise(feistel(at, left, right, seed)))


def numbered(docs: DataFrame, keys: list[str], blocks: int = BLOCKS) -> DataFrame:
    """Add ``_row`` from 0 without gaps, determined by the values of ``keys`` alone.

    Rows with equal keys are interchangeable. No window spans more than one
    hashed block of rows.
    """
    block = F.pmod(F.xxhash64(*keys), F.lit(blocks))
    offsets = (docs.groupBy(block.alias("_block")).agg(F.count("*").alias("rows"))
               .withColumn("_offset", F.coalesce(F.sum("rows").over(
                   Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_block", "_offset"))
    within = F.row_number().over(Window.partitionBy("_block").orderBy(*keys)) - 1
    return with_columns(
        with_columns(docs, {"_block": block}).withColumn("_within", within).join(offsets, "_block"),
        {"_row": F.col("_offset") + F.col("_within")}).drop("_block", "_within", "_offset")


def assign_shards(docs: DataFrame, shards: int, keys: list[str], seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards``-1) and ``slot`` (0, 1, ... within the shard).

    ``keys`` identify a row and fix its number; equal rows get different
    slots. An empty table stays empty.
    """
    place = permuted(F.col("_row"), docs.count(), seed)
    placed = with_columns(numbered(docs, keys), {"_place": place})
    return with_columns(placed, {
        "shard": F.pmod("_place", F.lit(shards)).cast("int"),
        "slot": F.floor(F.col("_place") / shards).cast("bigint"),
    }).drop("_row", "_place")
