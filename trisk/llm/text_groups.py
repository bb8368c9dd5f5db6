"""Groups of near copies, found from small sketches of texts by column expressions only.

A sketch holds the smallest hashes of a text's word windows. Texts whose
sketches share a run of hashes are candidates, and the whole sketches then tell
how similar they are. These groups serve to count texts. Which documents are
near-duplicates is decided exactly in `trisk.llm.jaccard`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisk.operators.components import connected_components

# Hashes per sketch, and runs of three of them that serve as keys.
SKETCH, KEYS = 48, 16
# Near copies have at least this estimated Jaccard similarity, in percent.
PERCENT = 75

# Of a long text, only hashes that are low enough to be among the smallest are sorted. If its windows
# repeat so much that too few are left, all of them are.
SMALLEST = f"""
transform(array(_words), w ->
  transform(array(transform(sequence(0, greatest(size(w) - 5, 0)),
      i -> hash(get(w, i), get(w, i + 1), get(w, i + 2), get(w, i + 3), get(w, i + 4)))), h ->
    transform(array(array_distinct(CASE WHEN size(h) <= {8 * SKETCH} THEN h ELSE
        filter(h, x -> x < {4 * SKETCH} * 4294967296D / size(h) - 2147483648D) END)), d ->
      slice(sort_array(CASE WHEN size(h) <= {8 * SKETCH} OR size(d) >= {SKETCH} THEN d ELSE array_distinct(h) END),
            1, {SKETCH}))[0])[0])[0]
"""
RUNS = f"""
transform(sequence(0, least({KEYS}, size(sketch)) - 1),
          i -> xxhash64(get(sketch, i), get(sketch, i + 1), get(sketch, i + 2)))
"""
SIMILAR = f"""
transform(array(slice(sort_array(array_union(sketch, other)), 1, {SKETCH})), low ->
  100 * size(array_intersect(array_intersect(low, sketch), other)) >= {PERCENT} * size(low))[0]
"""


def sketch(words: str) -> Column:
    """The smallest hashes of five-word windows, from the column ``words``."""
    return F.expr(SMALLEST.replace("_words", words))


def near_copy_groups(texts: DataFrame) -> DataFrame:
    """``node, component`` for every text that has near copies.

    ``texts`` holds a number ``node`` for each text, and its ``sketch``. Every
    text is compared with the first text of each of its keys, so the work grows
    with the number of texts, however large a group is.
    """
    keys = texts.select("node", F.explode(F.expr(RUNS)).alias("key"))
    first = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    pairs = (keys.join(first.select("key", "a"), "key").where("a < node")
             .select("a", F.col("node").alias("b")).distinct())
    compared = pairs.join(texts.select(F.col("node").alias("b"), "sketch"), "b")
    others = texts.select(F.col("node").alias("a"), F.col("sketch").alias("other")).join(
        pairs.select("a").distinct(), "a")
    links = compared.join(others, "a").where(F.expr(SIMILAR)).select("a", "b")
    return connected_components(links)
