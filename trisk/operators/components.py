"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisk.runtime import Scratch


def connected_components(links: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``*keys, node, component`` for every node of ``links`` (``*keys, a, b``).

    ``component`` is the smallest node that can be reached; each value of
    ``keys`` is a graph of its own. In each round, a node's larger neighbours
    are linked to its smallest one, and then its smaller neighbours, until
    only stars remain. The number of rounds grows with the logarithm of the
    longest path. The smallest neighbours are stored before they are joined: both
    sides are then plain shuffles, in which Spark splits a node with very
    many links over several tasks.
    """
    keys, scratch = keys or [], Scratch(links.sparkSession, "components")

    def smallest(found: DataFrame) -> DataFrame:
        return scratch.store(found.groupBy(*keys, "a").agg(F.min("b").alias("low")))

    found = scratch.store(links.where("a != b").select(*keys, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct())
    while True:
        # Each link leads from the larger node `a` to the smaller node `b`.
        low = smallest(found)
        moved = scratch.store(found.join(low.withColumnRenamed("a", "b"), [*keys, "b"], "left").select(
            *keys, "a", F.coalesce("low", "b").alias("b"), F.col("low").isNotNull().alias("further")))
        # In a star, no link leads further, and each node but the smallest has one link.
        if moved.where("further").isEmpty() and moved.count() == low.count():
            break
        ends = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        found = scratch.store(moved.join(smallest(moved), [*keys, "a"]).select(*keys, F.inline(ends))
                              .where("a != b").distinct())
        scratch.keep_last()
    return found.select(*keys, F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        found.select(*keys, F.col("b").alias("node"), F.col("b").alias("component")).distinct())
