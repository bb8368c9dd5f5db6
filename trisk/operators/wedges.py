"""Triangle estimates from a sample of wedges, pairs of neighbours of one vertex.

In the degree-ordered orientation of :mod:`trisk.operators.graph` every
triangle is one wedge ``a <- x -> b`` whose ends are linked. The share of linked
wedges in a uniform sample, times the number of wedges, estimates the
triangles. Only the sampled pairs are looked up; no list leaves its vertex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisk.runtime import parameter_table


def _uniform(seed: int, *cols: str) -> Column:
    """A number in [0, 1) that depends on ``seed`` and the columns alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)) / F.lit(float(1 << 30))


def closed_wedges(oriented: DataFrame, wanted: int, seed: int) -> DataFrame:
    """Sample about ``wanted`` wedges of each graph: ``graph_id, rate, closed``.

    ``oriented`` holds ``graph_id, x, y, deg_y``. ``rate`` is the share of the graph's wedges
    that were drawn, 1 where it has no more than ``wanted``, and ``closed`` counts those whose ends
    are linked, so ``closed / rate`` estimates the triangles without bias. Each vertex
    draws its share of the sample at even steps through its own wedges, from a random start.
    Graphs without wedges have no row.
    """
    sizes = oriented.groupBy("graph_id", "x").agg(F.count(F.lit(1)).alias("d")).where("d > 1")
    rates = parameter_table(sizes.groupBy("graph_id").agg(F.sum(F.expr("d * (d - 1) div 2")).alias("wedges"))
                            .select("graph_id", F.least(F.lit(1.0), F.lit(wanted) / F.col("wedges")).alias("rate")))
    lists = (oriented.groupBy("graph_id", "x")
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("deg_y", "y"))), lambda e: e["y"]).alias("out"))
             .where(F.size("out") > 1)
             .withColumn("wedges", F.expr("bigint(size(out)) * (size(out) - 1) div 2"))
             .join(rates, "graph_id")
             .withColumn("drawn", F.floor(F.col("rate") * F.col("wedges") + _uniform(seed, "graph_id", "x")))
             .where(F.col("drawn") > 0)
             .withColumn("start", _uniform(seed + 1, "graph_id", "x")))
    # Wedge number p joins entries i < j of the list, where p = j * (j - 1) / 2 + i.
    number = F.floor((F.col("k") + F.col("start")) * F.col("wedges") / F.col("drawn"))
    later = F.floor((F.lit(1) + F.sqrt(F.lit(1) + F.lit(8) * F.col("p"))) / F.lit(2))
    drawn = (lists.select("graph_id", "rate", "out", "wedges", "drawn", "start",
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("drawn") - 1)).alias("k"))
             .withColumn("p", F.least(number, F.col("wedges") - 1)).withColumn("j", later.cast("int"))
             .withColumn("i", (F.col("p") - F.expr("bigint(j) * (j - 1) div 2")).cast("int"))
             .select("graph_id", "rate", F.get("out", F.col("i")).alias("x"), F.get("out", F.col("j")).alias("y")))
    found = (drawn.join(oriented.select("graph_id", "x", "y"), ["graph_id", "x", "y"])
             .groupBy("graph_id").agg(F.count(F.lit(1)).alias("closed")))
    return (rates.join(found, "graph_id", "left")
            .select("graph_id", "rate", F.coalesce("closed", F.lit(0)).alias("closed")))
