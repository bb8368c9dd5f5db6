"""Vertex colourings and colour-triple shards of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisk.functions.hashing import affine_color


def color_pair(df: DataFrame, a: str = "ha", b: str = "hb", colors: str = "colors",
               u: str = "x", v: str = "y") -> DataFrame:
    """Add ``cu`` and ``cv``: the affine colours of the two endpoints."""
    return (df.withColumn("cu", affine_color(F.col(u), F.col(a), F.col(b), F.col(colors)))
            .withColumn("cv", affine_color(F.col(v), F.col(a), F.col(b), F.col(colors))))


def sorted_triple(c1, c2, c3):
    """Ascending sort of three int Columns as ``(c1, c2, c3)``."""
    lo = F.least(c1, c2, c3)
    hi = F.greatest(c1, c2, c3)
    mid = c1 + c2 + c3 - lo - hi
    return lo.alias("c1"), mid.alias("c2"), hi.alias("c3")


def color_triples(runs: DataFrame) -> DataFrame:
    """Every colour triple ``0 <= c1 <= c2 <= c3 < colors`` of every run.

    ``C(C+1)(C+2)/6`` rows per run, generated from the run's parameters.
    """
    def seq(lo):
        return F.sequence(lo, F.col("colors") - 1)

    return (runs.select("run_id", "colors", F.explode(seq(F.lit(0))).alias("c1"))
            .select("run_id", "colors", "c1", F.explode(seq(F.col("c1"))).alias("c2"))
            .select("run_id", "c1", "c2", F.explode(seq(F.col("c2"))).alias("c3")))
