"""Triangles as rows, and what follows from them for vertices and edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisk.operators.graph import triangles
from trisk.runtime import stored

EDGE = ["graph_id", "src", "dst"]
SIDES = ["low", "mid", "high"]


def vertex_triangles(lists: DataFrame) -> DataFrame:
    """``graph_id, vertex, triangles`` of every vertex in a triangle.

    ``lists`` comes from :func:`trisk.operators.graph.closing_lists`. An edge is credited
    once for all its triangles, and Spark sums up within each task before the
    shuffle, so a hub costs one row per task.
    """
    closed = lists.select("graph_id", "x", "y", F.array_intersect("behind", "out_y").alias("z")).where("size(z) > 0")
    n = F.size("z")
    credits = F.concat(F.array(*[F.struct(F.col(v).alias("vertex"), n.alias("n")) for v in ("x", "y")]),
                       F.transform("z", lambda z: F.struct(z.alias("vertex"), F.lit(1).alias("n"))))
    return (closed.select("graph_id", F.inline(credits)).groupBy("graph_id", "vertex")
            .agg(F.sum("n").alias("triangles")))


def numbered_edges(canon: DataFrame) -> DataFrame:
    """Store a canonical graph with a number for each edge: ``graph_id, src, dst, edge``.

    Numbers ascend with ``graph_id, src, dst``, so the smallest number is the smallest edge.
    """
    return stored(canon.repartitionByRange(*EDGE).sortWithinPartitions(*EDGE)
                  .withColumn("edge", F.monotonically_increasing_id()), "numbered_edges")


def triangle_rows(oriented: DataFrame) -> DataFrame:
    """Every triangle once, as the numbers of its edges in ascending order: ``low, mid, high``.

    ``oriented`` is as in :func:`trisk.operators.graph.triangles`, with the ``edge`` of :func:`numbered_edges`.
    """
    sides = F.sort_array(F.array("edge_xy", "edge_xz", "edge_yz")).alias("e")
    return (triangles(oriented, ["graph_id"], ["edge"]).select(sides)
            .select(*[F.get("e", F.lit(i)).alias(name) for i, name in enumerate(SIDES)]))


def triangle_sides(triangles: DataFrame, *columns: str) -> DataFrame:
    """The three edges of every triangle: ``edge, *columns``."""
    return triangles.select(F.explode(F.array(*SIDES)).alias("edge"), *columns)


def with_weakest_side(triangles: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``weakest``, the smallest ``value`` among the three edges; triangles with an edge without value are left out."""
    triangles = triangles.select(*SIDES)
    for side in SIDES:
        triangles = triangles.join(values.select(F.col("edge").alias(side), F.col("value").alias(f"{side}_value")), side)
    return triangles.select(*SIDES, F.least(*[f"{side}_value" for side in SIDES]).alias("weakest"))


def support_levels(triangles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``edge, value`` of every edge in a triangle, and ``low, mid, high, weakest`` of triangles without an edge at 1.

    ``triangles`` is a stored table from :func:`triangle_rows`. An edge's trussness is ``value + 2``, and
    ``weakest`` is the smallest value in a triangle. An edge starts with
    its number of triangles. In each round it takes the largest ``h`` such that ``h`` of its
    triangles have no edge below ``h``, until nothing changes. Values
    only fall, so an unchanged sum ends the search. No value falls below 1, so an edge at 1 is
    settled, and its triangles can raise no other edge above 1: later rounds read only the rest. Triangles
    of one edge are counted per value before they meet, so no task holds them one by one.
    """
    first = values = stored(triangle_sides(triangles).groupBy("edge").agg(F.count("*").alias("value")), "truss")
    total = None
    while (now := values.where("value > 1").agg(F.sum("value")).first()[0] or 0) != total:
        total = now
        triangles = stored(with_weakest_side(triangles, values.where("value > 1")), "truss")
        counts = triangle_sides(triangles, "weakest").groupBy("edge", "weakest").agg(F.count("*").alias("n"))
        # From the highest value down, `n` counts the triangles so far.
        start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("h"))
        level = F.aggregate(
            F.sort_array(F.collect_list(F.struct("weakest", "n")), asc=False), start,
            lambda so_far, x: F.struct((so_far["n"] + x["n"]).alias("n"), F.greatest(
                so_far["h"], F.least(x["weakest"], so_far["n"] + x["n"])).alias("h")))
        values = stored(counts.groupBy("edge").agg(level["h"].alias("value")), "truss")
    higher = values.withColumnRenamed("value", "higher")
    return first.join(higher, "edge", "left").select("edge", F.coalesce("higher", F.lit(1)).alias("value")), triangles
