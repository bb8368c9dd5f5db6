"""Jobs that tell tightly knit parts of a graph from hubs and stray pieces.

They work on the canonical graph of every ``graphs`` row. Each takes
``(spark, root)`` and returns a DataFrame; iterative jobs store their steps
below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisk.operators.components import connected_components
from trisk.operators.graph import closing_lists
from trisk.operators.truss import EDGE, numbered_edges, support_levels, triangle_rows, triangle_sides, vertex_triangles
from trisk.plans.graphs import GraphJob
from trisk.runtime import stored


def vertex_clustering(spark: SparkSession, root: str) -> DataFrame:
    """``graph_id, vertex, degree, triangles, clustering`` of every vertex.

    ``clustering`` is the share of a vertex's neighbour pairs that are linked
    themselves: near 1 for a member of one community, near 0 for a hub
    between many. It is null for a vertex with one neighbour.
    """
    job = GraphJob(spark, root)
    found = vertex_triangles(closing_lists(job.oriented, ["graph_id"], job.heavy))
    degree, triangles = F.col("degree"), F.coalesce("triangles", F.lit(0)).cast("bigint")
    pairs = degree.cast("double") * (degree - 1) / 2
    return job.degrees.join(found, ["graph_id", "vertex"], "left").select(
        "graph_id", "vertex", "degree", triangles.alias("triangles"),
        F.when(degree > 1, triangles / pairs).alias("clustering"))


def _edges_and_triangles(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The numbered edges of every canonical graph and their triangles, found and stored once."""
    job = GraphJob(spark, root)
    job.stored_canon = numbered_edges(job.canon)
    return job.stored_canon, stored(triangle_rows(job.oriented), "triangles")


def truss_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """``graph_id, src, dst, trussness`` of every canonical edge.

    Trussness is the highest ``k`` for which the edge is in a subgraph whose
    edges all lie in at least ``k - 2`` of its triangles.
    """
    edges, triangles = _edges_and_triangles(spark, root)
    levels, _ = support_levels(triangles)
    return edges.join(levels, "edge", "left").select(
        *EDGE, (F.coalesce("value", F.lit(0)) + 2).cast("int").alias("trussness"))


def truss_communities(spark: SparkSession, root: str) -> DataFrame:
    """``graph_id, k, src, dst, community_src, community_dst`` of every edge in a k-truss, for each ``k`` from 3.

    Edges of a k-truss are in one community if a chain of its triangles joins them, each sharing
    an edge with the next. A community is named by its smallest edge. Communities may share vertices, so a
    member of several circles is in each of them.
    """
    edges, triangles = _edges_and_triangles(spark, root)
    _, strong = support_levels(triangles)
    # A triangle lies in the k-truss if its weakest edge does, and all lie in the 3-truss.
    levels = F.explode(F.sequence(F.lit(4), F.col("weakest").cast("int") + 2)).alias("k")
    ranked = triangles.withColumn("k", F.lit(3)).unionByName(strong.select("low", "mid", "high", levels))
    # A triangle goes by its smallest edge, and an edge by the smallest of its triangles' names. Only names are linked.
    sides = triangle_sides(ranked, "k", F.col("low").alias("a"))
    named = stored(sides.groupBy("k", "edge").agg(F.min("a").alias("b")), "communities")
    links = sides.join(named, ["k", "edge"]).select("k", "a", "b")
    found = connected_components(links, ["k"]).select("k", F.col("node").alias("b"), "component")
    members = named.join(found, ["k", "b"], "left").select("k", "edge", F.coalesce("component", "b").alias("community"))
    names = edges.select(F.col("edge").alias("community"), F.col("src").alias("community_src"), F.col("dst").alias("community_dst"))
    return members.join(edges, "edge").join(names, "community").select(
        "graph_id", "k", "src", "dst", "community_src", "community_dst")


def graph_components(spark: SparkSession, root: str) -> DataFrame:
    """``graph_id, vertex, component, n_vertices``: the connected piece of every vertex.

    ``component`` is the smallest vertex of the piece and ``n_vertices`` its size.
    """
    links = GraphJob(spark, root).canon.select("graph_id", F.col("src").alias("a"), F.col("dst").alias("b"))
    found = connected_components(links, ["graph_id"])
    # Sizes are stored first, so that the join may split the piece with most vertices.
    sizes = stored(found.groupBy("graph_id", "component").agg(F.count("*").alias("n_vertices")), "components")
    return found.join(sizes, ["graph_id", "component"]).select(
        "graph_id", F.col("node").alias("vertex"), "component", "n_vertices")
