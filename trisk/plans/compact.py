"""Publish graphs as numbered adjacency arrays, which in-memory graph tools load directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisk.operators.prefix import numbered, prefix_sum
from trisk.plans.graphs import GraphJob
from trisk.runtime import job_dir, mark_finished, next_version

ENTRIES = "graph_id bigint, position bigint, src_no bigint, dst_no bigint"
VERTICES = "graph_id bigint, vertex_no bigint, vertex bigint, first_position bigint, degree bigint"
# Vertices whose degrees one window sums up.
VERTEX_BLOCK = 1 << 16


def compact_graph_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each graph's adjacency as ``graph_id, position, src_no, dst_no`` and return it.

    Vertices are numbered from 0 in the order of their ids, and every edge has an entry in each direction.
    A new version of ``out`` gets two tables: ``entries``, sorted by position, and ``vertices`` with the id, first position
    and degree of each number. So the neighbours of a vertex are ``degree`` entries from its ``first_position``.
    """
    out = out or job_dir(spark, "compact_graph_export", root)
    job = GraphJob(spark, root)
    vertices = numbered(job.degrees.select("graph_id", "vertex", "degree"), "graph_id", ["vertex"], "vertex_no")

    edges = job.stored_canon
    for end in ("src", "dst"):
        numbers = vertices.select("graph_id", F.col("vertex").alias(end), F.col("vertex_no").alias(f"{end}_no"))
        edges = edges.join(numbers, ["graph_id", end])
    # Edges get their numbers first, and are doubled then.
    ways = F.array(F.struct("src_no", "dst_no"), F.struct(F.col("dst_no").alias("src_no"), F.col("src_no").alias("dst_no")))
    entries = edges.select("graph_id", F.inline(ways))
    placed = numbered(entries, "graph_id", ["src_no", "dst_no"], "position")

    folder = next_version(spark, out)
    (placed.select("graph_id", "position", "src_no", "dst_no").repartitionByRange("graph_id", "position")
     .sortWithinPartitions("graph_id", "position").write.parquet(f"{folder}/entries"))
    # A vertex has as many entries as neighbours, so the degrees up to it say where they end.
    summed = prefix_sum(vertices, ["graph_id"], "vertex_no", F.col("degree"), "end", F.floor(F.col("vertex_no") / F.lit(VERTEX_BLOCK)))
    (summed.select("graph_id", "vertex_no", "vertex", (F.col("end") - F.col("degree")).alias("first_position"), "degree")
     .write.parquet(f"{folder}/vertices"))
    mark_finished(spark, folder)
    return spark.read.schema(ENTRIES).parquet(f"{folder}/entries")
