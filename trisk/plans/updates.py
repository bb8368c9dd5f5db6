"""Keep every vertex's triangle count up to date while daily edge loads arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisk import __version__
from trisk.operators.graph import canonical_edges, hot_vertices, orient_edges, vertex_degrees
from trisk.runtime import finished_folders, job_dir, mark_finished, parameter_table, stored
from trisk.sources.tables import read_table, table_path

LOAD = ["graph_id", "loaded_at"]
EDGES = "graph_id bigint, src bigint, dst bigint, loaded_at timestamp"
GAINS = "graph_id bigint, loaded_at timestamp, vertex bigint, gained bigint"


def new_triangles(known: DataFrame, fresh: DataFrame) -> DataFrame:
    """Triangles with an edge of ``fresh``: ``graph_id, loaded_at, x, y, z``.

    Both tables hold canonical edges with the load that brought them; ``known``
    has none of ``fresh``. Each new edge points to its end with more neighbours. At its start it is paired
    with the known edges there and with the new ones that start there too, so the work follows the new edges,
    not the graph. A pair is a triangle if its far ends are linked. ``loaded_at`` is the load of its latest edge.
    """
    edges = known.unionByName(fresh)
    # Small as a file, but its rows grow with the graph, so it must not be broadcast.
    degrees = stored(vertex_degrees(edges), "vertex_degrees").hint("merge")
    hot = hot_vertices(edges, edges.count(), degrees)
    starts = stored(orient_edges(fresh, degrees, hot).select("graph_id", "x", "y", "loaded_at"), "oriented_edges")
    # Some joins below ask for a known `y`. Asked of all, they read the same rows, shuffled once.
    starts = starts.where("graph_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL")

    a, b = starts.alias("a"), starts.alias("b")
    both_new = a.join(b, [F.col("a.graph_id") == F.col("b.graph_id"), F.col("a.x") == F.col("b.x"), F.col("a.y") < F.col("b.y")]).select(
        "a.graph_id", "a.x", F.col("a.y").alias("src"), F.col("b.y").alias("dst"),
        F.greatest("a.loaded_at", "b.loaded_at").alias("t2"), F.lit(None).cast("boolean").alias("skip"))
    # Two new edges with a common end and a known edge between their starts are paired at both starts.
    # The pair at the larger start x is skipped if the third edge starts at z; `skip` says whether z is its smaller end.
    ends = F.array(F.struct(F.col("src").alias("x"), F.col("dst").alias("z")),
                   F.struct(F.col("dst").alias("x"), F.col("src").alias("z")))
    one_new = starts.join(known.select("graph_id", F.inline(ends), F.col("loaded_at").alias("t2")), ["graph_id", "x"]).select(
        "graph_id", "x", F.least("y", "z").alias("src"), F.greatest("y", "z").alias("dst"),
        F.greatest("loaded_at", "t2").alias("t2"), F.when(F.col("x") > F.col("z"), F.col("z") < F.col("y")).alias("skip"))

    links = known.select("graph_id", "src", "dst", "loaded_at", F.lit(None).cast("boolean").alias("from_src")).unionByName(
        starts.select("graph_id", F.least("x", "y").alias("src"), F.greatest("x", "y").alias("dst"), "loaded_at",
                      (F.col("x") < F.col("y")).alias("from_src")))
    return (both_new.unionByName(one_new).join(links, ["graph_id", "src", "dst"])
            .where(F.coalesce(F.col("skip") != F.col("from_src"), F.lit(True)))
            .select("graph_id", F.greatest("loaded_at", "t2").alias("loaded_at"), "x", F.col("src").alias("y"), F.col("dst").alias("z")))


def vertex_triangle_updates(spark: SparkSession, root: str, state: str | None = None,
                            loads_per_step: int | None = None) -> DataFrame:
    """Who gained triangles in which load: ``graph_id, loaded_at, vertex, gained, triangles``.

    A load is the set of ``edges`` rows with one ``graph_id`` and ``loaded_at``. A step takes in
    all loads that have arrived since (or ``loads_per_step`` of each graph, in order), and
    stores the new canonical edges and what each vertex gained. A step counts once it is finished, so a run that
    was stopped is resumed at the first load that is missing. Rows of earlier loads are not read
    again; their edges come from the stored steps. ``triangles`` counts all triangles with
    the vertex after the load.
    """
    state = state or job_dir(spark, "vertex_triangle_updates", __version__, table_path(root, "edges"))
    rows = read_table(spark, root, "edges")

    def steps(name: str, schema: str) -> DataFrame:
        folders = [f"{f}/{name}" for f in finished_folders(spark, f"{state}/step=*")]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    loads = parameter_table(rows.select(*LOAD).distinct())
    while True:
        waiting = loads.join(steps("loads", "graph_id bigint, loaded_at timestamp"), LOAD, "left_anti")
        if loads_per_step:
            turn = F.row_number().over(Window.partitionBy("graph_id").orderBy("loaded_at"))
            waiting = waiting.withColumn("turn", turn).where(F.col("turn") <= loads_per_step).drop("turn")
        waiting = parameter_table(waiting)
        if waiting.isEmpty():
            break
        folder = f"{state}/step={uuid.uuid4().hex}"
        known = steps("edges", EDGES)
        arrived = (canonical_edges(rows.join(waiting, LOAD, "left_semi"), LOAD)
                   .groupBy("graph_id", "src", "dst").agg(F.min("loaded_at").alias("loaded_at")))
        fresh = arrived.join(known, ["graph_id", "src", "dst"], "left_anti").select("graph_id", "src", "dst", "loaded_at")
        fresh.write.parquet(f"{folder}/edges")
        found = new_triangles(known, spark.read.schema(EDGES).parquet(f"{folder}/edges"))
        (found.select(*LOAD, F.explode(F.array("x", "y", "z")).alias("vertex"))
         .groupBy(*LOAD, "vertex").agg(F.count("*").alias("gained")).write.parquet(f"{folder}/gains"))
        waiting.write.parquet(f"{folder}/loads")
        mark_finished(spark, folder)
    so_far = Window.partitionBy("graph_id", "vertex").orderBy("loaded_at")
    return steps("gains", GAINS).withColumn("triangles", F.sum("gained").over(so_far))
