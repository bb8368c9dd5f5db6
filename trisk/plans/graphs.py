"""Graph jobs over the ``graphs``, ``edges``, ``edge_lines``, ``triangle_runs``
and ``hash_draws`` tables.

Each public function takes ``(spark, root)`` and returns a DataFrame.
A :class:`GraphJob` builds the shared pieces of one plan (valid rows,
canonical graph, degrees, hot vertices, orientation) once, so that every use
inside the same plan reads the same exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trisk.functions.hashing import (
    affine_color,
    edge_group,
    poly_coefficient,
    poly_hash,
)
from trisk.functions.parse import edge_fields
from trisk.operators.coloring import color_pair, color_triples, sorted_triple
from trisk.operators.graph import (
    canonical_edges,
    closing_lists,
    count_triangles,
    degrees_allow_heavy_targets,
    heavy_targets,
    hot_degrees,
    hot_vertices,
    may_have_heavy_targets,
    orient_edges,
    vertex_degrees,
    zero_fill,
)
from trisk.operators.wedges import closed_wedges
from trisk.plans.reports import stored_report, with_reason
from trisk.runtime import fresh_dir, parameter_table, stored
from trisk.sources.edges import edge_line_rejects, graph_rows
from trisk.sources.tables import read_table


# Kinds of triangle counts that one plan can compute together.
EXACT, COLOR, GROUP = 0, 1, 2
COUNT_KEYS = {EXACT: ["graph_id"], COLOR: ["run_id", "rep", "color"], GROUP: ["run_id", "grp"]}

# Closed wedges that a sample needs: their count then has a standard error of 1 / sqrt(1600).
ENOUGH_CLOSED = 1600


class GraphJob:
    """Shared inputs of one graph query over the tables in ``root``.

    ``kinds`` names the triangle counts the query needs (exact per graph,
    single-colour per run, rep and colour, same-group per run and group);
    only those are built. ``color_runs``
    optionally limits colour sampling to some runs, and ``exact_graphs`` the
    exact count to some graphs.
    """

    def __init__(self, spark: SparkSession, root: str,
                 kinds: tuple[int, ...] = (EXACT, COLOR, GROUP),
                 color_runs: DataFrame | None = None, exact_graphs: DataFrame | None = None,
                 family: str = "affine"):
        if family not in ("affine", "poly"):
            raise ValueError("family must be 'affine' or 'poly'")
        self.spark = spark
        self.root = root
        self.kinds = set(kinds)
        self.color_runs = color_runs
        self.exact_graphs = exact_graphs
        self.family = family

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def sharing(self, other: GraphJob | None) -> GraphJob:
        """This job with the stored graph and median estimates of another one over the same tables, which are then built only once."""
        if other is not None:
            for name in ("raw_row_bound", "stored_canon", "degrees", "hot", "oriented"):
                setattr(self, name, getattr(other, name))
            self.median_estimates = other.stored_medians
        return self

    @cached_property
    def graphs(self) -> DataFrame:
        return parameter_table(self.table("graphs").select("graph_id", "fmt"))

    @cached_property
    def rows(self) -> DataFrame:
        """Valid rows of every graph, repeats and self-loops included."""
        return graph_rows(self.spark, self.root)

    @cached_property
    def canon(self) -> DataFrame:
        return canonical_edges(self.rows)

    @cached_property
    def stored_canon(self) -> DataFrame:
        """The canonical graph, written once for jobs that read it several times."""
        return stored(self.canon, "canonical_edges")

    @cached_property
    def degrees(self) -> DataFrame:
        return stored(vertex_degrees(self.stored_canon), "vertex_degrees")

    @cached_property
    def raw_row_bound(self) -> int:
        """Rows of ``edges`` plus lines of ``edge_lines``: at least every graph's row count."""
        return self.table("edges").count() + self.table("edge_lines").count()

    @cached_property
    def hot(self) -> DataFrame | None:
        return hot_degrees(self.degrees, self.raw_row_bound)

    @cached_property
    def oriented(self) -> DataFrame:
        """Canonical edges from lower to higher degree; stored, as every count reads them."""
        return stored(orient_edges(self.stored_canon, self.degrees, self.hot), "oriented_edges")

    @cached_property
    def heavy(self) -> DataFrame | None:
        """Vertices that receive very many list entries; the edges are only oriented and measured if there can be any."""
        if not may_have_heavy_targets(self.raw_row_bound) or not degrees_allow_heavy_targets(self.degrees):
            return None
        return heavy_targets(self.oriented, self.raw_row_bound)

    @cached_property
    def runs(self) -> DataFrame:
        """Valid triangle runs (``colors >= 1`` and ``reps >= 1``)."""
        return parameter_table(valid_triangle_runs(self.table("triangle_runs")))

    @cached_property
    def run_reps(self) -> DataFrame:
        """One row per run and repetition with its hash: ``run_id, graph_id, colors, rep, ha, hb``.

        Bounded by the run parameters, so it is broadcast after a size check.
        """
        draws = (self.table("hash_draws").select("run_id", "rep", F.col("a").alias("ha"),
                                                  F.col("b").alias("hb"))
                 .dropDuplicates(["run_id", "rep"]))
        reps = (self.runs.join(draws, "run_id")
                .where((F.col("rep") >= 0) & (F.col("rep") < F.col("reps")))
                .select("run_id", "graph_id", "colors", "rep", "ha", "hb"))
        return parameter_table(reps)

    @cached_property
    def poly_reps(self) -> DataFrame:
        """Polynomial colour hashes per run and rep: ``run_id, graph_id, colors, rep, k0..k3``.

        Coefficients come from the run's salt, so every run and repetition
        gets its own four-wise independent hash without stored draws.
        """
        rows = []
        for r in self.runs.collect():
            for rep in range(r["reps"]):
                rows.append((r["run_id"], r["graph_id"], r["colors"], rep,
                             *[poly_coefficient(r["salt"], "color", rep, j) for j in range(4)]))
        schema = ("run_id bigint, graph_id bigint, colors int, rep int, "
                  "k0 bigint, k1 bigint, k2 bigint, k3 bigint")
        return parameter_table(self.spark.createDataFrame(rows, schema))

    @cached_property
    def first_reps(self) -> DataFrame:
        """The rep-0 hash of each run, used to colour colour-triple shards."""
        return self.run_reps.where(F.col("rep") == 0)

    @cached_property
    def run_grid(self) -> DataFrame:
        return self.runs.select("run_id", "graph_id", "colors", "reps", "salt")

    def runs_on_edges(self, edges: DataFrame, params: DataFrame) -> DataFrame:
        """Pair every edge with every run (or run repetition) of its graph."""
        return edges.join(params, "graph_id")

    # -- colour sampling --------------------------------------------------

    @cached_property
    def mono_oriented(self) -> DataFrame:
        """Oriented edges whose endpoints share a colour, per run and rep."""
        reps = self.run_reps if self.family == "affine" else self.poly_reps
        if self.color_runs is not None:
            reps = reps.join(self.color_runs.select("run_id"), "run_id", "left_semi")
        paired = self.runs_on_edges(self.oriented, reps)
        if self.family == "affine":
            paired = color_pair(paired)
        else:
            k = [F.col(f"k{j}") for j in range(4)]
            c = F.col("colors").cast("bigint")
            paired = (paired.withColumn("cu", (poly_hash(F.col("x"), k) % c).cast("int"))
                      .withColumn("cv", (poly_hash(F.col("y"), k) % c).cast("int")))
        return (paired.where(F.col("cu") == F.col("cv"))
                .select("graph_id", "run_id", "rep", F.col("cu").alias("color"), "x", "y", "deg_y"))

    @cached_property
    def exact_oriented(self) -> DataFrame:
        """Oriented edges of the graphs that are counted exactly."""
        if self.exact_graphs is None:
            return self.oriented
        return self.oriented.join(self.exact_graphs.select("graph_id"), "graph_id", "left_semi")

    @cached_property
    def _counts(self) -> dict:
        return {}

    def counts_of(self, kind: int) -> DataFrame:
        """Triangles of one kind per group, by the columns in :data:`COUNT_KEYS`: ``*keys, triangles``.

        Each kind runs its own pass of the counter; the passes share the
        canonical graph and its orientation, which are stored.
        """
        if kind not in self.kinds:
            raise ValueError(f"this job does not count kind {kind}")
        if kind not in self._counts:
            edges = {EXACT: "exact_oriented", COLOR: "mono_oriented", GROUP: "grouped_oriented"}[kind]
            self._counts[kind] = count_triangles(getattr(self, edges), COUNT_KEYS[kind])
        return self._counts[kind]

    @cached_property
    def mono_triangles_by_color(self) -> DataFrame:
        return self.counts_of(COLOR)

    @cached_property
    def color_estimates(self) -> DataFrame:
        """``run_id, rep, mono_triangles, estimate`` for every run and rep."""
        # Edges of different colours share no vertex, so triangles are found without comparing colours.
        per_rep = (count_triangles(self.mono_oriented, ["run_id", "rep"])
                   .withColumnRenamed("triangles", "mono_triangles"))
        reps = self.run_reps if self.family == "affine" else self.poly_reps
        grid = reps.select("run_id", "rep", "colors")
        filled = zero_fill(grid, per_rep, ["run_id", "rep"], ["mono_triangles"])
        c = F.col("colors").cast("bigint")
        return filled.select("run_id", "rep", "mono_triangles",
                             (c * c * F.col("mono_triangles")).alias("estimate"))

    @cached_property
    def median_estimates(self) -> DataFrame:
        """``run_id, estimate``: median over reps (mean of the middle two for even R)."""
        med = self.color_estimates.groupBy("run_id").agg(
            F.median(F.col("estimate").cast("double")).alias("estimate"))
        return (self.runs.select("run_id").join(med, "run_id", "left")
                .select("run_id", F.coalesce("estimate", F.lit(0.0)).alias("estimate")))

    @cached_property
    def stored_medians(self) -> DataFrame:
        """The median estimates, written once for jobs that share them."""
        return stored(self.median_estimates, "median_estimates")

    # -- edge groups --------------------------------------------------------

    @cached_property
    def grouped_oriented(self) -> DataFrame:
        """Oriented edges with their salted group per run: ``graph_id, run_id, grp, x, y, deg_y``."""
        paired = self.runs_on_edges(self.oriented, self.run_grid)
        grp = edge_group(F.col("salt"), F.least("x", "y"), F.greatest("x", "y"), F.col("colors"))
        # The group is never null. Spark is told so, as it would hash every edge a second time to check.
        return paired.select("graph_id", "run_id", F.coalesce(grp, F.lit(0)).alias("grp"), "x", "y", "deg_y")

    @cached_property
    def group_triangles(self) -> DataFrame:
        """``run_id, grp, triangles`` for every run and group, zeros included."""
        grid = self.run_grid.select("run_id", F.explode(F.sequence(F.lit(0), F.col("colors") - 1))
                                    .alias("grp"))
        return zero_fill(grid, self.counts_of(GROUP), ["run_id", "grp"], ["triangles"])

    @cached_property
    def partition_estimates(self) -> DataFrame:
        """``run_id, same_group_triangles, estimate``."""
        per_run = self.group_triangles.groupBy("run_id").agg(
            F.sum("triangles").alias("same_group_triangles"))
        c = F.col("colors").cast("bigint")
        return (self.run_grid.join(per_run, "run_id", "left")
                .select("run_id",
                        F.coalesce("same_group_triangles", F.lit(0)).cast("bigint")
                        .alias("same_group_triangles"))
                .join(self.run_grid.select("run_id", "colors"), "run_id")
                .select("run_id", "same_group_triangles",
                        (c * c * F.col("same_group_triangles")).alias("estimate")))

    # -- exact ----------------------------------------------------------------

    @cached_property
    def exact(self) -> DataFrame:
        """``graph_id, triangles`` for every graphs row (0 without edges)."""
        return zero_fill(self.graphs.select("graph_id"), self.counts_of(EXACT), ["graph_id"], ["triangles"])

    @cached_property
    def row_counts(self) -> DataFrame:
        """``graph_id, n_edges``: valid rows per graph, repeats and self-loops included."""
        counts = self.rows.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_edges"))
        return zero_fill(self.graphs.select("graph_id"), counts, ["graph_id"], ["n_edges"])


def valid_triangle_runs(runs: DataFrame) -> DataFrame:
    """Triangle runs that can be executed: ``colors >= 1`` and ``reps >= 1``."""
    return runs.where((F.col("colors") >= 1) & (F.col("reps") >= 1)).select(
        "run_id", "graph_id", "colors", "reps", "flag", "salt")


def rejected_triangle_runs(spark: SparkSession, root: str) -> DataFrame:
    """Triangle runs that cannot be executed, with the ``reason``."""
    return with_reason(read_table(spark, root, "triangle_runs"), {
        "colors is below 1": F.col("colors") >= 1, "reps is below 1": F.col("reps") >= 1})


def stored_triangle_report(spark: SparkSession, root: str, report: DataFrame, out: str) -> DataFrame:
    """Store a report as the new version of ``out``, with ``rejected_runs`` and ``invalid_lines`` beside it."""
    return stored_report(report, out, rejected_runs=rejected_triangle_runs(spark, root),
                         invalid_lines=edge_line_rejects(read_table(spark, root, "edge_lines")))


# ---------------------------------------------------------------------------
# Query-level jobs
# ---------------------------------------------------------------------------


def canonical_edges_job(spark: SparkSession, root: str) -> DataFrame:
    """Each graph reduced to a simple undirected graph: ``graph_id, src, dst``."""
    return GraphJob(spark, root).canon


def vertex_degrees_job(spark: SparkSession, root: str) -> DataFrame:
    """Degree of every vertex of each canonical graph: ``graph_id, vertex, degree``."""
    return vertex_degrees(GraphJob(spark, root).canon)


def triangle_count_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact triangles of every graph: ``graph_id, triangles``."""
    return GraphJob(spark, root, (EXACT,)).exact


def row_quality(job: GraphJob) -> DataFrame:
    """``graph_id, n_rows, n_invalid, n_self_loops`` of every graph's landed rows, repeats included."""
    graphs = job.graphs
    table_ids = graphs.where(F.col("fmt") == "table").select("graph_id")
    text_ids = graphs.where(F.col("fmt") == "text").select("graph_id")
    table_raw = (job.table("edges").join(table_ids, "graph_id", "left_semi")
                 .select("graph_id",
                         (F.col("src").isNull() | F.col("dst").isNull()).alias("bad"),
                         (F.col("src") == F.col("dst")).alias("loop")))
    src, dst = edge_fields(F.col("line"))
    text_raw = (job.table("edge_lines").join(text_ids, "graph_id", "left_semi")
                .select("graph_id", src.isNull().alias("bad"), (src == dst).alias("loop")))
    raw = table_raw.unionByName(text_raw)
    counts = raw.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("bad")).alias("n_invalid"),
        F.count_if(~F.col("bad") & F.col("loop")).alias("n_self_loops"))
    return zero_fill(graphs.select("graph_id"), counts, ["graph_id"], ["n_rows", "n_invalid", "n_self_loops"])


def edge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per graph: raw rows, invalid rows, self-loops, valid rows, canonical edges,
    vertices and maximum degree."""
    job = GraphJob(spark, root)
    canon = job.stored_canon.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_canonical_edges"))
    verts = job.degrees.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_vertices"),
                                                F.max("degree").alias("max_degree"))
    out = zero_fill(row_quality(job), canon, ["graph_id"], ["n_canonical_edges"])
    out = zero_fill(out, verts, ["graph_id"], ["n_vertices", "max_degree"])
    return out.select("graph_id", "n_rows", "n_invalid",
                      (F.col("n_rows") - F.col("n_invalid")).alias("n_edges"),
                      "n_self_loops", "n_canonical_edges", "n_vertices", "max_degree")


def vertex_colors(spark: SparkSession, root: str) -> DataFrame:
    """Colour of every vertex of a run's graph per repetition: ``run_id, rep, vertex, color``."""
    job = GraphJob(spark, root)
    verts = vertex_degrees(job.canon).select("graph_id", "vertex")
    return (verts.join(job.run_reps, "graph_id")
            .select("run_id", "rep", "vertex",
                    affine_color(F.col("vertex"), F.col("ha"), F.col("hb"), F.col("colors"))
                    .alias("color")))


def monochromatic_edges(spark: SparkSession, root: str) -> DataFrame:
    """Canonical edges whose endpoints share a colour: ``run_id, rep, color, src, dst``."""
    job = GraphJob(spark, root)
    paired = color_pair(job.canon.join(job.run_reps, "graph_id"), u="src", v="dst")
    return (paired.where(F.col("cu") == F.col("cv"))
            .select("run_id", "rep", F.col("cu").alias("color"), "src", "dst"))


def triangle_estimate_colors(spark: SparkSession, root: str) -> DataFrame:
    """Colour-sampling estimate per run and rep: ``run_id, rep, mono_triangles, estimate``."""
    return GraphJob(spark, root, (COLOR,)).color_estimates


def triangle_estimate_median(spark: SparkSession, root: str) -> DataFrame:
    """Median colour-sampling estimate per run: ``run_id, estimate``."""
    return GraphJob(spark, root, (COLOR,)).median_estimates


def triangle_estimate_median_poly(spark: SparkSession, root: str) -> DataFrame:
    """Median colour-sampling estimate with seeded four-wise independent colourings.

    Like :func:`triangle_estimate_median`, but vertex ``v`` of run ``r`` and
    repetition ``i`` gets colour ``h(v) mod C`` with ``h`` a degree-3
    polynomial modulo 2^31 - 1 whose coefficients derive from the run's salt.
    The colours of any three vertices are then independent (up to the tiny
    bias of reducing modulo ``C``, and ids equal modulo the prime), so the
    ``C^2`` scaling is unbiased, which the pairwise-independent affine hash
    does not guarantee. ``run_id, estimate``.
    """
    return GraphJob(spark, root, (COLOR,), family="poly").median_estimates


def edge_groups(spark: SparkSession, root: str) -> DataFrame:
    """Salted group of every canonical edge per run: ``run_id, src, dst, grp``."""
    job = GraphJob(spark, root)
    paired = job.canon.join(job.run_grid, "graph_id")
    return paired.select("run_id", "src", "dst",
                         edge_group(F.col("salt"), F.col("src"), F.col("dst"), F.col("colors"))
                         .alias("grp"))


def triangle_estimate_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Edge-group estimate per run: ``run_id, same_group_triangles, estimate``."""
    return GraphJob(spark, root, (GROUP,)).partition_estimates


def triangles_by_edge_group(spark: SparkSession, root: str) -> DataFrame:
    """Triangles whose three edges share a group: ``run_id, grp, triangles``."""
    return GraphJob(spark, root, (GROUP,)).group_triangles


def edges_by_color_triple(spark: SparkSession, root: str) -> DataFrame:
    """Colour-triple shards: each canonical edge copied to its ``C`` triples.

    ``run_id, c1, c2, c3, src, dst`` with the rep-0 colouring of the run.
    """
    job = GraphJob(spark, root)
    paired = color_pair(job.canon.join(job.first_reps, "graph_id"), u="src", v="dst")
    spread = paired.select("run_id", "src", "dst", "cu", "cv",
                           F.explode(F.sequence(F.lit(0), F.col("colors") - 1)).alias("i"))
    return spread.select("run_id", *sorted_triple(F.col("cu"), F.col("cv"), F.col("i")),
                         "src", "dst")


def color_triple_shard_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Edges each colour-triple shard receives: ``run_id, c1, c2, c3, n_edges``.

    Edges are first counted per run and unordered colour pair (at most C^2
    rows per run), and only those counts are spread over the C triples.
    """
    job = GraphJob(spark, root)
    paired = color_pair(job.canon.join(job.first_reps, "graph_id"), u="src", v="dst")
    pairs = (paired.select("run_id", "colors", F.least("cu", "cv").alias("p"),
                           F.greatest("cu", "cv").alias("q"))
             .groupBy("run_id", "colors", "p", "q").agg(F.count(F.lit(1)).alias("n")))
    spread = pairs.select("run_id", "p", "q", "n",
                          F.explode(F.sequence(F.lit(0), F.col("colors") - 1)).alias("i"))
    sizes = (spread.select("run_id", *sorted_triple(F.col("p"), F.col("q"), F.col("i")), "n")
             .groupBy("run_id", "c1", "c2", "c3").agg(F.sum("n").alias("n_edges")))
    grid = color_triples(job.runs)
    return zero_fill(grid, sizes, ["run_id", "c1", "c2", "c3"], ["n_edges"])


def triangles_by_color_triple(spark: SparkSession, root: str) -> DataFrame:
    """Exact triangles per colour triple: ``run_id, c1, c2, c3, triangles``.

    Triangles are found once per graph, whatever its number of runs. Every run
    then files them under the sorted colours of their three vertices, so the
    shards partition the triangles without copying any edge C times.
    """
    job = GraphJob(spark, root)
    closed = (closing_lists(job.oriented, ["graph_id"], job.heavy)
              .select("graph_id", "x", "y", F.explode(F.array_intersect("behind", "out_y")).alias("z")))
    runs = job.first_reps.select("run_id", "graph_id", "ha", "hb", "colors")
    colour = [affine_color(F.col(v), F.col("ha"), F.col("hb"), F.col("colors")) for v in ("x", "y", "z")]
    counts = (closed.join(runs, "graph_id").select("run_id", *sorted_triple(*colour))
              .groupBy("run_id", "c1", "c2", "c3").agg(F.count(F.lit(1)).alias("triangles")))
    return zero_fill(color_triples(job.runs), counts, ["run_id", "c1", "c2", "c3"], ["triangles"])


def color_class_loads(spark: SparkSession, root: str) -> DataFrame:
    """Per run, rep and colour: vertices, single-colour edges and triangles."""
    job = GraphJob(spark, root, (COLOR,))
    verts = (job.degrees.select("graph_id", "vertex").join(job.run_reps, "graph_id")
             .select("run_id", "rep",
                     affine_color(F.col("vertex"), F.col("ha"), F.col("hb"), F.col("colors"))
                     .alias("color"))
             .groupBy("run_id", "rep", "color").agg(F.count(F.lit(1)).alias("n_vertices")))
    edges = (job.mono_oriented.groupBy("run_id", "rep", "color")
             .agg(F.count(F.lit(1)).alias("n_edges")))
    tris = job.mono_triangles_by_color
    grid = job.run_reps.select("run_id", "rep", F.explode(F.sequence(F.lit(0), F.col("colors") - 1))
                               .alias("color"))
    keys = ["run_id", "rep", "color"]
    out = zero_fill(grid, verts, keys, ["n_vertices"])
    out = zero_fill(out, edges, keys, ["n_edges"])
    return zero_fill(out, tris, keys, ["triangles"])


def triangle_estimate_error(spark: SparkSession, root: str) -> DataFrame:
    """Both sampling estimates beside the exact count, with relative errors."""
    job = GraphJob(spark, root)
    exact = job.exact.withColumnRenamed("triangles", "exact")
    out = (job.runs.select("run_id", "graph_id")
           .join(exact, "graph_id", "left")
           .join(job.median_estimates.withColumnRenamed("estimate", "color_estimate"), "run_id")
           .join(job.partition_estimates.select("run_id", F.col("estimate")
                                                .alias("partition_estimate")), "run_id"))
    ex = F.coalesce(F.col("exact"), F.lit(0)).cast("bigint")

    def rel(col):
        return F.when(ex != 0, F.abs(col.cast("double") - ex) / ex)

    return out.select("run_id", ex.alias("exact"), "color_estimate", "partition_estimate",
                      rel(F.col("color_estimate")).alias("color_rel_error"),
                      rel(F.col("partition_estimate")).alias("partition_rel_error"))


def triangle_estimator_report(spark: SparkSession, root: str, out: str | None = None,
                              graph: GraphJob | None = None) -> DataFrame:
    """Per run: edge rows, median colour estimate and edge-group estimate.

    Stored as :func:`stored_triangle_report` says. ``graph`` is a job over the same tables whose stored graph
    and median estimates are used.
    """
    job = GraphJob(spark, root, (COLOR, GROUP)).sharing(graph)
    report = (job.runs.select("run_id", "graph_id", "colors", "reps")
            .join(job.row_counts, "graph_id", "left")
            .join(job.median_estimates, "run_id")
            .join(job.partition_estimates.select("run_id", "estimate")
                  .withColumnRenamed("estimate", "partition_estimate"), "run_id")
            .select("run_id", "graph_id", F.coalesce("n_edges", F.lit(0)).alias("n_edges"),
                    "colors", "reps", F.col("estimate").alias("color_estimate"),
                    "partition_estimate"))
    return stored_triangle_report(spark, root, report, out or fresh_dir(spark, "triangle_estimator_report"))


def triangle_count_report(spark: SparkSession, root: str, out: str | None = None,
                          graph: GraphJob | None = None) -> DataFrame:
    """Per run: edge rows and either the median colour estimate (flag 0) or
    the exact count (any other flag).

    Only runs with flag 0 are colour-sampled, and only graphs of the other
    runs are counted exactly. Stored as :func:`stored_triangle_report` says. ``graph`` is a job
    over the same tables whose stored graph and median estimates are used.
    """
    runs = GraphJob(spark, root).runs
    job = GraphJob(spark, root, (EXACT, COLOR), color_runs=runs.where(F.col("flag") == 0),
                   exact_graphs=runs.where(F.col("flag") != 0)).sharing(graph)
    base = (job.runs.select("run_id", "graph_id", "colors", "reps", "flag")
            .join(job.row_counts, "graph_id", "left"))
    est = (base.where(F.col("flag") == 0).join(job.median_estimates, "run_id")
           .select("run_id", F.lit("estimate").alias("method"),
                   F.col("estimate").alias("triangles")))
    exact = (base.where(F.col("flag") != 0).join(job.exact, "graph_id", "left")
             .select("run_id", F.lit("exact").alias("method"),
                     F.coalesce("triangles", F.lit(0)).cast("double").alias("triangles")))
    report = (base.join(est.unionByName(exact), "run_id")
              .select("run_id", "graph_id", F.coalesce("n_edges", F.lit(0)).alias("n_edges"),
                      "colors", "reps", "method", "triangles"))
    return stored_triangle_report(spark, root, report, out or fresh_dir(spark, "triangle_count_report"))


def triangles_as_of_load(spark: SparkSession, root: str) -> DataFrame:
    """Canonical edges and exact triangles of each edge-table graph after each load.

    Every canonical edge carries the first load that brought it, and a
    triangle appears with the latest of its three edges. Each triangle is found
    once and counted under that load; the loads are then summed up in order.
    """
    edges = read_table(spark, root, "edges")
    loads = edges.select("graph_id", "loaded_at").distinct()
    firsts = (canonical_edges(edges.select("graph_id", "src", "dst", "loaded_at"),
                              ["graph_id", "loaded_at"])
              .groupBy("graph_id", "src", "dst").agg(F.min("loaded_at").alias("t")))
    n_rows = edges.count()
    oriented = orient_edges(firsts, vertex_degrees(firsts), hot_vertices(edges, n_rows))
    if may_have_heavy_targets(n_rows):
        oriented = stored(oriented, "oriented_edges")
    lists = closing_lists(oriented, ["graph_id"], heavy_targets(oriented, n_rows), ["t"])
    # A closing vertex is in both lists, so sorting them together puts its two entries side by side.
    both = lists.select("graph_id", "t", F.sort_array(F.concat("behind", "out_y")).alias("both"))
    latest = F.transform("both", lambda e, i: F.when(
        F.get("both", i + 1)["v"] == e["v"], F.greatest("t", e["t"], F.get("both", i + 1)["t"])))
    new_triangles = (both.select("graph_id", F.explode(F.array_compact(latest)).alias("loaded_at"))
                     .groupBy("graph_id", "loaded_at").agg(F.count(F.lit(1)).alias("new_triangles")))
    new_edges = firsts.groupBy("graph_id", F.col("t").alias("loaded_at")).agg(
        F.count(F.lit(1)).alias("new_edges"))
    out = zero_fill(loads, new_edges, ["graph_id", "loaded_at"], ["new_edges"])
    out = zero_fill(out, new_triangles, ["graph_id", "loaded_at"], ["new_triangles"])
    so_far = Window.partitionBy("graph_id").orderBy("loaded_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return out.select("graph_id", "loaded_at",
                      F.sum("new_edges").over(so_far).alias("n_canonical_edges"),
                      F.sum("new_triangles").over(so_far).alias("triangles"))


def approx_triangle_count(spark: SparkSession, root: str, wedges: int = 2_000_000, seed: int = 42) -> DataFrame:
    """Triangle estimate per graph from a fixed number of sampled wedges: ``graph_id, estimate``.

    A wedge is a pair of neighbours of one vertex; see :func:`closed_wedges`. A sample with
    :data:`ENOUGH_CLOSED` closed wedges has a standard error of at most 2.5%. Graphs whose
    sample has fewer hold too few triangles for their size to be estimated so, and
    are counted exactly. Graphs with up to ``wedges`` wedges have all of them looked up.
    """
    job = GraphJob(spark, root, (EXACT,))
    sampled = stored(closed_wedges(job.oriented, wedges, seed), "approx_triangle_count")
    sparse = parameter_table(sampled.where((F.col("rate") < 1) & (F.col("closed") < ENOUGH_CLOSED)).select("graph_id"))
    found = (job.graphs.select("graph_id").join(parameter_table(sampled), "graph_id", "left")
             .select("graph_id", F.coalesce(F.col("closed") / F.col("rate"), F.lit(0.0)).alias("estimate")))
    if sparse.isEmpty():
        return found
    job.exact_graphs = sparse
    exact = job.exact.join(sparse, "graph_id", "left_semi").withColumn("triangles", F.col("triangles").cast("double"))
    return found.join(sparse, "graph_id", "left_anti").unionByName(exact.withColumnRenamed("triangles", "estimate"))


def triangle_estimate_physical_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The layout-dependent partition estimator, kept for comparison.

    Each run deals the raw valid rows of its graph round-robin into ``C``
    parts by their position in the scan (row ids follow the input splits),
    counts triangles inside each part (as a group of the distributed
    counter, not in one task) and scales the sum by ``C^2``. Copies of one
    edge in different parts each count, so the result depends on physical
    layout, like counting inside ``C`` physical partitions, but no stage is
    narrowed to ``C`` tasks. ``run_id, colors, partition_triangles, estimate``.
    """
    job = GraphJob(spark, root)
    positioned = job.rows.withColumn("_pos", F.monotonically_increasing_id())
    rows = (positioned.join(job.runs.select("run_id", "graph_id", "colors"), "graph_id")
            .withColumn("part", F.pmod(F.col("_pos"), F.col("colors").cast("bigint")).cast("int"))
            .select("graph_id", "run_id", "part", "src", "dst"))
    keys = ["graph_id", "run_id", "part"]
    canon = canonical_edges(rows, keys)
    # Copies of an edge may lie in several parts, so the raw rows are measured.
    oriented = orient_edges(canon, job.degrees, hot_vertices(job.rows, job.raw_row_bound))
    counts = count_triangles(oriented, keys).groupBy("run_id").agg(
        F.sum("triangles").alias("partition_triangles"))
    c = F.col("colors").cast("bigint")
    return (job.runs.select("run_id", "colors").join(counts, "run_id", "left")
            .select("run_id", "colors",
                    F.coalesce("partition_triangles", F.lit(0)).cast("bigint")
                    .alias("partition_triangles"))
            .select("run_id", "colors", "partition_triangles",
                    (c * c * F.col("partition_triangles")).alias("estimate")))
