"""Simple undirected graphs and distributed triangle counting.

Triangles are found over a degree-ordered orientation: every canonical edge
points from the endpoint with the smaller ``(degree, id)`` to the larger one, so
each vertex has at most ``sqrt(2m)`` forward neighbours even when it is a hub.
Each triangle is found exactly once, at its first vertex in that order.
:func:`triangles` returns them as rows. Jobs that sum up per vertex use
:func:`closing_lists`, which sends the part of ``x``'s neighbour list behind ``y`` to ``y``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trisk.operators.skew import salted_join

# A vertex is hot when it ends at least T of the n edge rows of all graphs,
# T = max(HOT_MIN_DEGREE, 2n / HOT_MAX_VERTICES). At most HOT_MAX_VERTICES are
# hot, which bounds the broadcast table of hot vertices. A hot vertex of degree
# d is split over ceil(d / T) join tasks. Any other vertex has less than
# HOT_MIN_DEGREE rows, or less than 1 / HOT_MAX_VERTICES of all edge ends.
HOT_MAX_VERTICES = 100_000
HOT_MIN_DEGREE = 1_000_000

# :func:`closing_lists` sends neighbour lists to vertices. A vertex that receives
# at least this many list entries is spread over several join tasks.
HEAVY_MIN_ENTRIES = 16_000_000


def canonical_edges(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per distinct unordered pair of distinct vertices: ``*keys, src, dst``.

    ``src`` is the smaller id (signed comparison). Self-loops and rows with a
    null endpoint are dropped; repeats and reversals collapse.
    """
    keys = keys or ["graph_id"]
    return (rows.where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                       & (F.col("src") != F.col("dst")))
            .select(*keys, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .distinct())


def vertex_degrees(canon: DataFrame) -> DataFrame:
    """Degree of every vertex of a canonical graph: ``graph_id, vertex, degree``."""
    ends = canon.select("graph_id", F.explode(F.array("src", "dst")).alias("vertex"))
    return ends.groupBy("graph_id", "vertex").agg(F.count(F.lit(1)).alias("degree"))


def hot_vertices(rows: DataFrame, n_rows: int, degrees: DataFrame | None = None) -> DataFrame | None:
    """Measure which vertices need several join tasks: ``graph_id, vertex, splits``.

    ``n_rows`` is the number of edge rows of all graphs, or a bound on it.
    Endpoint counts over the raw rows bound every degree from above. Returns
    None when no vertex is hot; with fewer rows than the threshold none can
    be, and nothing is measured. ``degrees``, if known already, are not counted again.
    """
    if degrees is None:
        degrees = vertex_degrees(rows.where(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    return hot_degrees(degrees, n_rows)


def hot_degrees(degrees: DataFrame, n_rows: int) -> DataFrame | None:
    """Like :func:`hot_vertices`, from degrees that are known already."""
    cut = max(HOT_MIN_DEGREE, -(-2 * n_rows // HOT_MAX_VERTICES))
    if 2 * n_rows < cut:
        return None
    hot = degrees.where(F.col("degree") >= cut).select(
        "graph_id", "vertex", F.ceil(F.col("degree") / F.lit(cut)).cast("int").alias("splits"))
    found = hot.collect()
    return degrees.sparkSession.createDataFrame(found, hot.schema) if found else None


def _join_vertices(fact: DataFrame, dim: DataFrame, on: list[str], hot: DataFrame | None,
                   vertex: str, spread_by: list[str]) -> DataFrame:
    if hot is None:
        return fact.join(dim, on)
    hot_keys = hot.select("graph_id", F.col("vertex").alias(vertex), "splits")
    return salted_join(fact, dim, on, hot_keys, spread_by)


def orient_edges(canon: DataFrame, degrees: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Point each canonical edge from lower to higher ``(degree, id)``: ``graph_id, x, y, deg_y``.

    ``deg_y`` is the degree of ``y`` in the whole graph. Degrees are attached with :func:`salted_join`, so a hub's many edges
    never pile into one shuffle partition. Extra columns of ``canon`` are kept.
    """
    extra = [c for c in canon.columns if c not in ("graph_id", "src", "dst")]
    deg = degrees.select("graph_id", "vertex", "degree")

    def attach(df: DataFrame, end: str, other: str) -> DataFrame:
        fact = df.withColumnRenamed(end, "vertex")
        joined = _join_vertices(fact, deg.withColumnRenamed("degree", f"deg_{end}"),
                                ["vertex", "graph_id"], hot, "vertex", [other])
        return joined.withColumnRenamed("vertex", end)

    with_deg = attach(attach(canon, "src", "dst"), "dst", "src")
    src_first = ((F.col("deg_src") < F.col("deg_dst"))
                 | ((F.col("deg_src") == F.col("deg_dst")) & (F.col("src") < F.col("dst"))))
    return with_deg.select(
        "graph_id",
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("x"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("y"),
        F.greatest("deg_src", "deg_dst").alias("deg_y"),
        *extra)


def may_have_heavy_targets(n_rows: int) -> bool:
    """Whether ``n_rows`` edge rows can send :data:`HEAVY_MIN_ENTRIES` list entries to one vertex.

    A vertex ``y`` of degree ``d`` receives at most ``d`` lists. They hold only vertices
    of degree ``d`` or more, of which ``m`` edges allow ``2m / d``. So no vertex
    receives more than ``2m`` entries.
    """
    return 2 * n_rows >= HEAVY_MIN_ENTRIES


def degrees_allow_heavy_targets(degrees: DataFrame) -> bool:
    """Whether some vertex can receive :data:`HEAVY_MIN_ENTRIES` list entries, by the degrees of whole graphs.

    A vertex of degree ``d`` receives at most ``d`` lists. Each comes from a vertex of degree ``d`` or less, so it
    has fewer than ``d`` entries, and holds only vertices that are behind in order of degree. Few vertices have
    a degree that leaves this open, so this is much cheaper than :func:`heavy_targets`.
    """
    large = degrees.where(F.col("degree") * F.col("degree") >= HEAVY_MIN_ENTRIES)
    behind = F.count(F.lit(1)).over(Window.partitionBy("graph_id").orderBy(F.desc("degree"))) - 1
    return not large.withColumn("behind", behind).where(F.col("degree") * F.col("behind") >= HEAVY_MIN_ENTRIES).isEmpty()


def heavy_targets(oriented: DataFrame, n_rows: int) -> DataFrame | None:
    """Measure which vertices receive long or many lists: ``graph_id, vertex, splits``.

    ``oriented`` is as in :func:`closing_lists`, for whole graphs; subgraphs of them send
    each vertex no more than that. At most :data:`HOT_MAX_VERTICES` vertices are returned,
    those with the most entries. Any other then receives less than that fraction of all
    entries. Returns None when there is no such vertex.
    """
    if not may_have_heavy_targets(n_rows):
        return None
    ranked = oriented.groupBy("graph_id", "x").agg(F.sort_array(F.collect_list(F.struct("deg_y", "y"))).alias("out"))
    entries = (ranked.select("graph_id", F.size("out").alias("n"), F.posexplode("out").alias("i", "e"))
               .groupBy("graph_id", F.col("e.y").alias("vertex"))
               .agg(F.sum(F.col("n") - F.col("i") - 1).alias("entries")))
    heavy = (entries.where(F.col("entries") >= HEAVY_MIN_ENTRIES)
             .orderBy(F.desc("entries"), "graph_id", "vertex").limit(HOT_MAX_VERTICES)
             .select("graph_id", "vertex", F.ceil(F.col("entries") / HEAVY_MIN_ENTRIES).cast("int").alias("splits")))
    found = heavy.collect()
    return oriented.sparkSession.createDataFrame(found, heavy.schema) if found else None


def closing_lists(oriented: DataFrame, keys: list[str], heavy: DataFrame | None,
                  payload: list[str] | None = None) -> DataFrame:
    """For each oriented edge ``x -> y``, the two lists that share its closing vertices.

    ``oriented`` holds ``*keys, x, y, deg_y`` from :func:`orient_edges`, possibly
    filtered to subgraphs; ``keys`` must include ``graph_id``, and each group is
    its own subgraph. Returns ``*keys, x, y, behind, out_y``: the neighbours of
    ``x`` behind ``y``, and the forward list of ``y``. Edges with an empty list
    are left out. With ``payload``, lists hold structs ``(v, *payload)`` and the
    edge's own payload columns are returned too. Vertices in ``heavy``, from
    :func:`heavy_targets`, meet their lists in several tasks.
    """
    payload = payload or []
    ordered = F.sort_array(F.collect_list(F.struct("deg_y", F.col("y").alias("v"), *payload)))
    entry = (lambda e: F.struct(e["v"].alias("v"), *[e[c].alias(c) for c in payload])) if payload else (
        lambda e: e["v"])
    # The join below asks one of its sides for a known `x`. Asked of both, they are the same lists, shuffled once.
    # Spark sorts fastest by a first column that tells rows apart, so vertices come before the keys.
    adj = (oriented.where("x IS NOT NULL").groupBy("x", *keys).agg(ordered.alias("out"))
           .select(*keys, "x", F.transform("out", entry).alias("out")))
    edges = (adj.select(*keys, "x", "out", F.posexplode("out").alias("i", "e"))
             .where(F.col("i") < F.size("out") - 1))
    target = F.col("e.v") if payload else F.col("e")
    probes = edges.select(*keys, "x", target.alias("y"), *[F.col(f"e.{c}").alias(c) for c in payload],
                          F.slice("out", F.col("i") + 2, F.size("out")).alias("behind"))
    forward = adj.select(*keys, F.col("x").alias("y"), F.col("out").alias("out_y"))
    return _join_vertices(probes, forward, ["y", *keys], heavy, "y", ["x"])


def triangles(oriented: DataFrame, keys: list[str], payload: list[str] | None = None) -> DataFrame:
    """Every triangle once: ``*keys, x, y, z``, and ``<column>_xy, <column>_xz, <column>_yz`` for each in ``payload``.

    ``oriented`` holds ``*keys, x, y, deg_y`` from :func:`orient_edges`, possibly filtered to subgraphs;
    each group is its own subgraph. Two edges ``x -> y`` and ``x -> z`` with ``y < z`` close a triangle if ``y`` and
    ``z`` are linked too, in either direction; so no row needs a degree. Pairs and edges are plain rows, which Spark
    sorts faster than neighbour lists. Both ends of a pair decide its task, so no hub gathers its pairs in one.
    """
    payload = payload or []
    edges = oriented.select("x", *keys, "y", *payload)
    a, b = edges.alias("a"), edges.alias("b")
    together = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ["x", *keys]]
    pairs = a.join(b, [*together, F.col("a.y") < F.col("b.y")]).select(
        "a.x", F.col("a.y").alias("y"), F.col("b.y").alias("z"), *[F.col(f"a.{c}") for c in keys],
        *[F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in payload for side, name in (("a", "xy"), ("b", "xz"))])
    closing = edges.select(F.least("x", "y").alias("y"), F.greatest("x", "y").alias("z"), *keys,
                           *[F.col(c).alias(f"{c}_yz") for c in payload])
    return pairs.join(closing, ["y", "z", *keys])


def count_triangles(oriented: DataFrame, keys: list[str]) -> DataFrame:
    """Triangles per group: ``*keys, triangles``.

    ``oriented`` is as in :func:`triangles`. Groups without triangles may
    be missing, so callers left-join from their key grid.
    """
    return triangles(oriented, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("triangles"))


def zero_fill(grid: DataFrame, counts: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Left-join ``counts`` onto ``grid`` by ``keys``, giving 0 for missing ``cols``."""
    joined = grid.join(counts, keys, "left")
    return joined.select(*grid.columns,
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])

