"""Cores, clustering and pieces of small graphs, against plain versions."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tables import T0, edge_rows, graph_row, write_root
from trisk.operators.components import connected_components
from trisk.operators.truss import support_levels, triangle_rows
from trisk.plans import communities, graphs, updates
from trisk.runtime import Scratch

HUGE = 2 ** 63 - 1


def plain_trussness(pairs):
    """Peel off edges with too few triangles, for rising k."""
    near, found, k = defaultdict(set), {}, 2
    left = {tuple(sorted(p)) for p in pairs if p[0] != p[1]}
    for u, v in left:
        near[u].add(v)
        near[v].add(u)
    while left:
        weak = [e for e in left if len(near[e[0]] & near[e[1]]) <= k - 2]
        for u, v in weak:
            found[u, v] = k
            left.remove((u, v))
            near[u].discard(v)
            near[v].discard(u)
        k += not weak
    return found


CLIQUE = list(itertools.combinations([-5, 0, 3, 8, HUGE, HUGE - 1], 2))
GRAPHS = {
    1: CLIQUE,
    2: [(1, 2), (2, 3)],
    # Two cliques that share one edge, with a tail.
    3: list(itertools.combinations(range(5), 2)) + list(itertools.combinations(range(3, 7), 2)) + [(6, 9), (9, 6), (9, 9)],
    # Many triangles over one edge, none of which holds another.
    4: [(0, 1)] + [(i, j) for i in (0, 1) for j in range(2, 30)],
    # Two cliques that share one vertex.
    6: list(itertools.combinations(range(4), 2)) + list(itertools.combinations(range(3, 8), 2)),
}


@pytest.fixture()
def root(spark, scratch):
    return write_root(spark, scratch, graphs=[graph_row(g) for g in [*GRAPHS, 5]],
                      edges=[row for g, pairs in GRAPHS.items() for row in edge_rows(g, pairs)])


def test_trussness(spark, root):
    found = defaultdict(dict)
    for r in communities.truss_decomposition(spark, root).collect():
        found[r.graph_id][r.src, r.dst] = r.trussness
    assert found == {g: plain_trussness(pairs) for g, pairs in GRAPHS.items()}
    assert set(found[1].values()) == {6}


def test_triangles_are_listed_without_gathering_neighbour_lists(spark, root):
    found = triangle_rows(graphs.GraphJob(spark, root).oriented.withColumn("edge", F.xxhash64("x", "y")))
    assert "collect_list" not in found._jdf.queryExecution().executedPlan().toString()


def plain_communities(pairs):
    """Join the edges of each k-truss through its triangles, one triangle at a time."""
    trussness, found = plain_trussness(pairs), {}
    for k in range(3, max(trussness.values()) + 1):
        group = {e: e for e, t in trussness.items() if t >= k}
        for a, b, c in itertools.combinations(sorted({v for e in group for v in e}), 3):
            sides = [(a, b), (a, c), (b, c)]
            if all(e in group for e in sides):
                joined = {group[e] for e in sides}
                group = {e: min(joined) if g in joined else g for e, g in group.items()}
        found |= {(k, *e): g for e, g in group.items()}
    return found


def test_truss_communities(spark, root):
    found = defaultdict(dict)
    for r in communities.truss_communities(spark, root).collect():
        found[r.graph_id][r.k, r.src, r.dst] = (r.community_src, r.community_dst)
    expected = {g: plain_communities(pairs) for g, pairs in GRAPHS.items()}
    assert found == {g: rows for g, rows in expected.items() if rows}
    assert set(found[6].values()) == {(0, 1), (3, 4)}


def test_settled_triangles_are_left_out_of_later_rounds(spark, root):
    _, triangles = communities._edges_and_triangles(spark, root)
    levels, strong = support_levels(triangles)
    # The cliques of 6, 5, 4, 4 and 5 vertices stay; the 28 triangles over one edge do not.
    assert triangles.count() == 20 + 10 + 4 + 28 + 4 + 10
    assert strong.count() == 20 + 10 + 4 + 4 + 10 and levels.where("value < 1").isEmpty()


def test_only_triangles_that_share_an_edge_are_linked(spark, scratch, monkeypatch):
    apart = [pair for i in range(0, 60, 3) for pair in itertools.combinations(range(i, i + 3), 2)]
    seen = []
    monkeypatch.setattr(communities, "connected_components", lambda links, keys: (
        seen.append(links.where("a != b").count()), connected_components(links, keys))[1])
    root = write_root(spark, scratch, graphs=[graph_row(1)], edges=edge_rows(1, apart))
    found = communities.truss_communities(spark, root)
    assert found.count() == 60 and found.select("community_src").distinct().count() == 20
    assert seen == [0]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=20, max_size=45))
def test_trussness_of_any_graph(spark, tmp_path_factory, pairs):
    root = write_root(spark, str(tmp_path_factory.mktemp("truss")), graphs=[graph_row(1)], edges=edge_rows(1, pairs))
    found = {(r.src, r.dst): r.trussness for r in communities.truss_decomposition(spark, root).collect()}
    assert found == plain_trussness(pairs)


def test_clustering_sums_to_three_times_the_triangles(spark, root):
    found = communities.vertex_clustering(spark, root)
    sums = {r[0]: r[1] for r in found.groupBy("graph_id").sum("triangles").collect()}
    exact = {r.graph_id: r.triangles for r in graphs.triangle_count_exact(spark, root).collect()}
    assert {g: 3 * n for g, n in exact.items() if g in GRAPHS} == sums
    assert {r.clustering for r in found.where("graph_id = 1").collect()} == {1.0}
    assert {r.clustering for r in found.where("graph_id = 2 AND degree = 1").collect()} == {None}


def test_components_of_paths_and_stars(spark):
    path = [("path", i, i + 1) for i in range(300)]
    star = [("star", 1000, i) for i in range(500)] + [("star", 2000, 2001), ("star", 7, 7)]
    found = connected_components(spark.createDataFrame(path + star, "name string, a bigint, b bigint"), ["name"])
    expected = {("path", i, 0) for i in range(301)} | {("star", i, 0) for i in [*range(500), 1000]}
    assert {tuple(r) for r in found.collect()} == expected | {("star", 2000, 2000), ("star", 2001, 2000)}
    assert connected_components(found.limit(0).selectExpr("node AS a", "component AS b")).count() == 0


def test_stars_need_no_further_round(spark, monkeypatch):
    stored, store = [], Scratch.store
    monkeypatch.setattr(Scratch, "store", lambda self, df: (stored.append(df), store(self, df))[1])
    stars = spark.createDataFrame([(i, i % 3) for i in range(3, 60)], "a bigint, b bigint")
    found = connected_components(stars)
    assert {tuple(r) for r in found.collect()} == {(i, i % 3) for i in range(60)}
    # The links, each node's smallest neighbour, and where that one leads.
    assert len(stored) == 3


def test_triangle_updates_step_by_step(spark, scratch):
    """Loads that arrive later are added to what is stored; earlier rows are no longer needed."""
    days = [CLIQUE[:6], CLIQUE[4:11] + [(3, -5)], [], CLIQUE[10:]]
    rows = [row for day, pairs in enumerate(days) for row in edge_rows(1, pairs, day)]
    whole = write_root(spark, f"{scratch}/whole", edges=rows)
    expected = sorted(updates.vertex_triangle_updates(spark, whole, f"{scratch}/at_once").collect())
    assert sorted(updates.vertex_triangle_updates(spark, whole, f"{scratch}/steps", 1).collect()) == expected
    for day in range(len(days)):
        part = write_root(spark, f"{scratch}/day{day}", edges=edge_rows(1, days[day], day))
        found = updates.vertex_triangle_updates(spark, part, f"{scratch}/daily")
    assert sorted(found.collect()) == expected
    assert sum(r.gained for r in expected) == 3 * 20


@pytest.mark.parametrize("seed", [1, 2])
def test_new_triangles_are_found_once(spark, seed):
    """Any mix of known and new edges gives each triangle with a new edge once, also at ends of equal degree."""
    draw = random.Random(seed)
    pairs = [pair for pair in itertools.combinations(range(-6, 6), 2) if draw.random() < 0.7]
    day = {pair: draw.randrange(4) for pair in pairs}
    known, fresh = ([(1, *p, T0 + dt.timedelta(days=day[p])) for p in pairs if (day[p] > 1) == new] for new in (False, True))
    found = updates.new_triangles(spark.createDataFrame(known, updates.EDGES), spark.createDataFrame(fresh, updates.EDGES))
    latest = {abc: max(day[p] for p in itertools.combinations(abc, 2)) for abc in itertools.combinations(range(-6, 6), 3)
              if all(p in day for p in itertools.combinations(abc, 2))}
    assert sorted((tuple(sorted((r.x, r.y, r.z))), (r.loaded_at - T0).days) for r in found.collect()) == sorted(
        (abc, last) for abc, last in latest.items() if last > 1)


def test_degrees_are_not_broadcast_for_new_triangles(spark, monkeypatch):
    """Their file is small, but they grow with the graph."""
    plans, orient = [], updates.orient_edges
    monkeypatch.setattr(updates, "orient_edges", lambda *args: plans.append(orient(*args)) or plans[-1])
    star = spark.createDataFrame([(1, 0, leaf, T0) for leaf in range(1, 50)], updates.EDGES)
    assert updates.new_triangles(star.limit(0), star).isEmpty()
    assert "BroadcastHashJoin" not in plans[0]._jdf.queryExecution().executedPlan().toString()
