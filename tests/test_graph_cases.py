"""Hand-checkable graphs, each with a known number of triangles."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import trisk.operators.graph as graph_ops
from tables import draws_for, edge_rows, graph_row, triangle_run, write_root
from trisk.operators.wedges import closed_wedges
from trisk.plans import graphs as G

WHEEL_N = 6
WHEEL = [(0, i) for i in range(1, WHEEL_N + 1)] + [
    (i, i % WHEEL_N + 1) for i in range(1, WHEEL_N + 1)]

# graph id -> (pairs, triangles)
CASES = {
    1: ([(1, 2), (2, 3), (1, 3)], 1),
    2: ([(1, 2), (2, 3), (3, 4), (4, 1)], 0),
    3: ([(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)], 4),
    4: ([(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (3, 5)], 2),
    5: ([(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3)], 1),
    6: ([(-1, -2), (-2, 5), (5, -1)], 1),
    7: ([(9223372036854775807, 1), (1, 2), (2, 9223372036854775807)], 1),
    8: ([(1, 8192), (8192, 16383), (1, 16383)], 1),
    9: (WHEEL, WHEEL_N),
    10: ([], 0),
}
TEXT_GRAPH = 11
# Made-up landed lines: a header, junk and a triangle 1-2-3 written three ways.
TEXT_LINES = ["src,dst", "1,2", " 2 , 3 ", "3,1\r", "# comment", "", "1.5,2", "1\t3", "3,3"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("graphs"))
    graphs = [graph_row(g) for g in CASES] + [graph_row(TEXT_GRAPH, "text")]
    edges = [row for g, (pairs, _) in CASES.items() for row in edge_rows(g, pairs)]
    edges.append((1, None, 7, edges[0][3]))
    lines = [(TEXT_GRAPH, "f.txt", i + 1, s) for i, s in enumerate(TEXT_LINES)]
    runs, draws = [], []
    for g in list(CASES) + [TEXT_GRAPH]:
        runs += [triangle_run(100 + g, g, 4, 5), triangle_run(200 + g, g, 1, 1, flag=1)]
        draws += draws_for(100 + g, 5) + draws_for(200 + g, 1)
    return write_root(spark, folder, graphs=graphs, edges=edges, edge_lines=lines,
                      triangle_runs=runs, hash_draws=draws)


def expected():
    want = {g: t for g, (_, t) in CASES.items()}
    want[TEXT_GRAPH] = 1
    return want


def test_exact_counts(spark, root):
    got = {r["graph_id"]: r["triangles"] for r in G.triangle_count_exact(spark, root).collect()}
    assert got == expected()


def test_exact_counts_with_hub_splitting(spark, root, monkeypatch):
    monkeypatch.setattr(graph_ops, "HOT_MIN_DEGREE", 2)
    monkeypatch.setattr(graph_ops, "HOT_MAX_VERTICES", 4)
    got = {r["graph_id"]: r["triangles"] for r in G.triangle_count_exact(spark, root).collect()}
    assert got == expected()
    est = {r["run_id"]: r["estimate"] for r in G.triangle_estimate_partitions(spark, root).collect()}
    assert all(est[200 + g] == t for g, t in expected().items())


def test_exact_counts_with_lists_sent_to_several_tasks(spark, root, monkeypatch):
    monkeypatch.setattr(graph_ops, "HEAVY_MIN_ENTRIES", 1)
    job = G.GraphJob(spark, root)
    splits = {(r["graph_id"], r["vertex"]): r["splits"] for r in job.heavy.collect()}
    # In the complete graph 1-2-3-4, vertex 2 receives 3, 4 from 1; vertex 3 receives 4 from 1 and 2.
    assert {k: n for k, n in splits.items() if k[0] == 3} == {(3, 2): 2, (3, 3): 2}
    for count in (G.triangle_count_exact(spark, root), job.exact):
        assert {r["graph_id"]: r["triangles"] for r in count.collect()} == expected()
    est = {r["run_id"]: r["estimate"] for r in G.triangle_estimate_median(spark, root).collect()}
    assert all(est[200 + g] == t for g, t in expected().items())


def test_degrees_can_rule_out_long_lists(spark, tmp_path, monkeypatch):
    """The centre of a star has a large degree, but no vertex behind it, so no edge needs to be oriented to see that."""
    monkeypatch.setattr(graph_ops, "HEAVY_MIN_ENTRIES", 16)
    stars = write_root(spark, str(tmp_path), graphs=[graph_row(1)], edges=edge_rows(1, [(0, i) for i in range(1, 11)]))
    job = G.GraphJob(spark, stars)
    assert job.heavy is None and "oriented" not in vars(job)
    whole = spark.createDataFrame([(1, v, 5) for v in range(6)], "graph_id bigint, vertex bigint, degree bigint")
    assert graph_ops.degrees_allow_heavy_targets(whole)


def test_all_wedges_give_the_exact_count(spark, root):
    found = {r["graph_id"]: r for r in closed_wedges(G.GraphJob(spark, root).oriented, 1000, 1).collect()}
    assert all(r["rate"] == 1 for r in found.values())
    assert {g: found[g]["closed"] if g in found else 0 for g in expected()} == expected()


def test_sampled_wedges_estimate_without_bias(spark, tmp_path):
    # 40 vertices, linked unless their numbers add up to a multiple of three.
    pairs = [(a, b) for a, b in itertools.combinations(range(40), 2) if (a + b) % 3]
    root = write_root(spark, str(tmp_path), graphs=[graph_row(1)], edges=edge_rows(1, pairs))
    oriented = G.GraphJob(spark, root).oriented.cache()
    estimates = []
    for seed in range(0, 60, 2):
        row = closed_wedges(oriented, 300, seed).collect()[0]
        assert row["rate"] < 0.1
        estimates.append(row["closed"] / row["rate"])
    oriented.unpersist()
    assert abs(sum(estimates) / len(estimates) / brute_force(pairs) - 1) < 0.05


def test_single_colour_is_exact(spark, root):
    want = expected()
    colour = {r["run_id"]: r["estimate"] for r in G.triangle_estimate_median(spark, root).collect()}
    groups = {r["run_id"]: r["estimate"]
              for r in G.triangle_estimate_partitions(spark, root).collect()}
    for g, t in want.items():
        assert colour[200 + g] == t
        assert groups[200 + g] == t


def test_colour_triples_partition_the_triangles(spark, root):
    want = expected()
    sums = {}
    for r in G.triangles_by_color_triple(spark, root).collect():
        sums[r["run_id"]] = sums.get(r["run_id"], 0) + r["triangles"]
    for g, t in want.items():
        assert sums[100 + g] == t
        assert sums[200 + g] == t


def test_shards_copy_each_edge_once_per_colour(spark, root):
    shards = G.edges_by_color_triple(spark, root).collect()
    per_edge = {}
    for r in shards:
        per_edge.setdefault((r["run_id"], r["src"], r["dst"]), []).append(
            (r["c1"], r["c2"], r["c3"]))
    for (run, _, _), triples in per_edge.items():
        colors = 4 if run < 200 else 1
        assert len(triples) == colors == len(set(triples))
        assert all(a <= b <= c for a, b, c in triples)


def test_aliased_ids_share_a_colour(spark, root):
    rows = G.triangle_estimate_colors(spark, root).where("run_id = 108").collect()
    assert len(rows) == 5
    assert all(r["estimate"] == 16 and r["mono_triangles"] == 1 for r in rows)


def test_empty_graph_gives_zero_rows_not_null(spark, root):
    rep = {r["run_id"]: r for r in G.triangle_estimator_report(spark, root).collect()}
    assert rep[110]["n_edges"] == 0
    assert rep[110]["color_estimate"] == 0.0 and rep[110]["partition_estimate"] == 0


def test_quality_counts_raw_and_invalid_rows(spark, root):
    q = {r["graph_id"]: r for r in G.edge_quality(spark, root).collect()}
    assert (q[1]["n_rows"], q[1]["n_invalid"], q[1]["n_edges"]) == (4, 1, 3)
    assert (q[5]["n_self_loops"], q[5]["n_canonical_edges"]) == (1, 3)
    assert (q[9]["max_degree"], q[9]["n_vertices"]) == (WHEEL_N, WHEEL_N + 1)
    assert (q[TEXT_GRAPH]["n_rows"], q[TEXT_GRAPH]["n_invalid"]) == (9, 5)


def brute_force(pairs):
    edges = {(min(u, v), max(u, v)) for u, v in pairs if u != v}
    verts = sorted({x for e in edges for x in e})
    return sum(1 for a, b, c in itertools.combinations(verts, 3)
               if (a, b) in edges and (a, c) in edges and (b, c) in edges)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(-4, 9), st.integers(-4, 9)), max_size=40))
def test_exact_count_matches_brute_force(spark, tmp_path_factory, pairs):
    folder = str(tmp_path_factory.mktemp("random"))
    root = write_root(spark, folder, graphs=[graph_row(1)], edges=edge_rows(1, pairs))
    got = G.triangle_count_exact(spark, root).collect()
    assert [r["triangles"] for r in got] == [brute_force(pairs)]
