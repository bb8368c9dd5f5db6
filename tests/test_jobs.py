"""Approximate jobs against their stated error bounds, and the writing jobs."""

import os

import pytest
from pyspark.sql import functions as F

import compare
from tables import edge_rows, graph_row, write_root
from trisk.plans import graphs, graphs_sql, ingest, items
from trisk.runtime import current_version


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_distinct_within_two_percent(spark, root):
    exact = {r[0]: r[1] for r in items.distinct_items(spark, root).collect()}
    for r in items.approx_distinct_items(spark, root).collect():
        want = exact[r["run_id"]]
        assert abs(r["n_distinct_est"] - want) <= 0.02 * want


def test_approx_second_moment_within_five_percent(spark, root):
    exact = {r[0]: float(r[1]) for r in items.second_moment_job(spark, root).collect()}
    for r in items.approx_second_moment(spark, root).collect():
        assert abs(r["f2_est"] - exact[r["run_id"]]) <= 0.05 * exact[r["run_id"]]


def test_heavy_hitters_bounds(spark, root):
    hist = items.item_frequencies_in_range(spark, root)
    n = {r[0]: r[1] for r in hist.groupBy("run_id").agg(F.sum("freq")).collect()}
    freq = {(r["run_id"], r["item"]): r["freq"] for r in hist.where("freq > 1").collect()}
    got = {(r["run_id"], r["item"]): r["est_freq"]
           for r in items.approx_heavy_hitters(spark, root).collect()}
    for (run, item), f in freq.items():
        if f >= 0.01 * n[run]:
            assert (run, item) in got
    for (run, item), est in got.items():
        f = freq.get((run, item), 1)
        assert f >= 0.005 * n[run]
        assert abs(est - f) <= 0.002 * n[run]


def test_approx_triangles_within_bound(spark, root):
    exact = {r[0]: r[1] for r in graphs.triangle_count_exact(spark, root).collect()}
    for job in (graphs.approx_triangle_count(spark, root),
                graphs.approx_triangle_count(spark, root, wedges=20_000)):
        for r in job.collect():
            want = exact[r["graph_id"]]
            assert abs(r["estimate"] - want) <= max(0.1 * want, 100)


def test_physical_partitions_estimator_runs_every_run(spark, root):
    got = graphs.triangle_estimate_physical_partitions(spark, root).collect()
    runs = spark.read.parquet(os.path.join(root, "triangle_runs.parquet")).count()
    assert len(got) == runs
    exact = {r[0]: r[1] for r in graphs.triangle_count_exact(spark, root).collect()}
    graph_of = {r[0]: r[1] for r in spark.read.parquet(
        os.path.join(root, "triangle_runs.parquet")).select("run_id", "graph_id").collect()}
    for r in got:
        assert r["estimate"] == r["colors"] ** 2 * r["partition_triangles"]
        if r["colors"] == 1:
            assert r["estimate"] == exact[graph_of[r["run_id"]]]


def test_export_round_trip(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "export")
    first = ingest.canonical_edge_export(spark, root, out).count()
    # A second run into the same folder replaces the files of the first.
    assert first == ingest.canonical_edge_export(spark, root, out).count()
    canon = graphs.canonical_edges_job(spark, root)
    back = None
    for g in [r[0] for r in canon.select("graph_id").distinct().collect()]:
        part = ingest.read_exported_graph(spark, f"{current_version(spark, out)}/graph_id={g}", g)
        back = part if back is None else back.unionByName(part)
    assert compare.rows_of_spark(back) == compare.rows_of_spark(canon)


def test_merge_is_idempotent_and_resumable(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    con = compare.duck(root)
    state = os.path.join(scratch, "merge")
    first = ingest.canonical_edge_merge(spark, root, state, loads_per_commit=7)
    assert compare.mismatches(first, con, graphs_sql.CANONICAL_EDGE_MERGE,
                              os.path.join(scratch, "c1"))[:2] == (0, 0)
    commits = spark.read.parquet(os.path.join(state, "ledger")).select("commit").distinct().count()
    assert commits > 1
    again = ingest.canonical_edge_merge(spark, root, state)
    assert compare.mismatches(again, con, graphs_sql.CANONICAL_EDGE_MERGE,
                              os.path.join(scratch, "c2"))[:2] == (0, 0)
    after = spark.read.parquet(os.path.join(state, "ledger")).select("commit").distinct().count()
    assert after == commits


def test_many_commits_are_folded_into_one(spark, scratch):
    root, state = os.path.join(scratch, "tables"), os.path.join(scratch, "merge")
    # Five daily loads of one edge; each day brings one more edge too.
    days = [row for day in range(5) for row in edge_rows(1, [(1, 2), (9, day)], day)]

    def merge(n_days):
        write_root(spark, root, graphs=[graph_row(1)], edges=days[:2 * n_days])
        spark.catalog.clearCache()
        found = ingest.canonical_edge_merge(spark, root, state, loads_per_commit=1, max_commits=2)
        read = {f.rsplit("commit=", 1)[1].split("/")[0] for f in found.inputFiles()}
        return {(r["u"], r["v"]): (r["first_loaded_at"], r["n_rows"]) for r in found.collect()}, read

    wanted = {(1, 2): (days[0][3], 5)} | {(day, 9): (days[2 * day][3], 1) for day in range(5)}
    _, first = merge(3)
    assert len(os.listdir(os.path.join(state, "replaced"))) > 0 and len(first) == 1
    found, _ = merge(5)
    assert found == wanted
    assert merge(5)[0] == wanted


def test_strict_ingest_names_first_bad_line(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    with pytest.raises(ingest.InvalidEdgeLine) as err:
        ingest.edge_list_ingest(spark, root, os.path.join(scratch, "strict"), on_invalid="fail")
    first = (ingest.edge_line_rejects_job(spark, root).orderBy("file_name", "line_no").first())
    assert f"{first['file_name']}:{first['line_no']}" in str(err.value)
    out = os.path.join(scratch, "lenient")
    a = ingest.edge_list_ingest(spark, root, out).count()
    b = ingest.edge_list_ingest(spark, root, out).count()
    rejects = spark.read.parquet(f"{current_version(spark, out)}/rejects").count()
    total = spark.read.parquet(os.path.join(root, "edge_lines.parquet")).count()
    assert a == b and a + rejects == total
