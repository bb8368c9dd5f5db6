"""Stored reports hold one row per run that can be executed, and show what they left out."""

import os

import pytest

import tables
from trisk.operators import sketch
from trisk.plans import graphs, items, ledger
from trisk.runtime import current_version


@pytest.fixture()
def root(spark, scratch):
    # Made-up lines and runs, some of them broken on purpose.
    return tables.write_root(
        spark, scratch, graphs=[tables.graph_row(1, "text")],
        edge_lines=[(1, "a.csv", i, line) for i, line in enumerate(["1,2", "2,3", "1,3", "n/a"], 1)],
        triangle_runs=[tables.triangle_run(1, 1, 1, 1), tables.triangle_run(2, 1, 0, 1),
                       tables.triangle_run(3, 1, None, 0)],
        item_lines=[(5, i, tables.T0, line) for i, line in enumerate(["7", "7", "8", "x"])],
        sketch_runs=[(1, 5, 1, 4, 0, 9, 2, None, tables.T0), (2, 5, 1, 4, 9, 0, 2, None, tables.T0)],
        hash_draws=tables.draws_for(1, 1))


def left_out(spark, out):
    folder = current_version(spark, out)
    runs = spark.read.parquet(f"{folder}/rejected_runs").collect()
    lines = spark.read.parquet(f"{folder}/invalid_lines").collect()
    return {r["run_id"]: r["reason"] for r in runs}, [r["line"] for r in lines]


@pytest.mark.parametrize("job", [graphs.triangle_estimator_report, graphs.triangle_count_report])
def test_triangle_reports(spark, root, scratch, job):
    out = os.path.join(scratch, "out")
    assert [(r.run_id, r.n_edges) for r in job(spark, root, out).collect()] == [(1, 3)]
    assert left_out(spark, out) == (
        {2: "colors is below 1", 3: "colors is below 1; reps is below 1"}, ["n/a"])


def test_frequency_report(spark, root, scratch):
    out = os.path.join(scratch, "out")
    report = items.frequency_report(spark, root, out=out).collect()
    assert [(r.run_id, r.n_in_range, r.n_distinct) for r in report] == [(1, 3, 2)]
    assert left_out(spark, out) == ({2: "lo is above hi"}, ["x"])


def test_estimates_agree_with_and_without_a_broadcast(spark, root, monkeypatch):
    with_broadcast = items.sketch_point_estimates(spark, root).collect()
    monkeypatch.setattr(sketch, "MAX_BROADCAST_CELLS", 0)
    assert sorted(items.sketch_point_estimates(spark, root).collect()) == sorted(with_broadcast)
    assert len(with_broadcast) == 2


def test_ledger_of_all_runs(spark, root, scratch):
    out = os.path.join(scratch, "ledger")
    found = {(r.job, r.run_id): r[2:] for r in ledger.report_run_ledger(spark, root, out).collect()}
    assert found == {
        ("triangle", 1): (True, None, 3, 1), ("triangle", 2): (False, "colors is below 1", 3, 1),
        ("triangle", 3): (False, "colors is below 1; reps is below 1", 3, 1),
        ("frequency", 1): (True, None, 3, 1), ("frequency", 2): (False, "lo is above hi", 3, 1)}
    first = current_version(spark, out)
    report = spark.read.parquet(f"{current_version(spark, first + '/frequencies')}/report")
    assert [(r.run_id, r.n_in_range) for r in report.collect()] == [(1, 3)]
    # A second run replaces the first, and what a stopped run leaves behind is never read.
    os.makedirs(os.path.join(out, "version=9-stopped", "ledger"))
    assert ledger.report_run_ledger(spark, root, out).count() == 5
    assert current_version(spark, out).split("version=")[1].startswith("2-")


def test_ledger_builds_the_graph_once(spark, root, scratch, monkeypatch):
    built, orient = [], graphs.orient_edges
    monkeypatch.setattr(graphs, "orient_edges", lambda *args: built.append(1) or orient(*args))
    ledger.report_run_ledger(spark, root, os.path.join(scratch, "ledger"))
    assert built == [1]


def test_ledger_samples_colours_once(spark, root, scratch, monkeypatch):
    counted, count = [], graphs.count_triangles
    monkeypatch.setattr(graphs, "count_triangles", lambda edges, keys: counted.append("rep" in keys) or count(edges, keys))
    out = os.path.join(scratch, "ledger")
    ledger.report_run_ledger(spark, root, out)
    assert counted.count(True) == 1
    folder = current_version(spark, out)
    for job, stored in ((graphs.triangle_estimator_report, "triangle_estimates"), (graphs.triangle_count_report, "triangle_counts")):
        assert spark.read.parquet(f"{current_version(spark, f'{folder}/{stored}')}/report").collect() == job(spark, root).collect()
