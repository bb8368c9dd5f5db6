"""Physical plans stay on the JVM and never pair every row with every row."""

import os

import pytest

from trisk.operators.wedges import closed_wedges
from trisk.plans import graphs, ingest, items
from trisk.streaming.items import covered_items

# Plan nodes that mean Python evaluation or an unconditioned pairing of rows.
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

JOBS = [graphs.triangle_count_exact, graphs.triangle_estimator_report, graphs.triangle_count_report,
        graphs.triangles_by_color_triple, graphs.color_class_loads, graphs.triangles_as_of_load,
        graphs.approx_triangle_count, graphs.triangle_estimate_median_poly, graphs.edge_quality,
        ingest.edge_file_validation, items.frequency_report, items.frequency_report_poly,
        items.sketch_point_estimates, items.top_k_items_with_ties, items.sketch_daily_fold,
        items.stream_hourly_progress, items.item_stream_quality, items.approx_distinct_items,
        items.approx_second_moment, items.approx_heavy_hitters, items.count_sketch]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_cross_join(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan]


def test_triangles_are_counted_without_gathering_neighbour_lists(spark, data_dir):
    df = graphs.triangle_estimate_error(spark, os.path.join(data_dir, "sf0.001"))
    assert "collect_list" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job, unused", [(graphs.triangle_count_exact, "deg_y"), (graphs.triangle_estimate_colors, "color")],
                         ids=["degree", "colour"])
def test_rows_joined_into_triangles_are_narrow(spark, data_dir, job, unused):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    joins = [node for node in nodes(df._jdf.queryExecution().optimizedPlan()) if node.nodeName() == "Join"]
    sides = [{a.name() for a in members(side.output())} for node in joins for side in members(node.children())]
    edges = [columns for columns in sides if "x" in columns]
    assert edges and not [columns for columns in edges if unused in columns]


def test_edge_groups_are_hashed_once(spark, data_dir):
    """A filter on the group would compute it a second time for every edge."""
    df = graphs.triangle_estimate_partitions(spark, os.path.join(data_dir, "sf0.001"))
    plan = [node for node in nodes(df._jdf.queryExecution().optimizedPlan()) if node.nodeName() == "Filter"]
    assert not [node for node in plan if "md5" in node.condition().toString()]


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = items.item_totals(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "item_lines" in line and "ReadSchema" in line]
    assert scans and all("recv_ts" not in line for line in scans)


# A graph, run or stream may hold most rows, and so may the items of one frequency.
COARSE = {"graph_id", "run_id", "stream_id", "freq"}


def members(scala_collection):
    rest = scala_collection.iterator()
    while rest.hasNext():
        yield rest.next()


def nodes(plan):
    yield plan
    for child in members(plan.children()):
        yield from nodes(child)


def has_few_rows(plan, keys):
    """True for one row per key, and for tables that were read and measured beforehand."""
    if any({a.name() for a in members(unique)} <= keys for unique in members(plan.distinctKeys())):
        return True
    return plan.nodeName() in ("LocalRelation", "LogicalRDD") or (
        plan.nodeName() in ("Project", "Filter", "Join", "ResolvedHint")
        and all(has_few_rows(child, keys) for child in members(plan.children())))


def coarse_joins(df):
    """Joins by shuffle in which all rows of a graph, run or stream meet in one task."""
    for node in nodes(df._jdf.queryExecution().optimizedPlan()):
        if node.nodeName() == "Join" and "broadcast" not in node.hint().toString():
            keys = {a.name() for a in members(node.condition().get().references())}
            if keys <= COARSE and not all(has_few_rows(side, keys) for side in members(node.children())):
                yield node.condition().toString()


@pytest.mark.parametrize("job", [*JOBS, items.top_k_by_estimate, items.sketch_error_summary],
                         ids=lambda j: j.__name__)
def test_large_tables_are_not_joined_by_graph_run_or_stream_alone(spark, data_dir, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not list(coarse_joins(job(spark, os.path.join(data_dir, "sf0.001"))))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_streamed_items_meet_their_runs_without_gathering_a_stream(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counted = spark.range(100).selectExpr("id % 2 AS stream_id", "timestamp_seconds(id) AS second", "id AS item", "1L AS n")
        runs = spark.range(2).selectExpr("id AS run_id", "id AS stream_id", "timestamp_seconds(9) AS stop_batch")
        found = covered_items(counted, runs.join(runs.select("run_id"), "run_id"))
        assert found.count() == 10 and not list(coarse_joins(found))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sampled_wedges_are_looked_up_by_vertex_pair(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = closed_wedges(graphs.GraphJob(spark, os.path.join(data_dir, "sf0.001")).oriented, 1000, 1)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not list(coarse_joins(df)) and not [node for node in FORBIDDEN if node in plan]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_coarse_joins_are_found(spark):
    rows = spark.range(100).selectExpr("id % 3 AS run_id", "id AS item")
    assert list(coarse_joins(rows.join(rows.withColumnRenamed("item", "other"), "run_id")))
