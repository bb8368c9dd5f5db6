"""Every job with reference SQL returns exactly what the SQL returns.

Runs on the smallest data set and on the copy with nulls, repeated rows and
repeated keys.
"""

import os
import tempfile

import pytest

import compare
from trisk.plans import (
    communities,
    communities_sql,
    compact,
    graphs,
    graphs_sql,
    ingest,
    items,
    items_sql,
    ledger,
    ledger_sql,
    updates,
)
from trisk.streaming import items as streaming

CASES = {
    "edge_list_ingest": (ingest.edge_list_ingest, graphs_sql.EDGE_LIST_INGEST),
    "edge_line_rejects": (ingest.edge_line_rejects_job, graphs_sql.EDGE_LINE_REJECTS),
    "canonical_edge_merge": (ingest.canonical_edge_merge, graphs_sql.CANONICAL_EDGE_MERGE),
    "canonical_edge_export": (ingest.canonical_edge_export, graphs_sql.CANONICAL_EDGE_EXPORT),
    "edge_file_validation": (ingest.edge_file_validation, graphs_sql.EDGE_FILE_VALIDATION),
    "edge_quality": (graphs.edge_quality, graphs_sql.EDGE_QUALITY),
    "canonical_edges": (graphs.canonical_edges_job, graphs_sql.CANONICAL_EDGES),
    "vertex_degrees": (graphs.vertex_degrees_job, graphs_sql.VERTEX_DEGREES),
    "triangle_count_exact": (graphs.triangle_count_exact, graphs_sql.TRIANGLE_COUNT_EXACT),
    "vertex_colors": (graphs.vertex_colors, graphs_sql.VERTEX_COLORS),
    "monochromatic_edges": (graphs.monochromatic_edges, graphs_sql.MONOCHROMATIC_EDGES),
    "triangle_estimate_colors": (graphs.triangle_estimate_colors,
                                 graphs_sql.TRIANGLE_ESTIMATE_COLORS),
    "triangle_estimate_median": (graphs.triangle_estimate_median,
                                 graphs_sql.TRIANGLE_ESTIMATE_MEDIAN),
    "triangle_estimate_median_poly": (graphs.triangle_estimate_median_poly,
                                      graphs_sql.TRIANGLE_ESTIMATE_MEDIAN_POLY),
    "edge_groups": (graphs.edge_groups, graphs_sql.EDGE_GROUPS),
    "triangle_estimate_partitions": (graphs.triangle_estimate_partitions,
                                     graphs_sql.TRIANGLE_ESTIMATE_PARTITIONS),
    "edges_by_color_triple": (graphs.edges_by_color_triple, graphs_sql.EDGES_BY_COLOR_TRIPLE),
    "color_triple_shard_sizes": (graphs.color_triple_shard_sizes,
                                 graphs_sql.COLOR_TRIPLE_SHARD_SIZES),
    "triangles_by_color_triple": (graphs.triangles_by_color_triple,
                                  graphs_sql.TRIANGLES_BY_COLOR_TRIPLE),
    "triangles_by_edge_group": (graphs.triangles_by_edge_group,
                                graphs_sql.TRIANGLES_BY_EDGE_GROUP),
    "color_class_loads": (graphs.color_class_loads, graphs_sql.COLOR_CLASS_LOADS),
    "triangle_estimate_error": (graphs.triangle_estimate_error, graphs_sql.TRIANGLE_ESTIMATE_ERROR),
    "triangle_estimator_report": (graphs.triangle_estimator_report,
                                  graphs_sql.TRIANGLE_ESTIMATOR_REPORT),
    "triangle_count_report": (graphs.triangle_count_report, graphs_sql.TRIANGLE_COUNT_REPORT),
    "triangles_as_of_load": (graphs.triangles_as_of_load, graphs_sql.TRIANGLES_AS_OF_LOAD),
    "vertex_triangle_updates": (updates.vertex_triangle_updates, graphs_sql.VERTEX_TRIANGLE_UPDATES),
    "vertex_clustering": (communities.vertex_clustering, communities_sql.VERTEX_CLUSTERING),
    "connected_components": (communities.graph_components, communities_sql.GRAPH_COMPONENTS),
    "compact_graph_export": (compact.compact_graph_export, communities_sql.COMPACT_GRAPH_EXPORT),
    "report_run_ledger": (ledger.report_run_ledger, ledger_sql.REPORT_RUN_LEDGER),
    "item_daily_movers": (items.item_daily_movers, items_sql.ITEM_DAILY_MOVERS),
    "items_in_range": (items.items_in_range, items_sql.ITEMS_IN_RANGE),
    "item_totals": (items.item_totals, items_sql.ITEM_TOTALS),
    "item_frequencies": (items.item_frequencies, items_sql.ITEM_FREQUENCIES),
    "item_frequencies_in_range": (items.item_frequencies_in_range,
                                  items_sql.ITEM_FREQUENCIES_IN_RANGE),
    "distinct_items": (items.distinct_items, items_sql.DISTINCT_ITEMS),
    "second_moment": (items.second_moment_job, items_sql.SECOND_MOMENT),
    "count_sketch": (items.count_sketch, items_sql.COUNT_SKETCH),
    "count_sketch_poly": (items.count_sketch_poly, items_sql.COUNT_SKETCH_POLY),
    "sketch_point_estimates": (items.sketch_point_estimates, items_sql.SKETCH_POINT_ESTIMATES),
    "second_moment_estimate": (items.second_moment_estimate, items_sql.SECOND_MOMENT_ESTIMATE),
    "top_k_items": (items.top_k_items, items_sql.TOP_K_ITEMS),
    "top_k_items_with_ties": (items.top_k_items_with_ties, items_sql.TOP_K_ITEMS_WITH_TIES),
    "top_k_estimates": (items.top_k_estimates, items_sql.TOP_K_ESTIMATES),
    "top_k_error": (items.top_k_error, items_sql.TOP_K_ERROR),
    "top_k_by_estimate": (items.top_k_by_estimate, items_sql.TOP_K_BY_ESTIMATE),
    "sketch_error_summary": (items.sketch_error_summary, items_sql.SKETCH_ERROR_SUMMARY),
    "sketch_bucket_load": (items.sketch_bucket_load, items_sql.SKETCH_BUCKET_LOAD),
    "sketch_daily_fold": (items.sketch_daily_fold, items_sql.SKETCH_DAILY_FOLD),
    "stream_hourly_progress": (items.stream_hourly_progress, items_sql.STREAM_HOURLY_PROGRESS),
    "frequency_report": (items.frequency_report, items_sql.FREQUENCY_REPORT),
    "frequency_report_poly": (items.frequency_report_poly, items_sql.FREQUENCY_REPORT_POLY),
    "item_line_rejects": (items.item_line_rejects_job, items_sql.ITEM_LINE_REJECTS),
    "item_stream_quality": (items.item_stream_quality, items_sql.ITEM_STREAM_QUALITY),
    "item_stream_ingest": (streaming.item_stream_ingest, items_sql.ITEM_STREAM_INGEST),
    "stream_batch_counts": (streaming.stream_batch_counts, items_sql.STREAM_BATCH_COUNTS),
    "stream_frequencies": (streaming.stream_frequencies, items_sql.ITEM_FREQUENCIES),
    "stream_count_sketch": (streaming.stream_count_sketch, items_sql.COUNT_SKETCH),
    "live_sketch_snapshot": (streaming.live_sketch_snapshot, items_sql.LIVE_SKETCH_SNAPSHOT),
    "stream_replay_report": (streaming.stream_replay_report, items_sql.STREAM_FREQUENCY_REPORT),
    "stream_until_threshold": (streaming.stream_until_threshold, items_sql.STREAM_UNTIL_THRESHOLD),
    "stream_top_k_estimates": (streaming.stream_top_k_estimates, items_sql.STREAM_TOP_K_ESTIMATES),
    "stream_frequency_report": (streaming.stream_frequency_report,
                                items_sql.STREAM_FREQUENCY_REPORT),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, compare.duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    job, sql = CASES[name]
    df = job(spark, root)
    only_spark, only_sql, n = compare.mismatches(df, con, sql, tempfile.mkdtemp(prefix="cmp-"))
    assert (only_spark, only_sql) == (0, 0), f"{name}: {n} rows"
