"""Build small input tables in a scratch folder, with the same schemas as the real ones."""

from __future__ import annotations

import datetime as dt
import os

SCHEMAS = {
    "graphs": "graph_id bigint, name string, kind string, fmt string, id_space string, "
              "created_at timestamp, note string",
    "edges": "graph_id bigint, src bigint, dst bigint, loaded_at timestamp",
    "edge_lines": "graph_id bigint, file_name string, line_no bigint, line string",
    "streams": "stream_id bigint, host string, port int, started_at timestamp, note string",
    "item_lines": "stream_id bigint, seq bigint, recv_ts timestamp, line string",
    "triangle_runs": "run_id bigint, graph_id bigint, colors int, reps int, flag int, salt bigint, "
                     "requested_at timestamp",
    "sketch_runs": "run_id bigint, stream_id bigint, depth int, width int, lo bigint, hi bigint, "
                   "top_k int, threshold bigint, requested_at timestamp",
    "hash_draws": "run_id bigint, rep int, a bigint, b bigint",
}

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

# The affine hash coefficients used by the hand-checked cases, one row per rep.
AFFINE_DRAWS = [(0, 1237, 4021), (1, 5003, 77), (2, 2719, 6553), (3, 7411, 1999), (4, 3571, 5281)]


def write_root(spark, folder: str, **tables) -> str:
    """Write every table (missing ones empty) as ``<folder>/<name>.parquet``."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def graph_row(graph_id: int, fmt: str = "table"):
    return (graph_id, f"g{graph_id}", "test", fmt, "dense", T0, None)


def edge_rows(graph_id: int, pairs, day: int = 0):
    return [(graph_id, u, v, T0 + dt.timedelta(days=day)) for u, v in pairs]


def triangle_run(run_id: int, graph_id: int, colors: int, reps: int, flag: int = 0,
                 salt: int = 42):
    return (run_id, graph_id, colors, reps, flag, salt, T0)


def draws_for(run_id: int, reps: int):
    return [(run_id, r, a, b) for r, a, b in AFFINE_DRAWS[:reps]]
