"""Jobs that write tables cope with nothing to write and with interrupted writes."""

import os

import pytest
from pyspark.sql import functions as F

import tables
from trisk.plans import ingest
from trisk.runtime import current_version


@pytest.fixture()
def root(spark, scratch):
    return tables.write_root(
        spark, scratch, graphs=[tables.graph_row(1), tables.graph_row(2, "text")],
        edge_lines=[(2, "a.csv", 1, "src,dst"), (2, "a.csv", 2, "n/a")],
        edges=tables.edge_rows(1, [(5, 5), (None, 3)]))


def test_ingest_without_a_valid_line(spark, root, scratch):
    found = ingest.edge_list_ingest(spark, root, os.path.join(scratch, "out"))
    assert found.columns == ["graph_id", "file_name", "line_no", "src", "dst"]
    assert found.count() == 0
    assert spark.read.parquet(f"{current_version(spark, os.path.join(scratch, 'out'))}/rejects").count() == 2


def test_export_without_edges(spark, root, scratch):
    assert ingest.canonical_edge_export(spark, root, os.path.join(scratch, "out")).count() == 0


def test_merge_after_an_interrupted_first_commit(spark, scratch):
    root = tables.write_root(spark, scratch, graphs=[tables.graph_row(1)],
                             edges=tables.edge_rows(1, [(1, 2), (2, 1), (2, 3)]))
    state = os.path.join(scratch, "state")
    # What a writer leaves when it is stopped before its first commit.
    os.makedirs(os.path.join(state, "ledger", "_temporary", "0"))
    found = ingest.canonical_edge_merge(spark, root, state).collect()
    assert sorted((r.u, r.v, r.n_rows) for r in found) == [(1, 2, 2), (2, 3, 1)]
    again = ingest.canonical_edge_merge(spark, root, state).collect()
    assert sorted(found) == sorted(again)


def test_merge_resumes_between_loads(spark, scratch):
    root = tables.write_root(
        spark, scratch, graphs=[tables.graph_row(1)],
        edges=tables.edge_rows(1, [(1, 2), (2, 3)]) + tables.edge_rows(1, [(3, 2), (3, 4)], day=1))
    state = os.path.join(scratch, "state")
    ingest.canonical_edge_merge(spark, root, state, loads_per_commit=1)
    ledger = spark.read.parquet(os.path.join(state, "ledger"))
    first = ledger.orderBy("loaded_at").first()["commit"]
    # A merge that was stopped after it wrote the second load's files, but before their ledger entry.
    stopped = os.path.join(scratch, "stopped")
    ledger.where(F.col("commit") == first).write.parquet(os.path.join(stopped, "ledger"))
    (spark.read.parquet(os.path.join(state, "table"))
     .write.partitionBy("commit").parquet(os.path.join(stopped, "table")))
    folder = os.path.join(stopped, "table", f"commit={first}")

    def files():
        return {f.name: f.stat().st_mtime_ns for f in os.scandir(folder)}

    before = files()
    found = ingest.canonical_edge_merge(spark, root, stopped).collect()
    assert sorted((r.u, r.v, r.n_rows) for r in found) == [(1, 2, 1), (2, 3, 2), (3, 4, 1)]
    assert files() == before
