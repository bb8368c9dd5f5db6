"""Numbered adjacency arrays lead back to the graph they were made from."""

from tables import edge_rows, graph_row, write_root
from trisk.plans import compact
from trisk.plans.compact import VERTICES, compact_graph_export
from trisk.plans.graphs import canonical_edges_job
from trisk.runtime import current_version

LOW, HIGH = -2 ** 63, 2 ** 63 - 1


def test_arrays_give_the_edges_back(spark, scratch):
    pairs = {1: [(LOW, HIGH), (HIGH, 5), (5, LOW), (5, 5), (5, HIGH), (-3, 5)], 2: [(9, i) for i in range(300)], 3: [(4, 4)]}
    root = write_root(spark, f"{scratch}/in", graphs=[graph_row(g) for g in pairs],
                      edges=[row for g, some in pairs.items() for row in edge_rows(g, some)])
    edges = {tuple(r) for r in canonical_edges_job(spark, root).collect()}
    for _ in range(2):
        # The second run replaces the first one's output.
        entries = compact_graph_export(spark, root, f"{scratch}/out").collect()
        vertices = spark.read.schema(VERTICES).parquet(f"{current_version(spark, f'{scratch}/out')}/vertices").collect()
        ids = {(v.graph_id, v.vertex_no): v.vertex for v in vertices}
        back = [(e.graph_id, ids[e.graph_id, e.src_no], ids[e.graph_id, e.dst_no]) for e in entries]
        assert sorted(back) == sorted([*edges, *((g, v, u) for g, u, v in edges)])
        for g in (1, 2):
            array = [e.dst_no for e in sorted(entries, key=lambda e: e.position) if e.graph_id == g]
            assert sorted(e.position for e in entries if e.graph_id == g) == list(range(len(array)))
            for v in (v for v in vertices if v.graph_id == g):
                near = array[v.first_position:v.first_position + v.degree]
                assert near == sorted(near)
                assert {ids[g, n] for n in near} == {b for h, a, b in back if (h, a) == (g, v.vertex)}


def test_entries_are_built_from_the_stored_graph(spark, scratch, monkeypatch):
    read, number = [], compact.numbered
    monkeypatch.setattr(compact, "numbered", lambda df, *args: read.extend(df.inputFiles()) or number(df, *args))
    monkeypatch.setattr(compact, "VERTEX_BLOCK", 2)
    # Repeats, a self-loop and a missing end.
    pairs = [(7, 3), (3, 7), (7, 7), (None, 3), (3, 9), (9, -2), (-2, 3)]
    root = write_root(spark, f"{scratch}/in", graphs=[graph_row(1)], edges=edge_rows(1, pairs))
    assert compact_graph_export(spark, root, f"{scratch}/out").count() == 8
    assert read and not [file for file in read if f"{scratch}/in/" in file]
    vertices = spark.read.parquet(f"{current_version(spark, f'{scratch}/out')}/vertices").orderBy("vertex_no")
    assert [(v.vertex, v.first_position, v.degree) for v in vertices.collect()] == [(-2, 0, 2), (3, 2, 3), (7, 5, 1), (9, 6, 2)]
