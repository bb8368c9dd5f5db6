"""Landing jobs for edge data: ingest with quarantine, incremental merge, export.

These jobs write tables. Unless a folder is given they write below the
session's checkpoint root (``spark.checkpoint.dir``), into one folder per input.
Ingest and export write a new version there, which replaces the last one in one step
(:func:`trisk.runtime.current_version` finds it). The merge adds to its tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisk import __version__
from trisk.functions.parse import edge_fields
from trisk.operators.graph import canonical_edges
from trisk.runtime import job_dir, mark_finished, next_version, parameter_table, path_exists
from trisk.sources.edges import edge_line_rejects, graph_rows, parse_edge_lines, read_edge_list
from trisk.sources.tables import read_table, table_path


class InvalidEdgeLine(ValueError):
    """Raised by a strict ingest when a landed line is not a valid edge."""


def edge_list_ingest(spark: SparkSession, root: str, out: str | None = None,
                     on_invalid: str = "quarantine") -> DataFrame:
    """Parse landed edge-list lines into typed edges, setting invalid lines aside.

    Valid edges are written to ``edges`` partitioned by graph, invalid lines
    verbatim to ``rejects``, both in a new version of ``out``.
    With ``on_invalid="fail"`` the job raises :class:`InvalidEdgeLine` naming
    the first invalid line (by file and line number) and writes nothing.
    Returns the written edges: ``graph_id, file_name, line_no, src, dst``.
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    out = out or job_dir(spark, "edge_list_ingest", table_path(root, "edge_lines"))
    lines = read_table(spark, root, "edge_lines")
    rejects = edge_line_rejects(lines)
    if on_invalid == "fail":
        first = rejects.orderBy("file_name", "line_no").limit(1).collect()
        if first:
            r = first[0]
            raise InvalidEdgeLine(f"{r['file_name']}:{r['line_no']}: {r['line']!r}")
    valid = parse_edge_lines(lines)
    folder = next_version(spark, out)
    valid.write.partitionBy("graph_id").parquet(f"{folder}/edges")
    rejects.write.parquet(f"{folder}/rejects")
    mark_finished(spark, folder)
    return spark.read.schema(valid.schema).parquet(f"{folder}/edges").select(valid.columns)


def edge_line_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that are not valid edges: ``graph_id, file_name, line_no, line``."""
    return edge_line_rejects(read_table(spark, root, "edge_lines"))


def edge_file_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, invalid lines, the first invalid line and a pass flag."""
    lines = read_table(spark, root, "edge_lines")
    bad = edge_fields(F.col("line"))[0].isNull()
    return (lines.groupBy("file_name").agg(
        F.min("graph_id").alias("graph_id"), F.count(F.lit(1)).alias("n_lines"),
        F.count_if(bad).alias("n_invalid"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_invalid_line"))
        .select("file_name", "graph_id", "n_lines", "n_invalid", "first_invalid_line",
                (F.col("n_invalid") == 0).alias("passed")))


LEDGER = "graph_id bigint, loaded_at timestamp, commit string"
REPLACED = "replaced string, commit string"
MERGED = "graph_id bigint, u bigint, v bigint, first_loaded_at timestamp, n_rows bigint"


def canonical_edge_merge(spark: SparkSession, root: str, state: str | None = None,
                         loads_per_commit: int | None = None, max_commits: int = 16) -> DataFrame:
    """Upsert daily loads of edge rows into one canonical edge table per graph.

    A load is the set of ``edges`` rows sharing ``(graph_id, loaded_at)``. The
    table holds ``graph_id, u, v, first_loaded_at, n_rows``. A commit reduces
    its loads to one row per edge, adds them as new files, and then records
    the loads in a ledger; earlier files stay as they are. Reading takes the
    earliest load time and adds the row counts over all current commits,
    so the order of merging does not matter. Loads in the ledger are skipped,
    and files of a commit that was stopped before its ledger entry are never
    read. ``loads_per_commit`` merges at most that many loads per commit, in
    load order; by default one commit merges all pending loads.

    Once there are more than ``max_commits`` current commits, they are folded into one,
    so reads do not slow down with the number of loads. The replaced files stay for readers
    that are still busy with them. Run one merge at a time on the same ``state``.
    """
    state = state or job_dir(spark, "canonical_edge_merge", __version__, table_path(root, "edges"))
    ledger_path, replaced_path, table = f"{state}/ledger", f"{state}/replaced", f"{state}/table"
    edges = read_table(spark, root, "edges")
    loads = parameter_table(edges.select("graph_id", "loaded_at").distinct())
    load = ["graph_id", "loaded_at"]

    def entries(path: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def record(rows: DataFrame, path: str) -> None:
        # One file, so that the entry appears as a whole or not at all.
        rows.coalesce(1).write.mode("append").parquet(path)

    def current_commits() -> list[str]:
        folds = entries(replaced_path, REPLACED)
        known = entries(ledger_path, LEDGER).select("commit").union(folds.select("commit")).distinct()
        return [r["commit"] for r in known.join(folds.select(F.col("replaced").alias("commit")), "commit", "left_anti").collect()]

    def merged(commits: list[str]) -> DataFrame:
        return (spark.read.schema(MERGED).parquet(*[f"{table}/commit={c}" for c in commits])
                .groupBy("graph_id", "u", "v")
                .agg(F.min("first_loaded_at").alias("first_loaded_at"), F.sum("n_rows").alias("n_rows")))

    while True:
        todo = loads.join(entries(ledger_path, LEDGER), load, "left_anti")
        if loads_per_commit:
            todo = todo.orderBy("loaded_at", "graph_id").limit(loads_per_commit)
        todo = parameter_table(todo)
        if todo.isEmpty():
            break
        commit = f"c{uuid.uuid4().hex}"
        (edges.join(todo, load, "left_semi").where(F.col("src") != F.col("dst"))
         .groupBy("graph_id", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
         .agg(F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("n_rows"))
         .write.parquet(f"{table}/commit={commit}"))
        record(todo.withColumn("commit", F.lit(commit)), ledger_path)
    commits = current_commits()
    if not commits:
        return spark.createDataFrame([], MERGED)
    if len(commits) > max_commits:
        folded = f"c{uuid.uuid4().hex}"
        merged(commits).write.parquet(f"{table}/commit={folded}")
        record(spark.createDataFrame([(c, folded) for c in commits], REPLACED), replaced_path)
        commits = current_commits()
    return merged(commits)


def canonical_edge_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each graph's canonical edges as ``u,v`` text files, one folder per graph.

    Folders are ``graph_id=<id>/`` in a new version of ``out``, with no header line.
    Returns the lines read back from the written files: ``graph_id, line``.
    """
    out = out or job_dir(spark, "canonical_edge_export", root)
    canon = canonical_edges(graph_rows(spark, root))
    text = canon.select("graph_id", F.concat_ws(",", F.col("src").cast("string"),
                                                F.col("dst").cast("string")).alias("value"))
    folder = next_version(spark, out)
    text.write.partitionBy("graph_id").text(folder)
    mark_finished(spark, folder)
    back = spark.read.text(folder)
    if "graph_id" not in back.columns:
        # Without any edge there is no folder to take the id from.
        back = back.withColumn("graph_id", F.lit(None))
    return back.select(F.col("graph_id").cast("bigint"), F.col("value").alias("line"))


def read_exported_graph(spark: SparkSession, folder: str, graph_id: int) -> DataFrame:
    """Read one exported graph folder back as canonical edges ``graph_id, src, dst``."""
    return canonical_edges(read_edge_list(spark, folder, graph_id))
