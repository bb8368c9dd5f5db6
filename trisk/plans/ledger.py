"""Carry out every requested report and keep a ledger of the runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisk.functions.parse import strict_long
from trisk.operators.graph import zero_fill
from trisk.plans.graphs import (
    GraphJob,
    rejected_triangle_runs,
    row_quality,
    triangle_count_report,
    triangle_estimator_report,
)
from trisk.plans.items import frequency_report, rejected_sketch_runs
from trisk.runtime import job_dir, mark_finished, next_version
from trisk.sources.tables import read_table


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    """``job, run_id, accepted, reason, n_valid, n_invalid`` of every requested run.

    The last two count the rows of the run's graph, or the lines of its stream
    without redeliveries; a run without input has none.
    """
    rows = row_quality(GraphJob(spark, root)).select(
        "graph_id", (F.col("n_rows") - F.col("n_invalid")).alias("n_valid"), "n_invalid")
    bad = strict_long(F.col("line")).isNull()
    lines = (read_table(spark, root, "item_lines").select("stream_id", "seq", bad.alias("bad"))
             .dropDuplicates(["stream_id", "seq"]).groupBy("stream_id")
             .agg(F.count_if(~F.col("bad")).alias("n_valid"), F.count_if("bad").alias("n_invalid")))
    parts = []
    for job, table, rejected, key, counts in (
            ("triangle", "triangle_runs", rejected_triangle_runs, "graph_id", rows),
            ("frequency", "sketch_runs", rejected_sketch_runs, "stream_id", lines)):
        runs = read_table(spark, root, table).select("run_id", key).join(
            rejected(spark, root).select("run_id", "reason"), "run_id", "left")
        parts.append(zero_fill(runs, counts, [key], ["n_valid", "n_invalid"]).select(
            F.lit(job).alias("job"), "run_id", F.col("reason").isNull().alias("accepted"), "reason",
            "n_valid", "n_invalid"))
    return parts[0].unionByName(parts[1])


def report_run_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Carry out all triangle and frequency runs and return the ledger of :func:`run_ledger`.

    A new version of ``out`` holds ``ledger``, the reports ``triangle_estimates``,
    ``triangle_counts`` and ``frequencies`` (each with its rejected runs and invalid lines), and
    ``invalid_edges``. It replaces the last version once all of it is written. A run that cannot
    be executed is left out of its report and changes no other.
    """
    out = out or job_dir(spark, "report_run_ledger", root)
    folder = next_version(spark, out)
    graph = GraphJob(spark, root)
    triangle_estimator_report(spark, root, f"{folder}/triangle_estimates", graph)
    triangle_count_report(spark, root, f"{folder}/triangle_counts", graph)
    frequency_report(spark, root, out=f"{folder}/frequencies")
    read_table(spark, root, "edges").where("src IS NULL OR dst IS NULL").write.parquet(f"{folder}/invalid_edges")
    ledger = run_ledger(spark, root)
    ledger.write.parquet(f"{folder}/ledger")
    mark_finished(spark, folder)
    return spark.read.schema(ledger.schema).parquet(f"{folder}/ledger")
