"""Stored reports: one row per run, and beside them what the report left out and why.

Every run of a report writes a new version, which replaces the last one in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisk.runtime import mark_finished, next_version


def with_reason(runs: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Runs that break at least one rule, with all broken ones in ``reason``. Null breaks a rule."""
    broken = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()]
    return runs.withColumn("reason", F.concat_ws("; ", *broken)).where(F.col("reason") != "")


def stored_report(report: DataFrame, out: str, **left_out: DataFrame) -> DataFrame:
    """Write the report and each table of ``left_out`` as the new version of ``out``.

    Returns the report as stored. Find the folders ``report`` and ``<name>`` of the last
    finished run with :func:`trisk.runtime.current_version`.
    """
    spark = report.sparkSession
    folder = next_version(spark, out)
    report.write.parquet(f"{folder}/report")
    for name, rows in left_out.items():
        rows.write.parquet(f"{folder}/{name}")
    mark_finished(spark, folder)
    return spark.read.schema(report.schema).parquet(f"{folder}/report")
