"""Distinct items over any span of hours, from one stored sketch per run and hour.

Lines are read once, when they arrive. A sketch of an hour can be merged with any other,
and a line that is delivered again changes nothing, so new lines are simply added.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisk.functions.parse import strict_long
from trisk.operators.frequency import MICROS_PER_HOUR
from trisk.plans.items import ItemJob
from trisk.runtime import finished_folders, fresh_dir, mark_finished

# Two to this power registers: a standard error of 0.4%, and at most 64 KB per run and hour.
LOG_REGISTERS = 16
HOURS = 24
SUMMARIES = "run_id bigint, hour_no bigint, summary binary"


def hour_number(time: Column) -> Column:
    """Whole hours since the epoch, whatever the session time zone."""
    return F.floor(F.unix_micros(time) / F.lit(MICROS_PER_HOUR))


def add_lines(lines: DataFrame, runs: DataFrame, folder: str) -> None:
    """Summarise received lines and store the result below ``folder``.

    An hour in which a run's stream has only invalid lines, or none in range, gets an empty
    summary. Sketches are built where the lines lie, and only they are shuffled. The new
    summaries count once all of them are written.
    """
    item = F.col("item")
    part = f"{folder}/part-{uuid.uuid4().hex}"
    (lines.select("stream_id", hour_number(F.col("recv_ts")).alias("hour_no"), strict_long(F.col("line")).alias("item"))
     .join(runs.select("run_id", "stream_id", "lo", "hi"), "stream_id")
     .groupBy("run_id", "hour_no")
     .agg(F.hll_sketch_agg(F.when(item.between(F.col("lo"), F.col("hi")), item), LOG_REGISTERS).alias("summary"))
     .write.parquet(part))
    mark_finished(lines.sparkSession, part)


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One summary per run and hour over all lines added so far: ``run_id, hour_no, summary``."""
    parts = finished_folders(spark, f"{folder}/part-*")
    rows = spark.read.schema(SUMMARIES).parquet(*parts) if parts else spark.createDataFrame([], SUMMARIES)
    return rows.groupBy("run_id", "hour_no").agg(F.hll_union_agg("summary").alias("summary"))


def estimated(merged: Column) -> Column:
    """Distinct items of a sketch, whatever the order of its lines.

    The library estimates a sketch that was never merged from the order of its updates, so it is merged with itself.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_union(merged, merged)), F.lit(0)).cast("double").alias("n_distinct_est")


def distinct_between(summaries: DataFrame, first: Column, last: Column) -> DataFrame:
    """Distinct items of each run from the hour of ``first`` to that of ``last``: ``run_id, n_distinct_est``."""
    return (summaries.where(F.col("hour_no").between(hour_number(first), hour_number(last))).groupBy("run_id")
            .agg(F.hll_union_agg("summary").alias("merged")).select("run_id", estimated(F.col("merged"))))


def trailing_distinct(summaries: DataFrame, hours: int = HOURS) -> DataFrame:
    """``run_id, hour, n_distinct_est``: distinct items in each hour and the ``hours - 1`` before it.

    Every hour from a run's first to its last has a row, also without lines.
    """
    span = summaries.groupBy("run_id").agg(F.min("hour_no").alias("first"), F.max("hour_no").alias("last"))
    every = span.select("run_id", F.explode(F.sequence("first", "last")).alias("hour_no"))
    trailing = Window.partitionBy("run_id").orderBy("hour_no").rowsBetween(1 - hours, 0)
    merged = F.hll_union_agg("summary").over(trailing)
    return (every.join(summaries, ["run_id", "hour_no"], "left").withColumn("merged", merged)
            .select("run_id", F.timestamp_micros(F.col("hour_no") * MICROS_PER_HOUR).alias("hour"),
                    estimated(F.col("merged"))))


def trailing_day_distinct_items(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How many distinct in-range items each run saw in the last 24 hours, hour by hour.

    The estimates have a standard error of 0.4%. Summaries are stored below ``folder``, a new one by default;
    lines that arrive later are taken in with :func:`add_lines`.
    """
    job = ItemJob(spark, root)
    folder = folder or fresh_dir(spark, "hourly_summaries")
    add_lines(job.lines, job.runs, folder)
    return trailing_distinct(read_summaries(spark, folder))
