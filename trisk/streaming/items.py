"""Structured Streaming jobs over received item lines.

Every job reads ``item_lines`` as a stream (or any streaming DataFrame with
``stream_id, seq, recv_ts, line``), keeps its state in a checkpoint, and
publishes through ``foreachBatch`` into folders named by micro-batch id.
Every attempt at a micro-batch has its own folder, and readers take one
finished attempt of each, so a restart neither loses nor repeats rows.
Redeliveries are removed by ``(stream_id, seq)``; no watermark drops rows.

A "batch" in the results is one UTC second of arrival time, independent of
how the engine happens to cut micro-batches. Jobs that work in batches keep
their own small state (:mod:`trisk.streaming.steps`) and expect each stream in order of
arrival.
"""

from __future__ import annotations

import os
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisk.functions.parse import strict_long
from trisk.operators.frequency import MICROS_PER_SECOND, histogram, in_range, utc_day, utc_floor
from trisk.operators.graph import zero_fill
from trisk.operators.prefix import prefix_sum
from trisk.operators.sketch import full_grid, sketch_cells, update_sketch
from trisk.plans.items import ItemJob, rejected_sketch_runs
from trisk.plans.reports import stored_report
from trisk.runtime import date_in_order, finished_folders, fresh_dir, mark_finished, move, parameter_table, path_exists
from trisk.sources.items import read_item_stream
from trisk.sources.tables import read_table
from trisk.streaming.steps import Step, Steps, last_rows, new_deliveries, tasks_for, union_of


def deduplicated(lines: DataFrame) -> DataFrame:
    """Drop redeliveries: one row per ``(stream_id, seq)``.

    The state holds every sequence number seen, so rows of any age are
    recognised. Keep it in RocksDB for long streams.
    """
    return lines.dropDuplicates(["stream_id", "seq"])


def _run(query_builder, checkpoint: str, stop_flag: threading.Event | None = None,
         poll_seconds: float = 0.5, every: str | None = None, idle: float | None = None) -> None:
    """Start a streaming query over all available input and wait for it.

    With ``every`` (such as ``"1 second"``) the query goes on looking for new
    input at that interval, until ``stop_flag`` is set or no input came for ``idle`` seconds.
    ``stop_flag`` lets a batch handler end the query early; the query is then
    stopped between micro-batches.
    """
    when = {"processingTime": every} if every else {"availableNow": True}
    q = query_builder.option("checkpointLocation", checkpoint).trigger(**when).start()
    seen = time.monotonic()
    try:
        while q.isActive:
            if q.lastProgress is None or q.status["isDataAvailable"]:
                seen = time.monotonic()
            nothing_came = idle is not None and time.monotonic() - seen > idle
            if nothing_came or (stop_flag is not None and stop_flag.is_set()):
                q.stop()
                break
            q.awaitTermination(poll_seconds)
        if q.exception() is not None:
            raise q.exception()
    finally:
        if q.isActive:
            q.stop()


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows published below ``path``, with their ``batch_id``: one finished attempt of each micro-batch."""
    attempts = {os.path.dirname(folder): folder
                for folder in finished_folders(spark, f"{path}/batch_id=*/attempt=*")}
    schema += ", batch_id bigint"
    if not attempts:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", path).parquet(*attempts.values())
            .drop("attempt"))


HISTOGRAM = "stream_id bigint, item bigint, freq bigint"
CELLS = "run_id bigint, rep int, bucket int, counter bigint"
SECONDS = "stream_id bigint, batch_start timestamp, batch_size bigint"


def _publish(df: DataFrame, path: str, batch_id: int) -> None:
    folder = f"{path}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"
    df.write.parquet(folder)
    mark_finished(df.sparkSession, folder)


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------


def ingest_items(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Run the ingest of a line stream into ``<out>/items`` and ``<out>/rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("stream_id", "seq", "recv_ts", "line",
                              strict_long(F.col("line")).alias("item")).persist()
        try:
            _publish(parsed.where(F.col("item").isNotNull())
                     .select("stream_id", "seq", "recv_ts", "item"), f"{out}/items", batch_id)
            _publish(parsed.where(F.col("item").isNull())
                     .select("stream_id", "seq", "recv_ts", "line"), f"{out}/rejects", batch_id)
        finally:
            parsed.unpersist()

    _run(deduplicated(lines).writeStream.foreachBatch(handle), f"{out}/_checkpoint")


def item_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed items of every stream, once per ``(stream_id, seq)``: ``stream_id, seq, recv_ts, item``.

    Invalid lines go to ``<out>/rejects``. Rerunning with the same ``out``
    resumes from the checkpoint.
    """
    out = out or fresh_dir(spark, "item_stream_ingest")
    ingest_items(spark, read_item_stream(spark, root), out)
    return _batches(spark, f"{out}/items",
                    "stream_id bigint, seq bigint, recv_ts timestamp, item bigint").drop("batch_id")


# ---------------------------------------------------------------------------
# Per-second batch sizes
# ---------------------------------------------------------------------------


def count_batches(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Rows per stream and arrival second: ``stream_id, batch_start, batch_size``.

    A second is written to ``seconds`` once a later one of its stream was seen, so it has one row
    there even if several micro-batches brought it. The last second of each stream
    waits in ``open``.
    """
    steps = Steps(spark, f"{out}/steps")

    def handle(batch: DataFrame, batch_id: int) -> None:
        step = steps.begin(batch_id)
        second = utc_floor(F.col("recv_ts"), MICROS_PER_SECOND).alias("batch_start")
        counts = (batch.groupBy("stream_id", second).agg(F.count(F.lit(1)).alias("batch_size"))
                  .unionByName(steps.before(batch_id).table("open", SECONDS))
                  .groupBy("stream_id", "batch_start").agg(F.sum("batch_size").alias("batch_size"))).persist()
        try:
            last = parameter_table(counts.groupBy("stream_id").agg(F.max("batch_start").alias("last")))
            known = counts.join(last, "stream_id")
            known.where("batch_start < last").drop("last").write.parquet(f"{step.folder}/seconds")
            known.where("batch_start = last").drop("last").write.parquet(f"{step.folder}/open")
        finally:
            counts.unpersist()
        steps.finish(step)

    _run(lines.writeStream.foreachBatch(handle), f"{out}/_checkpoint")
    done = steps.finished()
    if not done:
        return spark.createDataFrame([], SECONDS)
    return union_of(done, "seconds", SECONDS).unionByName(done[-1].table("open", SECONDS))


def running_total(df: DataFrame, key: str, time_col: str, value: str, name: str) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``time_col`` order, accumulated per UTC day
    first so no window holds more than one day of one key's rows."""
    out = prefix_sum(df, [key], time_col, F.col(value), name, utc_day(F.col(time_col)))
    return out.withColumn(name, F.col(name).cast("bigint"))


def stream_batch_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows received per stream and UTC second, with the running stream length.

    ``stream_id, batch_start, batch_size, n_received``; invalid lines and
    redeliveries count, as they were received.
    """
    out = out or fresh_dir(spark, "stream_batch_counts")
    seconds = count_batches(spark, read_item_stream(spark, root), out)
    return running_total(seconds, "stream_id", "batch_start", "batch_size", "n_received").select(
        "stream_id", "batch_start", "batch_size", "n_received")


# ---------------------------------------------------------------------------
# Stateful histogram and sketch
# ---------------------------------------------------------------------------


def _items_of(lines: DataFrame) -> DataFrame:
    return (deduplicated(lines)
            .select("stream_id", "seq", "recv_ts", strict_long(F.col("line")).alias("item"))
            .where(F.col("item").isNotNull()))


def count_frequencies(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Maintain the exact histogram per stream as streaming state: ``stream_id, item, freq``.

    Every micro-batch publishes the whole histogram to ``<out>/histogram/batch_id=<n>``.
    Returns the last one.
    """
    hist = _items_of(lines).groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("freq"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _publish(batch, f"{out}/histogram", batch_id)

    _run(hist.writeStream.outputMode("complete").foreachBatch(handle), f"{out}/_checkpoint")
    step = Steps(spark, f"{out}/histogram").last()
    return step.table("", HISTOGRAM)


def stream_frequencies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Histogram of every stream since its start: ``stream_id, item, freq``."""
    out = out or fresh_dir(spark, "stream_frequencies")
    return count_frequencies(spark, read_item_stream(spark, root), out)


def sketch_stream(spark: SparkSession, root: str, lines: DataFrame, out: str) -> DataFrame:
    """Maintain each run's Count Sketch: ``run_id, rep, bucket, counter`` of its non-empty cells.

    Every micro-batch folds its items into the counters and publishes them. Between micro-batches
    a job keeps only the counters, at most ``depth * width`` per run, and the
    sequence numbers of each stream's last second.
    """
    job, steps = ItemJob(spark, root), Steps(spark, f"{out}/steps")
    runs = job.runs.select("run_id", "stream_id", "lo", "hi")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before, step = steps.before(batch_id), steps.begin(batch_id)
        rows = new_deliveries(batch, before).persist()
        try:
            hist = in_range(histogram(rows.where("item IS NOT NULL"), ["stream_id"]), runs)
            update_sketch(before.table("cells", CELLS), hist.select("run_id", "item", "freq"), job.draws).write.parquet(
                f"{step.folder}/cells")
            last_rows(rows, before).write.parquet(f"{step.folder}/last_rows")
        finally:
            rows.unpersist()
        steps.finish(step)

    _run(lines.writeStream.foreachBatch(handle), f"{out}/_checkpoint")
    return steps.last().table("cells", CELLS)


def stream_count_sketch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every cell of each run's streamed sketch: ``run_id, rep, bucket, counter``."""
    out = out or fresh_dir(spark, "stream_count_sketch")
    cells = sketch_stream(spark, root, read_item_stream(spark, root), out)
    return zero_fill(full_grid(ItemJob(spark, root).draws), cells, ["run_id", "rep", "bucket"], ["counter"])


# ---------------------------------------------------------------------------
# Bounded runs: stop after the second in which a threshold is reached
# ---------------------------------------------------------------------------


COUNTED = "stream_id bigint, second timestamp, item bigint, n bigint"
RUN_HISTOGRAM = "run_id bigint, stream_id bigint, item bigint, freq bigint"
PROGRESS = "run_id bigint, n_total bigint, reached boolean, stop_batch timestamp"
TOTALS = "stream_id bigint, n_items bigint, last_second timestamp"
STOPS = "run_id bigint, stop_batch timestamp, ended boolean"


def covered_items(counted: DataFrame, covered: DataFrame) -> DataFrame:
    """Pair the counted items with the runs that cover them.

    A stream may hold most of the items, so the runs are brought to them and no stream is gathered in one task.
    """
    return (counted.where("item IS NOT NULL").join(parameter_table(covered), "stream_id")
            .where("second <= stop_batch"))


def write_snapshot(counted: DataFrame, covered: DataFrame, draws: DataFrame, folder: str) -> None:
    """Write what runs cover of the counted items: ``progress``, ``histogram`` and ``sketch``.

    ``covered`` holds one row per run: ``run_id, stream_id, lo, hi, reached, stop_batch``.
    """
    spark = counted.sparkSession
    items = covered_items(counted, covered)
    total = items.groupBy("run_id").agg(F.sum("n").alias("n_total"))
    zero_fill(covered, total, ["run_id"], ["n_total"]).select(
        "run_id", "n_total", "reached", "stop_batch").write.parquet(f"{folder}/progress")
    (items.where(F.col("item").between(F.col("lo"), F.col("hi")))
     .groupBy("run_id", "stream_id", "item").agg(F.sum("n").cast("bigint").alias("freq"))
     .write.parquet(f"{folder}/histogram"))
    hist = spark.read.schema(RUN_HISTOGRAM).parquet(f"{folder}/histogram")
    sketch_cells(hist, draws).write.parquet(f"{folder}/sketch")


def bounded_runs(spark: SparkSession, root: str, lines: DataFrame, out: str,
                 every: str | None = None, idle: float | None = None) -> list[str]:
    """Consume a line stream until every run has all it needs, or the input ends.

    A run covers its stream's seconds up to and with the first after which the stream has
    ``threshold`` items, or all of them. It ends when a later second of its stream is seen, as
    more items of the last one may come until then. Its histogram and sketch are then written,
    while other runs go on; the stream stops once all have ended. Each micro-batch
    needs only its own items and one running total per stream, so neither
    the cut into micro-batches nor a restart changes the result.

    With ``every`` (such as ``"1 second"``) the job follows a growing folder, for ever unless all
    runs end or no line arrives for ``idle`` seconds. Runs that have not ended by then cover what
    has come. Returns the folders that hold the runs' snapshots.
    """
    job, steps, all_ended = ItemJob(spark, root), Steps(spark, f"{out}/steps"), threading.Event()
    runs = job.runs.select("run_id", "stream_id", "lo", "hi", "threshold")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before, step = steps.before(batch_id), steps.begin(batch_id)
        rows = new_deliveries(batch, before).persist()
        try:
            # Few lines of one second are equal, so their counts need as many tasks as the lines.
            spread = rows.repartition(tasks_for(rows), "stream_id", "second", "item")
            spread.groupBy("stream_id", "second", "item").agg(F.count(F.lit(1)).alias("n")).write.parquet(
                f"{step.folder}/counted")
            last_rows(rows, before).write.parquet(f"{step.folder}/last_rows")
        finally:
            rows.unpersist()
        totals = before.table("totals", TOTALS)
        seconds = step.table("counted", COUNTED).groupBy("stream_id", "second").agg(
            F.sum(F.when(F.col("item").isNotNull(), F.col("n")).otherwise(0)).alias("n"))
        so_far = (prefix_sum(seconds, ["stream_id"], "second", F.col("n"), "total", utc_day(F.col("second")))
                  .join(totals.select("stream_id", "n_items"), "stream_id", "left"))
        now = parameter_table(seconds.select("stream_id", F.col("n").alias("n_items"), F.col("second").alias("last_second"))
                              .unionByName(totals).groupBy("stream_id")
                              .agg(F.sum("n_items").alias("n_items"), F.max("last_second").alias("last_second")))
        crossed = (so_far.join(runs, "stream_id")
                   .where(F.col("total") + F.coalesce("n_items", F.lit(0)) >= F.col("threshold"))
                   .groupBy("run_id").agg(F.min("second").alias("crossed")))
        # A run keeps the second in which it first reached its threshold.
        stops = parameter_table(
            runs.select("run_id", "stream_id").join(before.table("stops", STOPS), "run_id", "left")
            .join(crossed, "run_id", "left").join(now, "stream_id", "left")
            .withColumn("stop_batch", F.coalesce("stop_batch", "crossed"))
            .select("run_id", "stop_batch", F.coalesce("ended", F.lit(False)).alias("had_ended"),
                    F.coalesce(F.col("stop_batch") < F.col("last_second"), F.lit(False)).alias("ended")))
        ending = runs.join(stops.where("ended AND NOT had_ended"), "run_id").withColumn("reached", F.lit(True))
        if not ending.isEmpty():
            write_snapshot(union_of([*steps.finished(batch_id), step], "counted", COUNTED), ending, job.draws,
                           f"{step.folder}/ended")
        now.write.parquet(f"{step.folder}/totals")
        stops.drop("had_ended").write.parquet(f"{step.folder}/stops")
        steps.finish(step)
        if stops.where("NOT ended").isEmpty():
            all_ended.set()

    if not steps.finished() or not steps.last().table("stops", STOPS).where("NOT ended").isEmpty():
        _run(lines.writeStream.foreachBatch(handle), f"{out}/_checkpoint", all_ended, every=every, idle=idle)
    done = steps.finished()
    folders = [f for f in (f"{s.folder}/ended" for s in done) if path_exists(spark, f)]
    last = done[-1] if done else Step(spark, None)
    seen = last.table("totals", TOTALS).select("stream_id", "last_second")
    rest = parameter_table(
        runs.join(last.table("stops", STOPS), "run_id", "left").where("ended IS NULL OR NOT ended")
        .join(seen, "stream_id", "left").select(
            "run_id", "stream_id", "lo", "hi", F.col("stop_batch").isNotNull().alias("reached"),
            F.coalesce("stop_batch", "last_second").alias("stop_batch")))
    folder = f"{out}/snapshots/{uuid.uuid4().hex}"
    counted = union_of(done, "counted", COUNTED) if done else spark.createDataFrame([], COUNTED)
    write_snapshot(counted, rest, job.draws, folder)
    return [*folders, folder]


class BoundedItemJob(ItemJob):
    """Frequency statistics over the covered prefix of each run's stream, from stored snapshots."""

    def __init__(self, spark: SparkSession, root: str, snapshots: list[str]):
        super().__init__(spark, root)

        def table(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in snapshots])

        self.progress = parameter_table(table("progress", PROGRESS))
        self.stream_run_hist = table("histogram", RUN_HISTOGRAM)
        self.cells = table("sketch", CELLS)

    @property
    def totals(self) -> DataFrame:
        per_run = self.run_hist.groupBy("run_id").agg(F.sum("freq").alias("n_in_range"),
                                                      F.count(F.lit(1)).alias("n_distinct"))
        base = self.progress.select("run_id", "n_total").join(
            self.runs.select("run_id", "stream_id"), "run_id")
        return zero_fill(base, per_run, ["run_id"], ["n_in_range", "n_distinct"])


def _bounded(spark: SparkSession, root: str, out: str | None) -> BoundedItemJob:
    out = out or fresh_dir(spark, "bounded_runs")
    return BoundedItemJob(spark, root, bounded_runs(spark, root, read_item_stream(spark, root), out))


def stream_until_threshold(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Where each run's bounded ingestion stopped, and what it covered.

    ``run_id, reached, stop_batch, n_total, n_in_range, n_distinct``.
    """
    job = _bounded(spark, root, out)
    prog = job.progress.select("run_id", "reached", "stop_batch")
    return prog.join(job.totals.select("run_id", "n_total", "n_in_range", "n_distinct"),
                     "run_id").select("run_id", "reached", "stop_batch", "n_total",
                                      "n_in_range", "n_distinct")


def stream_top_k_estimates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """True top K of each bounded run with exact and sketched frequencies."""
    return _bounded(spark, root, out).top_estimates


def bounded_report(spark: SparkSession, root: str, job: BoundedItemJob, out: str) -> DataFrame:
    """The frequency report of each run over its covered prefix, with where it stopped.

    Stored as the new version of ``out``, with the runs that cannot be executed in ``rejected_runs``.
    """
    report = (job.runs.select("run_id", "stream_id", "depth", "width", "lo", "hi",
                              F.col("top_k").alias("k"))
              .join(job.totals.drop("stream_id"), "run_id")
              .join(job.top_error.select("run_id", "avg_rel_error"), "run_id")
              .join(job.moments.select("run_id", "f2_norm", "f2_est_norm"), "run_id")
              .join(job.progress.select("run_id", "stop_batch"), "run_id")
              .select("run_id", "stream_id", "depth", "width", "lo", "hi", "k", "n_total",
                      "n_in_range", "n_distinct", "avg_rel_error", "f2_norm", "f2_est_norm",
                      "stop_batch"))
    return stored_report(report, out, rejected_runs=rejected_sketch_runs(spark, root))


def stream_frequency_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The :func:`bounded_report` of every run, below ``<out>/reports``."""
    out = out or fresh_dir(spark, "bounded_runs")
    return bounded_report(spark, root, _bounded(spark, root, out), f"{out}/reports")


def live_sketch_snapshot(spark: SparkSession, root: str, out: str | None = None, idle: float = 3.0) -> DataFrame:
    """Each run's Count Sketch as it stood when the run reached its threshold, from a growing folder.

    New files of ``item_lines`` are taken in every second. The job stops by itself once every run has
    ended, or when no line has arrived for ``idle`` seconds; runs without a threshold then
    cover everything. ``run_id, rep, bucket, counter``, every cell included.
    """
    out = out or fresh_dir(spark, "live_sketch")
    job = BoundedItemJob(spark, root, bounded_runs(spark, root, read_item_stream(spark, root), out, "1 second", idle))
    return zero_fill(full_grid(job.draws), job.cells, ["run_id", "rep", "bucket"], ["counter"])


# Files of a replay, and most lines in one.
REPLAY_FILES, REPLAY_LINES = 6, 20_000_000


def land_in_order(spark: SparkSession, root: str, folder: str, files: int = REPLAY_FILES) -> None:
    """Write ``item_lines`` as ``files`` or more files, dated one after the other in order of arrival.

    Lines are dealt to all files in one pass. Cuts go by time alone, so a second may be split between two
    files. They appear together, and those that exist are kept, so a replay that was stopped goes on with them.
    """
    if path_exists(spark, folder):
        return
    lines = read_table(spark, root, "item_lines")
    files = max(files, -(-lines.count() // REPLAY_LINES))
    written, ready = f"{folder}-written-{uuid.uuid4().hex}", f"{folder}-ready-{uuid.uuid4().hex}"
    lines.repartitionByRange(files, "recv_ts").write.parquet(written)
    landed = []
    # File names ascend with the parts that they hold.
    for number, file in enumerate(sorted(spark.read.schema(lines.schema).parquet(written).inputFiles())):
        landed.append(f"{ready}/file={number}/lines.parquet")
        move(spark, file, landed[-1])
    date_in_order(spark, landed)
    move(spark, ready, folder)


def stream_replay_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The :func:`bounded_report` of every run over lines that land as several files.

    Each file is a micro-batch of its own, so seconds and runs extend over several of them. Called
    again with the same ``out``, the job goes on where it stopped.
    """
    out = out or fresh_dir(spark, "stream_replay")
    land_in_order(spark, root, f"{out}/landed")
    lines = (spark.readStream.schema(read_table(spark, root, "item_lines").schema)
             .option("maxFilesPerTrigger", 1).parquet(f"{out}/landed/file=*"))
    job = BoundedItemJob(spark, root, bounded_runs(spark, root, lines, f"{out}/runs"))
    return bounded_report(spark, root, job, f"{out}/reports")
