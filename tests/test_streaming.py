"""Streaming jobs replayed in several micro-batches, with a restart in the middle."""

import glob
import os
import re
import threading

import pytest
from pyspark.sql import functions as F

import compare
from trisk.plans import items as I
from trisk.plans import items_sql
from trisk.sources.items import read_item_stream
from trisk.streaming import items as S
from trisk.streaming import steps
from trisk.streaming.steps import Step, new_deliveries

TABLES = ["graphs", "edges", "edge_lines", "streams", "triangle_runs", "hash_draws"]
PARTS = 4


def copy_tables(spark, src: str, dst: str, thresholds: dict | None = None):
    for t in TABLES:
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.mode("overwrite").parquet(
            os.path.join(dst, f"{t}.parquet"))
    runs = spark.read.parquet(os.path.join(src, "sketch_runs.parquet"))
    if thresholds:
        value = F.col("threshold")
        for run_id, limit in thresholds.items():
            value = F.when(F.col("run_id") == run_id, F.lit(limit)).otherwise(value)
        runs = runs.withColumn("threshold", value.cast("bigint"))
    runs.write.mode("overwrite").parquet(os.path.join(dst, "sketch_runs.parquet"))


def land_in_parts(spark, src: str, dst: str, parts: range):
    """Append quarters of item_lines (by arrival time) as separate files, oldest first."""
    lines = spark.read.parquet(os.path.join(src, "item_lines.parquet"))
    us = lines.withColumn("_us", F.unix_micros("recv_ts"))
    cuts = us.approxQuantile("_us", [i / PARTS for i in range(1, PARTS)], 0.0)
    edges = [float("-inf")] + cuts + [float("inf")]
    for i in parts:
        part = us.where((F.col("_us") > edges[i]) & (F.col("_us") <= edges[i + 1])).drop("_us")
        part.coalesce(1).write.mode("append").parquet(os.path.join(dst, "item_lines.parquet"))


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def replay(spark, source, tmp_path_factory):
    """The stream landed as four files, with thresholds crossed part-way through."""
    root = str(tmp_path_factory.mktemp("replay"))
    copy_tables(spark, source, root, thresholds={201: 500, 204: 300, 206: 0})
    land_in_parts(spark, source, root, range(PARTS))
    return root


def one_file_per_batch(spark, root):
    return read_item_stream(spark, root, max_files_per_trigger=1)


def test_histogram_and_sketch_equal_batch_results(spark, replay, scratch):
    hist = S.count_frequencies(spark, one_file_per_batch(spark, replay), os.path.join(scratch, "h"))
    assert compare.rows_of_spark(hist) == compare.rows_of_spark(I.item_frequencies(spark, replay))
    published = spark.read.parquet(os.path.join(scratch, "h", "histogram")).groupBy("batch_id").sum("freq").collect()
    # Each micro-batch published the histogram of all lines so far.
    assert len(published) == PARTS and sorted(published) == sorted(published, key=lambda r: r[1])
    cells = S.sketch_stream(spark, replay, one_file_per_batch(spark, replay), os.path.join(scratch, "s"))
    want = I.count_sketch(spark, replay).where("counter != 0")
    assert compare.rows_of_spark(cells.where("counter != 0")) == compare.rows_of_spark(want)


def test_bounded_runs_match_reference_sql(spark, replay, scratch):
    out = os.path.join(scratch, "bounded")
    job = S.BoundedItemJob(spark, replay, S.bounded_runs(spark, replay, one_file_per_batch(spark, replay), out))
    got = job.progress.join(job.totals.drop("n_total"), "run_id").select(
        "run_id", "reached", "stop_batch", "n_total", "n_in_range", "n_distinct")
    con = compare.duck(replay)
    assert compare.mismatches(got, con, items_sql.STREAM_UNTIL_THRESHOLD,
                              os.path.join(scratch, "cmp"))[:2] == (0, 0)
    reached = {r["run_id"]: r["reached"] for r in got.collect()}
    assert reached[201] and reached[204] and reached[206] and not reached[203]


def test_restart_resumes_from_checkpoint(spark, source, replay, tmp_path_factory, scratch):
    half = str(tmp_path_factory.mktemp("restart"))
    copy_tables(spark, source, half, thresholds={201: 500, 204: 300, 206: 0})
    land_in_parts(spark, source, half, range(2))
    out = os.path.join(scratch, "bounded")
    S.bounded_runs(spark, half, one_file_per_batch(spark, half), out)
    S.ingest_items(spark, one_file_per_batch(spark, half), os.path.join(scratch, "ingest"))
    land_in_parts(spark, source, half, range(2, PARTS))
    job = S.BoundedItemJob(spark, half, S.bounded_runs(spark, half, one_file_per_batch(spark, half), out))
    S.ingest_items(spark, one_file_per_batch(spark, half), os.path.join(scratch, "ingest"))
    con = compare.duck(replay)
    assert compare.mismatches(job.top_estimates, con, items_sql.STREAM_TOP_K_ESTIMATES,
                              os.path.join(scratch, "cmp1"))[:2] == (0, 0)
    items = spark.read.parquet(os.path.join(scratch, "ingest", "items")).select(
        "stream_id", "seq", "recv_ts", "item")
    assert compare.mismatches(items, con, items_sql.ITEM_STREAM_INGEST,
                              os.path.join(scratch, "cmp2"))[:2] == (0, 0)


SQL_BY_JOB = {
    S.item_stream_ingest: items_sql.ITEM_STREAM_INGEST,
    S.stream_batch_counts: items_sql.STREAM_BATCH_COUNTS,
    S.stream_frequencies: items_sql.ITEM_FREQUENCIES,
    S.stream_until_threshold: items_sql.STREAM_UNTIL_THRESHOLD,
}


def test_streams_landed_out_of_order_lose_no_rows(spark, source, tmp_path_factory, monkeypatch, scratch):
    """One stream lands in later files than another, although its rows arrived a day earlier."""
    root = str(tmp_path_factory.mktemp("late"))
    copy_tables(spark, source, root)
    lines = spark.read.parquet(os.path.join(source, "item_lines.parquet"))
    early = F.col("recv_ts") - F.expr("INTERVAL 1 DAY")
    monkeypatch.setattr(S, "read_item_stream", one_file_per_batch)
    outs = {job: os.path.join(scratch, job.__name__) for job in SQL_BY_JOB}
    for part in (lines.where("stream_id = 31"),
                 lines.where("stream_id != 31").withColumn("recv_ts", early)):
        part.coalesce(1).write.mode("append").parquet(os.path.join(root, "item_lines.parquet"))
        # The second pass restarts every job from its checkpoint.
        found = {job: job(spark, root, out) for job, out in outs.items()}
    con = compare.duck(root)
    for number, (job, sql) in enumerate(SQL_BY_JOB.items()):
        assert compare.mismatches(found[job], con, sql, os.path.join(scratch, f"c{number}"))[:2] == (0, 0), job


def test_crossing_second_counts_whole_when_split_over_files(spark, source, tmp_path_factory, scratch):
    """All runs have thresholds; ten items of the crossing second come in two files, the rest later."""
    root = str(tmp_path_factory.mktemp("split"))
    copy_tables(spark, source, root)
    runs = spark.read.parquet(os.path.join(source, "sketch_runs.parquet")).where("stream_id = 31")
    runs.withColumn("threshold", F.lit(5).cast("bigint")).write.parquet(os.path.join(root, "bounded.parquet"))
    spark.read.parquet(os.path.join(root, "bounded.parquet")).write.mode("overwrite").parquet(
        os.path.join(root, "sketch_runs.parquet"))
    for first, last in ((0, 6), (6, 10), (10, 20), (20, 30)):
        spark.range(first, last).select(
            F.lit(31).cast("bigint").alias("stream_id"), F.col("id").alias("seq"),
            F.timestamp_seconds(F.floor(F.col("id") / 10) + 1_772_409_600).alias("recv_ts"),
            F.lit("7").alias("line"),
        ).coalesce(1).write.mode("append").parquet(os.path.join(root, "item_lines.parquet"))
    out = os.path.join(scratch, "split")
    # The query would run for ever if it did not stop by itself.
    snapshot = S.bounded_runs(spark, root, one_file_per_batch(spark, root), out, every="1 second")
    progress = S.BoundedItemJob(spark, root, snapshot).progress.collect()
    assert progress and all(r.reached and r.n_total == 10 for r in progress)
    assert S.bounded_runs(spark, root, one_file_per_batch(spark, root), out)[:-1] == snapshot[:-1]


def test_a_second_over_two_files_is_stored_once(spark, tmp_path_factory, scratch):
    # Made-up lines: five a second, landed in files of seven.
    lines = spark.range(28).select(
        F.lit(1).cast("bigint").alias("stream_id"), F.col("id").alias("seq"),
        F.timestamp_seconds(F.floor(F.col("id") / 5)).alias("recv_ts"), F.lit("7").alias("line"))
    root = str(tmp_path_factory.mktemp("seconds"))
    for at in range(0, 28, 7):
        lines.where(F.col("seq").between(at, at + 6)).coalesce(1).write.mode("append").parquet(f"{root}/item_lines.parquet")
    found = S.count_batches(spark, one_file_per_batch(spark, root), scratch)
    assert sorted((r.batch_start.timestamp(), r.batch_size) for r in found.collect()) == [
        (s, 5 if s < 5 else 3) for s in range(6)]
    assert spark.read.parquet(f"{scratch}/steps/batch_id=*/attempt=*/seconds").count() == 5


def test_live_job_ends_each_run_while_files_arrive(spark, source, tmp_path_factory, scratch, monkeypatch):
    """Files come one by one while the job runs. Every run has a threshold, so it stops by itself."""
    root = str(tmp_path_factory.mktemp("live"))
    copy_tables(spark, source, root)
    limits = spark.read.parquet(os.path.join(source, "sketch_runs.parquet")).where("stream_id IN (31, 32)").withColumn(
        "threshold", (F.col("run_id") % 5 * 100 + 50).cast("bigint"))
    limits.write.mode("overwrite").parquet(os.path.join(root, "sketch_runs.parquet"))
    land_in_parts(spark, source, root, range(1))
    landing = threading.Thread(target=land_in_parts, args=(spark, source, root, range(1, PARTS)))
    monkeypatch.setattr(S, "read_item_stream", one_file_per_batch)
    landing.start()
    found = S.live_sketch_snapshot(spark, root, scratch, idle=60)
    landing.join()
    assert compare.mismatches(found, compare.duck(root), items_sql.LIVE_SKETCH_SNAPSHOT,
                              os.path.join(scratch, "cmp"))[:2] == (0, 0)


def test_replay_goes_on_after_a_stop(spark, source, tmp_path_factory, scratch, monkeypatch):
    root = str(tmp_path_factory.mktemp("stopped"))
    copy_tables(spark, source, root, thresholds={201: 500, 204: 300, 206: 0})
    spark.read.parquet(os.path.join(source, "item_lines.parquet")).write.parquet(os.path.join(root, "item_lines.parquet"))
    write, calls = S.write_snapshot, []

    def stopped(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("stopped for the test")
        write(*args)

    monkeypatch.setattr(S, "write_snapshot", stopped)
    with pytest.raises(Exception, match="stopped for the test"):
        S.stream_replay_report(spark, root, scratch)
    found = S.stream_replay_report(spark, root, scratch)
    assert compare.mismatches(found, compare.duck(root), items_sql.STREAM_FREQUENCY_REPORT,
                              os.path.join(scratch, "cmp"))[:2] == (0, 0)
    assert len(os.listdir(os.path.join(scratch, "landed"))) == S.REPLAY_FILES


def test_lines_land_in_one_pass_however_many_files(spark, source, scratch):
    jobs = []
    for files in (3, 9):
        folder = os.path.join(scratch, f"landed{files}")
        spark.sparkContext.setJobGroup(folder, "landing")
        S.land_in_order(spark, source, folder, files)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder)))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        parts = [spark.read.parquet(f"{folder}/file={n}") for n in range(files)]
        spans = [p.agg(F.min("recv_ts"), F.max("recv_ts")).first() for p in parts]
        assert all(last <= first for (_, last), (first, _) in zip(spans, spans[1:]))
        assert sum(p.count() for p in parts) == spark.read.parquet(f"{source}/item_lines.parquet").count()
        dates = [os.path.getmtime(f"{folder}/file={n}/lines.parquet") for n in range(files)]
        assert dates == sorted(set(dates))
    assert jobs[0] == jobs[1]


def test_lines_are_spread_before_redeliveries_are_dropped(spark, source):
    rows = new_deliveries(spark.read.parquet(f"{source}/item_lines.parquet"), Step(spark, None))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # Plans are printed from the result down to the scan.
    assert 0 < plan.rindex("Aggregate(keys=[stream_id") < plan.rindex("Exchange hashpartitioning(stream_id")


def test_more_lines_are_spread_over_more_tasks(spark, source, monkeypatch):
    lines = spark.read.parquet(f"{source}/item_lines.parquet")
    monkeypatch.setattr(steps, "LINES_PER_TASK", lines.count() // 20)
    plan = new_deliveries(lines, Step(spark, None))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(stream_id#\d+L?, seq#\d+L?, 2[01]\)", plan)


def test_counts_are_spread_over_as_many_tasks_as_their_lines(spark, source, scratch, monkeypatch):
    lines = spark.read.parquet(f"{source}/item_lines.parquet").count()
    monkeypatch.setattr(steps, "LINES_PER_TASK", lines // 20)
    S.bounded_runs(spark, source, read_item_stream(spark, source), scratch)
    # Every task writes one file.
    assert len(glob.glob(f"{scratch}/steps/batch_id=0/attempt=*/counted/*.parquet")) >= 16


def test_repeated_and_unfinished_attempts_are_read_once(spark, scratch):
    path = os.path.join(scratch, "published")
    rows = spark.range(3)
    for batch in (0, 0, 1):
        S._publish(rows, path, batch)
    rows.write.parquet(f"{path}/batch_id=2/attempt=stopped")
    found = S._batches(spark, path, "id bigint")
    assert sorted(map(tuple, found.collect())) == [(i, b) for i in range(3) for b in (0, 1)]
