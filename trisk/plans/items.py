"""Frequency jobs over the ``streams``, ``item_lines``, ``sketch_runs`` and
``hash_draws`` tables.

Items of a stream are its valid lines once per ``(stream_id, seq)``. The
exact histogram is built once per stream and then paired with the runs of
that stream; the sketch, its estimates and every report derive from the
per-run histograms, so no item is shuffled more than twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trisk.functions.hashing import poly_coefficient, poly_hash, poly_repetitions
from trisk.functions.parse import strict_long
from trisk.operators.frequency import (
    MICROS_PER_HOUR,
    by_frequency,
    histogram,
    in_range,
    ratio,
    second_moment,
    top_k,
    utc_day,
    utc_floor,
)
from trisk.operators.graph import zero_fill
from trisk.operators.prefix import prefix_sum
from trisk.operators.sketch import (
    f2_estimates,
    full_grid,
    point_estimates,
    probes,
    sketch_cells,
)
from trisk.plans.reports import stored_report, with_reason
from trisk.runtime import fresh_dir, parameter_table
from trisk.sources.items import item_line_rejects, parse_item_lines
from trisk.sources.tables import read_table


def valid_sketch_runs(runs: DataFrame) -> DataFrame:
    """Sketch runs that can be executed: ``depth, width, top_k >= 1`` and ``lo <= hi``."""
    ok = ((F.col("depth") >= 1) & (F.col("width") >= 1) & (F.col("top_k") >= 1)
          & (F.col("lo") <= F.col("hi")))
    return runs.where(ok).select("run_id", "stream_id", "depth", "width", "lo", "hi", "top_k",
                                 "threshold")


def rejected_sketch_runs(spark: SparkSession, root: str) -> DataFrame:
    """Sketch runs that cannot be executed, with the ``reason``."""
    return with_reason(read_table(spark, root, "sketch_runs"), {
        "depth is below 1": F.col("depth") >= 1, "width is below 1": F.col("width") >= 1,
        "top_k is below 1": F.col("top_k") >= 1, "lo is above hi": F.col("lo") <= F.col("hi")})


class ItemJob:
    """Shared inputs of one frequency query over the tables in ``root``.

    ``family`` selects the sketch hashes: ``affine`` uses the run's drawn
    ``(a, b)`` per row; ``poly`` uses separate four-wise independent
    polynomial hashes for bucket and sign, seeded by the run id.
    """

    def __init__(self, spark: SparkSession, root: str, family: str = "affine"):
        if family not in ("affine", "poly"):
            raise ValueError("family must be 'affine' or 'poly'")
        self.spark = spark
        self.root = root
        self.family = family

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("item_lines")

    @cached_property
    def items(self) -> DataFrame:
        """``stream_id, seq, recv_ts, item``: valid lines once per ``(stream_id, seq)``."""
        return parse_item_lines(self.lines).dropDuplicates(["stream_id", "seq"])

    @cached_property
    def streams(self) -> DataFrame:
        return self.table("streams").select("stream_id")

    @cached_property
    def runs(self) -> DataFrame:
        return parameter_table(valid_sketch_runs(self.table("sketch_runs")))

    @cached_property
    def k_max(self) -> int:
        row = self.runs.agg(F.max("top_k")).first()
        return int(row[0] or 1)

    @cached_property
    def draws(self) -> DataFrame:
        """One hash per run and sketch row: ``run_id, rep, width`` and its coefficients."""
        if self.family == "poly":
            rows = [(r["run_id"], rep, r["width"],
                     *[poly_coefficient(r["run_id"], "bucket", rep, j) for j in range(4)],
                     *[poly_coefficient(r["run_id"], "sign", rep, j) for j in range(4)])
                    for r in self.runs.collect() for rep in range(r["depth"])]
            cols = ", ".join([f"b{j} bigint" for j in range(4)] + [f"s{j} bigint" for j in range(4)])
            return parameter_table(self.spark.createDataFrame(
                rows, f"run_id bigint, rep int, width int, {cols}"))
        draws = (self.table("hash_draws").select("run_id", "rep", F.col("a").alias("ha"),
                                                  F.col("b").alias("hb"))
                 .dropDuplicates(["run_id", "rep"]))
        joined = (self.runs.select("run_id", "depth", "width").join(draws, "run_id")
                  .where((F.col("rep") >= 0) & (F.col("rep") < F.col("depth")))
                  .select("run_id", "rep", "ha", "hb", "width"))
        return parameter_table(joined)

    @cached_property
    def stream_hist(self) -> DataFrame:
        """``stream_id, item, freq``: exact histogram of every stream."""
        return histogram(self.items.select("stream_id", "item"), ["stream_id"])

    @cached_property
    def stream_run_hist(self) -> DataFrame:
        """``run_id, stream_id, item, freq``: histogram of each run's in-range items."""
        runs = self.runs.select("run_id", "stream_id", "lo", "hi")
        return in_range(self.stream_hist, runs).select("run_id", "stream_id", "item", "freq")

    @property
    def run_hist(self) -> DataFrame:
        return self.stream_run_hist.drop("stream_id")

    @cached_property
    def totals(self) -> DataFrame:
        """``run_id, n_total, n_in_range, n_distinct`` for every run (zeros included)."""
        per_stream = self.stream_hist.groupBy("stream_id").agg(F.sum("freq").alias("n_total"))
        per_run = self.run_hist.groupBy("run_id").agg(F.sum("freq").alias("n_in_range"),
                                                      F.count(F.lit(1)).alias("n_distinct"))
        base = zero_fill(self.runs.select("run_id", "stream_id"), per_stream, ["stream_id"],
                         ["n_total"])
        return zero_fill(base, per_run, ["run_id"], ["n_in_range", "n_distinct"])

    @cached_property
    def cells(self) -> DataFrame:
        return sketch_cells(self.run_hist, self.draws)

    @cached_property
    def estimates(self) -> DataFrame:
        return point_estimates(self.stream_run_hist, self.cells, self.draws)

    @cached_property
    def top(self) -> DataFrame:
        """``run_id, rank, item, freq, phi_k``: the true top K of each run."""
        runs = self.runs.select("run_id", "top_k")
        ranked = top_k(self.run_hist.join(runs, "run_id"), "top_k", self.k_max,
                       by_frequency(), ["item", "freq"])
        w = Window.partitionBy("run_id")
        return ranked.withColumn("phi_k", F.min("freq").over(w))

    @cached_property
    def top_estimates(self) -> DataFrame:
        """``run_id, rank, item, freq, est_freq`` for each run's true top K."""
        top = self.top.select("run_id", "rank", "item", "freq")
        est = point_estimates(top.select("run_id", "item", "freq"), self.cells, self.draws)
        return top.join(est.select("run_id", "item", "est_freq"), ["run_id", "item"]).select(
            "run_id", "rank", "item", "freq", "est_freq")

    @cached_property
    def top_error(self) -> DataFrame:
        """``run_id, n_items, avg_rel_error`` over each run's true top K."""
        rel = F.abs(F.col("freq") - F.col("est_freq")) / F.col("freq")
        agg = self.top_estimates.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_items"),
                                                       F.avg(rel).alias("avg_rel_error"))
        return (self.runs.select("run_id").join(agg, "run_id", "left")
                .select("run_id", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
                        "avg_rel_error"))

    @cached_property
    def moments(self) -> DataFrame:
        """``run_id, f2, f2_norm, f2_est, f2_est_norm``."""
        exact = second_moment(self.run_hist).select("run_id", "f2")
        base = self.totals.select("run_id", "n_in_range").join(exact, "run_id", "left")
        est = f2_estimates(self.cells, self.draws)
        n2 = F.col("n_in_range").cast("double") * F.col("n_in_range").cast("double")
        f2 = F.coalesce(F.col("f2"), F.lit(0).cast("decimal(38,0)"))
        f2_est = F.coalesce(F.col("f2_est"), F.lit(0.0))
        return base.join(est, "run_id", "left").select(
            "run_id", f2.alias("f2"), ratio(f2, n2).alias("f2_norm"),
            f2_est.alias("f2_est"), ratio(f2_est, n2).alias("f2_est_norm"))


# ---------------------------------------------------------------------------
# Query-level jobs
# ---------------------------------------------------------------------------


def items_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Each run's in-range item occurrences: ``run_id, seq, item``."""
    job = ItemJob(spark, root)
    runs = job.runs.select("run_id", "stream_id", "lo", "hi")
    return in_range(job.items, runs).select("run_id", "seq", "item")


def item_totals(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, n_total, n_in_range`` per sketch run."""
    return ItemJob(spark, root).totals.select("run_id", "n_total", "n_in_range")


def item_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Exact histogram of each stream: ``stream_id, item, freq``."""
    return ItemJob(spark, root).stream_hist


def item_frequencies_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Exact histogram of each run's in-range items: ``run_id, item, freq``."""
    return ItemJob(spark, root).run_hist


def distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, n_distinct``: distinct in-range values per run."""
    return ItemJob(spark, root).totals.select("run_id", "n_distinct")


def second_moment_job(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, f2, f2_norm``: exact second moment of each run's in-range items."""
    return ItemJob(spark, root).moments.select("run_id", "f2", "f2_norm")


def count_sketch(spark: SparkSession, root: str, family: str = "affine") -> DataFrame:
    """``run_id, rep, bucket, counter``: every cell of each run's sketch."""
    job = ItemJob(spark, root, family)
    return zero_fill(full_grid(job.draws), job.cells, ["run_id", "rep", "bucket"], ["counter"])


def count_sketch_poly(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of each run's sketch under polynomial bucket and sign hashes.

    Same shape as :func:`count_sketch`, so cell loads and cancellations of
    the two hash families can be compared run by run.
    """
    return count_sketch(spark, root, "poly")


def sketch_point_estimates(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, item, freq, est_freq`` for every distinct in-range item."""
    return ItemJob(spark, root).estimates


def second_moment_estimate(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, f2_est, f2_est_norm``: the sketch's second-moment estimate."""
    return ItemJob(spark, root).moments.select("run_id", "f2_est", "f2_est_norm")


def top_k_items(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, rank, item, freq, phi_k``: each run's top K by exact count."""
    return ItemJob(spark, root).top


# Item values per block when ranking a long tail of tied items.
TIE_BLOCK = 1 << 20


def top_k_items_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Top items by exact count, keeping every item tied with the K-th.

    Items past rank K all have frequency ``phi_k`` and larger ids than the
    K-th item, so their ranks continue from K in item order; the tail is
    ranked with a two-level prefix count, as it can be as long as the run's
    distinct items.
    """
    job = ItemJob(spark, root)
    top = job.top
    last = (top.groupBy("run_id").agg(F.max("rank").alias("k"), F.max("item").alias("_i"),
                                      F.min("phi_k").alias("phi_k")))
    last = (top.join(last.select("run_id", "k"), "run_id").where(F.col("rank") == F.col("k"))
            .select("run_id", "k", F.col("item").alias("last_item"), "phi_k"))
    # One row per run. Joined by shuffle, all items of one frequency would meet in one task.
    last = parameter_table(last)
    extra = (job.run_hist.join(last, "run_id")
             .where((F.col("freq") == F.col("phi_k")) & (F.col("item") > F.col("last_item"))))
    ranked = prefix_sum(extra, ["run_id"], "item", F.lit(1), "tail_rank",
                        F.floor(F.col("item") / F.lit(TIE_BLOCK)))
    extra = ranked.select("run_id", (F.col("k") + F.col("tail_rank")).cast("int").alias("rank"),
                          "item", "freq", "phi_k")
    return top.unionByName(extra)


def top_k_estimates(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, rank, item, freq, est_freq`` for each run's true top K."""
    return ItemJob(spark, root).top_estimates


def top_k_error(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, n_items, avg_rel_error`` of the sketch over the true top K."""
    return ItemJob(spark, root).top_error


def top_k_by_estimate(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, rank, item, est_freq, freq``: top K ranked by the sketch's estimate."""
    job = ItemJob(spark, root)
    est = job.estimates.join(job.runs.select("run_id", "top_k"), "run_id")
    order = [F.col("est_freq").desc(), F.col("item").asc()]
    return top_k(est, "top_k", job.k_max, order, ["item", "est_freq", "freq"])


def item_daily_movers(spark: SparkSession, root: str) -> DataFrame:
    """Per run and UTC day, the items whose frequency changed most against the day before.

    ``run_id, day, rank, item, freq, prev_freq, change``, ordered by the size of the change. A
    day's count speaks for that day and, as the earlier one, for the next, so
    both meet in one sum and no two days are joined. Days from the second to the last of
    the stream are compared, also those without items.
    """
    job = ItemJob(spark, root)
    daily = histogram(job.items.select("stream_id", "item", utc_day(F.col("recv_ts")).alias("day")),
                      ["stream_id", "day"])
    span = daily.groupBy("stream_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    runs = parameter_table(job.runs.select("run_id", "stream_id", "lo", "hi", "top_k").join(span, "stream_id"))
    none = F.lit(0).cast("bigint")
    both = F.array(F.struct("day", "freq", none.alias("prev_freq")),
                   F.struct(F.date_add("day", 1).alias("day"), none.alias("freq"), F.col("freq").alias("prev_freq")))
    changes = (daily.select("stream_id", "item", F.inline(both)).groupBy("stream_id", "day", "item")
               .agg(F.sum("freq").alias("freq"), F.sum("prev_freq").alias("prev_freq"))
               .withColumn("change", F.col("freq") - F.col("prev_freq")).where("change != 0"))
    moved = in_range(changes, runs).where("day > first_day AND day <= last_day")
    return top_k(moved, "top_k", job.k_max, [F.abs("change").desc(), F.col("item").asc()],
                 ["item", "freq", "prev_freq", "change"], ("run_id", "day"))


def sketch_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Under- and overestimates and absolute errors over all in-range items."""
    job = ItemJob(spark, root)
    diff = F.col("est_freq") - F.col("freq")
    agg = job.estimates.groupBy("run_id").agg(
        F.count_if(diff < 0).alias("n_under"), F.count_if(diff > 0).alias("n_over"),
        F.count_if(diff == 0).alias("n_exact"), F.avg(F.abs(diff)).alias("mean_abs_error"),
        F.max(F.abs(diff)).alias("max_abs_error"))
    out = zero_fill(job.runs.select("run_id"), agg.drop("mean_abs_error", "max_abs_error"),
                    ["run_id"], ["n_under", "n_over", "n_exact"])
    return out.join(agg.select("run_id", "mean_abs_error", "max_abs_error"), "run_id", "left")


def sketch_bucket_load(spark: SparkSession, root: str) -> DataFrame:
    """Per cell: distinct items sharing it, their occurrences and the counter."""
    job = ItemJob(spark, root)
    load = probes(job.run_hist, job.draws).groupBy("run_id", "rep", "bucket").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("freq").alias("n_occurrences"),
        F.sum(F.col("sign") * F.col("freq")).alias("counter"))
    return zero_fill(full_grid(job.draws), load, ["run_id", "rep", "bucket"],
                     ["n_items", "n_occurrences", "counter"])


def sketch_daily_fold(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative sketch of each run at the end of every UTC day, every cell included.

    Each day's items are sketched on their own (sparse cells). Only touched
    cells are accumulated over days, each running value then filling the
    days until the cell next changes; cells no item ever touches are laid
    over all days as zeros without a shuffle. Only the touched cells are
    shuffled and sorted, not the full grid of days and cells.
    """
    job = ItemJob(spark, root)
    days = parse_item_lines(job.lines).select("stream_id", utc_day(F.col("recv_ts")).alias("day"))
    span = days.groupBy("stream_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    # One row per run. Joined by shuffle, all cells of one run would meet in one task.
    run_span = parameter_table(
        job.runs.select("run_id", "stream_id").join(span, "stream_id").drop("stream_id"))
    daily_hist = histogram(job.items.select("stream_id", "item", utc_day(F.col("recv_ts"))
                                            .alias("day")), ["stream_id", "day"])
    runs = job.runs.select("run_id", "stream_id", "lo", "hi")
    run_daily = in_range(daily_hist, runs).select("run_id", "day", "item", "freq")
    cells = sketch_cells(run_daily, job.draws, ["day"])
    cell = ["run_id", "rep", "bucket"]
    w = Window.partitionBy(*cell).orderBy("day")
    path = (cells.select(*cell, "day",
                         F.sum("counter").over(w.rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)).alias("c"),
                         F.lead("day").over(w).alias("next_day"),
                         F.row_number().over(w).alias("n"))
            .join(run_span, "run_id"))
    held = path.select(*cell, F.explode(F.sequence(
        "day", F.coalesce(F.date_sub("next_day", 1), F.col("d1")))).alias("day"),
        F.col("c").alias("counter"))
    leading = (path.where((F.col("n") == 1) & (F.col("day") > F.col("d0")))
               .select(*cell, F.explode(F.sequence("d0", F.date_sub("day", 1))).alias("day"),
                       F.lit(0).cast("bigint").alias("counter")))
    untouched = (full_grid(job.draws).join(cells.select(*cell).distinct(), cell, "left_anti")
                 .join(run_span, "run_id")
                 .select(*cell, F.explode(F.sequence("d0", "d1")).alias("day"),
                         F.lit(0).cast("bigint").alias("counter")))
    out = held.unionByName(leading).unionByName(untouched)
    return out.select("run_id", "day", "rep", "bucket", F.col("counter").cast("bigint"))


def stream_hourly_progress(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative items, in-range items, distinct values and sketched F2 per hour.

    The sketched F2 after each hour is updated incrementally: when a cell
    moves from ``c - d`` to ``c`` its square changes by ``c^2 - (c - d)^2``,
    so only cells touched in an hour are visited, never the full grid.
    """
    job = ItemJob(spark, root)
    hour = utc_floor(F.col("recv_ts"), MICROS_PER_HOUR)
    span = (job.lines.groupBy("stream_id")
            .agg(F.min("recv_ts").alias("t0"), F.max("recv_ts").alias("t1")))
    runs = job.runs.select("run_id", "stream_id", "lo", "hi")
    hours = (runs.join(span, "stream_id")
             .select("run_id", F.explode(F.sequence(utc_floor(F.col("t0"), MICROS_PER_HOUR),
                                                    utc_floor(F.col("t1"), MICROS_PER_HOUR),
                                                    F.expr("INTERVAL 1 HOUR"))).alias("hour")))
    hourly = histogram(job.items.select("stream_id", "item", hour.alias("hour")),
                       ["stream_id", "hour"])
    all_items = (hourly.groupBy("stream_id", "hour").agg(F.sum("freq").alias("n"))
                 .join(runs.select("run_id", "stream_id"), "stream_id")
                 .select("run_id", "hour", "n"))
    run_hourly = in_range(hourly, runs).select("run_id", "hour", "item", "freq")
    in_rng = run_hourly.groupBy("run_id", "hour").agg(F.sum("freq").alias("n_in"))
    first_seen = (run_hourly.groupBy("run_id", "item").agg(F.min("hour").alias("hour"))
                  .groupBy("run_id", "hour").agg(F.count(F.lit(1)).alias("n_new")))
    deltas = sketch_cells(run_hourly, job.draws, ["hour"])
    wc = (Window.partitionBy("run_id", "rep", "bucket").orderBy("hour")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    c = F.sum("counter").over(wc).cast("decimal(38,0)")
    d = F.col("counter").cast("decimal(38,0)")
    moves = deltas.select("run_id", "rep", "hour", (c * c - (c - d) * (c - d)).alias("dsq"))
    per_rep = moves.groupBy("run_id", "rep", "hour").agg(F.sum("dsq").alias("dsq"))
    grid = hours.join(job.draws.select("run_id", "rep"), "run_id")
    wr = (Window.partitionBy("run_id", "rep").orderBy("hour")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sq = (grid.join(per_rep, ["run_id", "rep", "hour"], "left")
          .select("run_id", "hour",
                  F.sum(F.coalesce(F.col("dsq"), F.lit(0).cast("decimal(38,0)"))).over(wr)
                  .alias("sq")))
    f2 = sq.groupBy("run_id", "hour").agg(F.median(F.col("sq").cast("double")).alias("f2_est"))
    out = zero_fill(hours, all_items, ["run_id", "hour"], ["n"])
    out = zero_fill(out, in_rng, ["run_id", "hour"], ["n_in"])
    out = zero_fill(out, first_seen, ["run_id", "hour"], ["n_new"])
    wh = (Window.partitionBy("run_id").orderBy("hour")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = out.select("run_id", "hour",
                     F.sum("n").over(wh).cast("bigint").alias("n_total"),
                     F.sum("n_in").over(wh).cast("bigint").alias("n_in_range"),
                     F.sum("n_new").over(wh).cast("bigint").alias("n_distinct"))
    return (out.join(f2, ["run_id", "hour"], "left")
            .select("run_id", "hour", "n_total", "n_in_range", "n_distinct",
                    F.coalesce("f2_est", F.lit(0.0)).alias("f2_est")))


def frequency_report(spark: SparkSession, root: str, family: str = "affine",
                     out: str | None = None) -> DataFrame:
    """One summary row per sketch run over its whole stream.

    Stored as the new version of ``out``, with the runs that cannot be executed in
    ``rejected_runs`` and lines without an item in ``invalid_lines``.
    """
    job = ItemJob(spark, root, family)
    report = (job.runs.select("run_id", "stream_id", "depth", "width", "lo", "hi",
                            F.col("top_k").alias("k"))
            .join(job.totals.drop("stream_id"), "run_id")
            .join(job.top_error.select("run_id", "avg_rel_error"), "run_id")
            .join(job.moments.select("run_id", "f2_norm", "f2_est_norm"), "run_id")
            .select("run_id", "stream_id", "depth", "width", "lo", "hi", "k", "n_total",
                    "n_in_range", "n_distinct", "avg_rel_error", "f2_norm", "f2_est_norm"))
    return stored_report(report, out or fresh_dir(spark, "frequency_report"),
                         rejected_runs=rejected_sketch_runs(spark, root),
                         invalid_lines=item_line_rejects(job.lines))


def frequency_report_poly(spark: SparkSession, root: str) -> DataFrame:
    """The frequency report with polynomial sketch hashes (separate bucket and sign).

    Same columns as :func:`frequency_report`. With independent signs,
    colliding items cancel in expectation, so the sketch's error no longer
    depends on whether the width is even.
    """
    return frequency_report(spark, root, "poly")


def item_line_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """``stream_id, seq, recv_ts, line`` of deliveries that are not valid integers."""
    return item_line_rejects(read_table(spark, root, "item_lines"))


# Sequence numbers per block when finding late arrivals; each window below
# sorts at most this many rows.
LATE_BLOCK = 1 << 16


def item_stream_quality(spark: SparkSession, root: str, block: int = LATE_BLOCK) -> DataFrame:
    """Per stream: rows, deliveries, redeliveries, invalid lines, items and late arrivals.

    A delivery is late when a later sequence number of the same stream
    arrived strictly earlier. The minimum arrival time over later sequence
    numbers is a suffix minimum, computed in two levels (within blocks of
    ``block`` sequence numbers, then over block minima) so no window holds a
    whole stream.
    """
    lines = read_table(spark, root, "item_lines")
    per_seq = (lines.select("stream_id", "seq", "recv_ts",
                            strict_long(F.col("line")).isNull().alias("bad"))
               .dropDuplicates(["stream_id", "seq"]))
    keyed = per_seq.withColumn("blk", F.floor(F.col("seq") / F.lit(block)))
    blocks = keyed.groupBy("stream_id", "blk").agg(F.min("recv_ts").alias("bmin"))
    wb = (Window.partitionBy("stream_id").orderBy(F.col("blk").desc())
          .rowsBetween(Window.unboundedPreceding, -1))
    after = blocks.select("stream_id", "blk", F.min("bmin").over(wb).alias("after_blk"))
    ws = (Window.partitionBy("stream_id", "blk").orderBy(F.col("seq").desc())
          .rowsBetween(Window.unboundedPreceding, -1))
    inner = keyed.select("stream_id", "blk", "seq", "recv_ts", "bad",
                         F.min("recv_ts").over(ws).alias("after_in"))
    flagged = inner.join(after, ["stream_id", "blk"], "left").select(
        "stream_id", "bad",
        F.coalesce(F.col("recv_ts") > F.least("after_in", "after_blk"), F.lit(False))
        .alias("late"))
    seq_stats = flagged.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.count_if("bad").alias("n_invalid"),
        F.count_if("late").alias("n_late"))
    rows = lines.groupBy("stream_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return rows.join(seq_stats, "stream_id").select(
        "stream_id", "n_rows", "n_deliveries",
        (F.col("n_rows") - F.col("n_deliveries")).alias("n_redelivered"), "n_invalid",
        (F.col("n_deliveries") - F.col("n_invalid")).alias("n_items"), "n_late")


# ---------------------------------------------------------------------------
# Approximate statistics with bounded state
# ---------------------------------------------------------------------------

# Relative standard deviation of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.005


def approx_distinct_items(spark: SparkSession, root: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``run_id, n_distinct_est``: HyperLogLog++ over each run's in-range values.

    Redeliveries repeat a value, so they need no removal; registers merge by
    maximum, so the estimate does not depend on partitioning or order.
    """
    job = ItemJob(spark, root)
    vals = parse_item_lines(job.lines).select("stream_id", "item")
    runs = job.runs.select("run_id", "stream_id", "lo", "hi")
    est = in_range(vals, runs).groupBy("run_id").agg(
        F.approx_count_distinct("item", rsd).alias("n_distinct_est"))
    return zero_fill(job.runs.select("run_id"), est, ["run_id"], ["n_distinct_est"])


def approx_second_moment(spark: SparkSession, root: str, depth: int = 7, width: int = 1 << 14,
                         seed: int = 42) -> DataFrame:
    """``run_id, f2_est``: Count Sketch estimate of each run's second moment.

    Uses four-wise independent polynomial hashes (separate bucket and sign
    polynomials) seeded by ``seed``, ``depth`` rows of ``width`` counters, and
    the median over rows of ``sum counter^2``. The relative standard error of
    one row is about ``sqrt(2 / width)`` (1.1% at the default width). Items
    are sketched as they come, so state stays at ``depth * width`` counters
    per run.
    """
    job = ItemJob(spark, root)
    runs = job.runs.select("run_id", "stream_id", "lo", "hi")
    vals = in_range(job.items.select("stream_id", "item"), runs).select(
        "run_id", "item", F.inline(poly_repetitions(seed, depth, ["bucket", "sign"])))
    x = F.col("item")
    bucket = poly_hash(x, [F.col(f"bucket{j}") for j in range(4)]) % width
    sign = F.when(poly_hash(x, [F.col(f"sign{j}") for j in range(4)]) % 2 == 1, 1).otherwise(-1)
    cells = vals.groupBy("run_id", "rep", bucket.alias("bucket")).agg(
        F.sum(sign).alias("counter"))
    c = F.col("counter").cast("decimal(38,0)")
    per_rep = cells.groupBy("run_id", "rep").agg(F.sum(c * c).cast("double").alias("sq"))
    est = per_rep.groupBy("run_id").agg(F.median("sq").alias("f2_est"))
    return (job.runs.select("run_id").join(est, "run_id", "left")
            .select("run_id", F.coalesce("f2_est", F.lit(0.0)).alias("f2_est")))


def approx_heavy_hitters(spark: SparkSession, root: str, share: float = 0.01,
                         width: int = 4096, seed: int = 42) -> DataFrame:
    """``run_id, item, est_freq`` for items holding at least ``share`` of a run.

    Two hashed rows of ``width`` buckets are counted first (a few thousand
    counters per run). A heavy item lies in a bucket holding at least
    ``share * n`` items in both rows, and there are at most ``1 / share`` such
    buckets per row. Only items in those buckets are then counted exactly,
    so the final counts are exact and only candidate items reach the shuffle.
    """
    job = ItemJob(spark, root)
    runs = job.runs.select("run_id", "stream_id", "lo", "hi")
    vals = in_range(job.items.select("stream_id", "item"), runs).select("run_id", "item")

    def bucket(r: int):
        coeffs = [poly_coefficient(seed, "bucket", r, j) for j in range(4)]
        return poly_hash(F.col("item"), coeffs) % width

    tagged = vals.select("run_id", "item", bucket(0).alias("b0"), bucket(1).alias("b1"))
    counters = (tagged.select("run_id", F.posexplode(F.array("b0", "b1")).alias("row", "b"))
                .groupBy("run_id", "row", "b").agg(F.count(F.lit(1)).alias("c"))
                .withColumn("n", F.sum("c").over(Window.partitionBy("run_id", "row"))))
    heavy = parameter_table(counters.where(F.col("c") >= F.lit(share) * F.col("n")).drop("c"))
    cand = (tagged.join(heavy.where("row = 0").select("run_id", F.col("b").alias("b0"), "n"), ["run_id", "b0"])
            .join(heavy.where("row = 1").select("run_id", F.col("b").alias("b1")), ["run_id", "b1"], "left_semi"))
    freq = cand.groupBy("run_id", "item", "n").agg(F.count(F.lit(1)).alias("f"))
    return (freq.where(F.col("f") >= F.lit(share) * F.col("n"))
            .select("run_id", "item", F.col("f").cast("double").alias("est_freq")))

