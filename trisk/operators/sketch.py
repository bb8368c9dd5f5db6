"""The signed Count Sketch and what it estimates.

A sketch with ``D`` rows and ``W`` buckets is stored sparsely as
``run_id, rep, bucket, counter``; an absent cell is 0. With
``r = (a*x + b) mod 8191`` for the row's hash ``(a, b)``, item ``x`` goes to
bucket ``r mod W`` with sign +1 for odd ``r`` and -1 for even ``r``.
The sketch is built from a histogram, so each distinct item is hashed once
per row, and the counters are summed with a map-side pre-aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisk.functions.hashing import affine_bucket, affine_sign, poly_hash


def bucket_and_sign(x, draws_columns: list[str]):
    """Bucket and sign of item ``x`` under the hash described by a draws row.

    Draws with ``ha, hb`` use the affine family (one residue gives both);
    draws with ``b0..b3, s0..s3`` use separate polynomial hashes for bucket
    and sign, so collisions cancel in expectation for any width.
    """
    if "ha" in draws_columns:
        return (affine_bucket(x, F.col("ha"), F.col("hb"), F.col("width")),
                affine_sign(x, F.col("ha"), F.col("hb")))
    b = poly_hash(x, [F.col(f"b{j}") for j in range(4)])
    s = poly_hash(x, [F.col(f"s{j}") for j in range(4)])
    return ((b % F.col("width").cast("bigint")).cast("int"),
            F.when(s % 2 == 1, F.lit(1)).otherwise(F.lit(-1)))


def probes(run_hist: DataFrame, draws: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per distinct item and sketch row: ``run_id, item, freq, rep, bucket, sign``.

    ``draws`` holds one row per run and rep with ``width`` and the hash
    (``ha, hb`` for the affine family, ``b0..b3, s0..s3`` for polynomials).
    """
    extra = extra or []
    joined = run_hist.join(draws, "run_id")
    bucket, sign = bucket_and_sign(F.col("item"), draws.columns)
    return joined.select("run_id", "item", "freq", "rep", *extra, bucket.alias("bucket"),
                         sign.alias("sign"))


def sketch_cells(run_hist: DataFrame, draws: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Non-empty cells of each run's sketch: ``run_id, *keys, rep, bucket, counter``."""
    keys = keys or []
    p = probes(run_hist, draws, keys)
    return (p.groupBy("run_id", *keys, "rep", "bucket")
            .agg(F.sum(F.col("sign") * F.col("freq")).cast("bigint").alias("counter")))


def full_grid(draws: DataFrame) -> DataFrame:
    """Every cell ``run_id, rep, bucket`` of every run's sketch (D * W rows per run)."""
    return draws.select("run_id", "rep", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
                        .alias("bucket"))


# Cells that one broadcast may hold, at about 100 bytes each; more are joined by shuffle.
MAX_BROADCAST_CELLS = 2_000_000
# Tasks over which that shuffle spreads the items of one cell.
CELL_PARTS = 32


def point_estimates(run_hist: DataFrame, cells: DataFrame, draws: DataFrame) -> DataFrame:
    """``run_id, item, freq, est_freq``: median over rows of ``sign * counter[bucket]``.

    Every probed cell exists, as the item itself landed there. The draws give
    the number of cells, so the broadcast is bounded before it is chosen. A
    narrow sketch puts many items into one cell; without a broadcast they go
    to ``CELL_PARTS`` tasks. Further key columns of ``run_hist``, such as
    ``stream_id``, let Spark take the median where the items already are.
    """
    keys = [c for c in run_hist.columns if c not in ("run_id", "item", "freq")]
    p = probes(run_hist, draws, keys)
    cell = ["run_id", "rep", "bucket"]
    if (draws.agg(F.sum(F.col("width").cast("bigint"))).first()[0] or 0) <= MAX_BROADCAST_CELLS:
        joined = p.join(F.broadcast(cells), cell)
    else:
        parts = cells.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(CELL_PARTS - 1))))
        spread = F.pmod(F.xxhash64("item"), F.lit(CELL_PARTS)).cast("int")
        joined = p.withColumn("_part", spread).join(parts, [*cell, "_part"])
    return (joined.groupBy("run_id", *keys, "item", "freq").agg(
        F.median((F.col("sign") * F.col("counter")).cast("double")).alias("est_freq"))
        .select("run_id", "item", "freq", "est_freq"))


def f2_estimates(cells: DataFrame, draws: DataFrame) -> DataFrame:
    """``run_id, f2_est``: median over rows of ``sum counter^2``; 0 for an empty sketch."""
    c = F.col("counter").cast("decimal(38,0)")
    per_rep = cells.groupBy("run_id", "rep").agg(F.sum(c * c).alias("sq"))
    grid = draws.select("run_id", "rep")
    filled = grid.join(per_rep, ["run_id", "rep"], "left").select(
        "run_id", F.coalesce(F.col("sq").cast("double"), F.lit(0.0)).alias("sq"))
    return filled.groupBy("run_id").agg(F.median("sq").alias("f2_est"))


def update_sketch(cells: DataFrame, run_hist: DataFrame, draws: DataFrame) -> DataFrame:
    """Fold new items (a histogram ``run_id, item, freq``) into existing sketch cells.

    The sketch is linear, so the result equals the sketch of all the data
    seen so far; cells are summed per ``(run_id, rep, bucket)``.
    """
    fresh = sketch_cells(run_hist, draws)
    return (cells.select("run_id", "rep", "bucket", "counter").unionByName(fresh)
            .groupBy("run_id", "rep", "bucket")
            .agg(F.sum("counter").cast("bigint").alias("counter")))
