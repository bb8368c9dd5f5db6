"""Exact frequency statistics of item collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Parts of one run that are ranked separately before its top K.
TOP_K_SLICES = 64

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_floor(ts: Column, micros: int) -> Column:
    """``ts`` rounded down to a multiple of ``micros`` since the epoch (UTC).

    Works on the instant, so the result does not depend on the session time zone.
    """
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def histogram(items: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, item, freq``: how often each item value occurs per key.

    Spark aggregates map-side first, so a hot item costs one row per task
    in the shuffle, not one per occurrence.
    """
    return items.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("freq"))


def in_range(df: DataFrame, runs: DataFrame, key: str = "stream_id") -> DataFrame:
    """Pair rows with the runs of their stream and keep ``lo <= item <= hi``."""
    return df.join(runs, key).where(F.col("item").between(F.col("lo"), F.col("hi")))


def second_moment(run_hist: DataFrame) -> DataFrame:
    """``run_id, f2, n``: exact ``sum f(x)^2`` in decimal(38,0) and ``sum f(x)``."""
    f = F.col("freq").cast("decimal(38,0)")
    return run_hist.groupBy("run_id").agg(F.sum(f * f).cast("decimal(38,0)").alias("f2"),
                                          F.sum("freq").alias("n"))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def top_k(run_hist: DataFrame, k_col: str, k_max: int, order: list[Column],
          value_cols: list[str], keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """First ``k`` rows per run (or other ``keys``) in ``order``: ``*keys, rank, *value_cols``.

    Each hashed slice of a run's items is cut to its own first ``k`` rows, and
    only those are ranked together, so no task sorts a whole run. ``k`` varies
    per run; up to its literal bound ``k_max`` Spark can drop rows even before
    the shuffle.
    """
    sliced = run_hist.withColumn("_slice", F.pmod(F.xxhash64("item"), F.lit(TOP_K_SLICES)))
    for part in ([*keys, "_slice"], keys):
        rank = F.row_number().over(Window.partitionBy(*part).orderBy(*order))
        sliced = sliced.withColumn("rank", rank).where(
            (F.col("rank") <= F.lit(k_max)) & (F.col("rank") <= F.col(k_col)))
    return sliced.select(*keys, F.col("rank").cast("int").alias("rank"), *value_cols)


def by_frequency() -> list[Column]:
    return [F.col("freq").desc(), F.col("item").asc()]
