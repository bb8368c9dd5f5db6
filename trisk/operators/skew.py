"""Joins that stay balanced when a few keys carry a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"


def salted_join(fact: DataFrame, dim: DataFrame, on: list[str], hot: DataFrame,
                spread_by: list[str]) -> DataFrame:
    """Inner join ``fact`` to ``dim`` on ``on``, splitting hot keys over several tasks.

    ``hot`` is a bounded table of key values (a subset of ``on``) with a
    column ``splits >= 1``. A fact row on a hot key gets a salt in
    ``[0, splits)`` from a hash of its ``spread_by`` columns; the matching
    ``dim`` rows are copied once per salt. The join then shuffles on
    ``on + salt``, so one key's rows land in ``splits`` partitions instead
    of one. Cold keys keep salt 0 and are not copied. ``hot`` is broadcast;
    the caller bounds its size.
    """
    key_cols = [c for c in hot.columns if c != "splits"]
    hot_b = F.broadcast(hot)
    salted = (fact.join(hot_b, key_cols, "left")
              .withColumn(SALT, F.when(F.col("splits").isNull(), F.lit(0))
                          .otherwise(F.pmod(F.xxhash64(*spread_by), F.col("splits")).cast("int")))
              .drop("splits"))
    copies = F.sequence(F.lit(0), F.coalesce(F.col("splits"), F.lit(1)) - 1)
    spread = (dim.join(hot_b, key_cols, "left")
              .select(*dim.columns, F.explode(copies).alias(SALT)))
    return salted.join(spread, on + [SALT]).drop(SALT)
