"""Helpers shared by the corpus operators: words, column clashes, stored steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from trisk.runtime import fresh_dir

# Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACE = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def with_columns(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """Add result columns. An input column of the same name is replaced."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in new],
                     *[c.alias(name) for name, c in new.items()])


def null_safe_hash(seed: int, *columns: Column) -> Column:
    """64-bit hash of values and of which of them are null; Spark's own hash skips nulls."""
    return F.xxhash64(F.lit(seed), *columns, *[c.isNull() for c in columns])


def row_key(df: DataFrame) -> Column:
    """128-bit hash of all columns; rows that differ anywhere, also in where a null is, do not share it."""
    # Inside a nested value nulls would be skipped, so its text is hashed.
    columns = [F.col(f"`{f.name}`") if isinstance(f.dataType, AtomicType) else F.col(f"`{f.name}`").cast("string")
               for f in df.schema]
    return F.struct(null_safe_hash(1, *columns).alias("a"), null_safe_hash(2, *columns).alias("b"))


def packed(df: DataFrame, *needed: str) -> DataFrame:
    """Only the ``needed`` columns under their names, and all others in ``_others``, where no result can replace them."""
    return df.select(*needed, F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in df.columns if c not in needed])
                     .alias("_others"))


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """The original ``columns`` of a table from :func:`packed`, in their order."""
    others = df.schema["_others"].dataType.names
    return df.select(*[F.col("_others").getField(c).alias(c) if c in others else F.col(c) for c in columns])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared folder and read it back, so that it is computed once.

    Any executor can read the files, so a lost executor costs no recomputation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_spread(df: DataFrame, found: DataFrame, key: str, spread: int = 32) -> DataFrame:
    """Left join with ``found``, which has one row per ``key``, when very many rows of ``df`` may share a key.

    The rows of a key go to ``spread`` tasks, and ``found`` is copied to each.
    Only use it where ``found`` is much smaller than ``df``.
    """
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(spread))
    copies = found.withColumn("_spread", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return df.withColumn("_spread", part).join(copies, [key, "_spread"], "left").drop("_spread")
