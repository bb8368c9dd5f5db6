"""Running sums and row numbers over long ordered sequences without a window holding a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trisk.runtime import parameter_table, stored


def prefix_sum(df: DataFrame, keys: list[str], order_col: str, value: Column, name: str,
               block: Column) -> DataFrame:
    """Add ``name``: the running sum of ``value`` per ``keys`` in ``order_col`` order.

    Two levels: ``block`` (non-decreasing in ``order_col``, e.g. the day of a
    timestamp or ``item div B``) cuts each group into blocks; block totals
    are accumulated first, then rows within each block. A window therefore
    holds one block's rows or one group's block totals, never a whole group.
    The sum includes the current row; ties in ``order_col`` are broken by
    row order within the block, as a window would.
    """
    tagged = df.withColumn("_blk", block).withColumn("_val", value)
    totals = tagged.groupBy(*keys, "_blk").agg(F.sum("_val").alias("_bt"))
    before = (Window.partitionBy(*keys).orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_blk", F.coalesce(F.sum("_bt").over(before), F.lit(0))
                            .alias("_off"))
    within = (Window.partitionBy(*keys, "_blk").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = tagged.withColumn("_in", F.sum("_val").over(within))
    return (summed.join(offsets, keys + ["_blk"])
            .withColumn(name, F.col("_off") + F.col("_in"))
            .drop("_blk", "_val", "_in", "_off"))


def numbered(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the place of each row among those of its ``key`` in ``order``, from 0.

    Rows are sorted by range and stored once. A row's place follows from its place in its part
    and the number of rows in the parts before. There is one such offset per part, and one more
    for each ``key``, so they are broadcast after a check of their number.
    """
    # The id holds the number of the part above its lowest 33 bits, and the place in the part below.
    placed = stored(df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
                    .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", 33).alias("_part")
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(key, part).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
               .select(key, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (placed.withColumn("_part", part).join(parameter_table(offsets), [key, "_part"])
            .withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))
