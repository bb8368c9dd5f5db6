"""Where the items of a run concentrate: single values, or blocks of neighbouring values."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisk.plans.items import ItemJob
from trisk.runtime import stored

# A block is heavy if it holds at least one in SHARE of the run's items.
SHARE = 100
# Levels that are told apart in one pass over the histogram.
STEP = 8
REPORTED = "run_id bigint, first_item bigint, last_item bigint, total bigint, own bigint"


def heavy_blocks(hist: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every block that holds a heavy share of its run: ``run_id, level, block, total, n``.

    ``hist`` holds ``run_id, item, freq`` and ``sizes`` the number ``n`` of items per run.
    Block ``j`` of level ``l`` spans ``j * 2**l`` to ``(j + 1) * 2**l - 1``. The search
    starts at wide blocks and looks only into heavy ones. At most ``SHARE`` blocks of a level are heavy, so a
    pass counts at most ``SHARE * 2**STEP`` blocks per run, and no item is shuffled.
    """
    passes: list[DataFrame] = []
    for low in range(64 - STEP, -1, -STEP):
        inside = hist
        if passes:
            wider = passes[-1].where(F.col("level") == low + STEP).select("run_id", F.col("block").alias("wider"))
            inside = hist.withColumn("wider", F.shiftright("item", low + STEP)).join(wider, ["run_id", "wider"], "left_semi")
        counts = inside.groupBy("run_id", F.shiftright("item", low).alias("narrow")).agg(F.sum("freq").alias("total"))
        levels = F.sequence(F.lit(low), F.lit(low + STEP - 1))
        blocks = (counts.withColumn("level", F.explode(levels))
                  .groupBy("run_id", "level", F.expr(f"shiftright(narrow, level - {low})").alias("block"))
                  .agg(F.sum("total").alias("total")))
        passes.append(stored(blocks.join(sizes, "run_id").where(F.col("total") * SHARE >= F.col("n")), "heavy_blocks"))
    return reduce(DataFrame.unionByName, passes)


def _report(blocks: pd.DataFrame) -> pd.DataFrame:
    """Report the blocks of one run that stay heavy without the items of reported blocks inside them."""
    reported, claimed, at = [], {}, 0
    for row in blocks.sort_values(["level", "block"]).itertuples():
        if row.level > at:
            wider: dict[int, int] = {}
            for block, items in claimed.items():
                wider[block >> (row.level - at)] = wider.get(block >> (row.level - at), 0) + items
            claimed, at = wider, row.level
        own = row.total - claimed.get(row.block, 0)
        if own * SHARE >= row.n:
            first = row.block << row.level
            reported.append((row.run_id, first, first + (1 << row.level) - 1, row.total, own))
            claimed[row.block] = row.total
    return pd.DataFrame(reported, columns=["run_id", "first_item", "last_item", "total", "own"]).astype("int64")


def heavy_item_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Values and blocks that hold 1% of a run's items: ``run_id, first_item, last_item, total, own``.

    A block's ``own`` items are those in no smaller reported block. So a block is reported
    if its values are heavy only together, and a run has at most 100 rows.
    """
    hist = stored(ItemJob(spark, root).run_hist, "run_histogram")
    sizes = hist.groupBy("run_id").agg(F.sum("freq").alias("n"))
    # A run has at most 64 * SHARE heavy blocks, so one group is small.
    return heavy_blocks(hist, sizes).groupBy("run_id").applyInPandas(_report, REPORTED)
