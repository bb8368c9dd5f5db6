"""Mix sources to target weights by weighted fair queueing.

Every document of a shuffled source gets a virtual finish time: the words its
source has sent so far, divided by the source's target. Taking documents in
order of finish time serves all sources in proportion to their targets at
every moment, and cutting that order at the total budget gives the mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisk.llm.common import row_key, stored, with_columns, words

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
# Each source's shuffled order is cut into this many blocks for its running sum.
BLOCKS = 4096
# Finish times are narrowed down by histograms of this many bins.
BINS = 2048


def text_size(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.size(words(text)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = BUDGET_SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source, from one row per source with ``source_size``.

    Sources in code point order, null last, take the weights in turn. No
    target exceeds ``repeats`` times its source; the excess is shared again by
    weight. With sources sorted by size per weight, those at their limit come
    first, so the common rate of the others follows from running sums.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (rank % len(weights) + 1).cast("int"))
    limited = (sizes.withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * F.lit(float(repeats)))
               .withColumn("fill", F.col("limit") / F.col("weight")))
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    lower = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(share)
    rate = (budget - F.coalesce(F.sum("limit").over(lower), F.lit(0.0))) / F.sum("weight").over(rest)
    # The first source in order that stays within its limit sets the common rate.
    first = F.min(F.when(F.col("rate") <= F.col("fill"), F.struct("fill", -F.col("rate")))).over(everything)
    return (limited.withColumn("rate", rate).withColumn("rate", -first["col2"])
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("rate") * F.col("weight"), F.col("limit")))
                    .alias("target")))


def queued(docs: DataFrame, keys: list[str], seed: int, targets: DataFrame) -> DataFrame:
    """Add each document's ``sent``: the words of its source up to and with it, in shuffled order.

    The running sum has two levels, within hashed blocks and over block
    totals, so no task holds a whole source.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    shuffled = (docs.withColumn("_source", name)
                .withColumn("_order", F.xxhash64(F.lit(seed), *keys))
                .withColumn("_block", F.pmod("_order", F.lit(BLOCKS))))
    earlier = (Window.partitionBy("_source").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = (shuffled.groupBy("_source", "_block").agg(F.sum("size").alias("_words"))
              .withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
              .drop("_words")
              .join(targets.withColumn("_source", name).drop("source"), "_source"))
    inside = (Window.partitionBy("_source", "_block").orderBy("_order", *keys)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (shuffled.withColumn("_inside", F.sum("size").over(inside))
            .join(blocks, ["_source", "_block"])
            .withColumn("sent", F.col("_inside") + F.col("_before"))
            .drop("_source", "_block", "_order", "_inside", "_before"))


def finish_time(copy: Column | int) -> Column:
    """Virtual time at which a copy of a document has been sent."""
    return (F.col("sent") + F.lit(copy) * F.col("source_size")) / F.col("target")


def last_finish_time(queue: DataFrame, budget: float, repeats: int) -> float:
    """The finish time at which the mix comes nearest to its budget.

    This is where the globally sorted order of all copies is cut. Histograms
    over ever narrower ranges find it, so only bin totals reach the driver.
    """
    copies = (queue.where("size > 0")
              .select("size", F.explode(F.array(*[finish_time(c) for c in range(repeats)])).alias("at")))
    low, high, taken = 0.0, copies.agg(F.max("at")).first()[0], 0
    while high is not None:
        step = (high - low) / BINS
        position = F.least(F.floor((F.col("at") - low) / step), F.lit(BINS - 1)) if step > 0 else F.lit(0)
        bins = (copies.where((F.col("at") > low) & (F.col("at") <= high)).groupBy(position.alias("bin"))
                .agg(F.sum("size").alias("words"), F.min("at").alias("first"), F.max("at").alias("last"))
                .orderBy("bin").collect())
        crossing = None
        for b in bins:
            if taken + b["words"] > budget:
                crossing = b
                break
            taken, low = taken + b["words"], b["last"]
        if crossing is None:
            return low
        if crossing["first"] == crossing["last"]:
            return crossing["last"] if taken + crossing["words"] - budget < budget - taken else low
        # Copies at exactly `low` are counted already; the next range starts just above it.
        low, high = max(low, math.nextafter(crossing["first"], -math.inf)), crossing["last"]
    return 0.0


def mix(docs: DataFrame, keys: list[str], seed: int = 23,
        weights: tuple[float, ...] = WEIGHTS, share: float = BUDGET_SHARE,
        repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``source`` and ``size``; ``keys`` identify a row. Adds
    ``source_size``, ``target`` and ``copies`` (0 to ``repeats``). The budget is
    ``share`` times all words. Every source offers its documents up to
    ``repeats`` times in one shuffled order. Copies with equal finish times are
    taken together. Documents without words are never taken; documents
    without source form one source.
    """
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, repeats)
    queue = stored(queued(docs, keys, seed, targets), "mix")
    budget = share * (docs.agg(F.sum("size")).first()[0] or 0)
    last = last_finish_time(queue, budget, repeats)
    taken = [F.when((F.col("size") > 0) & (finish_time(c) <= last), 1).otherwise(0)
             for c in range(repeats)]
    return with_columns(queue, {"copies": sum(taken[1:], taken[0])}).drop("sent")


def mixed_documents(docs: DataFrame, seed: int = 23, text: str = "text", source: str = "source") -> DataFrame:
    """The rows of the mix: every document as often as :func:`mix` takes it, columns unchanged."""
    keyed = docs.withColumn("_key", row_key(docs))
    sizes = keyed.select("_key", F.col(source).alias("source"), text_size(F.col(text)).alias("size"))
    copies = (mix(sizes, ["_key"], seed).groupBy("_key").agg(F.sum("copies").cast("int").alias("_copies"))
              .where("_copies > 0"))
    # Rows that are equal throughout are taken together, as so many copies of one of them.
    return (keyed.dropDuplicates(["_key"]).join(copies, "_key")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))
