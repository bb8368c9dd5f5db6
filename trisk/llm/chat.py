"""Chat formatting: keep the longest snapshot of each logged conversation and render it.

Chat logs often store a conversation again after every turn. A running hash
over the turns identifies every prefix of every conversation, so a snapshot
is recognised by looking up its full hash among the shorter prefixes of the
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisk.llm.common import null_safe_hash

# One turn in the rendered text. Marks inside a turn's own text are broken up.
TURN = "<|{role}|>\n{text}<|end|>\n"
MARK, BROKEN_MARK = "<|", "< |"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: ``conversation, place`` (from 1) and ``prefix``, a hash of all turns so far.

    The prefix hash is a pair of running sums of hashes of (place, role, text),
    so it needs no more memory for a long conversation, and different prefixes
    do not share it even among billions of conversations. Rows that repeat
    exactly count once. A row without ``conv_id`` is a conversation of its own.
    """
    distinct = (turns.select(
        F.coalesce(F.concat(F.lit("id="), F.col("conv_id").cast("string")),
                   F.concat(F.lit("row="), null_safe_hash(0, *map(F.col, ("turn", "role", "text"))).cast("string")))
        .alias("conversation"), "conv_id", "turn", "role",
        null_safe_hash(0, F.col("role"), F.col("text")).alias("said"),
        null_safe_hash(1, F.col("role"), F.col("text")).alias("check"))
        .groupBy("conversation", "turn", "said")
        .agg(F.first("conv_id").alias("conv_id"), F.first("check").alias("check")))
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_last(), "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(F.xxhash64("place", part).cast("decimal(20,0)")).over(so_far).alias(part)
            for part in ("said", "check")]
    return (distinct.withColumn("place", F.row_number().over(order))
            .withColumn("prefix", F.struct(*sums)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that no other one continues: ``conversation, n_turns, n_copies``.

    Of equal conversations the one with the smallest id stays; ``n_copies``
    counts them.
    """
    prefixes = turn_prefixes(turns)
    whole = (prefixes.groupBy("conversation")
             .agg(F.max("place").alias("n_turns"), F.max_by("prefix", "place").alias("prefix"),
                  F.first("conv_id").alias("conv_id"))
             .groupBy("n_turns", "prefix")
             .agg(F.min(F.struct("conv_id", "conversation")).alias("kept"),
                  F.count("*").alias("n_copies")))
    lengths = Window.partitionBy("conversation")
    continued = (prefixes.withColumn("n_turns", F.max("place").over(lengths))
                 .where("place < n_turns")
                 .select(F.col("place").alias("n_turns"), "prefix").distinct())
    return (whole.join(continued, ["n_turns", "prefix"], "left_anti")
            .select("kept.conversation", "n_turns", "n_copies"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation: ``conv_id, n_turns, n_copies, text``.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored.
    Turns follow their number, turns without one come last. A null role is
    rendered as ``unknown`` and a null text as empty.
    """
    said = (turns.select(
        F.coalesce(F.concat(F.lit("id="), F.col("conv_id").cast("string")),
                   F.concat(F.lit("row="), null_safe_hash(0, *map(F.col, ("turn", "role", "text"))).cast("string")))
        .alias("conversation"), "conv_id", "turn", "role", "text",
        null_safe_hash(0, F.col("role"), F.col("text")).alias("said")))
    role = F.replace(F.coalesce("role", F.lit("unknown")), F.lit(MARK), F.lit(BROKEN_MARK))
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(MARK), F.lit(BROKEN_MARK))
    head, middle, tail = TURN.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    rendered = F.concat(F.lit(head), role, F.lit(middle), text, F.lit(tail))
    return (said.join(maximal_conversations(turns), "conversation")
            .groupBy("conversation", "n_turns", "n_copies")
            .agg(F.first("conv_id").alias("conv_id"), F.sort_array(F.collect_set(F.struct(
                F.col("turn").isNull().alias("unnumbered"), "turn", "said",
                rendered.alias("rendered")))).alias("turns"))
            .select("conv_id", "n_turns", "n_copies",
                    F.array_join(F.col("turns.rendered"), "").alias("text")))
