"""Quality rules: text statistics, and lines that many documents of one host repeat.

Boilerplate (menus, licences, banners) shows as lines that occur in many
different documents of a host. Such lines are removed, and documents that
consist mostly of them are rejected. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisk.llm.common import SPACE, join_spread, stored, with_columns, words
from trisk.llm.text_groups import near_copy_groups, sketch

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# A line is boilerplate when more than this percentage of its host's different texts hold it,
# and more than this many. Near copies are not different.
MAX_PERCENT_WITH_LINE = 0.5
MIN_TEXTS_WITH_LINE = 5
# A document is depleted when boilerplate lines hold more than this percentage of its words.
MAX_BOILERPLATE_PERCENT = 80

# Words covered by three-word windows that occur at least twice in `_words`.
# Most texts repeat no window, which their distinct hashes show. Otherwise windows are
# sorted by hash, so that equal ones become neighbours. Their positions, sorted again,
# tell how many words each window adds to those already covered.
# `transform(array(x), name -> ...)[0]` gives the value x a name, so it is computed once.
REPEATED_WORDS = """
CASE WHEN size(_words) < 4 THEN 0L ELSE
transform(array(transform(_words, w -> xxhash64(w))), h ->
  transform(array(transform(sequence(0, size(h) - 3), i -> xxhash64(h[i], h[i + 1], h[i + 2]))), v ->
    CASE WHEN size(array_distinct(v)) = size(v) THEN 0L ELSE
    transform(array(sort_array(transform(v, (x, i) -> struct(x AS hash, i AS at)))), s ->
      aggregate(
        sort_array(transform(
          filter(s, (x, i) -> get(s, i - 1).hash <=> x.hash OR get(s, i + 1).hash <=> x.hash),
          x -> x.at)),
        named_struct('last', -3, 'covered', 0L),
        (a, at) -> named_struct('last', at, 'covered', a.covered + least(3, at - a.last)),
        a -> a.covered))[0] END)[0])[0]
END
"""


def count_characters(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("bigint")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts and ``base_failed`` to every document.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows found twice or more).
    ``base_failed`` marks documents with too few words or too many repeated
    ones. A null text counts as empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda x: F.length(F.translate(x, SPACE, "")) > 0)
    counted = with_columns(docs, {"_words": words(content)})
    counted = with_columns(counted, {
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.translate(content, SPACE, "")).cast("bigint"),
        "n_symbols": count_characters(content, SYMBOLS),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        "n_repeat_words": F.expr(REPEATED_WORDS).cast("bigint"),
    }).drop("_words")
    return with_columns(counted, {"base_failed": (
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))})


def line_words(line: Column) -> Column:
    """The words of a line without letter case."""
    return words(F.lower(line))


def line_key(found: Column) -> Column:
    """Hash of a line without spaces and letter case, from its :func:`line_words`."""
    return F.xxhash64(F.array_join(found, ""))


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text",
                      max_share: float = MAX_PERCENT_WITH_LINE,
                      min_texts: int = MIN_TEXTS_WITH_LINE) -> DataFrame:
    """Per host and text: its share of boilerplate words and the hashes of those lines.

    Returns ``_host, _text, boilerplate_percent, boilerplate`` for texts
    with at least one boilerplate line. Copies and near copies of one text
    count once, so a page is no boilerplate merely because it was crawled often.
    The limit is a share of the host's texts, so it means the same for hosts of any size.
    """
    split = docs.select(
        F.xxhash64(F.col(host)).alias("_host"), F.xxhash64(F.col(text)).alias("_text"),
        F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), line_words).alias("_lines"))
    lines = F.transform(F.filter("_lines", lambda x: F.size(x) > 0),
                        lambda x: F.struct(line_key(x).alias("line"), F.size(x).alias("line_words")))
    # Each step reads the split lines through a generator, so that they are split only once.
    texts = stored(split.select("_host", "_text", F.explode(F.array("_lines")).alias("_lines"))
                   .select("_host", "_text", lines.alias("lines"), F.flatten("_lines").alias("_words"))
                   .select("_host", "_text", "lines", sketch("_words").alias("sketch"))
                   .dropDuplicates(["_host", "_text"]), "texts")
    groups = near_copy_groups(texts.select(F.col("_text").alias("node"), "sketch").dropDuplicates(["node"]))
    grouped = (texts.drop("sketch").join(groups.withColumnRenamed("node", "_text"), "_text", "left")
               .withColumn("_group", F.coalesce("component", "_text")))
    hosts = (grouped.where(F.size("lines") > 0).select("_host", "_group").distinct()
             .groupBy("_host").agg(F.count("*").alias("host_texts")))
    held = (grouped.select("_host", "_text", "_group", F.explode("lines").alias("l"))
            .groupBy("_host", "_text", "_group", "l.line").agg(F.max("l.line_words").alias("line_words")))
    common = (held.groupBy("_host", "line", "_group").agg(F.max("line_words").alias("line_words"))
              .groupBy("_host", "line")
              .agg(F.count("*").alias("texts"), F.max("line_words").alias("common_words"))
              .where(F.col("texts") > min_texts))
    common = (join_spread(common, hosts, "_host")
              .where(100 * F.col("texts") > max_share * F.col("host_texts")).drop("texts", "host_texts"))
    return (held.join(common, ["_host", "line"], "left")
            .groupBy("_host", "_text")
            .agg((100 * F.sum(F.coalesce("common_words", F.lit(0)))
                  / F.sum("line_words")).alias("boilerplate_percent"),
                 F.collect_set(F.when(F.col("common_words").isNotNull(), F.col("line"))).alias("boilerplate"))
            .where(F.size("boilerplate") > 0))


def apply_quality_rules(docs: DataFrame, host: str = "source", text: str = "text",
                        max_share: float = MAX_PERCENT_WITH_LINE,
                        min_texts: int = MIN_TEXTS_WITH_LINE,
                        max_percent: float = MAX_BOILERPLATE_PERCENT) -> DataFrame:
    """Judge every document and clean its text.

    Adds the columns of :func:`text_statistics`, ``kept`` (false when the base
    rules fail or boilerplate lines hold more than ``max_percent`` of the
    words) and ``clean_text`` (the text without boilerplate lines). Repeated
    rows get the same verdict; documents without host form one host.
    """
    measured = with_columns(text_statistics(docs, text), {
        "_host": F.xxhash64(F.col(host)), "_text": F.xxhash64(F.col(text))})
    joined = measured.join(boilerplate_lines(docs, host, text, max_share, min_texts),
                           ["_host", "_text"], "left")
    remaining = F.array_join(F.filter(
        F.split(F.col(text), "\n"),
        lambda x: ~F.array_contains(F.col("boilerplate"), line_key(line_words(x)))), "\n")
    return with_columns(joined, {
        "kept": ~F.col("base_failed")
        & (F.coalesce("boilerplate_percent", F.lit(0.0)) <= max_percent),
        "clean_text": F.when(F.col("boilerplate").isNull(), F.col(text)).otherwise(remaining),
    }).drop("_host", "_text", "boilerplate", "boilerplate_percent")
