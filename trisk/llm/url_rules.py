"""URL filter: fixed host and path rules, and rules mined from labelled URLs.

A URL becomes a set of tokens. FP-growth finds token combinations that are
frequent among bad URLs, and those that are rare enough among good ones
become rules. An inverted index on each rule's rarest token finds
the rules that a URL may match.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisk.llm.common import join_spread, stored, with_columns

# (verdict, host, path): holds for the host and its subdomains, and paths that start so.
FIXED_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

# A mined rule must hold for this many bad URLs, however many are labelled.
MIN_URLS = 20
MIN_CONFIDENCE = 0.8
# Longer combinations are not considered as rules.
MAX_TOKENS = 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-case host; empty for a null url or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def fixed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fixed rule that fits, as ``struct(rule, verdict)``; null if none does."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels, their hyphenated words, and path segments that hold no digits."""
    labels = F.split(host, r"\.")
    parts = F.array_union(labels, F.split(host, r"[.-]"))
    segments = F.filter(F.split(path, "/"), lambda s: (s != "") & ~s.rlike("[0-9]"))
    return F.array_distinct(F.concat(
        F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit("host="), x)),
        F.transform(segments, lambda x: F.concat(F.lit("path="), x))))


def mine_rules(labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = MIN_CONFIDENCE,
               max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Token combinations that mean a bad URL: ``key, tokens, confidence``.

    ``labelled`` holds ``url`` and the boolean ``bad``; rows with a null in
    either are left out. ``key`` is the rarest token of a rule. FP-growth looks for
    combinations in the bad URLs only, among tokens that are frequent there and
    no rule by themselves. Their confidence is then counted over all labelled URLs.
    """
    sets = stored(labelled.where("url IS NOT NULL AND bad IS NOT NULL")
                  .select(url_tokens(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens"), "bad")
                  .groupBy("tokens").agg(F.count("*").alias("urls"), F.count_if("bad").alias("bad_urls")), "url_sets")
    confidence = F.col("bad_urls") / F.col("urls")
    counts = F.sum("urls").alias("urls"), F.sum("bad_urls").alias("bad_urls")
    tokens = stored(sets.select(F.explode("tokens").alias("token"), "urls", "bad_urls").groupBy("token").agg(*counts)
                    .where(F.col("bad_urls") >= min_urls).withColumn("confidence", confidence), "url_tokens")
    single = tokens.where(F.col("confidence") >= min_confidence).select(
        F.col("token").alias("key"), F.array("token").alias("tokens"), "confidence")
    mixed = tokens.where(F.col("confidence") < min_confidence).select("token", F.col("urls").alias("freq"))

    # A set that is in `min_urls` bad URLs is frequent, however many more there are, so it needs no more copies.
    bad_sets = sets.where("bad_urls > 0").select("tokens", "bad_urls", F.explode("tokens").alias("token"))
    baskets = stored(join_spread(bad_sets, mixed, "token").where("freq IS NOT NULL")
                     .groupBy("tokens", "bad_urls").agg(F.sort_array(F.collect_list("token")).alias("items"))
                     .where(F.size("items") > 1)
                     .groupBy("items").agg(F.least(F.sum("bad_urls"), F.lit(min_urls)).alias("copies")), "url_baskets")
    total = baskets.agg(F.sum("copies")).first()[0] or 1
    # Half a URL less, so that rounding cannot raise the limit.
    model = FPGrowth(minSupport=min(1.0, (min_urls - 0.5) / total)).fit(
        baskets.select("items", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    found = model.freqItemsets.where(F.size("items").between(2, max_tokens)).select(F.col("items").alias("needed"))
    candidates = stored(found.withColumn("token", F.explode("needed")).join(mixed, "token")
                        .groupBy("needed").agg(F.min_by("token", "freq").alias("key")), "url_candidates")
    combined = (holding(sets, candidates).groupBy("key", "needed").agg(*counts)
                .select("key", F.col("needed").alias("tokens"), confidence.alias("confidence"))
                .where(F.col("confidence") >= min_confidence))
    return single.unionByName(combined)


def holding(token_sets: DataFrame, combinations: DataFrame) -> DataFrame:
    """Every token set with each of the ``combinations`` (``key, needed``) that it holds, found by the key."""
    return (token_sets.withColumn("key", F.explode("tokens")).join(combinations, "key")
            .where(F.size(F.array_except("needed", "tokens")) == 0))


def matching_sets(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``tokens`` of each distinct token set that holds all tokens of some rule."""
    return holding(token_sets, rules.select("key", F.col("tokens").alias("needed"))).select("tokens").distinct()


def judge_urls(pages: DataFrame, labelled: DataFrame, url: str = "url",
               fixed: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The longest fixed rule decides. Where none fits, ``rule`` is null and the
    page is blocked if a mined rule matches, otherwise allowed. Pages that
    share their tokens are looked up once.
    """
    parts = with_columns(pages, {"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    parts = with_columns(parts, {
        "_fixed": fixed_rule(F.col("host"), F.col("path"), FIXED_RULES if fixed is None else fixed),
        "_tokens": url_tokens(F.col("host"), F.col("path"))})
    open_sets = parts.where("_fixed IS NULL").select(F.col("_tokens").alias("tokens")).distinct()
    bad = (matching_sets(open_sets, mine_rules(labelled))
           .select(F.col("tokens").alias("_tokens"), F.lit("block").alias("_mined")))
    return with_columns(join_spread(parts, bad, "_tokens"), {
        "rule": F.col("_fixed.rule"),
        "verdict": F.coalesce("_fixed.verdict", "_mined", F.lit("allow")),
    }).drop("_fixed", "_tokens", "_mined")
