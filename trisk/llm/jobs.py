"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.

Every job takes ``(spark, root)`` and returns one row per document (or page,
or conversation), with the decision and the figures behind it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisk.llm.chat import render_conversations
from trisk.llm.decontamination import find_passages
from trisk.llm.jaccard import near_duplicates
from trisk.llm.line_quality import apply_quality_rules
from trisk.llm.mixing import mix, text_size
from trisk.llm.pieces import decode_ids, encode_texts
from trisk.llm.quality_model import score_quality, train_quality_model
from trisk.llm.secret_scan import scan_versions, span_list
from trisk.llm.sharding import assign_shards
from trisk.llm.toxicity import score_toxicity, train_toxicity_model
from trisk.llm.url_rules import judge_urls, path_of
from trisk.runtime import job_dir
from trisk.sources.tables import read_table

QUALITY_THRESHOLD, TOXIC_THRESHOLD = 0.3, 0.5
SHARDS = 8


def held_out(doc_id: Column) -> Column:
    """One fifth of all documents, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _scored(df: DataFrame, threshold: float) -> DataFrame:
    return df.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                     (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a model of its passages."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = (read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").alias("label")))
    return _scored(score_quality(docs, train_quality_model(docs, labels)), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from confirmed toxic and unlabelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = train_toxicity_model(docs.where(~held_out(F.col("doc_id"))), labels.where("toxic = 1"), prior)
    return _scored(score_toxicity(docs, model), TOXIC_THRESHOLD)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", text_size(F.col("text")).alias("size"))
    return mix(docs, ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by fixed and mined URL rules.

    A page's path ends in the number of the document extracted from it, whose
    quality label serves to mine rules.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    labels = read_table(spark, root, "labels").select(
        F.col("doc_id").alias("document"), (F.col("quality") == 0).alias("bad"))
    document = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    labelled = pages.select("url", document.try_cast("bigint").alias("document"))
    return judge_urls(pages, labelled.join(labels, "document")).select(
        "page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside benchmark passages and the items they come from."""
    found = find_passages(read_table(spark, root, "documents").select("doc_id", "text"),
                          read_table(spark, root, "benchmark").select("item_id", "text"), keep_text=False)
    n_hit = F.aggregate(F.arrays_zip("hit_starts", "hit_ends"), F.lit(0).cast("bigint"),
                        lambda total, s: total + s["hit_ends"] - s["hit_starts"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicate texts that every document belongs to."""
    return near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def shard_layout(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with equal row counts."""
    content = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(content) + 1).cast("bigint").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, SHARDS, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of the logged conversations, one per longest snapshot."""
    return render_conversations(read_table(spark, root, "conversations"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Positions of credentials in every document; texts scanned in an earlier run are not read again."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = scan_versions(docs, job_dir(spark, "secret_ledger", root))
    count = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), span_list().alias("spans")).select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(F.col("spans").cast("binary"), 256).alias("base_sha256"), "spans")


def piece_ids(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of the text they decode to.

    The model is a file in the folder that TOKENIZER_DIR names, unless another is given.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, model_file).select("doc_id", "ids")
    return decode_ids(encoded, model_file).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
