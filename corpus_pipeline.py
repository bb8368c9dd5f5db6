"""Prepare a training corpus from raw documents, in stages that each build on the one before.

``STAGES`` lists the stages by name. Each takes the session, the documents
kept so far and the folder of input tables, and returns documents. Columns
beside ``doc_id, text, source, n_chars`` are passed on as they are, whatever their
names, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisk.llm.common import packed, stored, unpacked, with_columns
from trisk.llm.decontamination import without_passages
from trisk.llm.jaccard import without_near_duplicates
from trisk.llm.jobs import SHARDS
from trisk.llm.line_quality import apply_quality_rules
from trisk.llm.mixing import mixed_documents
from trisk.llm.sharding import assign_shards
from trisk.sources.tables import read_table


def apply_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others.

    Null and empty texts have too few words and go. Documents without source form one source.
    """
    kept = apply_quality_rules(packed(docs, "source", "text")).where("kept")
    cleaned = unpacked(with_columns(kept, {"text": F.col("clean_text")}), docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; those without words all stay."""
    return without_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_passages(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents of each source up to its target; some are taken twice, those without words never."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Shuffle the corpus into shards; adds ``shard`` and ``slot``."""
    return assign_shards(docs, SHARDS, docs.columns)


STAGES = [
    ("quality rules", apply_rules),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage is written and read again."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "corpus")
    return STAGES[-1][1](spark, docs, root)
