"""Scan every version of a text for credentials, each distinct content once.

A ledger keeps the findings of every content (by SHA-256) and rule version.
A run scans only contents that the ledger lacks, and then joins the findings
back to all documents that hold them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisk.llm.common import join_spread, stored, with_columns
from trisk.runtime import finished_folders, mark_finished

RULES_VERSION = "1"
KINDS = ("assign", "access", "hex")
# Words that begin an assignment of a credential; `key` covers api_key and apikey.
HINTS = ("password", "passwd", "secret", "token", "key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_SECRET, MIN_ACCESS = 6, 20

FINDINGS = {"kinds": "array<string>", "starts": "array<int>", "ends": "array<int>"}
LEDGER = "blob string, rules string, " + ", ".join(f"{name} {kind}" for name, kind in FINDINGS.items())


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of every finding, in order; positions count code points."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text)
                  if len(m[2]) >= MIN_SECRET]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)
                  if m.end() - m.start() >= MIN_ACCESS]
    # Runs of hex digits are matched whole, so short ones need no match of their own.
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([
            batch.column("blob"),
            pa.array([RULES_VERSION] * len(found), pa.string()),
            pa.array([[KINDS[k] for _, k, _ in f] for f in found], pa.list_(pa.string())),
            pa.array([[s for s, _, _ in f] for f in found], pa.list_(pa.int32())),
            pa.array([[e for _, _, e in f] for f in found], pa.list_(pa.int32())),
        ], names=["blob", "rules", "kinds", "starts", "ends"])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Findings per content under the current rules, from all finished runs; none before the first."""
    runs = finished_folders(spark, f"{ledger}/run-*")
    rows = spark.read.schema(LEDGER).parquet(*runs) if runs else spark.createDataFrame([], LEDGER)
    return rows.where(F.col("rules") == RULES_VERSION)


def scan_unseen(texts: DataFrame, ledger: str) -> None:
    """Scan the contents of ``texts`` (``blob, text``) that the ledger lacks, each once, and add them to it."""
    spark = texts.sparkSession
    known = read_ledger(spark, ledger).select("blob")
    if not known.isEmpty():
        # Only hashes are compared, so texts that were scanned before are not shuffled.
        unseen = stored(texts.select("blob").distinct().join(known, "blob", "left_anti"), "unseen_blobs")
        if unseen.isEmpty():
            return
        texts = texts.join(unseen, "blob", "left_semi")
    run = f"{ledger}/run-{uuid.uuid4().hex}"
    texts.groupBy("blob").agg(F.first("text").alias("text")).mapInArrow(_scan, LEDGER).write.parquet(run)
    mark_finished(spark, run)


def scan_versions(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Add ``blob`` and the findings ``kinds, starts, ends`` to every document.

    ``ledger`` is a folder that the cluster shares. Each run adds a folder of its own,
    which counts once it is complete. So a run that stops halfway leaves no
    findings, and runs at the same time do not disturb each other; they may
    scan a content twice. A null text counts as empty. The text column is dropped from the result.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    blob = F.sha2(content.cast("binary"), 256)
    scan_unseen(docs.select(blob.alias("blob"), content.alias("text")), ledger)
    findings = (read_ledger(spark, ledger).drop("rules").where(F.size("kinds") > 0)
                .dropDuplicates(["blob"]))
    # One content may be in very many documents, but few contents have findings.
    named = with_columns(docs, {"blob": blob}).drop(text, *FINDINGS)
    return with_columns(join_spread(named, findings, "blob"), {
        c: F.coalesce(F.col(c), F.array().cast(kind)) for c, kind in FINDINGS.items()})


def span_list() -> Column:
    """The findings of :func:`scan_versions` as ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(
        F.arrays_zip("kinds", "starts", "ends"),
        lambda x: F.concat_ws(":", x["kinds"], x["starts"], x["ends"])), ",")
