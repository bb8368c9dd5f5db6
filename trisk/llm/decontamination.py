"""Find benchmark passages in training texts through a broadcast set of word windows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisk.llm.common import packed, stored, unpacked, with_columns
from trisk.llm.fingerprints import FOLD_ALNUM, window_hashes

WINDOW = 10
# A document is dropped for a passage of at least this many words.
MIN_LEAK = 5
# Benchmark text that one broadcast may hold; a larger benchmark is scanned in several passes.
MAX_BROADCAST_BYTES = 32_000_000

HITS = ("n_words", "hit_starts", "hit_ends", "hit_items")


def item_words(text: str | bytes | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    raw = text.encode() if isinstance(text, str) else text or b""
    return raw.translate(FOLD_ALNUM).split()


class WindowSet:
    """All word windows of some benchmark items, by window length.

    A window is kept as its hash, its item and its place in the item's text,
    which takes 16 bytes. So the set is up to about four times as large as the texts.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.items = [item for item, _ in items]
        self.texts = [b" ".join(item_words(text)) for _, text in items]
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for number, text in enumerate(self.texts):
            words = text.split()
            if not words:
                continue
            size = min(window, len(words))
            hashes = window_hashes(words, size)
            starts = np.concatenate(([0], np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1))
            found.setdefault(size, []).append((
                hashes, np.full(len(hashes), number, np.int32), starts[:len(hashes)].astype(np.int32)))
        self.windows = {}
        for size, parts in found.items():
            hashes, owners, starts = map(np.concatenate, zip(*parts))
            order = np.argsort(hashes, kind="stable")
            self.windows[size] = hashes[order], owners[order], starts[order]

    def search(self, words: list[bytes]) -> tuple[list[int], list[int], set]:
        """Word spans covered by windows of the set, and the items they belong to."""
        covered, items = np.zeros(len(words) + 1, np.int32), set()
        for size, (known, owners, starts) in self.windows.items():
            hashes = window_hashes(words, size)
            if not len(hashes):
                continue
            first = np.searchsorted(known, hashes)
            hits = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == hashes)
            last = np.searchsorted(known, hashes[hits], side="right")
            for i, begin, end in zip(hits.tolist(), first[hits].tolist(), last.tolist()):
                phrase = b" ".join(words[i:i + size])
                # Equal hashes are only a hint; the words decide.
                found = {owner for owner, at in zip(owners[begin:end].tolist(), starts[begin:end].tolist())
                         if self.texts[owner][at:at + len(phrase) + 1].rstrip(b" ") == phrase}
                if found:
                    items.update(self.items[owner] for owner in found)
                    covered[i] += 1
                    covered[i + size] -= 1
        edges = np.diff(np.concatenate(([0], np.cumsum(covered)[:-1] > 0, [0])).astype(np.int8))
        return np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), items


def _union(starts: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
    spans: list[list[int]] = []
    for s, e in sorted(zip(starts, ends)):
        if spans and s <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], e)
        else:
            spans.append([s, e])
    return [s for s, _ in spans], [e for _, e in spans]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  keep_text: bool = True, window: int = WINDOW,
                  max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Add ``n_words``, ``hit_starts``, ``hit_ends`` and ``hit_items`` to every document.

    The hits are disjoint spans of word numbers (end exclusive) inside
    occurrences of ``window`` consecutive words of an item, or of a whole
    shorter item. ``hit_items`` are the sorted ids as text. Texts are
    compared by their lower-case words; a null text has none, and a null item
    id marks words but is not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / max_bytes))
    found = with_columns(docs, {
        "n_words": F.lit(0).cast("bigint"), "hit_starts": F.array().cast("array<int>"),
        "hit_ends": F.array().cast("array<int>"), "hit_items": F.array().cast("array<string>")})
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        known = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in rows], window))
        kept = [c for c in found.columns if keep_text or part < passes - 1 or c != text]
        schema = found.select(*[F.col(f"`{c}`") for c in kept]).schema

        def scan(batches: Iterator[pa.RecordBatch], known=known, kept=kept) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                new = {c: [] for c in HITS}
                old = [batch.column(c).to_pylist() for c in HITS[1:]]
                texts = batch.column(text).cast(pa.binary())
                for value, starts, ends, listed in zip(texts, *old):
                    words = item_words(value.as_py())
                    s, e, owners = known.value.search(words)
                    s, e = _union(starts + s, ends + e)
                    for column, result in zip(HITS, (len(words), s, e, sorted(
                            {*listed, *(o for o in owners if o is not None)}))):
                        new[column].append(result)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[c], batch.schema.field(c).type) if c in new else batch.column(c)
                     for c in kept], names=kept)

        found = found.mapInArrow(scan, schema)
        if part < passes - 1:
            # A pass is finished before the next one starts, so executors hold one set of windows at a time.
            found = stored(found, "passages")
            known.destroy()
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                     min_words: int = MIN_LEAK) -> DataFrame:
    """The documents that hold no passage of a benchmark item, unchanged.

    A passage has ``min_words`` words or more. Shorter items occur in ordinary
    texts, so they give no reason to drop a document. Texts without words stay, and an empty
    benchmark drops nothing. All columns are returned, whatever their names.
    """
    found = find_passages(packed(docs, text), benchmark, text)
    leaks = F.exists(F.arrays_zip("hit_starts", "hit_ends"), lambda s: s["hit_ends"] - s["hit_starts"] >= min_words)
    return unpacked(found.where(~leaks), docs.columns)
