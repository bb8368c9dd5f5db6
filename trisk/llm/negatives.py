"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products of integer vectors. Rows are sorted by length and cut
into buckets of similar length. For each anchor and bucket, the score that is
needed bounds the angle between the two vectors, and with it the values that a
row may have in the anchor's largest coordinates. The bucket's sorted
coordinate lists give the rows within each range; those in all of them are
scored exactly. Anchors are taken in blocks of bounded size, and each block
goes to all tasks, so rows never move between tasks for a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisk.llm.common import stored

# Components become whole numbers of this fraction.
SCALE = 256
POSITIVES, NEGATIVES = 5, 5
# A negative scores at least this percentage of its positive, and at most as much.
MIN_PERCENT = 80
# Anchors per pass over the rows, and the coordinates that narrow a search.
ANCHORS, FOCUS = 8192, 4
# Rounding may widen the range of a coordinate, but never narrow it.
SLACK = 1e-6

FOUND = "anchor_id bigint, positive_id bigint, id bigint, score bigint"


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` with whole components, without rows that lack a part.

    Rows with a null id, label or vector, or a null or non-finite component, are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                    F.transform(x, lambda v: F.floor(v * scale)).alias("vector")))


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector. Shorter vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    table = np.zeros((len(vectors), max(1, sizes.max(initial=0))), np.int64)
    table[np.arange(table.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return table


class Bucket:
    """Rows of similar length, with a sorted list of each coordinate that is asked for."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.longest = lengths.max()
        self.shares = vectors / np.maximum(lengths, 1)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @cached_property
    def exact_as_float(self) -> np.ndarray:
        return self.vectors.astype(np.float64)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Rows whose score may be ``least`` or more, by the ranges of the anchor's largest coordinates."""
        length = np.sqrt((anchor.astype(np.float64) ** 2).sum())
        if least <= 0:
            return np.arange(len(self.ids))
        cosine = least / max(length * self.longest, 1)
        if cosine > 1 + SLACK or not length:
            return np.empty(0, np.int64)
        angle, share = np.arccos(min(cosine, 1)), anchor / length
        focus = np.argsort(-np.abs(share))[:FOCUS]
        turn = np.arccos(np.clip(share[focus], -1, 1))
        low = np.cos(np.minimum(turn + angle, np.pi)) - SLACK
        high = np.cos(np.maximum(turn - angle, 0)) + SLACK
        ranges = []
        for f, a, b in zip(focus.tolist(), low, high):
            if f not in self.lists:
                order = np.argsort(self.shares[:, f], kind="stable")
                self.lists[f] = order, self.shares[order, f]
            order, values = self.lists[f]
            ranges.append((np.searchsorted(values, a), np.searchsorted(values, b, "right"), order))
        start, end, order = min(ranges, key=lambda r: r[1] - r[0])
        rows = order[start:end]
        near = self.shares[np.ix_(rows, focus)]
        return rows[((near >= low) & (near <= high)).all(axis=1)]

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products; floating point serves where it is exact."""
        if np.abs(anchor).sum() * max(1.0, self.longest) < 2 ** 53:
            return (self.exact_as_float[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ anchor


def _buckets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Bucket]:
    """Batches come in order of length, so each is a bucket."""
    for batch in batches:
        if len(batch):
            vectors = matrix(batch.column("vector"))
            wide = np.zeros((len(batch), max(width, vectors.shape[1])), np.int64)
            wide[:, :vectors.shape[1]] = vectors
            yield Bucket(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), wide)


def best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores; smaller ids first among equal ones."""
    if len(scores) > 4 * n:
        cut = np.partition(scores, -n)[-n]
        near = np.flatnonzero(scores >= cut)
        return near[np.lexsort((ids[near], -scores[near]))[:n]]
    return np.lexsort((ids, -scores))[:n]


def _search(batches: Iterator[pa.RecordBatch], anchors: list[tuple], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Best rows of each anchor within one task.

    An anchor is ``(id, label, vector, targets)``. Without targets, the best
    rows of its own label are sought. With targets ``(positive_id, score)``, the
    best ones of other labels are sought below each target.
    """
    width = max((len(a[2]) for a in anchors), default=1)
    vectors = [np.pad(np.array(a[2], np.int64), (0, width - len(a[2]))) for a in anchors]
    # Per anchor and target: ids and scores found so far, the best first.
    kept: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for bucket in _buckets(batches, width):
        for at, (anchor_id, label, _, targets) in enumerate(anchors):
            anchor = np.pad(vectors[at], (0, bucket.vectors.shape[1] - width))
            goals = [(i, -(-percent * score // 100), score) for i, (_, score) in enumerate(targets or [])
                     if score >= 0] if targets is not None else [(0, None, None)]
            least = []
            for i, low, _ in goals:
                ids, scores = kept.get((at, i), ((), ()))
                full = scores[-1] if len(ids) == n else None
                least.append(max((x for x in (low, full) if x is not None), default=-np.inf))
            if not goals:
                continue
            rows = bucket.candidates(anchor, min(least))
            rows = rows[(bucket.labels[rows] == label) == (targets is None)]
            rows = rows[bucket.ids[rows] != anchor_id] if targets is None else rows
            if not len(rows):
                continue
            scores, ids = bucket.scores(rows, anchor), bucket.ids[rows]
            for (i, low, high), bar in zip(goals, least):
                fits = scores >= bar if high is None else (scores >= bar) & (scores <= high)
                if fits.any():
                    old = kept.get((at, i), (np.empty(0, np.int64), np.empty(0, np.int64)))
                    all_ids, all_scores = np.append(old[0], ids[fits]), np.append(old[1], scores[fits])
                    first = best(all_ids, all_scores, n)
                    kept[at, i] = all_ids[first], all_scores[first]
    found = [(anchors[at][0], anchors[at][3][i][0] if anchors[at][3] else None, *pair)
             for (at, i), (ids, scores) in kept.items() for pair in zip(ids.tolist(), scores.tolist())]
    columns = list(zip(*found)) or [[]] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                     names=["anchor_id", "positive_id", "id", "score"])


def _ranked(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   min_percent: int = MIN_PERCENT, block: int = ANCHORS) -> DataFrame:
    """For each anchor and positive, the first ``negatives`` rows of another label that score just below it.

    ``rows`` holds ``vec_id, label, embedding``; other columns are ignored, and
    rows that lack a part are left out (:func:`whole_vectors`). ``is_anchor`` is a
    condition on ``vec_id`` or ``label``. An anchor's positives are its highest scoring
    ``positives`` other rows of the same label. A negative scores at least
    ``min_percent`` percent of the positive and at most as much. Of equal
    scores the smaller id comes first. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``. Ids tell rows apart; of anchors
    that share one, any is used.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    vectors = whole_vectors(rows).withColumn("length", length)
    # In order of length, long ones first, so that high scores are met early.
    vectors = stored(vectors.repartitionByRange(F.desc("length"), "vec_id")
                     .sortWithinPartitions(F.desc("length"), "vec_id").drop("length"), "vectors")
    anchors = vectors.where(is_anchor).dropDuplicates(["vec_id"])
    blocks = max(1, -(-anchors.count() * 5 // (4 * block)))
    anchors = stored(anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "anchors")
    results = []
    for number in sorted(r["block"] for r in anchors.select("block").distinct().collect()):
        # A block has about `block` anchors, whatever the size of the table.
        some = [(r["vec_id"], r["label"], r["vector"], None) for r in anchors.where(F.col("block") == number).collect()]
        near = vectors.mapInArrow(partial(_search, anchors=some, n=positives, percent=min_percent), FOUND)
        pairs = _ranked(near, ["anchor_id"], positives).groupBy("anchor_id").agg(
            F.collect_list(F.struct("id", "score")).alias("targets")).collect()
        targets = {r["anchor_id"]: [tuple(t) for t in r["targets"]] for r in pairs}
        aimed = [(i, label, vector, targets[i]) for i, label, vector, _ in some if i in targets]
        hard = vectors.mapInArrow(partial(_search, anchors=aimed, n=negatives, percent=min_percent), FOUND)
        scores = vectors.sparkSession.createDataFrame(
            [(i, *t) for i, found in targets.items() for t in found],
            "anchor_id bigint, positive_id bigint, positive_score bigint")
        results.append(stored(_ranked(hard, ["anchor_id", "positive_id"], negatives)
                              .join(F.broadcast(scores), ["anchor_id", "positive_id"])
                              .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                                      F.col("id").alias("negative_id"), "positive_score",
                                      F.col("score").alias("negative_score")), "negatives"))
    if not results:
        return vectors.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, "
                                                    "negative_id bigint, positive_score bigint, negative_score bigint")
    everything = results[0]
    for more in results[1:]:
        everything = everything.unionByName(more)
    return everything
