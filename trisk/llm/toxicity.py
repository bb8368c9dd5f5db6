"""Toxicity classifier trained from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic documents too, so it cannot serve as the negative
class. The non-negative positive-unlabelled risk subtracts their expected
share: ``prior * loss(toxic as toxic) + max(0, loss(unlabelled as clean) -
prior * loss(toxic as clean))``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisk.llm.common import with_columns
from trisk.llm.fingerprints import FOLD_ALNUM, window_hashes
from trisk.llm.training import Adam, sigmoid, spread_sample

# Documents used for training.
MAX_TOXIC, MAX_UNLABELLED = 3000, 8000
# Hashed features. Those kept are over-represented in toxic texts by the factor MIN_LIFT
# and by MIN_DEVIATIONS standard deviations of a chance count.
SPACE, MAX_FEATURES, MIN_LIFT, MIN_DEVIATIONS = 1 << 22, 4000, 5.0, 5.0
STEPS, RATE, DECAY = 300, 0.05, 1e-4
PREFIXES = (4, 5)


def features(text: bytes | None) -> np.ndarray:
    """Hashed distinct words of a text and their first bytes, which word families share."""
    words = list({*(text or b"").translate(FOLD_ALNUM).split()})
    if not words:
        return np.empty(0, np.int32)
    hashes = [window_hashes(words, 1)]
    for size in PREFIXES:
        starts = list({w[:size] for w in words if len(w) > size})
        hashes.append(window_hashes(starts, 1) * np.uint64(2 * size + 1))
    return np.unique(np.concatenate(hashes) % np.uint64(SPACE)).astype(np.int32)


class ToxicityModel:
    """Linear model over the presence of features, trained by the non-negative risk."""

    def __init__(self, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float):
        def counts(texts: list[np.ndarray]) -> np.ndarray:
            return np.bincount(np.concatenate([np.empty(0, np.int64), *texts]).astype(np.int64), minlength=SPACE)

        in_toxic, in_any = counts(toxic), counts(unlabelled)
        share = in_toxic / max(1, len(toxic))
        usual = in_any / max(1, len(unlabelled))
        lift = share / (usual + 0.5 / (len(unlabelled) + 1))
        chance = usual * len(toxic)
        known = np.flatnonzero((lift >= MIN_LIFT)
                               & (in_toxic - chance >= MIN_DEVIATIONS * np.sqrt(chance + 0.5)))
        known = np.sort(known[np.argsort(-share[known] * np.log(lift[known]), kind="stable")][:MAX_FEATURES])
        self.known = known.astype(np.int32)
        self.parameters = {"weights": np.zeros(len(known)), "bias": np.array([np.log(prior / (1 - prior))])}
        if not len(known) or not unlabelled:
            return
        positive, rest = self._sparse(toxic), self._sparse(unlabelled)
        adam = Adam(self.parameters, RATE)
        for _ in range(STEPS):
            p, u = self._logits(*positive), self._logits(*rest)
            # Logistic losses of calling a text clean, and their slopes.
            clean_p, clean_u = np.logaddexp(0, p).mean(), np.logaddexp(0, u).mean()
            as_toxic = self._slope(positive, -sigmoid(-p) * prior / len(p))
            as_clean = [a - b for a, b in zip(self._slope(rest, sigmoid(u) / len(u)),
                                              self._slope(positive, sigmoid(p) * prior / len(p)))]
            if clean_u - prior * clean_p >= 0:
                slope = [a + b for a, b in zip(as_toxic, as_clean)]
            else:
                # The estimate fell below zero, which only overfitting does: step back.
                slope = [-b for b in as_clean]
            adam.step({"weights": slope[0] + DECAY * self.parameters["weights"], "bias": slope[1]})

    def _sparse(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        """Numbers of the known features in each text, and the text of each."""
        found, owner = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i, text in enumerate(texts):
            at = np.minimum(np.searchsorted(self.known, text), max(0, len(self.known) - 1))
            hit = at[self.known[at] == text] if len(self.known) else at[:0]
            found.append(hit)
            owner.append(np.full(len(hit), i))
        return np.concatenate(found), np.concatenate(owner), len(texts)

    def _logits(self, found: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        return np.bincount(owner, self.parameters["weights"][found], texts) + self.parameters["bias"]

    def _slope(self, rows: tuple[np.ndarray, np.ndarray, int], out: np.ndarray) -> list[np.ndarray]:
        found, owner, _ = rows
        return [np.bincount(found, out[owner], len(self.known)), np.array([out.sum()])]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        return sigmoid(self._logits(*self._sparse(texts)))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t.as_py()).tobytes() for t in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.binary())],
                                         names=["toxic", "features"])


def train_toxicity_model(docs: DataFrame, toxic: DataFrame, prior: float,
                         most_toxic: int = MAX_TOXIC, most_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Train on bounded samples of ``docs`` (``doc_id, text``).

    ``toxic`` holds the ``doc_id`` of confirmed toxic documents. The unlabelled
    sample is drawn from all documents. ``prior`` is the expected share of
    toxic documents among them.
    """
    chosen = (spread_sample(toxic.select("doc_id").where("doc_id IS NOT NULL"), most_toxic)
              .withColumn("toxic", F.lit(True))
              .unionByName(spread_sample(docs.select("doc_id").where("doc_id IS NOT NULL"), most_unlabelled)
                           .withColumn("toxic", F.lit(False))))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
            .mapInArrow(_featured, "toxic boolean, features binary").collect())
    rows.sort(key=lambda r: (r["toxic"], bytes(r["features"])))
    sets = {kind: [np.frombuffer(r["features"], np.int32) for r in rows if r["toxic"] == kind]
            for kind in (True, False)}
    return ToxicityModel(sets[True], sets[False], min(max(prior, 0.001), 0.999))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every document and drop its text. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    marked = with_columns(docs, {"score": F.lit(0.0)})
    kept = [c for c in marked.columns if c != text]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score([features(t.as_py()) for t in batch.column(text).cast(pa.binary())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(scores) if c == "score" else batch.column(c) for c in kept], names=kept)

    return marked.mapInArrow(score, marked.select(*[F.col(f"`{c}`") for c in kept]).schema)
