"""Quality classifier: attention over the passages of a document.

A document is a bag of passages and only the bag has a label. A small network
encodes every passage, gated attention learns which passages matter, and the
weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisk.llm.common import with_columns
from trisk.llm.fingerprints import SPACES, window_hashes
from trisk.llm.training import Adam, sigmoid, spread_sample

PASSAGE = 64
# Labelled documents used for training.
MAX_LABELLED = 2500
HIDDEN, STEPS, RATE, DECAY, SEED = 16, 250, 0.02, 1e-4, 5

# Classes of characters whose shares describe a passage; other ones form the last class.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
           b"#*$%&|<>", b".,;:", b"!?", bytes(range(128, 256)), b" "]
_CLASS = np.full(256, len(CLASSES), np.int64)
for _number, _members in enumerate(CLASSES):
    _CLASS[list(_members)] = _number
FEATURES = len(CLASSES) + 6


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Marks hashes that occur more than once."""
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[which] > 1


def encode_passages(text: bytes | None) -> np.ndarray:
    """One row of features per passage of 64 words; an empty text has one row of zeros."""
    words = (text or b"").translate(SPACES).split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    starts = np.arange(0, len(words), PASSAGE)
    size = np.diff(np.append(starts, len(words)))
    length = np.fromiter(map(len, words), np.int64, len(words))
    joined = np.frombuffer(b" ".join(words), np.uint8)
    letters = np.add.reduceat(length + 1, starts)
    letters[-1] -= 1
    passage = np.repeat(np.arange(len(starts)), letters)
    width = len(CLASSES) + 1
    shares = np.bincount(passage * width + _CLASS[joined], minlength=len(starts) * width)
    shares = shares.reshape(-1, width) / letters[:, None]
    said = window_hashes(words, 1)
    again = np.zeros(len(words))
    again[:max(0, len(words) - 2)] = _repeated(window_hashes(words, 3))
    same = np.concatenate(([0.0], said[1:] == said[:-1]))
    alike = _repeated(said + np.repeat(np.arange(len(starts)), size).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    per_word = [np.add.reduceat(v.astype(float), starts) / size for v in (length, again, same, alike)]
    document = np.full(len(starts), np.log1p(len(words)))
    return np.column_stack([shares, *per_word, document]).astype(np.float32)


class AttentionModel:
    """Gated attention over passages, trained by gradient descent on document labels."""

    def __init__(self, bags: list[np.ndarray], labels: np.ndarray):
        rows = np.concatenate(bags).astype(float) if bags else np.zeros((1, FEATURES))
        self.centre, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        rng = np.random.default_rng(SEED)
        self.weights = {
            "encode": rng.normal(0, 0.3, (FEATURES, HIDDEN)), "shift": np.zeros(HIDDEN),
            "what": rng.normal(0, 0.3, (HIDDEN, HIDDEN)), "gate": rng.normal(0, 0.3, (HIDDEN, HIDDEN)),
            "attend": rng.normal(0, 0.3, HIDDEN), "score": rng.normal(0, 0.3, HIDDEN),
            "bias": np.zeros(1)}
        if len(set(labels.tolist())) < 2:
            # Nothing to tell apart: every document gets the share of label 1.
            share = (labels.sum() + 1) / (len(labels) + 2)
            self.weights["score"][:] = 0
            self.weights["bias"][:] = np.log(share / (1 - share))
            return
        adam = Adam(self.weights, RATE)
        for _ in range(STEPS):
            adam.step(self._gradients(bags, labels))

    def _forward(self, bags: list[np.ndarray]) -> dict[str, np.ndarray]:
        w = self.weights
        size = np.array([len(b) for b in bags])
        start = np.concatenate(([0], np.cumsum(size)[:-1]))
        x = (np.concatenate(bags) - self.centre) / self.scale
        e = np.tanh(x @ w["encode"] + w["shift"])
        what, gate = np.tanh(e @ w["what"]), sigmoid(e @ w["gate"])
        s = (what * gate) @ w["attend"]
        s = np.exp(s - np.repeat(np.maximum.reduceat(s, start), size))
        a = s / np.repeat(np.add.reduceat(s, start), size)
        z = np.add.reduceat(a[:, None] * e, start)
        return {"size": size, "start": start, "x": x, "e": e, "what": what, "gate": gate, "a": a,
                "z": z, "p": sigmoid(z @ w["score"] + w["bias"])}

    def _gradients(self, bags: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(bags)
        out = (f["p"] - labels) / len(labels)
        dz = np.repeat(out[:, None] * w["score"], f["size"], axis=0)
        da = (dz * f["e"]).sum(axis=1)
        mean = np.add.reduceat(f["a"] * da, f["start"])
        ds = f["a"] * (da - np.repeat(mean, f["size"]))
        both = ds[:, None] * w["attend"]
        dwhat = both * f["gate"] * (1 - f["what"] ** 2)
        dgate = both * f["what"] * f["gate"] * (1 - f["gate"])
        de = f["a"][:, None] * dz + dwhat @ w["what"].T + dgate @ w["gate"].T
        de *= 1 - f["e"] ** 2
        found = {"encode": f["x"].T @ de, "shift": de.sum(axis=0), "what": f["e"].T @ dwhat,
                 "gate": f["e"].T @ dgate, "attend": (f["what"] * f["gate"]).T @ ds,
                 "score": f["z"].T @ out, "bias": np.array([out.sum()])}
        return {k: g + DECAY * w[k] for k, g in found.items()}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        return self._forward(bags)["p"]


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [encode_passages(t.as_py()).tobytes() for t in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())],
                                         names=["label", "passages"])


def train_quality_model(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> AttentionModel:
    """Train on at most ``most`` labelled documents.

    ``labels`` holds ``doc_id`` and the 0/1 ``label``; rows with a null are
    left out. Passages are encoded by the cluster.
    """
    chosen = spread_sample(labels.where("doc_id IS NOT NULL AND label IS NOT NULL"), most)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
            .select(F.col("label").cast("int").alias("label"), "text")
            .mapInArrow(_encoded, "label int, passages binary").collect())
    rows.sort(key=lambda r: (r["label"], bytes(r["passages"])))
    bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
    return AttentionModel(bags, np.array([r["label"] for r in rows], float))


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every document and drop its text. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    marked = with_columns(docs, {"score": F.lit(0.0)})
    kept = [c for c in marked.columns if c != text]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores = batch.column(text).cast(pa.binary()), []
            for i in range(0, len(texts), 256):
                scores.append(shared.value.score([encode_passages(t.as_py()) for t in texts[i:i + 256]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(scores or [np.empty(0)])) if c == "score" else batch.column(c)
                 for c in kept], names=kept)

    return marked.mapInArrow(score, marked.select(*[F.col(f"`{c}`") for c in kept]).schema)
