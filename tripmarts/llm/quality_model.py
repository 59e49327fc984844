"""Document quality from attention-based multiple-instance learning.

Labels say whether a document is good, not which passage makes it so.  Every passage is therefore
encoded, a gated attention layer learns from the document labels how much each passage matters,
and the score comes from the attention-weighted sum of the passages.  The model is small and is
trained with numpy on a bounded sample; scoring runs over whole texts, one document at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
# Training sees at most this many labelled documents, and every passage of each.
TRAINING_DOCUMENTS = 4_000
ACCEPT_SCORE = 0.3

# Byte classes: each ASCII punctuation mark alone; lower case, upper case, digits and non-ASCII together.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASSES = len(_MARKS) + 4
_CLASS_OF = np.full(256, _CLASSES, dtype=np.uint8)
_CLASS_OF[_MARKS] = np.arange(len(_MARKS))
_CLASS_OF[97:123], _CLASS_OF[65:91] = len(_MARKS), len(_MARKS) + 1
_CLASS_OF[48:58], _CLASS_OF[128:] = len(_MARKS) + 2, len(_MARKS) + 3
FEATURES = _CLASSES + 4


def passage_features(text: bytes | None) -> np.ndarray:
    """One row per 64-word passage of the whole text; a text without words has one row of zeros."""
    words = text.split() if text else []
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), dtype=np.float32)
    for row, start in zip(out, range(0, len(words), PASSAGE_WORDS)):
        passage = words[start : start + PASSAGE_WORDS]
        joined = b"".join(passage)
        classes = np.bincount(_CLASS_OF[np.frombuffer(joined, dtype=np.uint8)], minlength=_CLASSES)[:_CLASSES]
        row[:_CLASSES] = np.sqrt(classes / len(joined))
        row[_CLASSES:] = 1, len(set(passage)) / len(passage), len(joined) / len(passage) / 10, len(passage) / PASSAGE_WORDS
    return out


@dataclass
class AttentionModel:
    """Encoder, gated attention and output weights."""

    hidden: int = 16
    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def _forward(self, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        h = np.tanh(x @ w["encode"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-h @ w["gate"]))
        raw = (t * g) @ w["attend"]
        top = np.maximum.reduceat(raw, starts)
        e = np.exp(raw - np.repeat(top, sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["bias"], -30, 30)))
        return h, t, g, a, z, p

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> AttentionModel:
        """Full-batch Adam on the log loss.  The same bags in the same order give the same model."""
        rng = np.random.default_rng(self.seed)
        n, m = FEATURES, self.hidden
        shapes = {"encode": (n, m), "tanh": (m, m), "gate": (m, m), "attend": (m,), "out": (m,), "bias": ()}
        self.weights = {k: rng.normal(0, 0.5 / np.sqrt(s[0]), s) if s else np.zeros(()) for k, s in shapes.items()}
        x = np.concatenate(bags).astype(np.float64)
        sizes = np.array([len(b) for b in bags])
        starts = np.cumsum(sizes) - sizes
        w, mean, square = self.weights, {}, {}
        for step in range(1, steps + 1):
            h, t, g, a, z, p = self._forward(x, starts, sizes)
            d_out = (p - labels) / len(labels)
            d_z = np.repeat(d_out[:, None] * w["out"], sizes, axis=0)
            d_a = (d_z * h).sum(axis=1)
            d_raw = a * (d_a - np.repeat(np.add.reduceat(a * d_a, starts), sizes))
            d_t = d_raw[:, None] * w["attend"] * g * (1 - t * t)
            d_g = d_raw[:, None] * w["attend"] * t * g * (1 - g)
            d_h = (a[:, None] * d_z + d_t @ w["tanh"].T + d_g @ w["gate"].T) * (1 - h * h)
            slopes = {
                "encode": x.T @ d_h, "tanh": h.T @ d_t, "gate": h.T @ d_g,
                "attend": (t * g).T @ d_raw, "out": z.T @ d_out, "bias": d_out.sum(),
            }
            for k, slope in slopes.items():
                slope = slope + 1e-4 * w[k]
                mean[k] = 0.9 * mean.get(k, 0) + 0.1 * slope
                square[k] = 0.999 * square.get(k, 0) + 0.001 * slope**2
                w[k] = w[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, passages: np.ndarray) -> float:
        """Probability that a document with these passages is good; 0.5 from a model that has learned nothing."""
        if not self.weights:
            return 0.5
        return float(self._forward(passages, np.array([0]), np.array([len(passages)]))[-1][0])


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, documents: int = TRAINING_DOCUMENTS, seed: int = 0
) -> AttentionModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    Takes ``documents`` labelled ids at most, picked by hash.  Labels that are NULL or whose document
    is missing don't count.  Without any labels the model stays untrained and scores every text 0.5.
    """
    picked = (
        labels.where("quality is not null and doc_id is not null")
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "quality")
        .limit(documents)
    )

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [passage_features(text).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "passages": kept})

    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(picked), "doc_id")
    rows = sample.mapInPandas(bags, "doc_id bigint, quality double, passages binary").toPandas()
    if rows.empty:
        return AttentionModel(seed=seed)
    rows = rows.sort_values(["doc_id", "quality", "passages"], kind="stable")
    found = [np.frombuffer(p, dtype=np.float32).reshape(-1, FEATURES) for p in rows["passages"]]
    return AttentionModel(seed=seed).fit(found, rows["quality"].to_numpy())


def quality_score(model: AttentionModel, text: str | Column = "text") -> Column:
    """The model's score of each whole text, 0 to 1.  NULL counts as empty, and empty texts get a score."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(passage_features(t)) for t in texts], dtype="float64")

    return score(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all ids whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def accepted_documents(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least 0.3, columns unchanged.

    The model learns from the texts of ``labelled`` and their ``labels``, leaving out the held-out ids.
    """
    model = train_quality_model(labelled, labels.where(~held_out()))
    return docs.where(quality_score(model) >= ACCEPT_SCORE)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a model trained on four fifths of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train_quality_model(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))
