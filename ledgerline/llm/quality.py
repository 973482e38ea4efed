"""Scoring text quality by attention-based multiple-instance learning.

Labels say whether a document is good, not which part of it is bad. A document
is therefore a bag of passages. Each passage is encoded; a gated attention
layer, learned from the document labels alone, weighs the passages; and the
weighted sum of their encodings is what gets scored.

The network sees how bytes follow each other in a passage and how much of it is
said twice, so it judges form in any language. It is small and is trained on the
driver from a bounded sample; scoring runs on all documents in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ship_package

#: Bytes of a passage, and bytes turned into features at a time.
PASSAGE = 1024
CHUNK = PASSAGE * 1024
#: Labelled documents used for training, and the passages of all of them together, at most.
TRAIN_DOCUMENTS = 4000
TRAIN_PASSAGES = 65_536
#: Documents scored together.
BATCH = 512

#: Pairs of neighbouring bytes are hashed to this many features.
PAIRS = 256
#: Besides those: the shares of words, and of word pairs, that the passage holds already.
FEATURES = PAIRS + 2


def _repeated(words: list) -> float:
    return 1 - len(set(words)) / len(words) if words else 0.0


def passages(text: str) -> np.ndarray:
    """One row per passage: square roots of the shares of hashed byte pairs and of repetition."""
    data = text.encode() or b" "
    rows = []
    for start in range(0, len(data), CHUNK):
        part = np.frombuffer(data[start:start + CHUNK + 1], np.uint8).astype(np.uint64)
        pairs = part[:-1] << np.uint64(8) | part[1:] if len(part) > 1 else part
        hashed = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.int64)
        n = -(-len(pairs) // PASSAGE)
        counts = np.bincount(np.arange(len(pairs)) // PASSAGE * PAIRS + hashed, minlength=n * PAIRS).reshape(n, PAIRS)
        repeats = np.zeros((n, 2))
        for i in range(n):
            words = data[start + i * PASSAGE:start + (i + 1) * PASSAGE].split()
            repeats[i] = _repeated(words), _repeated(list(zip(words, words[1:])))
        rows.append(np.hstack([counts / counts.sum(axis=1, keepdims=True), repeats]))
    return np.sqrt(np.concatenate(rows).astype(np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """The network's weights; ``prior`` answers for it if there was nothing to learn from."""

    weights: dict[str, np.ndarray]
    prior: float

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``starts`` has the first row of each document."""
        w = self.weights
        code = np.tanh(rows @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(code @ w["content"]), _sigmoid(code @ w["gate"])
        energy = (content * gate) @ w["attend"]
        of = np.repeat(np.arange(len(starts)), np.diff([*starts, len(rows)]))
        weight = np.exp(energy - np.maximum.reduceat(energy, starts)[of])
        weight /= np.add.reduceat(weight, starts)[of]
        bag = np.add.reduceat(weight[:, None] * code, starts)
        return {"code": code, "content": content, "gate": gate, "weight": weight, "of": of, "bag": bag,
                "score": _sigmoid(bag @ w["score"] + w["score_bias"])}

    def gradients(self, rows: np.ndarray, starts: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, for every weight."""
        w, at = self.weights, self.forward(rows, starts)
        error = (at["score"] - good) / len(good)
        bag = (error[:, None] * w["score"])[at["of"]]
        pull = (at["code"] * bag).sum(axis=1)
        energy = at["weight"] * (pull - np.add.reduceat(at["weight"] * pull, starts)[at["of"]])
        both = energy[:, None] * w["attend"]
        content = both * at["gate"] * (1 - at["content"] ** 2)
        gate = both * at["content"] * at["gate"] * (1 - at["gate"])
        code = at["weight"][:, None] * bag + content @ w["content"].T + gate @ w["gate"].T
        code *= 1 - at["code"] ** 2
        return {"encode": rows.T @ code, "encode_bias": code.sum(axis=0), "content": at["code"].T @ content,
                "gate": at["code"].T @ gate, "attend": (at["content"] * at["gate"]).T @ energy,
                "score": at["bag"].T @ error, "score_bias": error.sum(keepdims=True)}

    def scores(self, texts: Iterable[str]) -> list[float]:
        rows = [passages(text) for text in texts]
        if not self.weights:
            return [self.prior] * len(rows)
        starts = np.cumsum([0, *(len(row) for row in rows[:-1])])
        return self.forward(np.concatenate(rows), starts)["score"].tolist()


def fit(documents: list[np.ndarray], good: np.ndarray, steps: int = 250, rate: float = 0.02,
        decay: float = 1e-4, width: int = 24, seed: int = 3) -> AttentionModel:
    """Train with Adam on passages per document and a 0/1 label for each."""
    prior = float((good.sum() + 1) / (len(good) + 1))
    if len(set(good.tolist())) < 2:
        return AttentionModel({}, prior)
    draw = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, width), "encode_bias": (width,), "content": (width, 8), "gate": (width, 8),
              "attend": (8,), "score": (width,), "score_bias": (1,)}
    weights = {name: draw.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for name, shape in shapes.items()}
    model = AttentionModel(weights, prior)
    first = {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}
    second = {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}
    rows, starts = np.concatenate(documents), np.cumsum([0, *(len(one) for one in documents[:-1])])
    for step in range(1, steps + 1):
        for name, gradient in model.gradients(rows, starts, good).items():
            gradient = gradient + decay * weights[name]
            first[name] = 0.9 * first[name] + 0.1 * gradient
            second[name] = 0.99 * second[name] + 0.01 * gradient ** 2
            move = (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
            weights[name] -= (rate * move).astype(np.float32)
    return model


def train_quality(df: DataFrame, key: str, text: str, labels: DataFrame, label: str) -> AttentionModel:
    """Fit the model on at most ``TRAIN_DOCUMENTS`` rows of ``labels`` (``key``, ``label`` 0 or 1).

    Documents are taken in the order of a hash, each with all of its passages,
    and left out where the whole sample would exceed ``TRAIN_PASSAGES``. The
    sample is the same in every run. Without any label all documents score
    1; with one class only, all score its smoothed share.
    """
    ship_package(df.sparkSession)
    chosen = (labels.select(F.col(key).alias("__key"), F.col(label).cast("int").alias("__good")).dropna()
              .dropDuplicates(["__key"]).orderBy(F.xxhash64("__key"), "__key").limit(TRAIN_DOCUMENTS))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([passages(value.as_py() or "").tobytes() for value in texts], pa.binary())

    texts = df.select(F.col(key).alias("__key"), F.col(text).alias("__text"))
    size = F.ceil(F.coalesce(F.octet_length("__text"), F.lit(0)) / PASSAGE) + 1
    sizes = texts.join(F.broadcast(chosen), "__key").groupBy("__key").agg(F.sum(size).alias("size"))
    left, fitting = TRAIN_PASSAGES, []
    for row in sizes.orderBy(F.xxhash64("__key"), "__key").collect():  # one for each chosen label
        if row.size <= left:
            left -= row.size
            fitting.append(row["__key"])
    chosen = chosen.filter(F.col("__key").isin(fitting))
    joined = texts.join(F.broadcast(chosen), "__key")
    sample = joined.select("__key", features("__text").alias("rows"), "__good").toArrow().sort_by("__key")
    documents = [np.frombuffer(value.as_py(), np.float32).reshape(-1, FEATURES) for value in sample["rows"]]
    return fit(documents, sample["__good"].to_numpy().astype(np.float32))


def score_quality(df: DataFrame, text: str, model: AttentionModel, out: str = "score") -> DataFrame:
    """Add ``out``, the chance from 0 to 1 that the whole text is good. Null counts as the empty text."""
    ship_package(df.sparkSession)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        scores: list[float] = []
        for start in range(0, len(texts), BATCH):
            scores += model.scores(value or "" for value in texts.slice(start, BATCH).to_pylist())
        return pa.array(scores, pa.float64())

    return df.withColumn(out, of(F.col(text)))
