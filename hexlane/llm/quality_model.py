"""Text quality by attention over passages (multiple-instance learning).

Only whole documents have labels. Each passage is encoded, a gated attention gives
it a weight, and the weighted mean of the encoded passages is scored. Weights and
score are learned together from the documents' labels, so the model finds by itself
which passages give a poor document away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.llm.text import uniform
from hexlane.llm.words import Part, parts
from hexlane.session import ship_package, stage

PASSAGE_WORDS = 64
HIDDEN, GATE = 16, 8

#: Classes of bytes whose shares describe a passage.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"", b"!", b"|", b"#*$%&<>",
    b"()[]{}/\\_=+-@~^`", bytes(range(128, 256)),
]
CLASS_OF = np.full(256, len(BYTE_CLASSES), np.int64)
for _i, _bytes in enumerate(BYTE_CLASSES):
    CLASS_OF[list(_bytes)] = _i
N_FEATURES = len(BYTE_CLASSES) + 7


def passage_features(part: Part) -> tuple[np.ndarray, np.ndarray]:
    """(passages x features, row of each passage)."""
    n = len(part.starts)
    new = np.flatnonzero(np.r_[True, part.row[1:] != part.row[:-1]])
    place = np.arange(n) - np.repeat(new, np.diff(np.r_[new, n]))
    passage = np.cumsum(place % PASSAGE_WORDS == 0) - 1
    count = int(passage[-1]) + 1
    words = np.bincount(passage, minlength=count).astype(float)
    mean = lambda x: np.bincount(passage, x, count) / words

    length = part.ends - part.starts
    chars = np.bincount(passage, length, count)
    first = np.searchsorted(part.starts, np.arange(len(part.data)), "right") - 1
    in_word = (first >= 0) & (np.arange(len(part.data)) < part.ends[np.maximum(first, 0)])
    kinds = len(BYTE_CLASSES) + 1
    shares = np.bincount(passage[first[in_word]] * kinds + CLASS_OF[part.data[in_word]], minlength=count * kinds)
    shares = shares.reshape(count, kinds)[:, :-1] / chars[:, None]

    hashes = part.hashes()
    same = np.r_[False, (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])]
    keyed = np.sort(passage.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    repeated = (keyed[1:][keyed[1:] == keyed[:-1]] >> np.uint64(40)).astype(np.int64)
    capital = CLASS_OF[part.data[part.starts]] == 1
    closed = np.isin(CLASS_OF[part.data[part.ends - 1]], (3, 4))
    return np.column_stack([
        np.sqrt(shares), mean(np.minimum(length, 40)) / 8, mean(length == 1), mean(same),
        np.bincount(repeated, minlength=count) / words, mean(capital), mean(closed), np.log(words) / 4,
    ]), part.row[np.flatnonzero(place % PASSAGE_WORDS == 0)]


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Passage codes, the two parts of the gate, and the attention's strength."""
        w = self.weights
        code = np.tanh(np.clip((x - self.centre) / self.spread, -6, 6) @ w["encode"] + w["encode0"])
        signal, gate = np.tanh(code @ w["signal"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        return code, signal, gate, np.exp((signal * gate) @ w["attend"])

    def predict(self, texts: pa.Array) -> np.ndarray:
        """The probability of good quality for each text; one without words is scored as an empty passage."""
        n = len(texts)
        total, mass = np.zeros((n, HIDDEN)), np.zeros(n)

        def add(x: np.ndarray, row: np.ndarray) -> None:
            code, _, _, strength = self.encode(x)
            mass[:] += np.bincount(row, strength, n)
            for k in range(HIDDEN):
                total[:, k] += np.bincount(row, strength * code[:, k], n)

        for part in parts(texts):
            add(*passage_features(part))
        empty = np.flatnonzero(mass == 0)
        add(np.zeros((len(empty), N_FEATURES)), empty)
        return 1 / (1 + np.exp(-np.clip(total / mass[:, None] @ self.weights["score"] + self.weights["score0"], -30, 30)))


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 1e-4, seed: int = 1) -> QualityModel:
    """Fit by gradient descent (Adam) on the documents' log-likelihood."""
    found, rows = [], []
    for i in range(0, len(texts), 200):
        for part in parts(pa.array(texts[i : i + 200], pa.binary())):
            x, row = passage_features(part)
            found.append(x)
            rows.append(row + i)
    empty = np.setdiff1d(np.arange(len(texts)), np.concatenate([np.zeros(0, int), *rows]))
    x, rows = np.concatenate([*found, np.zeros((len(empty), N_FEATURES))]), np.concatenate([*rows, empty])
    rng = np.random.default_rng(seed)
    start = lambda a, b: rng.normal(0, a**-0.5, (a, b))
    w = {
        "encode": start(N_FEATURES, HIDDEN), "encode0": np.zeros(HIDDEN), "signal": start(HIDDEN, GATE), "gate": start(HIDDEN, GATE),
        "attend": np.zeros(GATE), "score": np.zeros(HIDDEN), "score0": np.zeros(1),
    }
    if not len(x):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), w)
    model = QualityModel(x.mean(0), x.std(0) + 0.02, w)
    scaled = np.clip((x - model.centre) / model.spread, -6, 6)
    n, y = len(texts), labels.astype(float)
    by_text = lambda v: np.stack([np.bincount(rows, c, n) for c in v.T], axis=1)
    m1, m2 = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    for done in range(1, steps + 1):
        code, signal, gate, strength = model.encode(x)
        share = strength / np.bincount(rows, strength, n)[rows]
        pooled = by_text(share[:, None] * code)
        miss = (1 / (1 + np.exp(-(pooled @ w["score"] + w["score0"]))) - y) / n
        up = miss[rows, None] * w["score"]
        pull = share * ((code - pooled[rows]) * up).sum(1)
        to_signal = pull[:, None] * w["attend"] * gate * (1 - signal**2)
        to_gate = pull[:, None] * w["attend"] * signal * gate * (1 - gate)
        to_code = (share[:, None] * up + to_signal @ w["signal"].T + to_gate @ w["gate"].T) * (1 - code**2)
        slopes = {
            "encode": scaled.T @ to_code, "encode0": to_code.sum(0), "signal": code.T @ to_signal, "gate": code.T @ to_gate,
            "attend": (signal * gate).T @ pull, "score": pooled.T @ miss, "score0": miss.sum(keepdims=True),
        }
        for k, slope in slopes.items():
            slope = slope + decay * w[k]
            m1[k] = 0.9 * m1[k] + 0.1 * slope
            m2[k] = 0.999 * m2[k] + 0.001 * slope**2
            w[k] -= rate * (m1[k] / (1 - 0.9**done)) / (np.sqrt(m2[k] / (1 - 0.999**done)) + 1e-9)
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, learn: Column, n_docs: int = 3000, seed: int = 42) -> QualityModel:
    """Fit on about ``n_docs`` documents labelled 0 or 1, of the rows of ``labels`` where ``learn`` holds.

    The sample is drawn by a hash of doc_id and takes as many documents of either
    label as there are, up to half of ``n_docs`` each.
    """
    known = labels.where(learn & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    counts = stage(known.groupBy("quality").agg(F.count("*").alias("n")), "label-counts")  # so that its size is known
    drawn = known.join(counts, "quality").where(uniform(seed, F.col("doc_id")) * F.col("n") < n_docs / 2)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id")
    rows = rows.select("doc_id", "text", "quality").toPandas().sort_values(["doc_id", "quality"])
    return fit([bytes(t) for t in rows["text"]], rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) to every document, null and empty texts included; an existing ``score`` is replaced."""
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(held.value.predict(texts))

    return docs.withColumn("score", score(F.col("text").cast("binary")))
