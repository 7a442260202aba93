"""Language identification of mixed texts with a linear-chain conditional random field.

Every word is scored for each language by its letter n-grams, whose ends include
the word's edges and so cover its affixes, and by the word itself. Learned
transitions tie neighbouring words together, and forward-backward gives each word's
language probabilities. A document's language is the one with the most words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.llm.text import uniform
from hexlane.llm.words import POWERS, Part, parts
from hexlane.session import ship_package, stage

#: Words of a chain; a longer text is several chains.
CHAIN = 128
FEATURE_BITS = 16
NGRAMS = (2, 3, 4)
UNDETERMINED = "und"


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the capitals that UTF-8 writes after 0xC3."""
    capital = (data >= 0x41) & (data <= 0x5A)
    capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    return data + 0x20 * capital.astype(np.uint8)


def features(part: Part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n-gram features by byte, where each word's begin, lexicon feature by word).

    Feature 0 stands for none. A word's bytes are taken with a space before it, and
    one after it closes its last n-grams.
    """
    length = part.ends - part.starts + 1
    begins = np.cumsum(length) - length
    total = int(length.sum())
    inside = np.arange(total) - np.repeat(begins, length)
    source = np.repeat(part.starts - 1, length) + inside
    lowered = _lower(part.data)
    text = np.full(total + max(NGRAMS), 0x20, np.uint32)
    text[:total] = np.where(inside == 0, 0x20, lowered[np.maximum(source, 0)])
    to_end = np.repeat(length, length) - inside  # bytes up to the space after the word
    grams = np.zeros((len(NGRAMS), total), np.int32)
    code = text[:total].copy()
    for n in range(1, max(NGRAMS)):
        code = code * np.uint32(0x01000193) ^ text[n : n + total]
        if n + 1 in NGRAMS:
            mixed = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
            grams[NGRAMS.index(n + 1)] = np.where(to_end >= n, np.maximum(mixed, 1), 0)
    letters = (text[:total] + 1).astype(np.uint64) * POWERS[inside % len(POWERS)]
    word = np.add.reduceat(letters, begins) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)
    return grams, begins, np.maximum(word, 1).astype(np.int32)


def _chains(rows: np.ndarray) -> np.ndarray:
    """Positions of the words of each chain, -1 beyond its end; a chain stays within a row."""
    new = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    place = np.arange(len(rows)) - np.repeat(new, np.diff(np.r_[new, len(rows)]))
    chain = np.cumsum(place % CHAIN == 0) - 1
    out = np.full((int(chain[-1]) + 1, CHAIN), -1)
    out[chain, place % CHAIN] = np.arange(len(rows))
    return out


def forward_backward(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's label and the expected number of each transition.

    ``scores`` is (chains, words, labels), ``real`` tells words from padding at the
    chains' ends, and ``moves`` holds the transitions' scores.
    """
    local = np.exp(scores - scores.max(-1, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, back = np.ones_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(-1, keepdims=True)
    for t in range(1, scores.shape[1]):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(-1, keepdims=True)
    for t in range(scores.shape[1] - 2, -1, -1):
        now = (local[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(real[:, t + 1, None], now / now.sum(-1, keepdims=True), 1)
    marginal = ahead * back
    marginal /= marginal.sum(-1, keepdims=True)
    marginal[~real] = 0
    both = real[:, 1:]
    left, right = ahead[:, :-1][both], (local * back)[:, 1:][both]
    norm = np.einsum("ni,ij,nj->n", left, step, right)
    return marginal, np.einsum("ni,nj->ij", left / norm[:, None], right) * step


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # feature, label
    moves: np.ndarray  # label, next label

    def word_scores(self, part: Part) -> np.ndarray:
        grams, begins, word = features(part)
        scores = self.weights[grams[0]]
        for g in grams[1:]:
            scores += self.weights[g]
        return np.add.reduceat(scores, begins, axis=0) + self.weights[word]

    def word_labels(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text and most probable label number of every word, in order."""
        rows, labels = [np.zeros(0, int)], [np.zeros(0, int)]
        for part in parts(texts) if self.labels else ():
            at = _chains(part.row)
            real = at >= 0
            marginal, _ = forward_backward(self.word_scores(part)[at], real, self.moves)
            rows.append(part.row[at[real]])
            labels.append(marginal[real].argmax(1))
        return np.concatenate(rows), np.concatenate(labels)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Label number and mean word probability of each text; a text without words gets (0, 0.0)."""
        if not self.labels:
            return np.zeros(len(texts), int), np.zeros(len(texts))
        total, n = np.zeros((len(texts), len(self.labels))), np.zeros(len(texts))
        for part in parts(texts):
            at = _chains(part.row)
            real = at >= 0
            marginal, _ = forward_backward(self.word_scores(part)[at], real, self.moves)
            rows = part.row[at[real]]
            for k in range(len(self.labels)):
                total[:, k] += np.bincount(rows, marginal[..., k][real], len(texts))
            n += np.bincount(rows, minlength=len(texts))
        share = total / np.maximum(n, 1)[:, None]
        return share.argmax(1), np.clip(share.max(1), 0, 1)


def fit(texts: list[str], langs: list[str], passes: int = 8, rate: float = 0.15, seed: int = 1) -> LanguageModel:
    """Learn from whole texts in one language each.

    Spans of different texts are spliced into chains, so that the transitions see
    words of one language follow those of another.
    """
    rng = np.random.default_rng(seed)
    labels = sorted(set(langs))
    model = LanguageModel(labels, np.zeros((1 << FEATURE_BITS, len(labels)), np.float32), np.zeros((len(labels), len(labels)), np.float32))
    if len(labels) < 2:
        return model
    of_text = np.array([labels.index(x) for x in langs])
    seen, seen_moves = np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)
    order = rng.permutation(len(texts))
    batches = np.array_split(order, max(1, len(texts) // 50))
    for _ in range(passes):
        for batch in batches:
            for part in parts(pa.array([texts[i].encode() for i in batch])):
                grams, begins, word = features(part)
                truth = of_text[batch][part.row]
                cuts = np.flatnonzero(rng.random(len(truth)) < 1 / 40)
                spans = np.split(np.arange(len(truth)), cuts)
                spliced = np.concatenate([spans[i] for i in rng.permutation(len(spans))])
                at = np.full(-(-len(spliced) // CHAIN) * CHAIN, -1)
                at[: len(spliced)] = spliced
                at = at.reshape(-1, CHAIN)
                real = at >= 0
                marginal, expected = forward_backward(model.word_scores(part)[at], real, model.moves)
                slope = np.zeros((len(truth), len(labels)), np.float32)
                slope[at[real]] = -marginal[real]
                slope[np.arange(len(truth)), truth] += 1
                slope /= len(truth)
                by_byte = np.repeat(slope, np.diff(np.r_[begins, grams.shape[1]]), axis=0)
                g = np.stack([sum(np.bincount(x, by_byte[:, k], len(model.weights)) for x in grams) + np.bincount(
                    word, slope[:, k], len(model.weights)) for k in range(len(labels))], axis=1)
                g[0] = 0
                seen += g**2
                model.weights += rate * g / np.sqrt(seen)
                both = real[:, 1:]
                counted = np.zeros_like(model.moves)
                np.add.at(counted, (truth[at[:, :-1][both]], truth[at[:, 1:][both]]), 1)
                g = (counted - expected) / len(truth)
                seen_moves += g**2
                model.moves += rate * g / np.sqrt(seen_moves)
    return model


def has_letter(text: str) -> Column:
    """Whether a column's text has a letter; null has none."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def fit_language_model(docs: DataFrame, learn: Column, per_language: int = 200, seed: int = 42) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language, of the rows where ``learn`` holds.

    The sample is drawn by a hash of doc_id, so every language is represented and
    what the driver gets depends on the number of languages only. Rows without a
    language or a letter teach nothing.
    """
    known = docs.where(learn & F.col("lang").isNotNull() & has_letter("text"))
    counts = stage(known.groupBy("lang").agg(F.count("*").alias("n")), "languages")  # so that its size is known
    share = known.join(counts, "lang").where(uniform(seed, F.col("doc_id")) * F.col("n") < per_language)
    rows = share.select("doc_id", "text", "lang").toPandas().sort_values(["doc_id", "text"])
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document; existing columns of these names are replaced.

    A null text and one without any letter are undetermined, with score 0; so is every
    text if the model has learned no language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = held.value.predict(texts)
        names = held.value.labels or [UNDETERMINED]
        return pa.StructArray.from_arrays([pa.array([names[i] for i in best], pa.string()), pa.array(score)], ["lang", "score"])

    lettered = has_letter("text")
    marked = docs.withColumn("_found", predict(F.col("text").cast("binary")))
    return marked.withColumns({
        "lang_pred": F.when(lettered, F.col("_found.lang")).otherwise(UNDETERMINED),
        "score": F.when(lettered, F.col("_found.score")).otherwise(0.0),
    }).drop("_found")


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans`` to every document: its longest runs of words in one language, in order.

    Each has ``first_word`` and ``last_word``, counted from 0, and ``lang``. A text without
    a letter has no spans, nor has any text if the model has learned no language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(model)
    kind = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("lang", pa.string())])

    @F.arrow_udf("array<struct<first_word: int, last_word: int, lang: string>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows, labels = held.value.word_labels(texts)
        begins = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (labels[1:] != labels[:-1])][: len(rows)])
        ends = np.r_[begins[1:], len(rows)][: len(begins)] - 1
        first = np.searchsorted(rows, rows[begins])  # the text's first word
        names = pa.array([held.value.labels[i] for i in labels[begins]], pa.string())
        found = pa.StructArray.from_arrays([pa.array(begins - first, pa.int32()), pa.array(ends - first, pa.int32()), names], fields=list(kind))
        offsets = np.searchsorted(rows[begins], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)

    return docs.withColumn("spans", F.when(has_letter("text"), spans(F.col("text").cast("binary"))).otherwise(F.array()))
