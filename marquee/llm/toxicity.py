"""Finds toxic documents with a small convolutional network over hashed words.

A word's embedding is the sum of hashed embeddings of its beginnings, so inflected
and compounded forms share what was learned.  Filters over one, two and three
words are pooled by their maximum over the whole text: one strong phrase decides,
however long the document is.  The network is trained in numpy on a bounded sample
of labelled documents, then every text is scored inside Spark tasks.  The thresholds
come from the scores of all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import split_words

WIDTHS = (1, 2, 3)
FILTERS = 6
DIMENSIONS = 8
ROWS = 1 << 16
#: Lengths in bytes of the word beginnings that are embedded.
BEGINNINGS = (4, 5, 6, 8, 12)
#: Documents scored together: bounds a task's memory.
TOGETHER = 64
#: Labelled documents of each class to learn from, at most.
TRAINING_DOCUMENTS = 1500
#: Equal steps of the score between which thresholds are chosen.
BINS = 20


def word_pieces(text: bytes | None) -> list[bytes]:
    """The words of a text.  Of a word longer than 12 bytes, its other pieces of that length,
    one from each character on, follow after the last word.  So an insult is seen wherever
    it stands in a compound or in a script without spaces, and neighbours stay together."""
    longest, least = BEGINNINGS[-1], BEGINNINGS[0]
    words = split_words(text)
    return words + [word[at:at + longest] for word in words if len(word) > longest
                    for at in range(1, len(word) - least + 1) if word[at] & 0xC0 != 0x80]


def word_rows(words: list[bytes]) -> np.ndarray:
    """Embedding rows of each word or piece: one for every length in BEGINNINGS."""
    longest = BEGINNINGS[-1]
    letters = np.array(words, dtype=f"S{longest}").view(np.uint8).reshape(-1, longest).astype(np.uint64)
    hashed = np.full(len(words), 1469598103934665603, dtype=np.uint64)
    rows = []
    for at in range(longest):
        hashed = (hashed ^ letters[:, at]) * np.uint64(1099511628211)
        if at + 1 in BEGINNINGS:
            rows.append((hashed ^ (hashed >> np.uint64(29))) % np.uint64(ROWS))
    return np.stack(rows, axis=1).astype(np.int64)


@dataclass
class ToxicityModel:
    """``filters[w]`` has a matrix for each of the w + 1 words under a filter."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    #: Least score that counts as toxic, by language; "" for any other.
    thresholds: dict[str, float] = field(default_factory=lambda: {"": 0.5})

    @staticmethod
    def start(seed: int = 7) -> ToxicityModel:
        draw = np.random.default_rng(seed)
        return ToxicityModel(
            draw.normal(0, 0.1, (ROWS, DIMENSIONS)).astype(np.float32),
            [draw.normal(0, 0.4, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS],
            draw.normal(0.3, 0.1, len(WIDTHS) * FILTERS).astype(np.float32), 0.0)

    def pooled(self, documents: list[list[bytes]]) -> np.ndarray:
        """The highest answer of each filter in each document; zero at least."""
        index: dict[bytes, int] = {b"": 0}
        ids, starts, ends = [], [], []
        for words in documents:
            starts.append(len(ids))
            ids += [index.setdefault(word, len(index)) for word in words]
            ends.append(len(ids))
            ids += [0] * WIDTHS[-1]
        at = np.array(ids)
        vectors = self.embeddings[word_rows(list(index))].sum(axis=1)
        vectors[0] = 0
        filled = np.array([start < end for start, end in zip(starts, ends)])
        edges = np.array([e for pair in zip(starts, ends) for e in pair])
        out = np.zeros((len(documents), len(WIDTHS) * FILTERS), dtype=np.float32)
        for k, matrices in enumerate(self.filters):
            answers = (vectors @ matrices[0])[at]
            for ahead in range(1, len(matrices)):
                answers[:-ahead] += (vectors @ matrices[ahead])[at[ahead:]]
            highest = np.maximum.reduceat(answers, edges, axis=0)[::2]
            out[filled, k * FILTERS:(k + 1) * FILTERS] = highest[filled]
        return out.clip(min=0)

    def score(self, documents: list[list[bytes]]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.pooled(documents) @ self.weights + self.bias).astype(np.float64)))


def train(documents: list[list[bytes]], labels: np.ndarray, rounds: int = 8, rate: float = 0.1,
          batch: int = 32, seed: int = 7) -> ToxicityModel:
    """Fit by stochastic gradient descent with AdaGrad steps.  Through a maximum,
    only the words under each filter's best match learn."""
    model = ToxicityModel.start(seed)
    documents = [words or [b""] for words in documents]
    rows = [word_rows(words) for words in documents]
    seen = {"embeddings": np.full_like(model.embeddings, 1e-4), "weights": np.full_like(model.weights, 1e-4),
            "filters": [np.full_like(f, 1e-4) for f in model.filters], "bias": 1e-4}
    draw = np.random.default_rng(seed)
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    for _ in range(rounds):
        order = draw.permutation(len(documents))
        for at in range(0, len(order), batch):
            slopes = [np.zeros_like(f) for f in model.filters]
            weight_slope, bias_slope = np.zeros_like(model.weights), 0.0
            touched, changes = [], []
            for d in order[at:at + batch]:
                vectors = np.concatenate([model.embeddings[rows[d]].sum(axis=1),
                                          np.zeros((WIDTHS[-1], DIMENSIONS), np.float32)])
                n, pooled, best = len(rows[d]), [], []
                for matrices in model.filters:
                    answers = sum(vectors[k:n + k] @ m for k, m in enumerate(matrices))
                    best.append(answers.argmax(axis=0))
                    pooled.append(answers[best[-1], np.arange(FILTERS)])
                out = np.concatenate(pooled)
                active = out > 0
                score = 1 / (1 + np.exp(-float(np.where(active, out, 0) @ model.weights + model.bias)))
                error = (score - labels[d]) * balance[d]
                weight_slope += error * np.where(active, out, 0)
                bias_slope += error
                back = (error * model.weights * active).reshape(len(WIDTHS), FILTERS)
                for k, matrices in enumerate(model.filters):
                    for ahead, matrix in enumerate(matrices):
                        under = best[k] + ahead
                        slopes[k][ahead] += vectors[under].T * back[k]
                        inside = under < n
                        touched.append(rows[d][under[inside]].ravel())
                        changes.append(np.repeat((matrix * back[k]).T[inside], len(BEGINNINGS), axis=0))
            where, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            slope = np.zeros((len(where), DIMENSIONS), np.float32)
            np.add.at(slope, inverse, np.concatenate(changes))
            seen["embeddings"][where] += slope ** 2
            model.embeddings[where] -= rate * slope / np.sqrt(seen["embeddings"][where])
            for k, step in enumerate(slopes):
                seen["filters"][k] += step ** 2
                model.filters[k] -= rate * step / np.sqrt(seen["filters"][k])
            seen["weights"] += weight_slope ** 2
            model.weights -= rate * weight_slope / np.sqrt(seen["weights"])
            seen["bias"] += bias_slope ** 2
            model.bias -= rate * bias_slope / np.sqrt(seen["bias"])
    return model


def calibrate(counts: dict[str, np.ndarray], least: int = 50) -> dict[str, float]:
    """The threshold for each language halfway between the classes: where most
    documents, each class weighing the same, fall on their own side.  ``counts`` has
    each language's documents by label and score bin.  Languages with under ``least``
    documents of a class share the threshold over all."""
    def best(count: np.ndarray) -> float:
        below = count.cumsum(axis=1)[:, :-1] / count.sum(axis=1, keepdims=True)
        right = below[0] + 1 - below[1]
        top = np.arange(1, BINS)[right >= right.max() - 1e-12] / BINS
        return float(top[np.abs(top - np.median(top)).argmin()])

    total = sum(counts.values(), np.zeros((2, BINS), dtype=np.int64))
    if not total.sum(axis=1).all():
        return {"": 0.5}
    return {"": best(total)} | {language: best(count) for language, count in sorted(counts.items())
                                if language and count.sum(axis=1).min() >= least}


def count_scores(docs: DataFrame, allowed: DataFrame, model: ToxicityModel) -> dict[str, np.ndarray]:
    """All labelled documents by language, label and score bin.  Texts are scored where
    they lie, so only ids, languages and bins meet the labels."""
    scored = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), toxicity(docs, model).alias("score"))
    bins = scored.select("doc_id", "lang", F.least(F.floor(F.col("score") * BINS), F.lit(BINS - 1)).alias("bin"))
    counts: dict[str, np.ndarray] = {}
    for row in bins.join(allowed, "doc_id").groupBy("lang", "label", "bin").agg(F.count("*").alias("n")).collect():
        counts.setdefault(row.lang, np.zeros((2, BINS), dtype=np.int64))[int(row.label), row.bin] += row.n
    return counts


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column,
        per_class: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of each class, those with
    the smallest hash of their id, then choose the thresholds by the scores of all
    labelled documents.  ``labels`` has doc_id and label; ``learn_from``
    says, by doc_id, which of them may be learned.  Without both classes, every
    document scores a half."""
    allowed = labels.select("doc_id", "label").where(learn_from & F.col("label").isin(0, 1))
    chosen = allowed.where("false")
    for label in (0, 1):
        chosen = chosen.unionAll(allowed.where(F.col("label") == label)
                                 .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("label", F.col("text").cast("binary"), F.xxhash64("doc_id").alias("place"))
            .toPandas().sort_values(["place", "label"]))
    target = rows["label"].to_numpy()
    if len(set(target.tolist())) < 2:
        model = ToxicityModel.start()
        model.weights[:] = 0
        return model
    documents = [word_pieces(bytes(text) if text is not None else None) for text in rows["text"]]
    model = train(documents, target)
    model.thresholds = calibrate(count_scores(docs, allowed, model))
    return model


def toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    """The toxicity of ``docs.text`` from 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [shared.value.score([word_pieces(t) for t in batch.slice(at, TOGETHER).to_pylist()])
                     for at in range(0, len(batch), TOGETHER)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(docs["text"].cast("binary"))


def threshold(model: ToxicityModel, language: Column) -> Column:
    """The least toxic score for a document's language."""
    cut = F.lit(model.thresholds[""])
    for name, value in model.thresholds.items():
        cut = F.when(language == name, value).otherwise(cut) if name else cut
    return cut


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Score every document: doc_id, score and toxic, which applies the threshold
    of the document's language.  Repeated rows are scored once each."""
    model = fit(docs, labels, learn_from)
    scored = docs.select("doc_id", "lang", toxicity(docs, model).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold(model, F.col("lang"))).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """The documents that are not toxic, all columns unchanged."""
    model = fit(docs, labels, learn_from)
    return docs.where(toxicity(docs, model) < threshold(model, docs["lang"]))
