"""Scores document quality with a regularised quadratic discriminant.

Each class is a Gaussian over transformed document statistics, with its
covariance shrunk towards its diagonal.  The class moments are plain sums, so
Spark fits them over every labelled row; only the moments reach the driver.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marquee.llm.text import split_words
from marquee.session import checkpoint_root

UPPER = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
STOPS = b".,;:?'\"()-"
MARKS = b"#$%&*+/<=>@[\\]^_`{}~"
N_STATISTICS = 13


def statistics(text: bytes | None) -> list[float]:
    """What a document looks like, apart from its vocabulary.  Shares are under a
    logarithm, which spreads small values and brings them closer to normal."""
    text = text or b""
    words = split_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    size, n_words = len(text) or 1, len(words) or 1

    def share(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / size

    shares = [share(UPPER), share(DIGITS), share(STOPS), share(MARKS), share(b"!"), share(b"|"),
              1 - len(set(words)) / n_words, sum(map(eq, words, words[1:])) / n_words,
              1 - len(set(lines)) / (len(lines) or 1), len(lines) / n_words]
    return [*np.log(np.array(shares) + 0.003).tolist(), float(np.log1p(len(words))),
            float(np.log1p(len(text) / n_words)), float(np.log1p(max(map(len, words), default=0)))]


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([statistics(text.as_py()) for text in batch], pa.list_(pa.float64()))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Log-density difference of two Gaussians.  ``whiten`` holds the inverses of
    the covariances' Cholesky factors, so a distance is one product."""

    prior: float
    means: tuple[np.ndarray, ...] = ()
    whiten: tuple[np.ndarray, ...] = ()

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        if not self.means:
            return np.full(len(rows), self.prior)
        logs = [np.log(share) + np.log(np.diag(w)).sum() - 0.5 * (((rows - m) @ w.T) ** 2).sum(axis=1)
                for share, m, w in zip((1 - self.prior, self.prior), self.means, self.whiten)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = 0.05) -> QuadraticDiscriminant:
    """Fit to rows of ``statistics`` and ``label`` (0 or 1).

    With under two rows of a class there is nothing to tell apart: every score is
    then the share of class 1, or a half without any rows."""
    x, n = F.col("statistics"), N_STATISTICS
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    moments = {row["label"]: row for row in labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("rows"), F.array(*[F.sum(x[i]) for i in range(n)]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect()}
    counts = [moments[k]["rows"] if k in moments else 0 for k in (0, 1)]
    if min(counts) < 2:
        return QuadraticDiscriminant(counts[1] / sum(counts) if any(counts) else 0.5)
    means, whiten = [], []
    for k in (0, 1):
        mean = np.array(moments[k]["sums"]) / counts[k]
        second = np.zeros((n, n))
        for (i, j), value in zip(pairs, moments[k]["products"]):
            second[i, j] = second[j, i] = value / counts[k]
        covariance = second - np.outer(mean, mean)
        diagonal = np.diag(np.diag(covariance).clip(min=0) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + 1e-6 * np.eye(n))
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
    return QuadraticDiscriminant(counts[1] / sum(counts), tuple(means), tuple(whiten))


def predict(model: QuadraticDiscriminant, statistics_column: Column) -> Column:
    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy(zero_copy_only=False)
        return pa.array(model.score(values.reshape(-1, N_STATISTICS)))

    return score(statistics_column)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Score every document from 0 to 1, higher for better quality.

    ``labels`` has doc_id and label (0, 1 or null); ``learn_from`` says, by doc_id,
    which of them may be learned.  Only the text makes a score, so equal texts
    score alike; null counts as empty.  Returns doc_id and score; repeated rows
    are scored once each.  Other columns are ignored."""
    checkpoint_root(docs.sparkSession)
    described = docs.select("doc_id", text_statistics(F.col("text").cast("binary")).alias("statistics"))
    described = described.checkpoint()
    learned = labels.select("doc_id", "label").where(learn_from & F.col("label").isNotNull())
    model = fit(described.join(learned, "doc_id"))
    return described.select("doc_id", predict(model, F.col("statistics")).alias("score"))
