"""Document quality by a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics (length, repetition, letter case,
punctuation).  Labelled documents give a mean and a covariance per class; the covariances are
shrunk towards their common one.  A text's score is the posterior of the good class, from the
difference of the two Mahalanobis log-densities with cached Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import per_text

ACCEPT_SCORE = 0.3
SHRINK_TO_COMMON = 0.1
SHRINK_TO_DIAGONAL = 0.02
N_FEATURES = 11
_PLAIN = np.frombuffer(b".,;:'\"-?()", np.uint8)


def text_statistics(text: bytes) -> tuple[list[float]]:
    """Transformed statistics of one text; zeros for a text without words."""
    words = text.split()
    if not words:
        return ([0.0] * N_FEATURES,)
    n = len(words)
    bytes_seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, digits, other = bytes_seen[65:91].sum(), bytes_seen[48:58].sum(), bytes_seen[128:].sum()
    letters = upper + bytes_seen[97:123].sum() + other
    plain = bytes_seen[_PLAIN].sum()
    symbols = bytes_seen[33:127].sum() - upper - bytes_seen[97:123].sum() - digits - plain
    size = len(text)
    shares = bytes_seen[bytes_seen > 0] / size
    lines = [line for line in text.split(b"\n") if line.strip()]
    return ([
        float(np.log1p(n)),
        float(np.log(size / n)),
        float(np.sqrt(upper / max(1, letters))),
        float(np.sqrt(digits / size)),
        float(np.sqrt(plain / size)),
        float(np.sqrt(symbols / size)),
        float(np.log1p(len(set(words))) / np.log1p(n)),
        float(np.sqrt(sum(map(eq, words, words[1:])) / n)),
        float(np.sqrt(1 - len(set(lines)) / len(lines))),
        float(-(shares * np.log(shares)).sum()),
        float(np.log1p(n / len(lines))),
    ],)


statistics_of = per_text(text_statistics, features="array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log terms of the classes 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1 for each row."""
        densities = [
            constant - 0.5 * np.square((features - mean) @ whitener.T).sum(axis=1)
            for mean, whitener, constant in zip(self.means, self.whiteners, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -700, 700)))


def fit(documents: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on every document with a quality label of 0 or 1 (joined by ``doc_id``).

    Sums and products per class are added up by Spark; two rows reach the driver.  A class
    without examples gets the other's mean and covariance, so that only the priors decide.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    rows = documents.select("doc_id", statistics_of(F.col("text"))["features"].alias("x")).join(known, "doc_id")
    pairs = [(i, j) for i in range(N_FEATURES) for j in range(i, N_FEATURES)]
    sums = rows.groupBy("quality").agg(
        F.count("*").alias("n"),
        F.array(*(F.sum(F.col("x")[i]) for i in range(N_FEATURES))).alias("x"),
        F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs)).alias("xx"),
    )
    by_class = {row["quality"]: row for row in sums.collect()}
    counts, means, covariances = np.zeros(2), np.zeros((2, N_FEATURES)), np.zeros((2, N_FEATURES, N_FEATURES))
    for quality, row in by_class.items():
        counts[quality], means[quality] = row["n"], np.array(row["x"]) / row["n"]
        upper = np.zeros((N_FEATURES, N_FEATURES))
        upper[tuple(zip(*pairs))] = np.array(row["xx"]) / row["n"]
        products = upper + np.triu(upper, 1).T
        covariances[quality] = products - np.outer(means[quality], means[quality])
    for quality in {0, 1} - set(by_class):
        means[quality], covariances[quality] = means[1 - quality], covariances[1 - quality]
    weights = (counts + 1) / (counts + 1).sum()
    common = np.tensordot(weights, covariances, 1)
    diagonal = np.diag(np.diag(common) + 1e-6)
    shrunk = (1 - SHRINK_TO_COMMON) * covariances + SHRINK_TO_COMMON * common + SHRINK_TO_DIAGONAL * diagonal
    factors = np.linalg.cholesky(shrunk)
    log_volumes = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(factors), np.log(weights) - log_volumes)


def quality_score(model: Discriminant) -> Callable[[Column], Column]:
    """A column function giving a text's score between 0 and 1; null counts as empty.

    It is one Python function, not one on top of ``statistics_of``: Spark runs each of two such
    functions in a worker of its own, and both workers stay and fill their memory in later stages.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(text.as_py() or b"")[0] for text in texts]
        return pa.array(model.score(np.array(rows, float).reshape(-1, N_FEATURES)))

    return lambda text: score(text.cast("binary"))
