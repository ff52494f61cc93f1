"""Document quality from text statistics with a regularised quadratic discriminant.

Every text becomes a short vector of transformed statistics (sizes, shares of
character classes, repetition). Each class is a Gaussian whose covariance is
shrunk towards the pooled one and its diagonal; a score is the difference of
the two log densities, from Mahalanobis distances with Cholesky factors that
are inverted once when the model is fitted, mapped to a probability.

NULL and empty texts have statistics like any other (all counts zero) and get a score. Without any labelled
document to learn from, every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.llm.batches import in_small_batches
from readflow.llm.calibration import fit_sigmoid, sigmoid
from readflow.llm.sampling import hash_fold, labelled_texts

#: Byte classes: 0 other symbols, 1 lower case, 2 upper case, 3 digit, 4 white space,
#: 5 sentence punctuation, 6 part of a non-ASCII character.
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[ord("a"):ord("z") + 1] = 1
BYTE_CLASS[ord("A"):ord("Z") + 1] = 2
BYTE_CLASS[ord("0"):ord("9") + 1] = 3
BYTE_CLASS[[9, 10, 11, 12, 13, 32]] = 4
BYTE_CLASS[[ord(c) for c in ".,;:?'\"-()"]] = 5
BYTE_CLASS[128:] = 6

#: About as many labelled documents are used to fit a model.
FIT_ROWS = 20_000
HELD_OUT_FOLD, FOLDS = 0, 5
THRESHOLD = 0.3


def text_statistics(data: bytes | None) -> list[float]:
    """Transformed statistics of one UTF-8 text."""
    data = data or b""
    classes = np.bincount(BYTE_CLASS[np.frombuffer(data, np.uint8)], minlength=7)
    visible = max(1, len(data) - int(classes[4]))
    words = data.split()
    counts = Counter(words)
    n = max(1, len(words))
    lines = [x for x in data.split(b"\n") if x]
    root = lambda share: float(np.sqrt(share))
    return [
        float(np.log1p(len(words))),
        float(np.log1p(visible / n)),
        float(np.log1p(len(counts)) / np.log1p(n)),
        root(max(counts.values(), default=0) / n),
        root(classes[0] / visible),
        root(classes[2] / visible),
        root(classes[3] / visible),
        root(classes[5] / visible),
        root(len(set(lines)) / max(1, len(lines))),
        float(np.log1p(n / max(1, len(lines)))),
    ]


@dataclass
class QuadraticDiscriminant:
    """Two Gaussian classes: means, inverted Cholesky factors, log determinants, and a probability scale."""

    means: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray
    scale: tuple[float, float]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, shrink: float = 0.1, ridge: float = 1e-3) -> QuadraticDiscriminant:
        """Fit on rows ``x`` with labels ``y``. With one class only, every score is that class's share."""
        spread = np.cov(x.T) if len(x) > 1 else np.eye(x.shape[1])
        floor = ridge * np.diag(np.diag(spread) + 1e-3)
        means, whiten, log_det = [], [], []
        for label in (0, 1):
            rows = x[y == label]
            own = np.cov(rows.T) if len(rows) > x.shape[1] else spread
            factor = np.linalg.cholesky((1 - shrink) * own + shrink * spread + floor)
            means.append(rows.mean(0) if len(rows) else x.mean(0))
            whiten.append(np.linalg.inv(factor))
            log_det.append(2 * np.log(np.diag(factor)).sum())
        model = cls(np.array(means), np.array(whiten), np.array(log_det), (1.0, 0.0))
        model.scale = fit_sigmoid(model.margin(x), y)
        return model

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, damped so that outliers stay finite."""
        far = [((x - m) @ w.T) for m, w in zip(self.means, self.whiten)]
        density = [-0.5 * ((z * z).sum(1) + d) for z, d in zip(far, self.log_det)]
        return np.arcsinh(density[1] - density[0])

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x), self.scale)


def fit_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QuadraticDiscriminant:
    """A model of ``labels.quality`` from about ``fit_rows`` labelled texts outside the held-out fold."""
    texts = labelled_texts(in_small_batches(documents), labels, "quality", FOLDS, HELD_OUT_FOLD, fit_rows)

    @F.arrow_udf("array<double>")
    def statistics(text: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t) for t in text.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))

    rows = texts.select("label", statistics("text").alias("x")).toPandas()
    if rows.empty:
        size = len(text_statistics(None))
        return QuadraticDiscriminant(np.zeros((2, size)), np.zeros((2, size, size)), np.zeros(2), (0.0, 0.0))
    return QuadraticDiscriminant.fit(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy())


def quality_score(text: str, model: QuadraticDiscriminant) -> Column:
    """The probability (0 to 1) that the text in column ``text`` is of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(t) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(model.score(np.array(rows)) if rows else [], pa.float64())

    return score(F.col(text))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (score at least 0.3) for every document."""
    model = fit_quality(documents, labels)
    scored = documents.select("doc_id", (hash_fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"),
                              quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
