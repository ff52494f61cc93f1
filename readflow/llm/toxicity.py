"""Toxic documents by weak supervision.

Many voters, each a word beginning that has to occur a number of times, vote on every
document. A generative model estimates from their votes alone how often each fires on toxic
and on other documents, and discounts voters that fire together beyond what that explains. Its
posterior labels, which cover unlabelled documents too, train a linear classifier on
the counts of all voters' word beginnings.

NULL and empty texts have no votes and get the score of a text without any sign of toxicity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readflow.llm.batches import in_small_batches
from readflow.llm.calibration import fit_sigmoid, sigmoid
from readflow.llm.sampling import bounded_sample, hash_fold, labelled_texts

#: Lengths of word beginnings that can be voters, and how often they may have to occur.
BEGINNINGS, OFTEN = range(4, 9), (1, 2, 4)
MOST_VOTERS, PER_WORD, LEAST_DOCUMENTS = 192, 3, 4
#: Standard errors between a voter's shares of toxic and of other documents.
LEAST_SIGNIFICANCE = 6
#: About as many documents are used to choose voters, and as many to fit the models.
FIT_ROWS = 20_000
HELD_OUT_FOLD, FOLDS = 2, 4
THRESHOLD = 0.3


def count_beginnings(text: str | None, heads: frozenset[str] | None = None) -> Counter[str]:
    """How many words start with each beginning; only those whose first letters are in ``heads``, if given."""
    counts: Counter[str] = Counter()
    for word, n in Counter((text or "").lower().split()).items():
        if len(word) >= BEGINNINGS[0] and (heads is None or word[:BEGINNINGS[0]] in heads):
            for size in BEGINNINGS[:max(0, len(word) - BEGINNINGS[0] + 1)]:
                counts[word[:size]] += n
    return counts


@dataclass(frozen=True)
class Voter:
    """Fires on texts with at least ``often`` words that start with ``term``; the numbers are labelled documents."""

    term: str
    often: int
    fired: tuple[int, int]
    seen: tuple[int, int]


def choose_voters(texts: DataFrame) -> list[Voter]:
    """Voters that tell the classes of (text, label) rows apart best."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, int], list[int]] = {}
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for term, n in count_beginnings(text).items():
                    for often in OFTEN:
                        if n >= often:
                            seen.setdefault((term, often), [0, 0])[label] += 1
        keys = list(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
             pa.array([seen[k][0] for k in keys], pa.int64()), pa.array([seen[k][1] for k in keys], pa.int64())],
            ["term", "often", "clean", "toxic"])

    totals = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0) + 1, totals.get(1, 0) + 1
    sums = texts.select("text", "label").mapInArrow(counted, "term string, often int, clean long, toxic long").groupBy(
        "term", "often").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    lift = F.col("toxic") / toxic - F.col("clean") / clean
    told = lift / F.sqrt(share * (1 - share) * (1 / clean + 1 / toxic) + 1e-12)
    best = sums.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") / toxic > 3 * F.col("clean") / clean) & (told > LEAST_SIGNIFICANCE))
    # Beginnings of one word repeat each other, so few of them may vote.
    head = F.substring("term", 1, BEGINNINGS[0])
    order = Window.partitionBy(head).orderBy(told.desc(), F.length("term"), "term", "often")
    best = best.withColumn("told", told).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PER_WORD)
    return [Voter(r["term"], r["often"], (r["clean"], r["toxic"]), (clean, toxic))
            for r in best.orderBy(F.desc("told"), "term", "often").limit(MOST_VOTERS).collect()]


def label_model(votes: np.ndarray, voters: list[Voter], rounds: int = 10) -> np.ndarray:
    """Posterior probability of the toxic class for every row of 0/1 votes, by expectation maximisation.

    What is known of the voters from labelled documents counts as much as those documents. A voter
    that doesn't fire abstains. After each round, the correlation of the voters within the
    estimated classes gives each a weight, so that voters which repeat each other count about once.
    """
    fired, seen = (np.array([getattr(v, name) for v in voters], np.float64).T for name in ("fired", "seen"))
    rates, share = (fired + 0.5) / (seen + 1), seen[1, 0] / seen[:, 0].sum()
    weight = np.ones(len(voters))
    for turn in range(rounds):
        odds = votes @ (weight * np.log(rates[1] / rates[0])) + np.log(share / (1 - share))
        posterior = sigmoid(odds - (0 if turn else 1))
        rest = votes - np.outer(1 - posterior, rates[0]) - np.outer(posterior, rates[1])
        spread = np.sqrt((rest * rest).mean(0)) + 1e-9
        together = np.abs(rest.T @ rest / len(votes)) / np.outer(spread, spread)
        weight = 1 / np.maximum(1, np.where(together > 0.2, together, 0).sum(1))
        rates = np.stack([(votes.T @ p + f + 0.5) / (p.sum() + s + 1)
                          for p, f, s in zip((1 - posterior, posterior), fired, seen)])
    return posterior


def fit_linear(x: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 15) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the last one being the offset; by damped Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    keep = ridge * np.append(np.ones(len(w) - 1), 1e-3)
    for _ in range(steps):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-4)[:, None]).T @ x + np.diag(keep), x.T @ (p - target) + keep * w)
        w -= step / max(1.0, np.abs(step).max() / 3)
    return w


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray
    scale: tuple[float, float]

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Occurrences of every term in every text, and in the last column its words by the hundred."""
        at, heads = {t: i for i, t in enumerate(self.terms)}, frozenset(t[:BEGINNINGS[0]] for t in self.terms)
        found = np.zeros((len(texts), len(self.terms) + 1), np.float32)
        for row, text in enumerate(texts):
            found[row, -1] = (text or "").count(" ") / 100
            for term, n in count_beginnings(text, heads).items():
                if term in at:
                    found[row, at[term]] = n
        return found

    def margin(self, counts: np.ndarray) -> np.ndarray:
        return np.log1p(counts) @ self.weights[:-1] + self.weights[-1]

    def score(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(self.margin(self.counts(texts)), self.scale)


def fit_toxicity(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """A model of ``labels.toxic``, with labels from outside the held-out fold only."""
    known = labelled_texts(in_small_batches(documents), labels, "toxic", FOLDS, HELD_OUT_FOLD, fit_rows)
    voters = choose_voters(known)
    model = ToxicityModel(sorted({v.term for v in voters}), np.zeros(1), (1.0, 0.0))

    @F.arrow_udf("array<float>")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.counts(texts.to_pylist())), pa.list_(pa.float32()))

    def matrix(rows: DataFrame, *more: str):
        found = rows.select(counts("text").alias("x"), *more).toPandas()
        return np.array(found["x"].tolist(), np.float64).reshape(len(found), len(model.terms) + 1), found

    seen, _ = matrix(bounded_sample(documents.select("doc_id", "text"), "doc_id", fit_rows))
    at = {t: i for i, t in enumerate(model.terms)}
    if voters and len(seen):
        votes = np.column_stack([seen[:, at[v.term]] >= v.often for v in voters]).astype(np.float64)
        model.weights = fit_linear(np.log1p(seen), label_model(votes, voters))
    else:
        model.weights = np.zeros(len(model.terms) + 2)
    judged, rows = matrix(known, "label")
    model.scale = fit_sigmoid(model.margin(judged), rows["label"].to_numpy())
    return model


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a text is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()).astype(np.float64), pa.float64())

    return score(text)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (score at least 0.3) for every document."""
    model = fit_toxicity(documents, labels)
    scored = documents.select("doc_id", (hash_fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"),
                              toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
