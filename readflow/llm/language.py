"""Language identification with high-dimensional vectors.

Every letter has a random vector of +1 and -1. A run of three letters is the product of its
letters' vectors, each rotated by its place in the run. A text is the sum of its runs, and a
language the sum of its texts at unit length. A text gets the language with the closest direction.

NULL texts and texts without a letter are undetermined (``und``, score 0).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.llm.batches import in_small_batches
from readflow.llm.sampling import bounded_sample_of_each, hash_fold

#: Length of the vectors, and how many letters (with the space) have their runs prepared.
SIZE, PLAIN = 512, 27
#: About as many documents of each language are learned from.
FIT_ROWS = 5_000
HELD_OUT_FOLD, FOLDS = 0, 5
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")


@lru_cache(maxsize=1 << 14)
def letter_vector(point: int) -> np.ndarray:
    """The vector of a letter, drawn from its code point; 0 stands for all that is no letter."""
    return np.random.default_rng([20260302, point]).choice(np.array([-1, 1], np.int8), SIZE)


def bind(letters: np.ndarray, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Vectors of runs of three letters, given as rows of ``letters``."""
    return np.roll(letters, 2, 1)[first] * np.roll(letters, 1, 1)[second] * letters[third]


@lru_cache(maxsize=1)
def plain_runs() -> np.ndarray:
    """Vectors of all runs of a to z and spaces, which are looked up rather than made."""
    place = np.arange(PLAIN ** 3)
    return bind(np.stack([letter_vector(p) for p in (0, *range(ord("a"), ord("z") + 1))]),
                place // PLAIN ** 2, place // PLAIN % PLAIN, place % PLAIN)


@lru_cache(maxsize=1)
def letter_points() -> np.ndarray:
    """Every code point, or 0 where it is no letter."""
    return np.array([p if chr(p).isalpha() else 0 for p in range(0x110000)], np.int64)


def text_vector(text: str | None) -> np.ndarray | None:
    """The direction of a text, or None if it has no letter."""
    if not text or not LETTER.search(text):
        return None
    points = np.pad(letter_points()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)], 1)
    runs, counts = np.unique(points[:-2] << 42 | points[1:-1] << 21 | points[2:], return_counts=True)
    parts = np.stack([runs >> 42, runs >> 21 & 0x1FFFFF, runs & 0x1FFFFF])
    plain = (parts <= ord("z")).all(0)
    a, b, c = np.maximum(0, parts[:, plain] - ord("a") + 1)
    total = counts[plain].astype(np.float32) @ plain_runs()[(a * PLAIN + b) * PLAIN + c].astype(np.float32)
    if not plain.all():
        letters, place = np.unique(parts[:, ~plain], return_inverse=True)
        vectors = bind(np.stack([letter_vector(p) for p in letters.tolist()]), *place.reshape(3, -1))
        total += counts[~plain].astype(np.float32) @ vectors.astype(np.float32)
    return total / max(1e-9, float(np.linalg.norm(total)))


def fit_languages(documents: DataFrame, fit_rows: int = FIT_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and their directions, from documents outside the held-out fold.

    About ``fit_rows`` documents of each language are used, and all of a language that has fewer,
    so a rare language is learned however large the table is.
    """
    known = documents.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"[\p{L}\p{N}&&[^\p{Nd}]]") & (hash_fold("doc_id", FOLDS) != HELD_OUT_FOLD))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if (vector := text_vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * SIZE), pa.array(np.arange(SIZE, dtype=np.int32)), pa.array(vector.astype(np.float64))],
                ["lang", "place", "value"])

    chosen = bounded_sample_of_each(known, "lang", "doc_id", fit_rows).select("text", "lang")
    cells = chosen.mapInArrow(summed, "lang string, place int, value double").groupBy("lang", "place").agg(
        F.sum("value").alias("value")).collect()
    names = sorted({c["lang"] for c in cells})
    at, sums = {n: i for i, n in enumerate(names)}, np.zeros((len(names), SIZE))
    for c in cells:
        sums[at[c["lang"]], c["place"]] = c["value"]
    return names, sums / np.maximum(1e-9, np.linalg.norm(sums, axis=1, keepdims=True))


def language(text: str | Column, names: list[str], directions: np.ndarray) -> Column:
    """Struct (lang, score) of a text column; the score is the cosine, or 0 below it."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang:string,score:double>")
    def closest(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            vector = text_vector(text) if names else None
            if vector is None:
                out.append({"lang": UNDETERMINED, "score": 0.0})
            else:
                cosines = directions @ vector
                best = int(cosines.argmax())
                out.append({"lang": names[best], "score": float(min(1.0, max(0.0, cosines[best])))})
        return pa.array(out, kind)

    return closest(text)


def identify_languages(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every document."""
    names, directions = fit_languages(in_small_batches(documents))
    found = documents.select("doc_id", (hash_fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"),
                             language("text", names, directions).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score")
