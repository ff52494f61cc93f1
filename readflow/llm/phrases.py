"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed from left to right into phrases, each the shortest run of words that has not
been a phrase before. The set of phrases plays the role of the compressor's dictionary. Its minimum
hashes are the fingerprint, and the share of equal minima estimates how much of two dictionaries is shared.

NULL counts as empty. Empty texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.llm.batches import in_small_batches
from readflow.session import workspace

#: Words are cut after this many characters, so that texts without spaces have phrases as well.
PIECE = re.compile(r"\s*\S{1,12}|\s+")
MINIMA = 64
#: Documents are put in order in stretches of about this many bytes of text, and the ends of this many stretches together.
STRETCH_BYTES, STRETCHES_TOGETHER = 8_000_000, 500

_random = np.random.default_rng(20260302)
_FACTORS = _random.integers(1, 1 << 63, MINIMA, dtype=np.uint64) | np.uint64(1)


def phrase_set(text: str) -> set[str]:
    phrases: set[str] = set()
    phrase = ""
    for piece in PIECE.findall(text):
        phrase += piece
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def fingerprint(text: str) -> np.ndarray:
    """``MINIMA`` 16-bit minimum hashes of the text's phrases; all ones for an empty text."""
    phrases = phrase_set(text)
    if not phrases:
        return np.full(MINIMA, 0xFFFF, np.uint16)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, phrases), np.uint64, len(phrases))
    least = np.full(MINIMA, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[at:at + 4096, None] * _FACTORS).min(0))
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they are.

    The edited text has the last half of the characters replaced by as many of the next document's first
    ones. The next document is the one with the next greater doc_id; after the last comes the first.
    Documents without an id come before all others; of equal ids the lesser text comes first.

    Documents are put in order in many tasks. Each compares neighbours and passes on its first document and
    its last, which still lacks a next one. These few are put in order again, until one task holds them all.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = in_small_batches(documents).select(
        place.alias("place"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("open"))
    stretches = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // STRETCH_BYTES
    folder, done = workspace(documents.sparkSession, "phrases"), []
    while stretches > 1:
        path = f"{folder}/{len(done)}"
        _in_order(rows.repartitionByRange(stretches, "place")).mapInArrow(partial(_compare, last=False), f"{EDITS}, {ENDS}").write.parquet(path)
        found = documents.sparkSession.read.parquet(path)
        done.append(found.where("open is null").select(*COLUMNS))
        rows, stretches = found.where("open is not null").select("place", "doc_id", "text", "open"), 1 + stretches // STRETCHES_TOGETHER
    rest = _in_order(rows.coalesce(1)).mapInArrow(partial(_compare, last=True), f"{EDITS}, {ENDS}").select(*COLUMNS)
    return reduce(DataFrame.unionByName, done, rest)


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("place", "text", "open").select("place", "doc_id", "text", "open")


def _compare(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """Compare each open document with the one after it.

    The ends of the stretch follow as rows with ``open`` set, or are compared with each other if it is the ``last`` stretch.
    """
    first = before = None
    found: list[tuple] = []
    for place, doc_id, text, waits in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
        own = (place, doc_id, text, waits, fingerprint(text))
        if before and before[3]:
            found.append(_edit(before, own))
        first, before = first or own, own
        if len(found) >= 1000:
            yield _batch(found)
            found = []
    if before and last and before[3]:
        found.append(_edit(before, first))
    elif before and not last:
        alone = first is before
        found += [_end(first, alone and first[3])] + ([_end(before, True)] if before[3] and not alone else [])
    yield _batch(found)


def _edit(document: tuple, after: tuple) -> tuple:
    _, doc_id, text, _, own = document
    half = len(text) // 2
    edited = text[:len(text) - half] + after[2][:half]
    edited_print = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.tobytes().hex(), edited_print.tobytes().hex(),
            likeness(own, edited_print), likeness(own, after[4]), None, None, None)


def _end(document: tuple, waits: bool) -> tuple:
    place, doc_id, text, *_ = document
    return doc_id, None, None, None, None, None, None, place, text, waits


EDITS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
         "near_edited double, near_next double")
ENDS = "place long, text string, open boolean"
COLUMNS = [c.split()[0] for c in EDITS.split(", ")]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = [c.split() for c in f"{EDITS}, {ENDS}".split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])
