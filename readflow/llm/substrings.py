"""Passages that repeat across documents, found by looking up hashed runs of ``WINDOW`` words.

A run starts at every word that has enough words after it. Every word of a longer repeated passage
lies in a repeated run, so no longer passages need to be found to remove them.

1. Runs are counted by short prefixes of their words' hashes. Rare prefixes are put together, and
   common ones split by the run's hash, so that each group of runs fits one task.
2. The hashes of a group are sorted. Neighbours that are equal are a repeated passage.
3. Every document but the first with such a run loses its words.

Runs travel as packed hashes, and equal ones are put together before they do, so neither a passage
in very many documents nor a very common word fills one task.

NULL texts have no words. Documents without an id keep all their words and take none from others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.llm.batches import in_small_batches
from readflow.llm.words import hash_runs, hash_words, text_groups

WINDOW = 13
#: Suffixes whose subtree is built in one task, bytes of a packed hash, and prefixes that are told apart.
GROUP_SUFFIXES, PACKED, PREFIXES = 2_000_000, 7, 1 << 16
#: Documents whose passages are cut together.
BUNDLE_DOCUMENTS = 500
PACKED_ROWS = "key long, ids array<long>, counts array<int>, hashes binary"


def suffixes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all suffixes: a hash of the first ``WINDOW`` words, a prefix number, and the text's index."""
    words, offsets = hash_words(texts)
    runs = hash_runs(words, WINDOW)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[:len(runs)]
    whole = np.arange(len(runs)) + WINDOW <= offsets[text + 1]
    prefix = ((words[:len(runs)] >> np.uint64(56) << np.uint64(8))
              | (words[1:len(runs) + 1] >> np.uint64(59) << np.uint64(3)) | (words[2:len(runs) + 2] >> np.uint64(61)))
    return runs[whole], prefix[whole].astype(np.int64), text[whole]


def pack(hashes: np.ndarray) -> np.ndarray:
    """The low bytes of 64-bit hashes, one row each."""
    return np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(-1, 8)[:, :PACKED]


def unpack(data: bytes) -> np.ndarray:
    rows = np.zeros((len(data) // PACKED, 8), np.uint8)
    rows[:, :PACKED] = np.frombuffer(data, np.uint8).reshape(-1, PACKED)
    return rows.view("<u8").ravel()


def _packed_rows(key: np.ndarray, doc: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row for each key: its documents, how many hashes each of them has, and the packed hashes in that order."""
    order = np.lexsort((doc, key))
    key, doc, hashes = key[order], doc[order], hashes[order]
    cuts = np.flatnonzero(np.diff(key, prepend=key[:1] - 1)).tolist()
    ids, counts, packed = [], [], []
    for a, b in zip(cuts, [*cuts[1:], len(key)]):
        own, n = np.unique(doc[a:b], return_counts=True)
        ids.append(own)
        counts.append(n.astype(np.int32))
        packed.append(pack(hashes[a:b]).tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(key[cuts], pa.int64()), pa.array(ids, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32())),
         pa.array(packed, pa.binary())], ["key", "ids", "counts", "hashes"])


def _unpacked_rows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The documents and hashes of packed rows."""
    if not len(rows):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    ids, counts = (np.concatenate([np.asarray(x, np.int64) for x in rows.column(c).to_pylist()]) for c in ("ids", "counts"))
    return np.repeat(ids, counts), unpack(b"".join(rows.column("hashes").to_pylist()))


def _leaves(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, prefix, document and least document with that hash, for the suffixes of a few texts at a time."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for first, texts in text_groups(batch.column(1).cast(pa.binary()).to_pylist()):
        hashes, prefix, text = suffixes(texts)
        if len(hashes):
            order = np.argsort(hashes)
            hashes, prefix, doc = hashes[order], prefix[order], ids[first + text[order]]
            node = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
            least = np.repeat(np.minimum.reduceat(doc, node), np.diff(node, append=len(hashes)))
            yield hashes, prefix, doc, least


def _groups(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For every prefix number: its first group, and how many groups it is split into."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PREFIXES, np.int64)
        for batch in batches:
            for _, texts in text_groups(batch.column(0).cast(pa.binary()).to_pylist()):
                counts += np.bincount(suffixes(texts)[1], minlength=PREFIXES)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["prefix", "n"])

    counts = np.zeros(PREFIXES, np.int64)
    for prefix, n in rows.select("text").mapInArrow(counted, "prefix long, n long").groupBy("prefix").agg(F.sum("n")).collect():
        counts[prefix] = n
    splits = np.maximum(1, -(-counts // GROUP_SUFFIXES))
    first, group, held = np.zeros(PREFIXES, np.int64), 0, 0
    for i, n in enumerate(counts.tolist()):
        if held and held + n > GROUP_SUFFIXES:
            group, held = group + 1, 0
        first[i] = group
        held += n
        if splits[i] > 1:
            group, held = group + int(splits[i]), 0
    return first, splits


def _bundles(documents: DataFrame) -> int:
    """How many bundles the documents are dealt into by their id: a prime, so that regular gaps between ids do no harm."""
    n = 3 + documents.count() // BUNDLE_DOCUMENTS
    while any(n % k == 0 for k in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def repeated_passages(rows: DataFrame, bundles: int) -> DataFrame:
    """For (doc_id, text): the suffixes whose passage also starts in a document with a lesser id, packed by bundle."""
    first, splits = _groups(rows)

    def nearby(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, _, doc, least in _leaves(batch):
                later = doc > least
                yield _packed_rows(doc[later] % bundles, doc[later], hashes[later])

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, prefix, _, least in _leaves(batch):
                node = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
                hashes, prefix, doc = hashes[node], prefix[node], least[node]
                yield _packed_rows(first[prefix] + (hashes >> np.uint64(40)).astype(np.int64) % splits[prefix], doc, hashes)

    def subtree(table: pa.Table) -> pa.Table:
        doc, hashes = _unpacked_rows(table)
        order = np.argsort(hashes)
        hashes, doc = hashes[order], doc[order]
        node = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        later = doc > np.repeat(np.minimum.reduceat(doc, node), np.diff(node, append=len(doc)))
        return pa.Table.from_batches([_packed_rows(doc[later] % bundles, doc[later], hashes[later])])

    return rows.mapInArrow(nearby, PACKED_ROWS).unionByName(
        rows.mapInArrow(leaves, PACKED_ROWS).groupBy("key").applyInArrow(subtree, PACKED_ROWS))


def cut_words(text: bytes, hashes: np.ndarray) -> tuple[int, list[bytes]]:
    """The number of words of a text, and those outside the passages with the given hashes."""
    words = text.split()
    if not len(hashes):
        return len(words), words
    own = unpack(pack(hash_runs(hash_words([text])[0], WINDOW)).tobytes())
    starts, size = np.flatnonzero(np.isin(own, hashes)), len(words) + 1
    covered = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + WINDOW, minlength=size)) > 0
    return len(words), [w for w, gone in zip(words, covered.tolist()) if not gone]


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words, joined by spaces, for every document."""
    known = in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bundles = _bundles(known)
    found = repeated_passages(known.where("doc_id is not null and text is not null"), bundles)

    def cut(texts: pa.Table, passages: pa.Table) -> pa.Table:
        doc, hashes = _unpacked_rows(passages)
        order = np.argsort(doc, kind="stable")
        doc, hashes, out = doc[order], hashes[order], []
        for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").cast(pa.binary()).to_pylist()):
            own = [] if doc_id is None else hashes[slice(*np.searchsorted(doc, [doc_id, doc_id + 1]))]
            count, kept = cut_words(text or b"", own)
            out.append((doc_id, count, count - len(kept), b" ".join(kept).decode()))
        columns = list(zip(*out)) or [()] * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                        names=["doc_id", "n_words", "n_removed", "kept"])

    # Rows without an id are spread by their text.
    bundle = F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(bundles))
    return (known.withColumn("key", bundle).groupBy("key").cogroup(found.groupBy("key"))
            .applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the kept words for every document."""
    return without_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
