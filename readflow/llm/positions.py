"""Byte strings of ``WINDOW`` bytes that repeat across documents, found by prefix doubling.

Every text position is named by the bytes that begin there. Names double in length (1, 2, 4, ... bytes)
by pairing the name at a position with the one at a growing offset, until they tell positions apart or
cover a window. Names are hashes, so equal strings have equal names everywhere, and Spark has to bring
positions together only twice:

1. With names of ``RANKED`` bytes. Every window takes the least of the names in it, so of about 14
   positions one is compared. The windows around it, which took the same name, are its stretch. A
   stretch that a document with a lesser id has too is repeated. Positions whose name is unique drop out.
2. With names of whole windows, for the stretches that share a name but differ: these lie where repeated
   strings begin or end.

Documents are dealt into bundles. Of equal stretches in a bundle only the first is sent, so a string in
very many documents doesn't fill one task. All steps are one Spark plan, in which the texts are shuffled once.

NULL counts as empty. Documents without an id keep all their bytes and take none from others; repeated
rows of one document don't take from each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.llm.batches import in_small_batches
from readflow.llm.words import mix, text_groups

WINDOW, RANKED = 50, 24
#: Bytes of text in one bundle, bytes of text whose names meet in one shard, and the most stretches a shard takes unsplit.
BUNDLE_BYTES, SHARD_BYTES, SHARD_STRETCHES = 8_000_000, 32_000_000, 8_000_000

_BYTE_NAME = np.random.default_rng(20260302).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_HALF, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
#: What travels of a name: 4 bytes that tell whether it is unique in its shard, and 6 of the longer name.
RECORD = np.dtype([("short", "<u4"), ("long", "<u4"), ("more", "<u2")])
NAMED = "shard long, bundle long, ids binary, counts binary, names binary"
ANSWERS = "bundle long, kind int, marks binary"
REPEATED, DISPUTED, REPEATED_WINDOW = range(3)


@dataclass
class Stretches:
    """Stretches of windows in a few texts: where they start, how many windows they have, and their names.

    ``short`` names the ``RANKED`` bytes that all of a stretch's windows share, ``mark`` its whole text.
    """

    longest: np.ndarray
    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    short: np.ndarray
    mark: np.ndarray

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, start, short name and mark of every window of the chosen stretches."""
        count = self.count[chosen]
        start = np.repeat(self.start[chosen] - np.cumsum(count) + count, count) + np.arange(count.sum())
        one, other = _window_names(self.longest, start)
        return np.repeat(self.text[chosen], count), start, one, _marked(one, other)


def _marked(short: np.ndarray, name: np.ndarray) -> np.ndarray:
    """A name that can be read back from a record: 16 bits of the short name above 48 of the long one."""
    return (short >> _HALF << np.uint64(48)) | (name & np.uint64((1 << 48) - 1))


def _window_names(longest: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent names of the windows at ``start``, from the pair of 32-byte names that covers each."""
    a, b = mix(longest[start]), mix(longest[start + WINDOW - 32])
    return mix(a + b * np.uint64(3)), mix(a * np.uint64(5) + b)


def stretches(texts: list[bytes]) -> Stretches:
    data = np.frombuffer(b"".join([*texts, bytes(2 * WINDOW)]), np.uint8)
    names, length = {1: _BYTE_NAME[data]}, 1
    power = lambda n: np.uint64(pow(_STEP, n, 1 << 64))
    while length < 32:
        names[2 * length] = names[length][:-length] * power(length) + names[length][length:]
        length *= 2
    short = names[16][:-8] * power(8) + names[8][16:]
    short = mix(short)
    # The least name in reach of every window; of equal ones the first, as positions break ties.
    least = (short & ~_LOW) | np.arange(len(short), dtype=np.uint64)
    reach, length = WINDOW - RANKED + 1, 1
    while 2 * length <= reach:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    least = np.minimum(least[:len(least) - (reach - length)], least[reach - length:])
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    fitting = np.maximum(0, sizes - WINDOW + 1)
    text = np.repeat(np.arange(len(texts)), fitting)
    at = np.repeat(ends - sizes - np.cumsum(fitting) + fitting, fitting) + np.arange(fitting.sum())
    chosen = (least[at] & _LOW).astype(np.int64)
    first = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    count = np.diff(first, append=len(at))
    start, own = at[first], short[chosen[first]]
    one, other = _window_names(names[32], start)
    last, _ = _window_names(names[32], start + count - 1)
    whole = mix(other + last * np.uint64(7) + count.astype(np.uint64))
    return Stretches(names[32], text[first], start, count, own, _marked(own, whole))


@dataclass
class Bundle:
    """The texts of one bundle by ascending id, in groups with their stretches."""

    ids: np.ndarray
    texts: list[bytes]
    groups: list[tuple[int, list[bytes], Stretches]]

    @classmethod
    def of(cls, table: pa.Table) -> Bundle:
        table = table.filter(table.column("doc_id").is_valid()).sort_by("doc_id")
        texts = [t or b"" for t in table.column("text").cast(pa.binary()).to_pylist()]
        return cls(table.column("doc_id").to_numpy(), texts, [(i, g, stretches(g)) for i, g in text_groups(texts)])

    def first_of_each(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All marks, and of each distinct one its place, short name and least document."""
        marks = np.concatenate([np.empty(0, np.uint64), *[s.mark for _, _, s in self.groups]])
        short = np.concatenate([np.empty(0, np.uint64), *[s.short for _, _, s in self.groups]])
        text = np.concatenate([np.empty(0, np.int64), *[i + s.text for i, _, s in self.groups]])
        _, first = np.unique(marks, return_index=True)
        return marks, first, short[first], self.ids[text[first]]

    def repeated(self, answers: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Whether each stretch is repeated, and whether its windows have to be looked at one by one."""
        marks, text = (np.concatenate([np.empty(0, k), *parts]) for k, parts in (
            (np.uint64, [s.mark for _, _, s in self.groups]), (np.int64, [i + s.text for i, _, s in self.groups])))
        repeated = _later(marks, self.ids[text]) | np.isin(marks, answers[REPEATED])
        return repeated, ~repeated & np.isin(marks, answers[DISPUTED])

    def disputed_windows(self, disputed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, start (within its group), short name and mark of every window of the disputed stretches."""
        found, at = [], 0
        for i, _, s in self.groups:
            text, *rest = s.windows(np.flatnonzero(disputed[at:at + len(s.mark)]))
            found.append((i + text, *rest))
            at += len(s.mark)
        kinds = (np.int64, np.int64, np.uint64, np.uint64)
        return tuple(np.concatenate([np.empty(0, k), *part]) for k, part in zip(kinds, list(zip(*found)) or [()] * 4))


def _later(marks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a document with a lesser id has the same mark (``ids`` ascend)."""
    _, first, group = np.unique(marks, return_index=True, return_inverse=True)
    return ids > ids[first][group]


def _records(shard: np.ndarray, bundle: int, ids: np.ndarray, short: np.ndarray, mark: np.ndarray) -> pa.Table:
    """One row for each shard: its documents, how many names each has, and the packed names in that order."""
    order = np.lexsort((ids, shard))
    shard, ids = shard[order], ids[order]
    names = np.empty(len(order), RECORD)
    names["short"], names["long"] = short[order] >> _HALF, mark[order] & _LOW
    names["more"] = mark[order] >> _HALF & np.uint64(0xFFFF)
    cuts = np.flatnonzero(np.diff(shard, prepend=-1))
    rows = []
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(shard)]):
        own = np.flatnonzero(np.diff(ids[a:b], prepend=ids[a] - 1))
        counts = np.diff(own, append=b - a).astype(np.int32)
        rows.append((int(shard[a]), bundle, ids[a:b][own].tobytes(), counts.tobytes(), names[a:b].tobytes()))
    return _table(rows, NAMED)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _answers(table: pa.Table) -> dict[int, np.ndarray]:
    kinds, marks = table.column("kind").to_pylist(), table.column("marks").to_pylist()
    return {k: np.frombuffer(b"".join(m for own, m in zip(kinds, marks) if own == k), np.uint64)
            for k in (REPEATED, DISPUTED, REPEATED_WINDOW)}


def _compare(table: pa.Table, all_disputed: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the names of one shard, sorted: their bundles and marks, and what is known about them.

    Names that are neither repeated nor disputed are left out.
    """
    rows = [[np.frombuffer(x, kind) for x in table.column(c).to_pylist()]
            for c, kind in (("ids", np.int64), ("counts", np.int32), ("names", RECORD))]
    ids = np.concatenate([np.repeat(i, n) for i, n in zip(*rows[:2])])
    bundle = np.repeat(table.column("bundle").to_numpy(), [len(n) for n in rows[2]])
    names = np.concatenate(rows[2])
    short = names["short"].astype(np.uint64)
    mark = short << np.uint64(48) | names["more"].astype(np.uint64) << _HALF | names["long"]
    order = np.lexsort((ids, mark, short))
    short, mark, ids, bundle = short[order], mark[order], ids[order], bundle[order]
    new_name = np.diff(short, prepend=~short[:1]) != 0
    new_mark = new_name | (np.diff(mark, prepend=~mark[:1]) != 0)
    first = np.flatnonzero(new_mark)
    later = ids > np.repeat(ids[first], np.diff(first, append=len(ids)))
    name = np.cumsum(new_name) - 1
    disputed = (np.bincount(name, new_mark) > 1)[name] | all_disputed
    known = later | disputed
    return bundle[known], mark[known], np.where(later[known], REPEATED, DISPUTED)


def _told(bundle: np.ndarray, mark: np.ndarray, kind: np.ndarray) -> pa.Table:
    """The answers, one row for each bundle and kind."""
    order = np.lexsort((kind, bundle))
    bundle, mark, kind = bundle[order], mark[order], kind[order]
    cuts = np.flatnonzero((np.diff(bundle, prepend=-1) != 0) | (np.diff(kind, prepend=-1) != 0)).tolist()
    return _table([(int(bundle[a]), int(kind[a]), mark[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(mark)])], ANSWERS)


def _shard_splits(texts: DataFrame, shards: int) -> np.ndarray:
    """Into how many parts each shard of short names is split: more than one where a name has very many different stretches."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shards, np.int64)
        for batch in batches:
            for _, group in text_groups(batch.column(0).cast(pa.binary()).to_pylist()):
                found = stretches(group)
                _, first = np.unique(found.mark, return_index=True)
                counts += np.bincount((found.short[first] & _LOW).astype(np.int64) % shards, minlength=shards)
        yield from _table(list(enumerate(counts.tolist())), "shard long, n long").to_batches()

    total = texts.mapInArrow(counted, "shard long, n long").groupBy("shard").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(shards, np.int64)
    for shard, n in total:
        counts[shard] = n
    return 1 + counts // SHARD_STRETCHES


def without_repeated_bytes(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of every document.

    A byte is removed if it lies in a string of ``WINDOW`` bytes that a document with a lesser id has too;
    spans are maximal runs of removed bytes.
    """
    known = in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bundles, shards = 1 + size // BUNDLE_BYTES, 1 + size // SHARD_BYTES
    splits = _shard_splits(known.select("text"), shards)
    part = np.concatenate([[0], np.cumsum(splits)])
    split_parts = set(np.flatnonzero(np.repeat(splits, splits) > 1).tolist())
    # Rows without an id are spread by their text.
    bundle = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(bundles))
    bundled = known.withColumn("bundle", bundle).groupBy("bundle")

    def name_stretches(key: tuple, table: pa.Table) -> pa.Table:
        found = Bundle.of(table)
        marks, first, short, ids = found.first_of_each()
        shard = (short & _LOW).astype(np.int64) % shards
        return _records(part[shard] + (marks[first] & _LOW).astype(np.int64) % splits[shard], key[0].as_py(), ids, short, marks[first])

    def compare_stretches(key: tuple, table: pa.Table) -> pa.Table:
        return _told(*_compare(table, key[0].as_py() in split_parts))

    def name_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        found = Bundle.of(table)
        text, _, short, mark = found.disputed_windows(found.repeated(_answers(answers))[1])
        _, first = np.unique(mark, return_index=True)
        ids, short, mark = found.ids[text[first]], short[first], mark[first]
        return _records((short & _LOW).astype(np.int64) % shards, key[0].as_py(), ids, short, mark)

    def compare_windows(table: pa.Table) -> pa.Table:
        where, mark, kind = _compare(table, False)
        repeated = kind == REPEATED
        return _told(where[repeated], mark[repeated], np.full(repeated.sum(), REPEATED_WINDOW))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        found, answers = Bundle.of(table), _answers(answers)
        repeated, disputed = found.repeated(answers)
        text, start, _, mark = found.disputed_windows(disputed)
        gone = _later(mark, found.ids[text]) | np.isin(mark, answers[REPEATED_WINDOW])
        text, start = text[gone], start[gone]
        rows, at = [], 0
        for i, group, s in found.groups:
            own = slice(*np.searchsorted(text, [i, i + len(group)]))
            whole = np.flatnonzero(repeated[at:at + len(s.mark)])
            at += len(s.mark)
            rows += _cut_texts(found.ids[i:i + len(group)].tolist(), group, [
                (s.start[whole], s.start[whole] + s.count[whole] - 1 + WINDOW), (start[own], start[own] + WINDOW)])
        unnamed = table.filter(table.column("doc_id").is_null()).column("text").cast(pa.binary()).to_pylist()
        rows += [(None, len(t or b""), 0, 0, t or b"") for t in unnamed]
        return _table(rows, KEPT)

    answers = bundled.applyInArrow(name_stretches, NAMED).groupBy("shard").applyInArrow(compare_stretches, ANSWERS)
    windows = bundled.cogroup(answers.groupBy("bundle")).applyInArrow(name_windows, NAMED)
    answers = answers.unionByName(windows.groupBy("shard").applyInArrow(compare_windows, ANSWERS))
    return bundled.cogroup(answers.groupBy("bundle")).applyInArrow(cut, KEPT)


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _cut_texts(ids: list[int], texts: list[bytes], runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
    """Rows of the given texts without the byte runs (start, end), which count from the first text's start."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    covered = np.zeros(len(data) + 1, np.int64)
    for start, end in runs:
        covered += np.bincount(start, minlength=len(covered)) - np.bincount(end, minlength=len(covered))
    gone, at = np.cumsum(covered)[:-1] > 0, 0
    for doc_id, text in zip(ids, texts):
        own = gone[at:at + len(text)]
        removed = int(own.sum())
        spans = int((np.diff(own, prepend=False) & own).sum()) if removed else 0
        yield doc_id, len(text), removed, spans, data[at:at + len(text)][~own].tobytes() if removed else text
        at += len(text)


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the kept bytes for every document."""
    return without_repeated_bytes(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
