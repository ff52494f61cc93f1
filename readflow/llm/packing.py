"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized, closed with an end token, and cut only if they exceed a
sequence. The pieces are dealt into groups that fit one task, and each group is packed by
best-fit decreasing. Dual-feasible functions give a lower bound on the sequences that a
group needs. A group that reaches its bound is settled. The others give up the pieces of all
sequences that aren't full, and those pieces are dealt and packed again, as long as that saves
sequences.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.llm.batches import in_small_batches
from readflow.session import materialize

#: Pieces packed together in one task, and words whose tokens a task remembers.
GROUP_PIECES, REMEMBERED = 200_000, 300_000
PIECE = "piece int, start long, length long, ids_crc32 long"
#: Unknown words encoded in one call, and how byte-level vocabularies write a space.
TOGETHER, SPACE_SIGN = 2000, "\u0120"
#: How byte-level tokenizers split texts before they look for pairs to merge.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TWO_SPACES, WORD_BORDER = re.compile(r"\s\s"), re.compile(r"(?<=\S) (?=\S)")


def byte_signs() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: visible ones for themselves, others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokens:
    """Token ids of texts as 32-bit integers; those of words with the space before them are found once and remembered.

    Made for byte-level vocabularies whose words start with the space before them: such a space
    between two visible characters always begins a new token, so texts are cut there, and the unknown
    words of many texts are encoded together and told apart by their first tokens. Texts with the name of
    a special token in them are encoded as a whole.

    Unknown words are encoded by rank, which is much faster than the tokenizer and gives the same ids if the
    vocabulary numbers its merges in order and reaches every token by them.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.known: dict[str, bytes] = {}
        names, signs = self.tokenizer.get_vocab(with_added_tokens=False), byte_signs()
        self.by_rank = tiktoken.Encoding("words", pat_str=BYTE_LEVEL_SPLIT, special_tokens={}, mergeable_ranks={
            bytes(map(signs.__getitem__, name)): i for name, i in names.items()})
        self.begins_word = np.zeros(max(names.values()) + 1, bool)
        self.begins_word[[i for name, i in names.items() if name[0] == SPACE_SIGN]] = True

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``."""
        plain = [w for w in words if w.split() == [w]]
        for word in words.difference(plain):  # empty, or with white space of its own
            self.known[word] = self.ids(" " + word)
        for at in range(0, len(plain), TOGETHER):
            some = plain[at:at + TOGETHER]
            found = self.by_rank.encode_to_numpy(" " + " ".join(some))
            begins, ids = (4 * np.flatnonzero(self.begins_word[found])).tolist(), found.tobytes()
            self.known.update((w, ids[a:b]) for w, a, b in zip(some, begins, [*begins[1:], len(ids)], strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of whole texts."""
        whole = {i for i, t in enumerate(texts) if self.special.search(t)}
        cut = [[t] if i in whole else WORD_BORDER.split(t) if TWO_SPACES.search(t) else t.split(" ") for i, t in enumerate(texts)]
        needed = set().union(*(words[1:] for words in cut))
        if len(self.known) > REMEMBERED:  # frequent words are needed now, too
            self.known = {word: self.known[word] for word in needed.intersection(self.known)}
        self.learn(needed.difference(self.known))
        for first, *words in cut:
            yield self.ids(first) + b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordTokens:
    return WordTokens(path)


def cut_pieces(ids: bytes, capacity: int) -> list[dict]:
    """Pieces of at most ``capacity`` tokens; all but the first are full."""
    total = len(ids) // 4
    first = (total - 1) % capacity + 1
    borders = [0, *range(first, total + 1, capacity)]
    return [{"piece": i, "start": a, "length": b - a, "ids_crc32": crc32(ids[4 * a:4 * b])}
            for i, (a, b) in enumerate(zip(borders, borders[1:]))]


def token_pieces(text: str | Column, tokenizer: str, end_id: int, capacity: int) -> Column:
    """Array of (piece, start, length, ids_crc32) of a text column; NULL counts as empty."""
    end = array("I", [end_id]).tobytes()
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                               ("ids_crc32", pa.int64())]))

    @F.arrow_udf(f"array<struct<{PIECE}>>")
    def pieces(texts: pa.Array) -> pa.Array:
        ids = _encoder(tokenizer).encode([t or "" for t in texts.to_pylist()])
        return pa.array([cut_pieces(found + end, capacity) for found in ids], kind)

    return pieces(text)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that hold ``lengths``, the best of two families of dual-feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    for small in range(1, capacity // 2 + 1):  # long pieces fill a bin, short ones count for nothing
        value = np.where(size > capacity - small, capacity, np.where(size < small, 0, size))
        best = max(best, -(-int(count @ value) // capacity))
    for k in range(1, 21):  # sizes rounded to multiples of 1/k
        whole = (k + 1) * size % capacity == 0
        value = np.where(whole, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int(count @ value) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every piece, and the fill of every bin."""
    bins, offsets, fills = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, b = capacity, len(fills)
            fills.append(0)
        bins[i], offsets[i] = b, fills[b]
        fills[b] += length
        if room > length:
            by_room[room - length].append(b)
            open_rooms |= 1 << (room - length)
    return bins, offsets, np.array(fills, np.int64)


def _pack_round(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Pieces with sequence_id, offset, and whether a gap to the group's bound leaves their sequence open."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if len(b)]) else None
        if table is None:
            return
        lengths = table.column("length").to_numpy()
        bins, offsets, fills = best_fit_decreasing(lengths, capacity)
        gap = len(fills) > least_bins(lengths, capacity)
        number = (((turn << 28) | TaskContext.get().partitionId()) << 28) + bins
        for name, values in (("sequence_id", number), ("offset", offsets), ("open", gap & (fills[bins] < capacity))):
            table = table.append_column(name, pa.array(values))
        yield from table.combine_chunks().to_batches()

    return pieces.repartition(groups).mapInArrow(
        pack, f"doc_id long, {PIECE}, sequence_id long, offset long, open boolean")


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Put (doc_id, piece, start, length, ids_crc32) into sequences: adds sequence_id and offset."""
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    place = [*columns, "sequence_id", "offset"]
    settled, turn = [], 0
    packed = materialize(_pack_round(pieces.select(columns), 1 + pieces.count() // group_pieces, turn, capacity))
    while True:
        settled.append(packed.where("not open").select(place))
        left = packed.where("open")
        count, before = left.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if count == 0:
            break
        turn += 1
        again = materialize(_pack_round(left.select(columns), 1 + count // group_pieces, turn, capacity))
        if again.agg(F.count_distinct("sequence_id")).first()[0] >= before:
            settled.append(left.select(place))
            break
        packed = again
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``tokenizer`` is a tokenizer file that every executor can read. An empty or NULL text
    is its end token alone. Repeated rows are packed each by themselves.
    """
    cut = in_small_batches(documents).select("doc_id", F.explode(token_pieces("text", tokenizer, end_id, capacity)).alias("x"))
    return pack_pieces(materialize(cut.select("doc_id", "x.*")), capacity)
