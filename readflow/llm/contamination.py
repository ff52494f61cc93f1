"""Benchmark passages inside documents, found by an edit-distance search over word windows.

A passage counts as leaked if some run of a document's words is within an edit
distance (words inserted, deleted or replaced) of ``1 - similarity`` times the
passage's length. Case and ASCII punctuation don't matter.

1. A passage and a run so close share ``SEED_WORDS`` consecutive words, so only windows
   around shared seeds are looked at. Nothing within the distance is lost here.
2. Windows and passages of one length are embedded by a random walk: a hash of the
   current word and the step decides whether the walk stays or moves on. Sequences at a
   small edit distance become sequences at a small Hamming distance.
3. Embeddings that agree in a few sampled places are candidates. The sampling is repeated
   until passages with as many edits as allowed are found with the target recall, whether words
   were added, deleted, replaced or all of these.
   Where that would take too many samplings, every place with enough seeds is a candidate.
4. Every candidate is checked by its exact edit distance.

Passages under ``LEAST_WORDS`` words are too short to tell and are never reported. Those of
``LEAST_WORDS`` words must match exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.llm.batches import in_small_batches
from readflow.llm.words import LETTERS_AND_DIGITS, hash_runs, hash_words, mix, text_groups

SEED_WORDS, LEAST_WORDS = 3, 5
#: Places of an embedding that a key samples, independent walks, and the recall to reach.
SAMPLED, WALKS, RECALL = 3, 8, 0.99
#: Kinds of edits whose recall is estimated, each with as many made-up changes of a passage.
EDIT_KINDS, TRIALS = (frozenset({"add", "delete", "replace"}), frozenset({"add"}), frozenset({"delete"}), frozenset({"replace"})), 40
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: No more samplings than this for passages of one length.
MOST_TABLES = 256
#: Passages are searched for in groups of about this many bytes, so that what is sent to tasks is bounded.
INDEX_BYTES = 16_000_000


def allowed_edits(length: int, similarity: float) -> int:
    return int(length * (1 - similarity) + 1e-9) if length > LEAST_WORDS else 0


def embed(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, walk: int) -> np.ndarray:
    """Random-walk embeddings of the windows of ``lengths`` words at ``starts``, one row each.

    A window of n words has 2 n places; what follows them in its row means nothing.
    """
    lengths = np.broadcast_to(lengths, len(starts))
    steps = 2 * int(lengths.max(initial=0))
    signs = mix(np.arange(steps, dtype=np.uint64) + np.uint64(1_000_003 * (walk + 1))) | np.uint64(1)
    at, ends, out = starts.copy(), starts + lengths, np.zeros((steps, len(starts)), np.uint64)
    words = np.append(words, np.uint64(0))
    for step in range(steps):
        out[step] = word = words[np.where(at < ends, at, -1)]
        at += (word * signs[step] >> np.uint64(63)).astype(np.int64)
    return out.T


def least_edits(passage: np.ndarray, text: np.ndarray) -> int:
    """The least edit distance between the passage and any run of consecutive words of the text."""
    row = np.zeros(len(text) + 1, np.int64)
    places = np.arange(len(text) + 1)
    for i, word in enumerate(passage, 1):
        change = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[i], change]) - places) + places
    return int(row.min())


@dataclass
class PassageIndex:
    """Passages by seed, and by sampled places of their embeddings."""

    ids: list[int]
    texts: list[bytes]
    similarity: float
    recall: float = RECALL
    passages: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        words, offsets = hash_words([t.translate(LETTERS_AND_DIGITS) for t in self.texts])
        for i in range(len(self.texts)):
            if offsets[i + 1] - offsets[i] >= LEAST_WORDS:
                self.passages[i] = words[offsets[i]:offsets[i + 1]]
        seeds = [(int(h), i, at) for i, p in self.passages.items() for at, h in enumerate(hash_runs(p, SEED_WORDS))]
        seeds.sort()
        self.seed = np.array([s[0] for s in seeds], np.uint64)
        self.seed_passage = np.array([s[1] for s in seeds], np.int64)
        self.seed_at = np.array([s[2] for s in seeds], np.int64)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.seed & np.uint64((1 << 22) - 1)] = True
        self.lengths = np.array([len(self.passages.get(i, ())) for i in range(len(self.texts))], np.int64)
        self.edits = np.array([allowed_edits(int(n), self.similarity) for n in self.lengths], np.int64)
        self.tables = {int(n): self._sample(int(n)) for n in np.unique(self.lengths) if n}
        self.unsampled = np.array([n > 0 and not self.tables[n] for n in self.lengths.tolist()], bool)

    def _sample(self, length: int) -> list[tuple[int, np.ndarray, dict[int, list[int]]]]:
        """Keys (walk, places, passages by key) for passages of one length, as many as the recall takes; none if that is too many."""
        own = [i for i, n in enumerate(self.lengths) if n == length]
        rng, edits = np.random.default_rng(length), allowed_edits(length, self.similarity)
        missed, tables = np.ones((len(EDIT_KINDS), TRIALS)), []
        base = self.passages[own[0]]
        changed = []
        for kinds in np.repeat(np.array(EDIT_KINDS, object), TRIALS):
            word = list(base)
            for kind in rng.choice(sorted(kinds), edits):
                at = int(rng.integers(0, len(word)))
                word[at:at + (kind != "add")] = [] if kind == "delete" else [np.uint64(rng.integers(1, 1 << 62))]
            changed.append(np.array([*word, *rng.integers(1, 1 << 62, length)][:length], np.uint64))
        trial, known = np.concatenate(changed), np.concatenate([self.passages[i] for i in own])
        walks = [(embed(trial, np.arange(missed.size) * length, length, w),
                  embed(known, np.arange(len(own)) * length, length, w)) for w in range(WALKS)]
        while missed.mean(1).max() > 1 - self.recall and len(tables) < MOST_TABLES:
            walk = len(tables) % WALKS
            places = np.sort(rng.choice(2 * length, SAMPLED, replace=False))
            missed *= ~(walks[walk][0][:, places] == walks[walk][1][0, places]).all(1).reshape(missed.shape)
            keys: dict[int, list[int]] = {}
            for i, key in zip(own, self._key(walks[walk][1], places)):
                keys.setdefault(key, []).append(i)
            tables.append((walk, places, keys))
        return tables if missed.mean(1).max() <= 1 - self.recall else []

    @staticmethod
    def _key(embedded: np.ndarray, places: np.ndarray) -> list[int]:
        total = np.zeros(len(embedded), np.uint64)
        for p in places:
            total = total * MULTIPLIER + embedded[:, p]
        return total.tolist()

    def find(self, words: np.ndarray, offsets: np.ndarray) -> dict[int, dict[int, int]]:
        """For each text with leaks: its passages and their edit distances."""
        runs = hash_runs(words, SEED_WORDS)
        at = np.flatnonzero(self.maybe[runs & np.uint64((1 << 22) - 1)])
        low, high = (np.searchsorted(self.seed, runs[at], side) for side in ("left", "right"))
        at, low, n = at[high > low], low[high > low], (high - low)[high > low]
        if not len(at):
            return {}
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(at, n)
        passage, begin = self.seed_passage[entry], at - self.seed_at[entry]
        kept = self._enough_seeds(passage, begin, len(words))
        at, passage, begin = at[kept], passage[kept], begin[kept]
        text = np.searchsorted(offsets, at, "right") - 1
        whole = self.unsampled[passage]
        exact = self._check_all(words, offsets, begin[whole], passage[whole], text[whole])
        passage, begin, text = passage[~whole], begin[~whole], text[~whole]
        edits = self.edits[passage]
        shift = np.arange(-int(edits.max(initial=0)), int(edits.max(initial=0)) + 1)
        around, of, allowed, length = (np.broadcast_to(x, (len(shift), len(begin))).ravel() for x in (
            begin + shift[:, None], text, edits, self.lengths[passage]))
        inside = ((around >= offsets[of]) & (around < offsets[of + 1])
                  & (np.repeat(np.abs(shift), len(begin)) <= allowed))
        windows, first = np.unique(np.stack([length[inside], around[inside]]), axis=1, return_index=True)
        found = self._check(words, offsets, windows[1], windows[0], of[inside][first])
        for of_text, leaks in exact.items():
            found.setdefault(of_text, {}).update(leaks)
        return found

    def _check_all(self, words: np.ndarray, offsets: np.ndarray, begin: np.ndarray, passage: np.ndarray,
                   text: np.ndarray) -> dict[int, dict[int, int]]:
        """The passages within their edit distance of the words around and between their places in a text."""
        found: dict[int, dict[int, int]] = {}
        order = np.lexsort((begin, passage, text))
        begin, passage, text = begin[order], passage[order], text[order]
        cuts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(passage, prepend=-1) != 0)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(begin)]):
            i, t = int(passage[a]), int(text[a])
            edits = int(self.edits[i])
            low, high = max(int(offsets[t]), int(begin[a]) - edits), int(begin[b - 1] + self.lengths[i]) + edits
            least = least_edits(self.passages[i], words[low:min(high, int(offsets[t + 1]))])
            if least <= edits:
                found.setdefault(t, {})[i] = least
        return found

    def _enough_seeds(self, passage: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
        """Which seeds have as many others of their passage nearby as the allowed edits must leave.

        Each edit spoils at most ``SEED_WORDS`` of a passage's seeds, and shifts the rest by one word at most.
        """
        edits = self.edits[passage]
        needed = self.lengths[passage] - SEED_WORDS + 1 - SEED_WORDS * edits
        line = passage * (3 * size + 3_000_000) + begin + 1_000_000
        ordered = np.sort(line)
        near = np.searchsorted(ordered, line + 2 * edits, "right") - np.searchsorted(ordered, line - 2 * edits)
        return near >= needed

    def _check(self, words: np.ndarray, offsets: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
               texts: np.ndarray) -> dict[int, dict[int, int]]:
        """Look the windows up in the sampled tables and verify the passages found by their edit distance."""
        embedded = [embed(words, starts, lengths, walk) for walk in range(WALKS if len(starts) else 0)]
        candidates: dict[tuple[int, int], set[int]] = {}
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            for walk, places, keys in self.tables[length]:
                for row, key in zip(own.tolist(), self._key(embedded[walk][own], places)):
                    for i in keys.get(key, ()):
                        candidates.setdefault((int(texts[row]), i), set()).add(int(starts[row]))
        found: dict[int, dict[int, int]] = {}
        for (text, i), places in candidates.items():
            length, edits, least = int(self.lengths[i]), int(self.edits[i]), len(words)
            for start in sorted(places):
                low, high = max(int(offsets[text]), start - edits), min(int(offsets[text + 1]), start + length + edits)
                least = min(least, least_edits(self.passages[i], words[low:high])) if least else 0
            if least <= edits:
                found.setdefault(text, {})[i] = least
        return found


def leaked_passages(text: str | Column, index: PassageIndex) -> Column:
    """Array of (item_id, edits, words) of the index's passages that the text contains; empty if none."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("words", pa.int32())]))

    @F.arrow_udf("array<struct<item_id long, edits int, words int>>")
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for _, group in text_groups(texts.cast(pa.binary()).to_pylist()):
            found = index.find(*hash_words([t.translate(LETTERS_AND_DIGITS) for t in group]))
            out += [[{"item_id": index.ids[i], "edits": e, "words": len(index.passages[i])}
                     for i, e in sorted(found.get(k, {}).items())] for k in range(len(group))]
        return pa.array(out, kind)

    return search(text)


def passage_indexes(benchmark: DataFrame, similarity: float = 0.8) -> list[PassageIndex]:
    """Indexes that together hold every benchmark passage, each of about ``INDEX_BYTES`` at most."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // INDEX_BYTES
    indexes = []
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        if own:
            indexes.append(PassageIndex([r["item_id"] for r in own], [r["text"].encode() for r in own], similarity))
    return indexes


def with_leaks(documents: DataFrame, benchmark: DataFrame, name: str, similarity: float = 0.8) -> DataFrame:
    """The documents with an array column ``name`` of the benchmark passages that they contain."""
    none = F.array().cast("array<struct<item_id:bigint,edits:int,words:int>>")
    found = [leaked_passages("text", i) for i in passage_indexes(benchmark, similarity)]
    return in_small_batches(documents).withColumn(name, F.concat(*found) if found else none)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark passage in it: doc_id, item_id, edits, words, similarity."""
    leaks = with_leaks(documents.select("doc_id", "text"), benchmark, "leaks").select("doc_id", F.explode("leaks").alias("x"))
    return leaks.select("doc_id", "x.item_id", "x.edits", "x.words", (1 - F.col("x.edits") / F.col("x.words")).alias("similarity"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark passage."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "text")
    return with_leaks(rows, benchmark, "leaks").where(F.size("leaks") == 0).select("row.*")
