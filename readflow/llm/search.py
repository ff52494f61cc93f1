"""Ranked lexical search: the best documents for each item of a benchmark.

Scores are sums of products of two whole numbers, a term's weight in the item and its impact in the
document, so they are computed as dense matrix products, tile by tile. An item tile holds a few items and
only the terms that occur in them; a document tile holds the impacts of those terms. Products are taken in
float64. A tile has so few terms that its sums stay below 2**53, where float64 counts exactly, and the
sums of several tiles are added as integers. Each task keeps the best documents of every item, and Spark
merges them.

Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased. NULL and empty
texts have no terms and are never ranked, nor are documents without an id. Rows with the same item_id are
one item, and rows without one are left out. Repeated documents count and rank like any others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readflow.llm.batches import in_small_batches
from readflow.llm.words import LETTERS_AND_DIGITS, text_groups
from readflow.session import materialize

#: Bytes of item texts searched for in one pass over the documents, which bounds what every task is sent.
PASS_BYTES = 4_000_000
ITEMS_PER_TILE, TERMS_PER_TILE = 64, 4096
#: An impact is below 1e6 and a weight below 1000 * ln(2**65), so these are the most terms whose sum is exact.
EXACT_TERMS = int(2 ** 53 / (1e6 * 1000 * 65 * math.log(2)))
assert TERMS_PER_TILE < EXACT_TERMS
BEST, RANKED = "item_id long, doc_id long, score long", "item_id long, rank int, doc_id long, score long"


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS_AND_DIGITS).split()


class ItemTerms:
    """The vocabulary of some items, and which of its terms each item has."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        of_item: dict[int, set[bytes]] = {}
        for item_id, text in items:
            of_item.setdefault(item_id, set()).update(terms(text.encode()))
        self.ids = np.array(sorted(of_item), np.int64)
        number = {t: i for i, t in enumerate(sorted(set().union(*of_item.values())))}
        self.vocabulary = pa.array(number, pa.binary())
        self.terms = [np.array(sorted(map(number.__getitem__, of_item[i])), np.int64) for i in self.ids.tolist()]

    def occurrences(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text its number of terms; and text, vocabulary term and count of each term in a text."""
        size = max(1, len(self.vocabulary))
        # A view, not a cast, since damaged texts may not be UTF-8.
        split = pc.ascii_split_whitespace(pa.array([t.translate(LETTERS_AND_DIGITS) for t in texts], pa.binary()).view(pa.string()))
        text, term = pc.list_parent_indices(split).to_numpy(), split.flatten().view(pa.binary())
        # A space at either end of a text leaves an empty string there, which is no term.
        count = np.bincount(text[pc.binary_length(term).to_numpy() > 0], minlength=len(texts))
        found = pc.index_in(term, self.vocabulary)
        pair, times = np.unique(text[found.is_valid().to_numpy(zero_copy_only=False)] * size + found.drop_null().to_numpy(), return_counts=True)
        return count, pair // size, pair % size, times


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, texts in text_groups(batch.column(1).cast(pa.binary()).to_pylist()):
            yield ids[first:first + len(texts)], texts


def _statistics(documents: DataFrame, items: ItemTerms) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and for each vocabulary term how many documents have it."""
    size = len(items.vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for _, texts in _text_groups(batches):
            count, _, term, _ = items.occurrences(texts)
            totals[:size] += np.bincount(term, minlength=size)
            totals[size:] += np.count_nonzero(count), count.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["term", "n"])

    totals = np.zeros(size + 2, np.int64)
    for term, n in documents.mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    return int(totals[size]), int(totals[size + 1]), totals[:size]


def best_rows(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each column the ``most`` greatest scores with their ids; of equal scores, those with the least ids."""
    order = np.lexsort((ids, -scores), axis=0)[:most]
    return np.take_along_axis(ids, order, 0), np.take_along_axis(scores, order, 0)


def _search(documents: DataFrame, items: ItemTerms, most: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for every item."""
    docs, total, having = _statistics(documents, items)
    weight = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(n) + 1))) for n in having], np.float64)
    tiles = []
    for at in range(0, len(items.ids), ITEMS_PER_TILE):
        own = items.terms[at:at + ITEMS_PER_TILE]
        columns = np.unique(np.concatenate(own))
        for some in (columns[i:i + TERMS_PER_TILE] for i in range(0, len(columns), TERMS_PER_TILE)):
            tiles.append((at, some, np.stack([np.isin(some, t) * weight[some] for t in own], axis=1)))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_ids, best = (np.zeros((most, len(items.ids)), np.int64) for _ in range(2))
        for ids, texts in _text_groups(batches):
            count, text, term, times = items.occurrences(texts)
            length = 10 + 90 * count * docs // max(1, total)
            impact = 1_000_000_000 * times // (1000 * times + 8 * length[text])
            scores = np.zeros((len(texts), len(items.ids)), np.int64)
            place = np.full(len(having), -1)
            for at, columns, weights in tiles:
                place[columns] = np.arange(len(columns))
                inside = place[term] >= 0
                tile = np.zeros((len(texts), len(columns)))
                tile[text[inside], place[term[inside]]] = impact[inside]
                scores[:, at:at + weights.shape[1]] += (tile @ weights).astype(np.int64)
                place[columns] = -1
            own = np.broadcast_to(ids[:, None], scores.shape)
            best_ids, best = best_rows(np.concatenate([best_ids, own]), np.concatenate([best, scores]), most)
        row, item = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (items.ids[item], best_ids[row, item], best[row, item])],
                                         ["item_id", "doc_id", "score"])

    return documents.where("doc_id is not null").mapInArrow(ranked, BEST)


def rank_documents(documents: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``most`` highest-scoring documents of every item.

    Equal scores rank by ascending doc_id. Documents with a score of 0 aren't listed.
    """
    docs = in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = docs.sparkSession.createDataFrame([], RANKED)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    for number in range(passes):
        own = ItemTerms(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect())
        if len(own.vocabulary):
            best = _search(docs, own, most).select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= most)
            # With several passes, each one is finished before the next one's terms are sent.
            found = found.unionByName(materialize(best) if passes > 1 else best)
    return found
