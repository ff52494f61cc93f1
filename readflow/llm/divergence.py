"""How far the sources of each language differ in the words they use.

Term frequencies are built in a single pass over the texts. A task counts terms in memory; when the block
is full, it is written out as runs sorted by term, one for each shard of terms. Every shard merges its
runs into the frequencies of its terms, and drops those in too few documents.

A share is the smoothed frequency of a term in a source, in billionths. Two sources differ by the sum of
their shares' differences over all terms of the language. Most terms are absent from most sources, where
shares are equal for all terms, so that sum is taken once for absent terms and corrected for each term
that occurs, as the frequencies stream by.

NULL texts, languages and sources count as ''. Repeated rows count as documents of their own.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, repeat
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readflow.llm.batches import in_small_batches
from readflow.llm.words import LETTERS_AND_DIGITS
from readflow.session import materialize

#: Counts held in memory by one task, and bytes of text whose terms are merged in one shard.
BLOCK_TERMS, SHARD_BYTES = 500_000, 32_000_000
#: Terms corrected for together, and terms of a run read at once.
TERMS_PER_PART, READ_TERMS = 5_000, 4096
BILLION, SMOOTHING = 1_000_000_000, 5

LETTERS = bytes(32 if 48 <= c <= 57 else c for c in LETTERS_AND_DIGITS)
#: A run has its terms in order, with the documents that have them and where their postings end: sources and counts.
RUN = ("lang string, shard int, names array<string>, terms array<binary>, documents array<int>, ends array<int>, "
       "sources array<int>, counts array<long>")
FREQUENCIES = "lang string, term string, sources array<string>, counts array<long>"


def _runs(block: dict[tuple[str, str], tuple[Counter, Counter]], shards: int) -> Iterator[pa.RecordBatch]:
    """The block's counts, sorted by term: for each language, one row for each shard."""
    for lang, found in groupby(sorted(block), key=itemgetter(0)):
        groups = list(found)
        parts = [pa.table({"term": pa.array(counts.keys(), pa.binary()), "source": np.full(len(counts), i, np.int32),
                           "shard": np.fromiter(map(crc32, counts), np.int64, len(counts)) % shards,
                           "count": np.fromiter(counts.values(), np.int64, len(counts)),
                           "documents": np.fromiter(map(documents.__getitem__, counts), np.int32, len(counts))})
                 for i, (counts, documents) in enumerate(map(block.__getitem__, groups))]
        run = pa.concat_tables(parts).sort_by([("shard", "ascending"), ("term", "ascending")]).combine_chunks()
        shard, term = run.column("shard").to_numpy(), run.column("term").combine_chunks()
        if not len(shard):
            continue
        first = np.flatnonzero(np.append(True, pc.not_equal(term[1:], term[:-1]).to_numpy(zero_copy_only=False)))
        documents = np.add.reduceat(run.column("documents").to_numpy(), first).astype(np.int32)
        cuts = np.flatnonzero(np.diff(shard, prepend=-1))
        inside = np.searchsorted(first, cuts)  # a shard starts with a new term
        ends = np.append(first[1:], len(shard)) - np.repeat(cuts, np.diff(inside, append=len(first)))
        lists = lambda values, starts: pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), values)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(cuts), pa.string()), pa.array(shard[cuts], pa.int32()),
             pa.array([[source for _, source in groups]] * len(cuts), pa.list_(pa.string())),
             lists(term.take(pa.array(first)), inside), lists(pa.array(documents), inside), lists(pa.array(ends, pa.int32()), inside),
             lists(run.column("source").combine_chunks(), cuts), lists(run.column("count").combine_chunks(), cuts)],
            [c.split()[0] for c in RUN.split(", ")])


def term_runs(documents: DataFrame, shards: int, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Sorted runs of term counts for (lang, source, text)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.translate(LETTERS).split()
                counts, having = block.setdefault((lang, source), (Counter(), Counter()))
                counts.update(words)
                having.update(set(words))
            if sum(len(c) for c, _ in block.values()) >= block_terms:
                yield from _runs(block, shards)
                block.clear()
        yield from _runs(block, shards)

    return documents.select("lang", "source", F.col("text").cast("binary")).mapInArrow(counted, RUN)


def _read_run(run: int, terms: pa.Array, documents: pa.Array) -> Iterator[tuple[bytes, int, int, int]]:
    """Term, documents, run and place of a run's terms, a few at a time."""
    for at in range(0, len(terms), READ_TERMS):
        some, having = terms.slice(at, READ_TERMS).to_pylist(), documents.slice(at, READ_TERMS).to_pylist()
        yield from zip(some, having, repeat(run), range(at, at + len(some)))


def merge_runs(runs: DataFrame, least_documents: int) -> DataFrame:
    """Sources and counts of every term that enough documents of its language have."""

    def merged(key: tuple, shard: pa.Table) -> pa.Table:
        column = lambda name: [shard.column(name)[i].values for i in range(len(shard))]
        names, kept = shard.column("names").to_pylist(), []
        ends, sources, counts = ([v.to_numpy() for v in column(c)] for c in ("ends", "sources", "counts"))
        rows = map(_read_run, range(len(shard)), column("terms"), column("documents"))
        for term, found in groupby(heapq.merge(*rows), key=itemgetter(0)):
            found = list(found)
            if sum(r[1] for r in found) >= least_documents:
                total = Counter()
                for _, _, run, place in found:
                    own = slice(ends[run][place - 1] if place else 0, ends[run][place])
                    for source, n in zip(sources[run][own].tolist(), counts[run][own].tolist()):
                        total[names[run][source]] += n
                kept.append((key[0].as_py(), term.decode(), list(total), list(total.values())))
        columns = list(zip(*kept)) or [()] * 4
        kinds = (pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()))
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "term", "sources", "counts"])

    return runs.groupBy("lang", "shard").applyInArrow(merged, FREQUENCIES)


def _share(count: Column | str, total: str, terms: str) -> Column:
    """1 + floor(billion * (count + smoothing) / (total + smoothing * terms)), exactly."""
    exact = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(28,0)")
    above = (exact(count) + SMOOTHING) * F.lit(BILLION).cast("decimal(10,0)")
    return 1 + F.call_function("div", above, exact(total) + exact(terms) * SMOOTHING)


def _pair_sums(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item, value: the summed differences of shares between any two sources of a language."""
    parts = counts.groupBy("lang").agg(F.ceil(F.count_distinct("term") / TERMS_PER_PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("term"), F.col("parts")).cast("int").alias("part")
    terms = counts.join(F.broadcast(parts), "lang").select("lang", part, "term", "source", "share")
    sources = groups.join(parts, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "source", "absent")

    def corrected(terms: pa.Table, sources: pa.Table) -> pa.Table:
        sources = sources.sort_by("source")
        names, absent = sources.column("source").to_pylist(), sources.column("absent").to_numpy()
        number = {s: i for i, s in enumerate(names)}
        gap = np.abs(absent[:, None] - absent)
        terms = terms.sort_by("term")
        source = np.array([number[s] for s in terms.column("source").to_pylist()], np.int64)
        share, word = terms.column("share").to_numpy(), terms.column("term").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.append(True, word[1:] != word[:-1])[:len(word)])
        sums = gap * len(cuts)
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(share)]):
            here, own = source[a:b], absent.copy()
            own[here] = share[a:b]
            change = np.abs(own[here, None] - own) - gap[here]
            sums[here] += change
            change[:, here] = 0  # pairs that both have the term are corrected from both sides already
            sums[:, here] += change.T
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        names = np.array(names, object)
        return pa.table({"lang": pa.array([sources.column("lang")[0].as_py()] * len(one), pa.string()), "source": pa.array(names[one], pa.string()),
                         "item": pa.array(names[other], pa.string()), "value": pa.array(sums[one, other], pa.int64())})

    sums = terms.groupBy("lang", "part").cogroup(sources.groupBy("lang", "part")).applyInArrow(
        corrected, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """How every source of a language differs from the others, and by which terms.

    Columns are lang, source, part, item, value and rank (from 1 for each source and part, greatest value
    first, then by item). In part ``pair``, items are the other sources of the language, and the value sums
    the differences over all kept terms, those in at least ``least_documents`` documents of the language. In
    part ``term``, items are up to ``most_terms`` terms that the source uses more than its language does.
    """
    texts = in_small_batches(documents).select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    shards = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    kept = materialize(merge_runs(term_runs(texts, shards), least_documents))
    counts = kept.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("x")).select(
        "lang", "term", F.col("x.sources").alias("source"), F.col("x.counts").alias("count"))

    languages = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = materialize(groups.fillna(0).withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms")).otherwise(0)))

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("count", "total", "terms"))
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(other, "lang").where("source <> item").join(
        _pair_sums(shares, groups), ["lang", "source", "item"], "left").fillna(0, ["value"])

    whole = kept.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("lang_count"))
    above = shares.join(whole, ["lang", "term"]).select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - _share("lang_count", "lang_total", "terms")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(above.where("value > 0"), "term").where(F.col("rank") <= most_terms))
