"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

A fingerprint's bit is 1 where more than half of the document's shingle hashes
have it set. Two fingerprints are linked if they differ in at most ``max_bits``
bits. Links are found among distinct fingerprints only:

1. Correlated bits are grouped into partitions, from the bit statistics of all fingerprints.
2. Each partition gets a threshold t >= -1 so that the sum of (t + 1) is
   max_bits + 1. By the pigeonhole principle, two linked fingerprints then differ
   by at most t bits in some partition. Dynamic programming picks the partitioning and
   the thresholds with the least estimated work for the number of fingerprints.
3. A partition with threshold t is probed with keys that mask t of its bits.
   Fingerprints that share a key are compared in full.

Only links that join two groups leave a task, so a dense group of n
near copies gives about n links, not n squared. A key shared by very many
fingerprints is split into blocks that are compared pair by pair in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.llm.batches import in_small_batches
from readflow.llm.components import connected_components
from readflow.session import materialize

BITS = 64
#: Fingerprints of one key that are compared in one task; larger groups are split into blocks.
BLOCK = 4096
#: Work of writing one probe key, in comparisons of two fingerprints.
KEY_COST = 30


def fingerprint_text(data: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer; 0 if it has no words."""
    words = (data or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (np.concatenate([[0], ends[:-1]])).tolist()
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: str | Column, shingle: int) -> Column:
    """Fingerprint (long) of a text column: ASCII letters lower-cased, words between white space."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(t, shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return fingerprints(text)


def bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, in how many both are set."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total, both = total + len(bits), both + bits.T @ bits
        flat = np.append(both.ravel(), total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["cell", "n"])

    cells = fingerprints.select("fp").mapInArrow(counted, "cell long, n double")
    sums = np.zeros(BITS * BITS + 1)
    for cell, n in cells.groupBy("cell").agg(F.sum("n")).collect():
        sums[cell] = n
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def group_bits(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Partition the bits into ``parts`` groups of like size, correlated bits together."""
    p = np.diag(both) / max(1, total)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    link = np.abs(both / max(1, total) - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        group = [max(sorted(free), key=lambda b: spread[b])]
        free.discard(group[0])
        while len(group) < BITS // parts + (k < BITS % parts):
            group.append(max(sorted(free), key=lambda b: link[b, group].mean()))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def probe_masks(total: int, both: np.ndarray, max_bits: int) -> list[int]:
    """For each kind of probe key, the fingerprint bits that it keeps."""
    total = max(1, total)
    p = np.diag(both) / total
    differ = 2 * p * (1 - p)
    best: tuple[float, list[int]] = (float("inf"), [])
    for parts in range(1, max_bits + 2):
        groups = group_bits(total, both, parts)
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            near = np.array([1.0])  # distribution of the number of differing bits in this group
            for bit in group:
                near = np.convolve(near, [1 - differ[bit], differ[bit]])
            found: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in plans.items():
                for t in range(-1, max_bits + 1 - used):
                    keys = comb(len(group), t) if t >= 0 else 0
                    work = total * keys * KEY_COST + total * total / 2 * keys * near[:t + 1].sum()
                    if cost + work < found.get(used + t + 1, (float("inf"),))[0]:
                        found[used + t + 1] = (cost + work, [*chosen, t])
            plans = found
        cost, thresholds = plans[max_bits + 1]
        if cost < best[0]:
            masks = [sum(1 << b for b in set(group) - set(free)) for group, t in zip(groups, thresholds) if t >= 0
                     for free in combinations(group, t)]
            best = (cost, masks)
    return best[1]


def link_block(key: np.ndarray, fp: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within runs of equal ``key``, leaving out those between fingerprints already joined here."""
    root, links = np.arange(len(fp)), []
    bits = fp.view(np.uint64)  # the bits of a negative number, not those of its absolute value
    at, step = np.arange(len(fp)), 0
    while len(at):
        step += 1
        at = at[at + step < len(fp)]
        at = at[key[at] == key[at + step]]
        near = at[(root[at] != root[at + step])]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        for i in near.tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(fp[i]), int(fp[i + step])))
        if len(near):
            while (root[root] != root).any():
                root = root[root]
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` at most ``max_bits`` bits apart."""
    masks = probe_masks(*bit_statistics(fingerprints), max_bits)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    probes = F.array(*[F.struct(F.lit(i).alias("kind"), F.col("fp").bitwiseAND(F.lit(m)).alias("value"))
                       for i, m in enumerate(signed)])
    keyed = fingerprints.select("fp", F.explode(probes).alias("k")).select("fp", "k.kind", "k.value")
    sizes = keyed.groupBy("kind", "value").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    paired = (keyed.join(sizes.withColumn("blocks", blocks), ["kind", "value"]).withColumn("own", own)
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("fp", F.xxhash64("kind", "value", F.least("own", "other"), F.greatest("own", "other")).alias("key")))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = fp = np.empty(0, np.int64)
        for batch in batches:
            new_key, new_fp = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            key, fp = np.concatenate([key, new_key]), np.concatenate([fp, new_fp])
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last key may go on
            if whole:
                yield _links(link_block(key[:whole], fp[:whole], max_bits))
                key, fp = key[whole:], fp[whole:]
        yield _links(link_block(key, fp, max_bits))

    return (paired.repartition("key").sortWithinPartitions("key").select("key", "fp")
            .mapInArrow(linked, "a long, b long"))


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_duplicate_groups(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """One row per document: doc_id, fp, component (least fingerprint of its group), component_id.

    component_id is the least doc_id of all documents reachable over links of at
    most ``max_bits`` differing bits. NULL and empty texts have fingerprint 0 and
    link like any other; NULL ids count only where a group has no other id.
    """
    prints = materialize(in_small_batches(documents).select("doc_id", simhash("text", shingle).alias("fp")))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")))
    roots = connected_components(fingerprint_links(distinct, max_bits))
    placed = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("component"))
    placed = materialize(placed)
    groups = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return prints.join(placed.join(groups, "component").select("fp", "component", "component_id"), "fp").select(
        "doc_id", "fp", "component", "component_id")


def simhash_components(documents: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, for 3-word shingles and at most 3 differing bits."""
    groups = near_duplicate_groups(documents, shingle=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the least doc_id stays.

    Exact repeats of a row, and groups whose ids are all NULL, also leave exactly one row.
    """
    groups = near_duplicate_groups(documents, shingle, max_bits)
    least = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keepers = least.groupBy("component").agg(F.min(F.struct("doc_id", "fp")).alias("k")).select(
        F.col("k.doc_id").alias("kept_id"), F.col("k.fp").alias("kept_fp"))
    columns = documents.columns
    marked = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                              F.col("doc_id").alias("row_id"), simhash("text", shingle).alias("row_fp"))
    kept = marked.join(keepers, (F.col("row_fp") == F.col("kept_fp")) & F.col("row_id").eqNullSafe(F.col("kept_id")))
    return kept.dropDuplicates(["row_id", "row_fp"]).select("row.*")
