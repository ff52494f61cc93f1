"""Hash folds and bounded, repeatable samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash values are compared with the wanted share on this scale.
HASH_STEPS = 1 << 30


def hash_fold(doc_id: str, folds: int) -> Column:
    """The fold (0 to folds-1) of a document: crc32 of its id as text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows, chosen by the hash of ``key``; all rows if there are fewer.

    The same rows are chosen on every run and whatever the partitioning.
    """
    total = rows.count()
    if total <= limit:
        return rows
    share = int(HASH_STEPS * limit / total)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(HASH_STEPS)) < share)


def bounded_sample_of_each(rows: DataFrame, group: str, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each group, chosen as in ``bounded_sample``; all rows of a group that has fewer."""
    share = F.least(F.lit(float(HASH_STEPS)), F.lit(float(HASH_STEPS * limit)) / F.count("*")).alias("_share")
    shares = rows.groupBy(group).agg(share)
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(HASH_STEPS)) < F.col("_share")
    return rows.join(F.broadcast(shares), group).where(chosen).drop("_share")


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, folds: int,
                   held_out: int, limit: int) -> DataFrame:
    """(doc_id, text, label) of about ``limit`` labelled documents outside the held-out fold.

    The sampled labels are bounded by ``limit``, so they are broadcast and no text is shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.where((hash_fold("doc_id", folds) != held_out) & F.col("label").isNotNull()
                        & F.col("doc_id").isNotNull())
    chosen = bounded_sample(known, "doc_id", limit)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
