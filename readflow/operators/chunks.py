"""Chunk files: listing, picking up new ones, numbering and naming their snapshots.

These tables hold one row per file, not per read, so per-folder windows here
sort file names, never reads.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readflow.functions.paths import is_chunk_name, natural_key, snapshot_number

LISTING_COLUMNS = ["path", "dir", "file_name", "size_bytes", "mtime", "listed_at"]


def epoch_micros(instant: str | datetime) -> int:
    """Microseconds since the epoch of an ISO-8601 instant such as '2026-03-02T08:00:00Z'."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def seconds_since(ts, start_micros: int) -> Column:
    """Seconds, with microsecond precision, from ``start_micros`` to a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ((F.unix_micros(ts) - F.lit(start_micros)) / F.lit(1_000_000.0)).cast("double")


def latest_listing(listing: DataFrame) -> DataFrame:
    """Per path, its latest listing (greatest ``listed_at``, then ``size_bytes``).

    A file first seen while still being written thus shows its final size and
    time. ``first_listed_at`` is when the path was first seen.
    """
    latest = F.max_by(F.struct(*LISTING_COLUMNS), F.struct("listed_at", "size_bytes"))
    return (
        listing.groupBy("path")
        .agg(latest.alias("l"), F.min("listed_at").alias("first_listed_at"))
        .select(*[F.col(f"l.{c}").alias(c) for c in LISTING_COLUMNS], "first_listed_at")
    )


def latest_per_name(listing: DataFrame) -> DataFrame:
    """Per (dir, file_name), the latest listing among its paths.

    A chunk is known to the merge record by folder and name; should two paths
    carry the same pair, the most recently listed one stands for it.
    """
    order = F.struct("listed_at", "size_bytes", "path")
    cols = [c for c in listing.columns if c not in ("dir", "file_name")]
    return listing.groupBy("dir", "file_name").agg(F.max_by(F.struct(*cols), order).alias("l")) \
        .select("dir", "file_name", *[F.col(f"l.{c}").alias(c) for c in cols])


def is_chunk(df_name: str = "file_name", size: str = "size_bytes") -> Column:
    """A chunk: a FASTQ name (plain or gzipped) and a non-empty file."""
    return is_chunk_name(df_name) & (F.col(size) > 0)


def scan_chunks(listing: DataFrame) -> DataFrame:
    """One current row per chunk file; side files and empty files are left out."""
    return latest_listing(listing).where(is_chunk())


def processed_chunk_keys(processed: DataFrame) -> DataFrame:
    """Distinct (dir, fastq) already merged, each with its snapshot number."""
    return processed.groupBy("dir", "fastq").agg(F.min(snapshot_number("merged")).alias("number"))


def new_chunks(chunks: DataFrame, processed: DataFrame) -> DataFrame:
    """Chunks whose (dir, file_name) matches no processed (dir, fastq)."""
    done = processed.select("dir", F.col("fastq").alias("file_name")).distinct()
    return chunks.join(done, ["dir", "file_name"], "left_anti")


def sequence_chunks(new: DataFrame, processed: DataFrame,
                    batch_col: str | None = None) -> DataFrame:
    """Number new chunks per folder after those already processed.

    ``seq`` = processed chunks of the folder + zero-based rank in natural name
    order (ties by plain text), so earlier numbers never change. With
    ``batch_col`` the rank orders by that cycle first, so a late chunk follows
    earlier cycles.
    """
    new = latest_per_name(new)
    done = processed.select("dir", "fastq").distinct().groupBy("dir") \
        .agg(F.count(F.lit(1)).alias("n_done"))
    order = ([F.col(batch_col)] if batch_col else []) + [natural_key("file_name"), F.col("file_name")]
    rank = F.row_number().over(Window.partitionBy("dir").orderBy(*order)) - 1
    return (
        new.join(done, "dir", "left")
        .withColumn("seq", (F.coalesce("n_done", F.lit(0)) + rank).cast("int"))
        .drop("n_done")
    )


def next_free_numbers(new: DataFrame, processed: DataFrame) -> DataFrame:
    """Number new chunks per folder after the greatest snapshot number recorded there, from 0 in a new folder.

    Unlike ``sequence_chunks``, this never gives a number that a recorded snapshot has, also if
    that folder's numbers have gaps.
    """
    last = processed.groupBy("dir").agg(F.max(snapshot_number("merged")).alias("_last"))
    numbered = sequence_chunks(new, processed.limit(0)).join(last, "dir", "left")
    return numbered.withColumn("seq", (F.col("seq") + 1 + F.coalesce("_last", F.lit(-1))).cast("int")).drop("_last")


def chunk_elapsed(chunks: DataFrame, run_start: str | datetime) -> DataFrame:
    """Seconds from the run's start to each chunk's modification time."""
    return chunks.select("path", "dir", seconds_since("mtime", epoch_micros(run_start))
                         .alias("time_elapsed"))


def name_snapshots(sequenced: DataFrame, tag: str, merged_root: str) -> DataFrame:
    """Barcode, sample id and snapshot path of each numbered chunk.

    barcode = the folder's last segment, sample id = ``{barcode}_{tag}``,
    snapshot = ``{root}/{barcode}/{sample_id}_{seq}.fastq.gz``.
    """
    if not tag:
        raise ValueError("a run label is required: an empty one names hidden sheet files")
    barcode = F.substring_index("dir", "/", -1)
    sample_id = F.concat(barcode, F.lit(f"_{tag}"))
    merged = F.concat(F.lit(merged_root.rstrip("/") + "/"), barcode, F.lit("/"), sample_id,
                      F.lit("_"), F.col("seq").cast("string"), F.lit(".fastq.gz"))
    return sequenced.withColumns({"barcode": barcode, "sample_id": sample_id, "merged": merged})


def ordered_chunks(listing: DataFrame, processed: DataFrame) -> DataFrame:
    """Every chunk of every folder with its position ``seq``: processed chunks by
    snapshot number, then new chunks in natural name order.

    Returns ``dir, fastq, seq, is_new, size_bytes``; the size is that of the
    path's latest listing (NULL for a processed chunk no longer listed).
    """
    latest = latest_listing(listing)
    done = processed_chunk_keys(processed)
    done_seq = done.select(
        "dir", "fastq",
        (F.row_number().over(Window.partitionBy("dir").orderBy("number", "fastq")) - 1)
        .cast("int").alias("seq"),
        F.lit(False).alias("is_new"))
    fresh = sequence_chunks(new_chunks(latest.where(is_chunk()), processed), processed) \
        .select("dir", F.col("file_name").alias("fastq"), "seq", F.lit(True).alias("is_new"))
    sizes = latest_per_name(latest).select("dir", F.col("file_name").alias("fastq"), "size_bytes")
    return done_seq.unionByName(fresh).join(sizes, ["dir", "fastq"], "left")


def size_capped(ordered: DataFrame, max_bytes: int) -> DataFrame:
    """Cumulative on-disk bytes per folder and whether each chunk fits the merge limit.

    Kept chunks are the longest leading run whose sizes sum to at most
    ``max_bytes``; the first chunk is always kept.
    """
    w = Window.partitionBy("dir").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum(F.coalesce("size_bytes", F.lit(0))).over(w)
    return ordered.withColumn("cumulative_bytes", cum.cast("bigint")).withColumn(
        "kept", (F.col("cumulative_bytes") <= max_bytes) | (F.col("seq") == 0))
