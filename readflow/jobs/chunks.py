"""Jobs over chunk files and the reads inside them: picking up, numbering,
merging into cumulative snapshots, capping and downsizing.

Each job takes a Spark session and the folder holding the run's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.config import DEFAULT_RUN, RunConfig
from readflow.functions.text import read_id
from readflow.operators import chunks as ch
from readflow.operators import snapshots as sn
from readflow.session import materialize, workspace
from readflow.sources.tables import RunTables

# Merge limit and downsizing budget of the capping and downsizing jobs, in bytes.
CAPPED_MERGE_BYTES = 250_000
DOWNSIZE_BUDGET = 250_000


def scan_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per chunk file, side files and empty files left out."""
    return ch.scan_chunks(RunTables(spark, folder).chunk_files)


def new_chunk_rows(t: RunTables) -> DataFrame:
    return ch.new_chunks(ch.scan_chunks(t.chunk_files), t.processed_chunks)


def new_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk files not merged yet, so a restarted run continues where it stopped."""
    return new_chunk_rows(RunTables(spark, folder)) \
        .select("path", "dir", "file_name", "size_bytes", "mtime")


def sequence_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """New chunks numbered per folder after the processed ones, in natural name order."""
    t = RunTables(spark, folder)
    return ch.sequence_chunks(new_chunk_rows(t), t.processed_chunks).select("dir", "file_name", "seq")


def chunk_elapsed(spark: SparkSession, folder: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Elapsed seconds from the run's start to each chunk's modification time."""
    return ch.chunk_elapsed(ch.scan_chunks(RunTables(spark, folder).chunk_files), config.run_start)


def name_snapshots(spark: SparkSession, folder: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Barcode, sample id and snapshot path of every new chunk."""
    t = RunTables(spark, folder)
    seq = ch.next_free_numbers(new_chunk_rows(t), t.processed_chunks)
    return ch.name_snapshots(seq, config.tag, config.merged_root) \
        .select("dir", "file_name", "seq", "barcode", "sample_id", "merged")


def cumulative_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Reads, bases and bytes of every cumulative snapshot (chunk k holds chunks 0..k)."""
    t = RunTables(spark, folder)
    return sn.cumulative_merge(ch.ordered_chunks(t.chunk_files, t.processed_chunks), t.fastq_reads)


def size_capped_merge(spark: SparkSession, folder: str, max_bytes: int = CAPPED_MERGE_BYTES) -> DataFrame:
    """Which chunks each folder's snapshots take in under the merge size limit."""
    t = RunTables(spark, folder)
    return ch.size_capped(ch.ordered_chunks(t.chunk_files, t.processed_chunks), max_bytes) \
        .select("dir", "fastq", "seq", "cumulative_bytes", "kept")


def reads_with_seq(t: RunTables) -> tuple[DataFrame, DataFrame]:
    """Chunk order of every folder, and the valid reads tagged with their chunk's seq."""
    ordered = ch.ordered_chunks(t.chunk_files, t.processed_chunks)
    reads = t.fastq_reads.where(sn.is_valid_read()).join(
        ordered.select("dir", "fastq", "seq"), ["dir", "fastq"])
    return ordered, reads


def downsize_reads(spark: SparkSession, folder: str, budget: int = DOWNSIZE_BUDGET,
                   seed: int = DEFAULT_RUN.seed) -> DataFrame:
    """Reads kept when each folder's newest snapshot is shrunk to ``budget`` bytes."""
    _, reads = reads_with_seq(RunTables(spark, folder))
    # Hash and size every read once; the bucket totals, the kept buckets and
    # the edge bucket then read only this narrow stored copy.
    scored = materialize(sn.score_reads(reads, seed))
    return sn.downsize_scored(scored, ["dir"], budget).select("dir", "fastq", "read_idx")


def build_snapshots(spark: SparkSession, folder: str, merge: bool = True, downsize: bool = True,
                    max_bytes: int = DOWNSIZE_BUDGET, seed: int = DEFAULT_RUN.seed) -> DataFrame:
    """Run the action list (merge, then downsize) for every chunk's snapshot.

    bytes_in is the snapshot's record bytes before downsizing, bytes_kept after.
    """
    t = RunTables(spark, folder)
    ordered, reads = reads_with_seq(t)
    return sn.build_snapshots(ordered, reads, merge=merge, downsize_on=downsize,
                              max_bytes=max_bytes, seed=seed)


def ingest_reads(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Valid FASTQ records with read id, length and size; malformed ones are written,
    with their reason, to a quarantine table (a fresh workspace folder by default)."""
    reads = RunTables(spark, folder).fastq_reads
    target = quarantine or workspace(spark, "quarantine")
    reads.withColumn("reason", sn.invalid_reason()).where(F.col("reason").isNotNull()) \
        .write.mode("append").parquet(target)
    return reads.where(sn.is_valid_read()).select(
        "dir", "fastq", "read_idx", read_id("header").alias("read_id"),
        F.length("sequence").cast("bigint").alias("length"),
        sn.record_bytes().alias("n_bytes"))


# Reference SQL (DuckDB, tables as views) for the jobs that need no natural ordering.

_LATEST = """
SELECT path, arg_max(dir, (listed_at, size_bytes)) AS dir, arg_max(file_name, (listed_at, size_bytes)) AS file_name,
       arg_max(size_bytes, (listed_at, size_bytes)) AS size_bytes, arg_max(mtime, (listed_at, size_bytes)) AS mtime,
       max(listed_at) AS listed_at, min(listed_at) AS first_listed_at
FROM chunk_files GROUP BY path"""

_CHUNKS = f"""
SELECT * FROM ({_LATEST})
WHERE regexp_matches(file_name, '\\.(fastq|fq)(\\.gz)?$') AND size_bytes > 0"""

SCAN_CHUNKS_SQL = f"SELECT path, dir, file_name, size_bytes, mtime, listed_at, first_listed_at FROM ({_CHUNKS})"

NEW_CHUNKS_SQL = f"""
SELECT path, dir, file_name, size_bytes, mtime FROM ({_CHUNKS}) c
WHERE NOT EXISTS (SELECT 1 FROM processed_chunks p WHERE p.dir = c.dir AND p.fastq = c.file_name)"""

CHUNK_ELAPSED_SQL = f"""
SELECT path, dir, (epoch_us(mtime) - epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00')) / 1e6 AS time_elapsed
FROM ({_CHUNKS})"""

INGEST_READS_SQL = """
SELECT dir, fastq, read_idx,
       regexp_extract(CASE WHEN starts_with(header, '@') THEN substr(header, 2) ELSE header END, '^[^\\s]*')
         AS read_id,
       CAST(length(sequence) AS BIGINT) AS length,
       CAST(length(header) + length(sequence) + length(quality) + 5 AS BIGINT) AS n_bytes
FROM fastq_reads WHERE quality IS NOT NULL AND length(quality) = length(sequence)"""
