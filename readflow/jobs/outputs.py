"""Jobs that write the run's outputs: snapshot files, the processed-chunk record,
per-cycle and run-wide metadata sheets, archive rows and delivered files.

Each job takes a Spark session, the folder holding the run's tables and,
optionally, where to write; by default it writes into a fresh folder below the
session's checkpoint root. Logical paths recorded in the tables (such as
``/data/seqrun_0302/merged/...``) are placed below that output root.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.config import DEFAULT_RUN, RunConfig
from readflow.functions.ranking import row_number_over
from readflow.jobs import sqlparts as sp
from readflow.jobs.metadata import GLOBAL_SHEET
from readflow.operators import ledger as lg
from readflow.operators import metadata as md
from readflow.operators import policies as pol
from readflow.operators import snapshots as sn
from readflow.operators.chunks import epoch_micros
from readflow.session import materialize, workspace
from readflow.sinks.files import fastq_record, qualified_path, write_shared_files, write_sheets
from readflow.sinks.publish import publish_files as publish
from readflow.sinks.tables import append_rows, rows_at, write_processed as store_processed
from readflow.sources.fastq import file_contents
from readflow.sources.files import list_chunk_files
from readflow.sources.tables import RunTables


def under(root: str, path: Column) -> Column:
    """A logical absolute path placed below a physical output root."""
    return F.concat(F.lit(root.rstrip("/")), path)


def snapshot_records(processed: DataFrame, reads: DataFrame) -> DataFrame:
    """Valid reads of every recorded snapshot, with the snapshot path and the
    snapshot number of the read's own chunk."""
    members = sn.recorded_snapshots(processed)
    return reads.where(sn.is_valid_read()).join(members, ["dir", "fastq"])


def write_snapshot_files(processed: DataFrame, reads: DataFrame, out: str,
                         only: DataFrame | None = None) -> int:
    """Write one gzipped FASTQ file per recorded snapshot (or per ``merged`` in ``only``).

    Snapshot m of a folder holds the valid records of every chunk numbered up to
    m, in (chunk number, read_idx, fastq) order, so a record sits in many
    snapshots. Each (folder, chunk number) group is compressed once and shared by
    the snapshots that hold it. A snapshot without valid records gets an empty gzip file.
    Returns the number of files written.
    """
    pairs = sn.recorded_snapshots(processed)
    if only is not None:
        pairs = pairs.join(only.select("merged").distinct(), "merged", "left_semi")
    member = F.concat(F.col("dir"), F.lit("/"), F.col("number").cast("string"))
    chunk_numbers = pairs.select("dir", "fastq", member.alias("member")).distinct()
    records = reads.where(sn.is_valid_read()).join(chunk_numbers, ["dir", "fastq"])
    holds = pairs.select(F.col("merged").alias("target"), member.alias("member"), F.col("number").alias("pos")).distinct()
    return write_shared_files(holds, records, "member", ["read_idx", "fastq"], fastq_record(), out)


def write_snapshots(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write one gzipped FASTQ file per recorded snapshot and return each snapshot's
    reads and uncompressed bytes.

    Records are ordered by their chunk's snapshot number, then position.
    """
    t = RunTables(spark, folder)
    out = out_root or workspace(spark, "snapshots")
    write_snapshot_files(t.processed_chunks, t.fastq_reads, out)
    return sn.snapshot_sizes(t.processed_chunks, t.fastq_reads)


# Largest file the analysis platform accepts for upload: 400 MB.
PLATFORM_FILE_LIMIT = 400_000_000


def snapshot_files(spark: SparkSession, folder: str, out_root: str | None = None,
                   limit: int = PLATFORM_FILE_LIMIT) -> DataFrame:
    """Write every recorded snapshot, then read the written files back.

    One row per written file: its snapshot path and sample folder, its size on
    disk (compressed), the records and uncompressed record bytes read back from
    it, and whether it is larger than the platform accepts for one upload.
    Checking the files themselves, not the plan that wrote them, catches a file
    that was cut short or holds the wrong records before it is delivered. Every
    recorded snapshot has a row; ``file_bytes`` is NULL where its file is missing.

    The listing reads no contents. Each file is decoded by one task, since a gzip
    stream is sequential, and only its totals leave that task.
    """
    t = RunTables(spark, folder)
    out = out_root or workspace(spark, "snapshots")
    write_snapshot_files(t.processed_chunks, t.fastq_reads, out)
    root = qualified_path(spark, out)

    def relative(path: Column) -> Column:
        return F.when(path.startswith(root + "/"), F.substring(path, len(root) + 2, 1 << 30))

    listed = list_chunk_files(spark, out, "*.fastq.gz").select(
        F.col("path").alias("location"), relative(F.col("path")).alias("_rel"), F.col("size_bytes").alias("file_bytes"))
    written = listed.join(file_contents(listed), "location")
    owners = t.processed_chunks.groupBy("merged").agg(F.min("dir").alias("dir")) \
        .withColumn("_rel", F.regexp_replace("merged", "^/+", ""))
    return owners.join(written, "_rel", "left").select(
        "merged", "dir", "file_bytes",
        F.coalesce("n_reads", F.lit(0)).cast("bigint").alias("n_reads"),
        F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
        (F.col("file_bytes") > F.lit(limit)).alias("over_limit"))


def write_processed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the processed-chunk record partitioned by cycle and read it back."""
    t = RunTables(spark, folder)
    path = out or workspace(spark, "processed")
    store_processed(t.processed_chunks, path)
    return spark.read.parquet(path).select(
        *[F.col(c).cast("bigint" if c == "batch_id" else "string" if c != "time" else "double")
          for c in pol.PROCESSED_COLUMNS])


def sheet_name(batch_col: str, config: RunConfig) -> Column:
    """``{tag}_{yyyyMMdd_HHmmss}_metadata.tsv`` for the start of a cycle, in UTC
    whatever the session's time zone."""
    start = datetime.fromtimestamp(epoch_micros(config.run_start) / 1e6, tz=timezone.utc)
    stamp = F.expr(
        f"date_format(timestamp_ntz'{start:%Y-%m-%d %H:%M:%S}' + "
        f"make_dt_interval(0, 0, 0, CAST({config.cycle_seconds} * `{batch_col}` AS DECIMAL(18, 6))), "
        f"'yyyyMMdd_HHmmss')")
    return F.concat(F.lit(f"{config.tag}_"), stamp, F.lit("_metadata.tsv"))


def write_sheet(spark: SparkSession, folder: str, out_dir: str | None = None,
                config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """One metadata sheet per cycle of the processed record; returns each sheet's name and rows."""
    t = RunTables(spark, folder)
    rows = md.metadata_for_files(t.processed_chunks, config.tag) \
        .withColumn("sheet_name", sheet_name("batch_id", config))
    write_sheets(rows, "sheet_name", out_dir or workspace(spark, "sheets"))
    return rows.groupBy("batch_id", "sheet_name").agg(F.count(F.lit(1)).alias("n_rows"))


def with_new_ids(rows: DataFrame, archive: DataFrame) -> DataFrame:
    """Number new archive rows after the greatest existing id, by file path."""
    top = archive.agg(F.max("id")).first()[0] or 0
    numbered = row_number_over(rows, [], [F.col("file_path"), F.col("remote_path")], "_n")
    return numbered.select((F.lit(top) + F.col("_n")).cast("bigint").alias("id"),
                           *lg.FILE_KEY, F.col("status").cast("int"))


def archive_append(spark: SparkSession, folder: str, archive_out: str | None = None) -> DataFrame:
    """Ledger files not archived yet, numbered after the archive's ids and appended to
    the archive; archived rows are never updated. Returns the rows appended by this run.

    Rows that an earlier run has put into ``archive_out`` count as archived.
    """
    t = RunTables(spark, folder)
    path = archive_out or workspace(spark, "archive")
    archive = t.file_archive.select("id", *lg.FILE_KEY, "status")
    if (earlier := rows_at(spark, path)) is not None:
        archive = archive.unionByName(earlier)
    candidates = lg.archive_candidates(lg.ledger_upsert(t.status_events), archive)
    rows = materialize(with_new_ids(candidates, archive))
    append_rows(rows, path)
    return rows


def export_sheet_and_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """End of cycle: rewrite the run-wide sheet and append newly seen ledger files to
    the archive; returns the appended archive rows."""
    t = RunTables(spark, folder)
    root = out or workspace(spark, "export")
    sheet = md.global_metadata(t.processed_chunks).withColumn("sheet_name", F.lit(GLOBAL_SHEET))
    write_sheets(sheet, "sheet_name", f"{root}/metadata_dir")
    return archive_append(spark, folder, f"{root}/archive")


def publish_files(spark: SparkSession, folder: str, out: str | None = None,
                  config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Deliver the newest snapshot of each sample and its sheet to the staging folder.

    The selected snapshots are materialized from the reads, their sheet is
    written, and both are copied idempotently; returns one status write per
    file: 2 when delivered or already there, 8 when the copy failed.
    """
    t = RunTables(spark, folder)
    root = out or workspace(spark, "publish")
    local, staging = f"{root}/local", f"{root}/staging"
    selected = pol.apply_policy(t.processed_chunks, config.policy, config.step)
    write_snapshot_files(t.processed_chunks, t.fastq_reads, local, selected)
    sheet_file = f"{config.tag}_delivery_metadata.tsv"
    sheet_path = f"/metadata_dir/{sheet_file}"
    sheet = md.metadata_rows(selected, config.tag).withColumn("sheet_name", F.lit(sheet_path))
    write_sheets(sheet, "sheet_name", local)
    snapshots = selected.select(F.col("merged").alias("file_path")).distinct()
    sheets = spark.range(1).select(F.lit(sheet_path).alias("file_path"))
    files = snapshots.unionByName(sheets).select(
        "file_path", lg.staging_path("file_path", config.staging_root).alias("remote_path"))
    files = files.withColumn("src", under(local, F.col("file_path"))) \
        .withColumn("dst", under(staging, F.col("remote_path")))
    # Copying is a side effect: run it once and keep its receipts as a table.
    receipts = f"{root}/receipts/{uuid.uuid4().hex}"
    publish(files).write.parquet(receipts)
    return spark.read.parquet(receipts)


# Reference SQL (DuckDB, tables as views) for the returned rows of the jobs above.

WRITE_PROCESSED_SQL = "SELECT DISTINCT fastq, dir, merged, time, sample_id, barcode, batch_id FROM processed_chunks"

WRITE_SHEET_SQL = """
SELECT batch_id,
       'rt2603_' || strftime(TIMESTAMP '2026-03-02 08:00:00' + to_seconds(600 * batch_id), '%Y%m%d_%H%M%S')
         || '_metadata.tsv' AS sheet_name,
       count(*) AS n_rows
FROM (SELECT DISTINCT * FROM processed_chunks) GROUP BY batch_id"""

WRITE_SNAPSHOTS_SQL = f"""
WITH chunks AS (SELECT DISTINCT dir, fastq, {sp.snapshot_number('merged')} AS number FROM processed_chunks),
snaps AS (SELECT DISTINCT merged, dir, {sp.snapshot_number('merged')} AS number FROM processed_chunks),
reads AS (SELECT dir, fastq, length(header) + length(sequence) + length(quality) + 5 AS b
          FROM fastq_reads WHERE quality IS NOT NULL AND length(quality) = length(sequence))
SELECT s.merged, s.dir, count(r.b) AS n_reads, coalesce(sum(r.b), 0) AS n_bytes
FROM snaps s LEFT JOIN chunks c ON c.dir = s.dir AND c.number <= s.number
LEFT JOIN reads r ON r.dir = c.dir AND r.fastq = c.fastq
GROUP BY s.merged, s.dir"""
