"""Jobs that prepare sequence files for upload: read from the chunk files on disk, merged, and downsized to the limit.

Each job takes a Spark session, the folder holding the run's tables and, optionally, where to write (a fresh
folder below the checkpoint root by default). Paths such as ``/data/seqrun_0302/upload/...`` are placed below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.config import DEFAULT_RUN, RunConfig
from readflow.functions.paths import basename, parent_dir
from readflow.jobs.outputs import under
from readflow.operators import chunks as ch
from readflow.operators import metadata as md
from readflow.operators import snapshots as sn
from readflow.session import materialize, workspace
from readflow.sinks.files import fastq_record, land_files, write_keyed_text, write_shared_files, write_sheets
from readflow.sources.fastq import check_files, file_contents, read_records
from readflow.sources.tables import RunTables

# Bytes that a downsized snapshot and a downsized chunk file may take, uncompressed.
SNAPSHOT_BUDGET, FILE_BUDGET = 250_000, 40_000


def readable_records(blobs: DataFrame, root: str) -> DataFrame:
    """Records of chunk files given as ``path, content``, laid out on disk below ``root/files``.

    Files that can't be decoded to their end give no records; they are listed, with the reason, in ``root/quarantine``.
    """
    spark = blobs.sparkSession
    check_files(land_files(blobs, f"{root}/files")).write.mode("overwrite").parquet(f"{root}/checked")
    checked = spark.read.schema("path string, location string, error string").parquet(f"{root}/checked")
    checked.where("error is not null").write.mode("overwrite").parquet(f"{root}/quarantine")
    return read_records(checked.where("error is null"))


def chunk_reads_from_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every FASTQ record of the second flow cell's chunk files, plain or gzipped, read from disk."""
    return readable_records(RunTables(spark, folder).chunk_blobs, out or workspace(spark, "chunk_reads"))


def all_chunks(t: RunTables) -> DataFrame:
    """``dir, fastq`` of every chunk ever merged or listed."""
    listed = ch.scan_chunks(t.chunk_files).select("dir", F.col("file_name").alias("fastq"))
    return t.processed_chunks.select("dir", "fastq").unionByName(listed).distinct()


def describe_files(files: DataFrame, name: str, root: str, config: RunConfig) -> None:
    """Write the metadata sheet ``name`` with one line for each file (``target``)."""
    rows = md.sheet_rows_for(files.withColumn("sheet_name", F.lit(name)), "target", F.lit(0.0), config.tag, keep=["sheet_name"])
    write_sheets(rows, "sheet_name", f"{root}/metadata_dir")


def downsized_snapshot_files(spark: SparkSession, folder: str, out: str | None = None, config: RunConfig = DEFAULT_RUN,
                             budget: int = SNAPSHOT_BUDGET, seed: int = 42) -> DataFrame:
    """Merge each folder's reads, keep a repeatable random choice of at most ``budget`` bytes and write it for upload.

    Reads are ordered by the MD5 of the seed and their header; the file is the longest leading run that fits, in
    that order. Only the reads of the hash bucket where the budget ends are ranked. One row per folder, measured
    on the written file.
    """
    t, root = RunTables(spark, folder), out or workspace(spark, "downsized")
    chunks = all_chunks(t)
    barcode = basename("dir")
    targets = materialize(chunks.select("dir").distinct().withColumn("target", F.concat(
        F.lit(f"{config.upload_root}/"), barcode, F.lit("/"), barcode, F.lit(f"_{config.tag}.fastq.gz"))))
    scored = t.fastq_reads.where(sn.is_valid_read()).join(chunks, ["dir", "fastq"], "left_semi").withColumns({
        "_h": F.md5(F.concat(F.lit(str(seed)), "header")), "_w": sn.record_bytes()})
    kept = sn.downsize_scored(scored, ["dir"], budget, bucket=F.substring("_h", 1, 3))
    write_shared_files(targets.select("target", F.col("dir").alias("member"), F.lit(0).alias("pos")), kept, "dir",
                       ["_h", "fastq", "read_idx"], fastq_record(), root)
    describe_files(targets, f"{config.tag}_upload_metadata.tsv", root, config)
    placed = targets.withColumn("location", under(root, F.col("target")))
    return placed.join(file_contents(placed), "location").select("dir", "n_reads", "n_bytes", "content_md5")


def downsize_named_files(spark: SparkSession, folder: str, out: str | None = None, config: RunConfig = DEFAULT_RUN,
                         budget: int = FILE_BUDGET) -> DataFrame:
    """Bring every chunk file under ``budget`` bytes by itself, keeping its name, folder and order of reads.

    Which whole reads stay depends on their hashes alone. Files are gzipped if their name says so.
    """
    t, root = RunTables(spark, folder), out or workspace(spark, "named_files")
    out_path = F.concat(F.lit(f"{config.upload_root}/"), basename("dir"), F.lit("/"), F.col("fastq"))
    files = materialize(ch.scan_chunks(t.chunk_files).select("dir", F.col("file_name").alias("fastq")).distinct().withColumn("out_path", out_path))
    reads = t.fastq_reads.where(sn.is_valid_read()).join(files, ["dir", "fastq"])
    kept = materialize(sn.downsize(reads, ["dir", "fastq"], budget, config.seed))
    for gzipped in (True, False):
        own = F.col("out_path").endswith(".gz") == gzipped
        holds = files.where(own).select(F.col("out_path").alias("target"), F.col("out_path").alias("member"), F.lit(0).alias("pos"))
        write_shared_files(holds, kept.where(own), "out_path", ["read_idx"], fastq_record(), root, gzipped)
    before = reads.groupBy("dir", "fastq").agg(F.count("*").alias("n_reads"), F.sum(sn.record_bytes()).alias("bytes_in"))
    after = kept.groupBy("dir", "fastq").agg(F.sum(sn.record_bytes()).alias("bytes_kept"))
    return files.join(before, ["dir", "fastq"], "left").join(after, ["dir", "fastq"], "left").fillna(0).select(
        "dir", "fastq", "out_path", "n_reads", "bytes_in", "bytes_kept")


def merge_flow_cells(spark: SparkSession, folder: str, out: str | None = None, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Merge each sample's valid reads from two flow cells into one gzipped file, the second cell's straight from its files.

    Samples are told by the folder that holds their files. Reads come in order of cell, path and position.
    Unreadable files of the second cell are listed in ``quarantine``. One row per sample, measured on the written file.
    """
    t, root = RunTables(spark, folder), out or workspace(spark, "flow_cells")
    columns = ["path", "read_idx", "header", "sequence", "quality"]
    first = t.fastq_reads.withColumn("path", F.concat_ws("/", "dir", "fastq")).select(F.lit(1).alias("cell"), *columns)
    second = readable_records(t.chunk_blobs, root).select(F.lit(2).alias("cell"), *columns)
    barcode = basename(parent_dir("path"))
    merged = F.concat(F.lit(f"{config.topped_up_root}/"), F.col("barcode"), F.lit("/"), F.col("barcode"), F.lit(f"_{config.tag}.fastq.gz"))
    reads = first.unionByName(second).where(sn.is_valid_read()).withColumn("barcode", barcode).withColumn("merged", merged)
    files = write_keyed_text(reads, "merged", ["cell", "path", "read_idx"], fastq_record(), root, gzipped=True, counted=F.col("cell") == 2)
    describe_files(files, f"{config.tag}_cells_metadata.tsv", root, config)
    placed = files.select(basename(parent_dir("target")).alias("barcode"), F.col("target").alias("merged"),
                          F.col("n_counted").alias("n_added"), under(root, F.col("target")).alias("location"))
    return placed.join(file_contents(placed), "location").select("barcode", "merged", "n_reads", "n_added", "content_md5")
