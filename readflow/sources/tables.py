"""Readers for the run's Parquet tables.

Each table is read with its documented columns only, cast to fixed types, so a
job's later projections prune the scan and its filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_FIELDS = [
    "sample_name", "fastq1", "fastq2", "data_set", "vaccine_status", "week", "onset_date",
    "collection_date", "lab_reception_date", "latitude", "longitude", "region", "country",
    "division", "location", "time_elapsed", "dir", "tag", "r1_local", "r2_local",
]

TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "chunk_files": [
        ("path", "string"), ("dir", "string"), ("file_name", "string"), ("size_bytes", "bigint"),
        ("mtime", "timestamp"), ("listed_at", "timestamp"),
    ],
    "fastq_reads": [
        ("dir", "string"), ("fastq", "string"), ("read_idx", "bigint"), ("header", "string"),
        ("sequence", "string"), ("quality", "string"),
    ],
    "processed_chunks": [
        ("fastq", "string"), ("dir", "string"), ("merged", "string"), ("time", "double"),
        ("sample_id", "string"), ("barcode", "string"), ("batch_id", "bigint"),
    ],
    "status_events": [
        ("seq", "bigint"), ("sample_id", "string"), ("barcode", "string"), ("file_path", "string"),
        ("remote_path", "string"), ("status", "int"), ("tag", "string"), ("logged_at", "timestamp"),
    ],
    "platform_replies": [
        ("kind", "string"), ("key", "string"), ("seq", "bigint"), ("output", "string"),
        ("received_at", "timestamp"),
    ],
    "detection_results": [
        ("project", "string"), ("row_idx", "bigint"), ("sample_name", "string"), ("accid", "string"),
        ("description", "string"), ("taxid", "string"), ("run_id", "string"), ("leaf_id", "string"),
        ("coverage", "double"), ("depth", "double"), ("ref_proportion", "double"),
        ("mapped_reads", "bigint"),
    ],
    "combined_report": [
        ("row_idx", "bigint"), ("sample", "string"), ("run", "string"), ("accid", "string"),
        ("cov_pct", "double"), ("time_elapsed", "double"), ("description", "string"),
        ("mapped_reads", "bigint"),
    ],
    "sheet_rows": [("sheet_file", "string"), ("row_idx", "int")]
    + [(f, "double" if f == "time_elapsed" else "string") for f in SHEET_FIELDS],
    "file_archive": [
        ("id", "bigint"), ("sample_id", "string"), ("barcode", "string"), ("file_path", "string"),
        ("remote_path", "string"), ("status", "int"),
    ],
    "chunk_blobs": [("path", "string"), ("content", "binary")],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def ddl(name: str) -> str:
    """The fixed schema of a table as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t in TABLE_COLUMNS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's documented columns in order, cast to their types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in TABLE_COLUMNS[name]])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a run folder (``{folder}/{name}.parquet``)."""
    return conform(spark.read.parquet(table_path(folder, name)), name)


class RunTables:
    """Lazy access to the tables of one run folder: ``RunTables(spark, folder).status_events``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_COLUMNS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
