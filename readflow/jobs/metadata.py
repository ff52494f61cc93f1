"""Jobs building metadata sheets and applying delivery policies to snapshots.

Each job takes a Spark session and the folder holding the run's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.config import DEFAULT_RUN, RunConfig
from readflow.jobs import sqlparts as sp
from readflow.operators import metadata as md
from readflow.operators import policies as pol
from readflow.session import workspace
from readflow.sinks.files import write_sheets
from readflow.sources.tables import RunTables

GLOBAL_SHEET = "run_metadata.tsv"


def metadata_rows(spark: SparkSession, folder: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Sheet rows in the 20-column template, one per processed row."""
    return md.metadata_rows(RunTables(spark, folder).processed_chunks, config.tag)


def metadata_for_files(spark: SparkSession, folder: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Per-cycle sheet rows with elapsed times and the run label."""
    return md.metadata_for_files(RunTables(spark, folder).processed_chunks, config.tag)


def global_metadata(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The run-wide sheet: one row per chunk ever processed, empty run label; its file is written anew."""
    rows = md.global_metadata(RunTables(spark, folder).processed_chunks)
    named = rows.withColumn("sheet_name", F.lit(GLOBAL_SHEET))
    write_sheets(named, "sheet_name", out_dir or workspace(spark, "metadata_dir"))
    return rows


def select_last(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot of each sample folder."""
    return pol.apply_policy(RunTables(spark, folder).processed_chunks, "last")


def select_every_nth(spark: SparkSession, folder: str, step: int = 3) -> DataFrame:
    """Every ``step``-th snapshot of each folder, starting with its first."""
    return pol.select_every_nth(RunTables(spark, folder).processed_chunks, step)


def select_all_or_none(spark: SparkSession, folder: str, keep: bool = True) -> DataFrame:
    """Every snapshot, or none."""
    return pol.select_all_or_none(RunTables(spark, folder).processed_chunks, keep)


# Reference SQL (DuckDB, tables as views) stating what each job above returns.


def _sheet(tag_sql: str, time_sql: str) -> str:
    empty = ", ".join(f"'' AS {f}" for f in
                      ["fastq2", "data_set", "vaccine_status", "week", "onset_date", "collection_date",
                       "lab_reception_date", "latitude", "longitude", "region", "country",
                       "division", "location"])
    return (f"{sp.stem('merged')} AS sample_name, {sp.basename('merged')} AS fastq1, {empty}, "
            f"coalesce({time_sql}, 0.0) AS time_elapsed, regexp_extract(merged, '^(.*)/', 1) AS dir, "
            f"{tag_sql} AS tag, merged AS r1_local, '' AS r2_local")


METADATA_ROWS_SQL = f"SELECT {_sheet(chr(39) + 'rt2603' + chr(39), 'time')} FROM processed_chunks"

GLOBAL_METADATA_SQL = f"SELECT {_sheet(chr(39) * 2, 'time')} FROM processed_chunks"

METADATA_FOR_FILES_SQL = f"""
WITH files AS (SELECT DISTINCT * FROM processed_chunks),
lookup AS (
  SELECT key, max(time) AS t FROM (
    SELECT DISTINCT dir || '/' || fastq AS key, time FROM files
    UNION ALL SELECT DISTINCT merged AS key, time FROM files) GROUP BY key)
SELECT batch_id, {_sheet(chr(39) + 'rt2603' + chr(39), 'l.t')}
FROM files f LEFT JOIN lookup l ON l.key = f.dir || '/' || f.fastq"""

_ORDERED = f"""
SELECT *, row_number() OVER (
  PARTITION BY dir ORDER BY {sp.snapshot_number('merged')}, merged, batch_id, fastq, time) - 1 AS pos
FROM (SELECT DISTINCT * FROM processed_chunks)"""

SELECT_LAST_SQL = f"""
SELECT DISTINCT ON (dir) fastq, dir, merged, time, sample_id, barcode, batch_id
FROM (SELECT DISTINCT * FROM processed_chunks)
ORDER BY dir, {sp.snapshot_number('merged')} DESC NULLS LAST, merged DESC, batch_id DESC, fastq DESC,
         time DESC NULLS LAST, sample_id DESC, barcode DESC"""

SELECT_EVERY_NTH_SQL = f"""
SELECT fastq, dir, merged, time, sample_id, barcode, batch_id FROM ({_ORDERED}) WHERE pos % 3 = 0"""

SELECT_ALL_OR_NONE_SQL = "SELECT DISTINCT fastq, dir, merged, time, sample_id, barcode, batch_id FROM processed_chunks"
