"""Jobs over the combined report and the metadata sheets written so far.

Each job takes a Spark session and the folder holding the run's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readflow.jobs import sqlparts as sp
from readflow.operators import reports as rep
from readflow.sources.tables import RunTables


def scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """The combined report with a fixed schema."""
    return rep.scan_report(RunTables(spark, folder).combined_report)


def scan_sheet_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet's sample name and elapsed time, from its first data row."""
    return rep.scan_sheet_times(RunTables(spark, folder).sheet_rows)


def report_workflows(spark: SparkSession, folder: str) -> DataFrame:
    """Each report row's workflow."""
    return rep.report_workflows(RunTables(spark, folder).combined_report)


def report_attach_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows with elapsed times from the sheets naming their sample."""
    t = RunTables(spark, folder)
    return rep.report_attach_elapsed(t.combined_report, rep.scan_sheet_times(t.sheet_rows)) \
        .select("row_idx", "sample", "time_elapsed")


def facet_series(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows split into one chart per accession, points in coverage order."""
    return rep.facet_series(RunTables(spark, folder).combined_report)


def report_gallery_series(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet times, workflows and point order for the per-accession gallery."""
    t = RunTables(spark, folder)
    return rep.report_gallery_series(t.combined_report, t.sheet_rows)


# Reference SQL (DuckDB, tables as views) stating what each job above returns.

_WORKFLOW = "CASE WHEN contains(run, '_') THEN regexp_extract(run, '[^_]*$') ELSE substr(run, 2) END"

SCAN_REPORT_SQL = f"""
SELECT row_idx, sample, run, accid, {sp.nan_to_null('cov_pct')} AS cov_pct,
       {sp.nan_to_null('time_elapsed')} AS time_elapsed, description, mapped_reads
FROM combined_report"""

SCAN_SHEET_TIMES_SQL = """
SELECT DISTINCT ON (sheet_file) sheet_file, sample_name, time_elapsed FROM sheet_rows WHERE row_idx = 0"""

REPORT_WORKFLOWS_SQL = f"SELECT row_idx, run, {_WORKFLOW} AS workflow FROM combined_report"

_SHEET_TIME_CTE = f"""
sheet_times AS ({SCAN_SHEET_TIMES_SQL}),
sample_times AS (SELECT sample_name, arg_max_null(time_elapsed, sheet_file) AS t
                 FROM sheet_times GROUP BY sample_name),
timed AS (
  SELECT r.*, CASE WHEN s.sample_name IS NOT NULL THEN s.t ELSE {sp.nan_to_null('r.time_elapsed')} END AS te
  FROM combined_report r LEFT JOIN sample_times s ON s.sample_name = r.sample)"""

REPORT_ATTACH_ELAPSED_SQL = f"WITH {_SHEET_TIME_CTE}\nSELECT row_idx, sample, te AS time_elapsed FROM timed"

FACET_SERIES_SQL = f"""
SELECT row_idx, accid, CAST(dense_rank() OVER (ORDER BY accid DESC) AS INTEGER) AS facet_rank,
       CAST(row_number() OVER (PARTITION BY accid ORDER BY {sp.nan_to_null('cov_pct')} ASC NULLS LAST, row_idx)
            AS INTEGER) AS point_rank,
       {sp.nan_to_null('time_elapsed')} AS time_elapsed, {sp.nan_to_null('cov_pct')} AS cov_pct,
       {_WORKFLOW} AS workflow
FROM combined_report"""

REPORT_GALLERY_SERIES_SQL = f"""
WITH {_SHEET_TIME_CTE}
SELECT row_idx, sample, run, accid, {sp.nan_to_null('cov_pct')} AS cov_pct, te AS time_elapsed,
       {_WORKFLOW} AS workflow,
       CAST(dense_rank() OVER (ORDER BY accid DESC) AS INTEGER) AS facet_rank,
       CAST(row_number() OVER (PARTITION BY accid ORDER BY {sp.nan_to_null('cov_pct')} ASC NULLS LAST, row_idx)
            AS INTEGER) AS point_rank
FROM timed"""
