"""Jobs over detection results: per-project best-value timelines.

Each job takes a Spark session and the folder holding the run's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readflow.jobs import sqlparts as sp
from readflow.operators import timeline as tl
from readflow.sources.tables import RunTables


def scan_results(spark: SparkSession, folder: str) -> DataFrame:
    """All projects' result rows with a fixed schema, NaN measurements as NULL."""
    return tl.scan_results(RunTables(spark, folder).detection_results)


def attach_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Every result row with the elapsed time of the snapshot it was computed on."""
    t = RunTables(spark, folder)
    return tl.attach_elapsed(t.detection_results, t.processed_chunks) \
        .select("project", "row_idx", "sample_name", "accid", "time_elapsed")


def densify_accessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per project, every accession for every sample, with filler rows for missing pairs."""
    t = RunTables(spark, folder)
    return tl.densify_accessions(t.detection_results, t.processed_chunks)


def max_stat_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Best coverage, depth, reference proportion and mapped reads per accession and time."""
    t = RunTables(spark, folder)
    return tl.max_stat_timeline(t.detection_results, t.processed_chunks)


def project_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """The charted series: each project's best coverage per accession over elapsed time."""
    t = RunTables(spark, folder)
    return tl.project_timelines(t.detection_results, t.processed_chunks, "coverage")


def sample_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct analysis runs per sample of each project."""
    return tl.sample_runs(RunTables(spark, folder).detection_results)


def detection_effort(spark: SparkSession, folder: str) -> DataFrame:
    """When each accession was first detected, and the reads and bases sequenced until then."""
    t = RunTables(spark, folder)
    return tl.detection_effort(t.detection_results, t.processed_chunks, t.fastq_reads)


# Reference SQL (DuckDB, tables as views) stating what each job above returns.

_RESULTS = f"""
SELECT project, row_idx, sample_name, accid, description, taxid, run_id, leaf_id,
       {sp.nan_to_null('coverage')} AS coverage, {sp.nan_to_null('depth')} AS depth,
       {sp.nan_to_null('ref_proportion')} AS ref_proportion, mapped_reads
FROM detection_results"""

_TIMED_CTE = f"""
results AS ({_RESULTS}),
times AS (SELECT {sp.stem('merged')} AS stem, max(time) AS t
          FROM (SELECT DISTINCT merged, time FROM processed_chunks) GROUP BY 1),
timed AS (SELECT r.*, s.t AS time_elapsed FROM results r LEFT JOIN times s ON s.stem = r.sample_name)"""

SCAN_RESULTS_SQL = _RESULTS

ATTACH_ELAPSED_SQL = f"WITH {_TIMED_CTE}\nSELECT project, row_idx, sample_name, accid, time_elapsed FROM timed"

DENSIFY_ACCESSIONS_SQL = f"""
WITH {_TIMED_CTE},
samples AS (
  SELECT project, sample_name, max(time_elapsed) AS time_elapsed,
         arg_min_null(description, row_idx) AS d0, arg_min_null(taxid, row_idx) AS t0
  FROM timed GROUP BY project, sample_name),
accids AS (SELECT DISTINCT project, accid FROM timed)
SELECT s.project, s.sample_name, a.accid, r.row_idx, r.row_idx IS NULL AS is_filled, s.time_elapsed,
       r.coverage, r.depth, r.ref_proportion, r.mapped_reads,
       CASE WHEN r.row_idx IS NULL THEN s.d0 ELSE r.description END AS description,
       CASE WHEN r.row_idx IS NULL THEN s.t0 ELSE r.taxid END AS taxid,
       r.leaf_id
FROM samples s JOIN accids a ON a.project = s.project
LEFT JOIN timed r ON r.project = s.project AND r.sample_name = s.sample_name AND r.accid = a.accid"""

_GRID_CTE = f"""
{_TIMED_CTE},
grid AS (
  SELECT a.project, a.accid, t.time_elapsed
  FROM (SELECT DISTINCT project, accid FROM results) a
  JOIN (SELECT DISTINCT project, time_elapsed FROM timed WHERE time_elapsed IS NOT NULL) t
    ON t.project = a.project)"""

MAX_STAT_TIMELINE_SQL = f"""
WITH {_GRID_CTE}
SELECT g.project, g.accid, g.time_elapsed, max(r.coverage) AS max_coverage, max(r.depth) AS max_depth,
       max(r.ref_proportion) AS max_ref_proportion, max(r.mapped_reads) AS max_mapped_reads
FROM grid g LEFT JOIN timed r
  ON r.project = g.project AND r.accid = g.accid AND r.time_elapsed = g.time_elapsed
GROUP BY g.project, g.accid, g.time_elapsed"""

PROJECT_TIMELINES_SQL = f"""
WITH {_GRID_CTE}
SELECT g.project, g.accid, g.time_elapsed, max(r.coverage) AS coverage
FROM grid g LEFT JOIN timed r
  ON r.project = g.project AND r.accid = g.accid AND r.time_elapsed = g.time_elapsed
GROUP BY g.project, g.accid, g.time_elapsed"""

SAMPLE_RUNS_SQL = "SELECT DISTINCT project, sample_name, run_id FROM detection_results"

DETECTION_EFFORT_SQL = f"""
WITH recorded AS (
  SELECT *, regexp_extract(stem, '^(.*)_', 1) AS series FROM (
    SELECT {sp.stem('merged')} AS stem, {sp.snapshot_number('merged')} AS number, dir, fastq, time FROM processed_chunks)
  WHERE number IS NOT NULL),
snapshots AS (SELECT stem, series, number, max(time) AS time FROM recorded GROUP BY ALL),
held AS (
  SELECT DISTINCT s.stem, r.dir, r.fastq
  FROM snapshots s JOIN recorded r ON r.series = s.series AND r.number <= s.number),
effort AS (
  SELECT h.stem, count(v.sequence) AS n_reads, CAST(coalesce(sum(length(v.sequence)), 0) AS BIGINT) AS n_bases
  FROM held h LEFT JOIN (SELECT * FROM fastq_reads WHERE length(quality) = length(sequence)) v USING (dir, fastq)
  GROUP BY h.stem),
found AS (
  SELECT project, accid, sample_name, max({sp.nan_to_null('coverage')}) AS coverage
  FROM detection_results GROUP BY ALL)
SELECT DISTINCT ON (project, accid) project, accid, time AS time_elapsed, sample_name, coverage, n_reads, n_bases
FROM found JOIN snapshots ON stem = sample_name JOIN effort USING (stem)
WHERE coverage > 0 AND time IS NOT NULL
ORDER BY project, accid, time, number, stem"""
