"""Jobs that tell how a run is going: yield and quality per hour, when to stop, and where snapshots get stuck.

Each job takes a Spark session and the folder holding the run's tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readflow.config import DEFAULT_RUN, RunConfig
from readflow.functions.paths import stem
from readflow.functions.status import ANALYSIS_SUBMITTED, MISSING, SUBMITTED, UPLOADED
from readflow.functions.text import strip_ws
from readflow.jobs import sqlparts as sp
from readflow.operators.chunks import epoch_micros, seconds_since
from readflow.operators.snapshots import chunk_totals, is_valid_read
from readflow.sources.tables import RunTables

# An accession is settled once its coverage has reached this share of its greatest.
SETTLED_SHARE = 0.95


def expected_errors(quality: str) -> Column:
    """Expected wrong bases of a read: the sum of 10^(-q/10), where a quality character's code point is q + 33."""

    @F.arrow_udf("double")
    def errors(qualities: pa.Array) -> pa.Array:
        texts = qualities.to_pylist()
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([0, *map(len, texts)])
        running = [float(np.power(10.0, (33.0 - codes[a:b]) / 10).sum()) for a, b in zip(ends, ends[1:])]
        return pa.array(running, pa.float64())

    return errors(F.col(quality))


def run_yield_report(spark: SparkSession, folder: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Reads, bases, N50 and mean base quality of every sample folder per hour of the run.

    Reads are totalled per chunk and length first, so a chunk's hour is looked up once, and N50 comes from one row per length.
    """
    t = RunTables(spark, folder)
    latest = t.chunk_files.groupBy("dir", F.col("file_name").alias("fastq")).agg(
        F.max(F.struct("listed_at", "size_bytes", "mtime"))["mtime"].alias("mtime"))
    hour = F.floor(seconds_since("mtime", epoch_micros(config.run_start)) / 3600).cast("int")
    sized = t.fastq_reads.where(is_valid_read()).select(
        "dir", "fastq", F.length("sequence").cast("bigint").alias("length"), expected_errors("quality").alias("errors"))
    totals = [F.sum("reads").alias("reads"), F.sum("errors").alias("errors")]
    per_length = (sized.groupBy("dir", "fastq", "length").agg(F.count("*").alias("reads"), F.sum("errors").alias("errors"))
                  .join(latest, ["dir", "fastq"]).groupBy("dir", hour.alias("hour"), "length").agg(*totals))
    group = Window.partitionBy("dir", "hour")
    bases = F.col("length") * F.col("reads")
    longer = F.sum(bases).over(group.orderBy(F.desc("length")))
    ranked = per_length.withColumn("half", 2 * longer >= F.sum(bases).over(group))
    hours = ranked.groupBy("dir", "hour").agg(
        F.sum("reads").alias("n_reads"), F.sum(bases).alias("n_bases"), F.max(F.when(F.col("half"), F.col("length"))).alias("n50"), F.sum("errors").alias("errors"))
    known = lambda value: F.when(F.col("n_bases") > 0, value)
    return hours.select(
        "dir", "hour", "n_reads", "n_bases", known(F.col("n50")).alias("n50"),
        known(-10 * F.log10(F.col("errors") / F.col("n_bases"))).alias("mean_quality"),
        F.sum("n_bases").over(Window.partitionBy("dir").orderBy("hour")).alias("bases_so_far"))


def earliest_stop(spark: SparkSession, folder: str) -> DataFrame:
    """When each sample's sequencing could have stopped: the time at which all its accessions had settled, and the bases until then."""
    t = RunTables(spark, folder)
    times = t.processed_chunks.groupBy(stem("merged").alias("sample_name")).agg(F.max("time").alias("time")).where("time is not null")
    results = t.detection_results.where("coverage > 0 and not isnan(coverage)").join(times, "sample_name")
    results = results.groupBy("project", "accid", "time").agg(F.max("coverage").alias("coverage"))
    best = results.groupBy("project", "accid").agg(F.max("coverage").alias("best"))
    settled = results.join(best, ["project", "accid"]).where(F.col("coverage") >= SETTLED_SHARE * F.col("best")) \
        .groupBy("project", "accid").agg(F.min("time").alias("settled"))
    stops = settled.groupBy("project").agg(F.count("*").alias("n_accids"), F.max("settled").alias("stop_time"))
    chunks = t.processed_chunks.groupBy(F.col("sample_id").alias("project"), "dir", "fastq").agg(F.max("time").alias("time")) \
        .join(stops, "project").join(chunk_totals(t.fastq_reads), ["dir", "fastq"])
    bases = chunks.groupBy("project").agg(
        F.sum(F.when(F.col("time") <= F.col("stop_time"), F.col("c_bases"))).alias("bases_needed"), F.sum("c_bases").alias("bases_total"))
    return stops.join(bases, "project", "left").fillna(0, ["bases_needed", "bases_total"]).select(
        "project", "n_accids", "stop_time", "bases_needed", "bases_total")


def snapshot_turnaround(spark: SparkSession, folder: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """When each snapshot was sequenced, uploaded, submitted and launched, its current status, and how many results it has."""
    t = RunTables(spark, folder)
    start = epoch_micros(config.run_start)
    first = lambda status: seconds_since(F.min_by("logged_at", F.when(F.col("status") == status, F.col("seq"))), start)
    writes = t.status_events.groupBy(strip_ws("file_path").alias("merged")).agg(
        first(UPLOADED).alias("uploaded_at"), first(SUBMITTED).alias("submitted_at"), first(ANALYSIS_SUBMITTED).alias("launched_at"),
        F.max_by("status", "seq").alias("status"))
    results = t.detection_results.groupBy(F.col("sample_name").alias("stem")).agg(F.count("*").alias("n_results"))
    snapshots = t.processed_chunks.groupBy("merged").agg(F.max("time").alias("sequenced_at")).withColumn("stem", stem("merged"))
    return snapshots.join(writes, "merged", "left").join(results, "stem", "left").select(
        "merged", "sequenced_at", "uploaded_at", "submitted_at", "launched_at", F.coalesce("status", F.lit(MISSING)).alias("status"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"))


# Reference SQL (DuckDB, tables as views) stating what each job above returns.

_VALID = "quality IS NOT NULL AND length(quality) = length(sequence)"
_START = "epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00')"

RUN_YIELD_REPORT_SQL = f"""
WITH files AS (SELECT dir, file_name, arg_max(mtime, (listed_at, size_bytes, mtime)) AS mtime FROM chunk_files GROUP BY ALL),
reads AS (
  SELECT r.dir, CAST(floor((epoch_us(f.mtime) - {_START}) / 3600000000) AS INT) AS hour, length(sequence) AS len,
         list_sum(list_transform(string_split(quality, ''), lambda c: power(10, (33 - unicode(c)) / 10.0))) AS errors
  FROM fastq_reads r JOIN files f ON f.dir = r.dir AND f.file_name = r.fastq WHERE {_VALID}),
longer AS (SELECT dir, hour, len, sum(len) OVER (PARTITION BY dir, hour ORDER BY len DESC) AS held,
                  sum(len) OVER (PARTITION BY dir, hour) AS total FROM reads),
hours AS (SELECT dir, hour, count(*) AS n_reads, CAST(sum(len) AS BIGINT) AS n_bases, sum(CASE WHEN len > 0 THEN errors END) AS errors
          FROM reads GROUP BY ALL)
SELECT dir, hour, n_reads, n_bases,
       CASE WHEN n_bases > 0 THEN (SELECT max(len) FROM longer l WHERE l.dir = h.dir AND l.hour = h.hour AND 2 * held >= total) END AS n50,
       CASE WHEN n_bases > 0 THEN -10 * log10(errors / n_bases) END AS mean_quality,
       CAST(sum(n_bases) OVER (PARTITION BY dir ORDER BY hour) AS BIGINT) AS bases_so_far
FROM hours h"""

EARLIEST_STOP_SQL = f"""
WITH times AS (SELECT {sp.stem('merged')} AS sample_name, max(time) AS time FROM processed_chunks GROUP BY ALL HAVING max(time) IS NOT NULL),
results AS (SELECT project, accid, time, coverage, max(coverage) OVER (PARTITION BY project, accid) AS best
            FROM detection_results JOIN times USING (sample_name) WHERE {sp.nan_to_null('coverage')} > 0),
settled AS (SELECT project, accid, min(time) AS time FROM results WHERE coverage >= CAST(0.95 AS DOUBLE) * best GROUP BY ALL),
stops AS (SELECT project, count(*) AS n_accids, max(time) AS stop_time FROM settled GROUP BY ALL),
chunks AS (SELECT sample_id, dir, fastq, max(time) AS time FROM processed_chunks GROUP BY ALL),
bases AS (SELECT sample_id, time, length(sequence) AS n FROM fastq_reads JOIN chunks USING (dir, fastq) WHERE {_VALID})
SELECT project, n_accids, stop_time, CAST(coalesce(sum(CASE WHEN time <= stop_time THEN n END), 0) AS BIGINT) AS bases_needed,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS bases_total
FROM stops LEFT JOIN bases ON sample_id = project GROUP BY ALL"""

_AT = "(epoch_us(arg_min(logged_at, seq) FILTER (status = {})) - " + _START + ") / 1e6"

SNAPSHOT_TURNAROUND_SQL = f"""
WITH writes AS (
  SELECT {sp.trim('file_path')} AS merged, {_AT.format(2)} AS uploaded_at, {_AT.format(3)} AS submitted_at,
         {_AT.format(4)} AS launched_at, arg_max(status, seq) AS status FROM status_events GROUP BY 1),
snapshots AS (SELECT merged, {sp.stem('merged')} AS stem, max(time) AS sequenced_at FROM processed_chunks GROUP BY ALL)
SELECT merged, sequenced_at, uploaded_at, submitted_at, launched_at, coalesce(status, 0) AS status,
       (SELECT count(*) FROM detection_results WHERE sample_name = stem) AS n_results
FROM snapshots LEFT JOIN writes USING (merged)"""
