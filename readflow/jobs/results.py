"""Fetching the platform's result files and loading them into one table.

A project's results arrive as one tab-separated file. Which file is current is known from the platform's
replies: the latest one that names a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.config import DEFAULT_RUN, RunConfig
from readflow.jobs import sqlparts as sp
from readflow.jobs.replies import RESULT_LOCATIONS_SQL
from readflow.operators import ledger as lg
from readflow.operators.replies import result_locations
from readflow.session import workspace
from readflow.sinks.files import write_tables
from readflow.sources.files import read_result_files
from readflow.sources.tables import TABLE_COLUMNS, RunTables


def results_to_fetch(ledger: DataFrame, replies: DataFrame) -> DataFrame:
    """Samples with a launched analysis whose result file the platform has named: ``sample_id, source_path``.

    The path comes from the latest reply that gives one; later replies without a path don't withdraw it.
    """
    located = result_locations(replies).groupBy("key").agg(F.max_by("result_path", "seq").alias("source_path"))
    launched = lg.results_worklist(ledger, "").select("sample_id")
    return launched.join(located, F.col("sample_id") == F.col("key")).select("sample_id", "source_path")


def fetch_results(ledger: DataFrame, replies: DataFrame, remote: DataFrame, out: str) -> DataFrame:
    """Fetch each sample's current result file into ``out/files/{sample_id}.tsv`` and load all fetched files.

    ``remote`` holds the contents of the platform's files, by ``project``. A newer fetch replaces a sample's file,
    and ``out/current`` tells which path each file came from. Text comes back unchanged, except that
    empty text and NaN become NULL.
    """
    spark = ledger.sparkSession
    results_to_fetch(ledger, replies).write.mode("overwrite").parquet(f"{out}/current")
    current = spark.read.schema("sample_id string, source_path string").parquet(f"{out}/current")
    columns = [c for c, _ in TABLE_COLUMNS["detection_results"]]
    number = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    rows = remote.join(current.select(F.col("sample_id").alias("project")), "project", "left_semi").select(
        *[number(c) if t == "double" else F.col(c) for c, t in TABLE_COLUMNS["detection_results"]])
    name = F.concat("project", F.lit(".tsv"))
    write_tables(rows.withColumn("_file", name), current.select(F.concat("sample_id", F.lit(".tsv")).alias("_file")),
                 "_file", ["row_idx"], columns, f"{out}/files")
    return read_result_files(spark, f"{out}/files").join(current.withColumnRenamed("sample_id", "project"), "project")


def fetch_project_results(spark: SparkSession, folder: str, out: str | None = None,
                          config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """All results of samples whose analysis was launched and whose result file is named, read from the fetched files."""
    t = RunTables(spark, folder)
    fetched = fetch_results(lg.ledger_upsert(t.status_events), t.platform_replies, t.detection_results, out or workspace(spark, "results"))
    return fetched.select(*[c for c, _ in TABLE_COLUMNS["detection_results"]], "source_path")


# Reference SQL (DuckDB, tables as views) stating what the job above returns.
FETCH_PROJECT_RESULTS_SQL = f"""
WITH {sp.LEDGER_CTE},
located AS (SELECT key, arg_max(result_path, seq) AS source_path FROM ({RESULT_LOCATIONS_SQL}) GROUP BY key)
SELECT project, row_idx, nullif(sample_name, '') AS sample_name, nullif(accid, '') AS accid, nullif(description, '') AS description,
       nullif(taxid, '') AS taxid, nullif(run_id, '') AS run_id, nullif(leaf_id, '') AS leaf_id,
       CASE WHEN NOT isnan(coverage) THEN coverage END AS coverage, CASE WHEN NOT isnan(depth) THEN depth END AS depth,
       CASE WHEN NOT isnan(ref_proportion) THEN ref_proportion END AS ref_proportion, mapped_reads, source_path
FROM detection_results JOIN located ON key = project
WHERE project IN (SELECT sample_id FROM ledger WHERE status = 4)"""
