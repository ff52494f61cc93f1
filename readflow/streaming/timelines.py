"""Timelines recomputed as detection results arrive.

Each micro-batch appends its result rows to a log, then recomputes the
timelines of only the projects it touched, from all their rows so far, and
overwrites those projects' partitions of the output. A project's series is
therefore replaced, never merged with a stale one, and a replayed batch
rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.jobs.timeline import PROJECT_TIMELINES_SQL
from readflow.operators.timeline import project_timelines
from readflow.session import workspace
from readflow.sources.tables import RunTables, ddl
from readflow.streaming.runner import run, table_stream

# Partitions of the result log, each with the results of some projects.
LOG_SLOTS = 64
# The columns that timelines are made of. Others are left in the table, so that how they are stored doesn't matter.
TIMELINE_INPUTS = ["project", "sample_name", "accid", "coverage"]
TIMELINE_SCHEMA = "accid string, time_elapsed double, coverage double, project string"


def store_results(batch: DataFrame, log: str, epoch: int) -> None:
    """Add a micro-batch to the result log, replacing an earlier attempt at it."""
    slot = F.pmod(F.xxhash64("project"), F.lit(LOG_SLOTS)).cast("int")
    batch.withColumn("slot", slot).repartition("slot").write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("slot").parquet(f"{log}/epoch={epoch}")


def results_of_touched(spark: SparkSession, log: str, epoch: int) -> DataFrame:
    """All logged results of the projects that a micro-batch has rows of.

    The log is partitioned by slots of projects, and only the slots of these projects are read.
    """
    seen = spark.read.schema(ddl("detection_results") + ", epoch bigint, slot int").parquet(log)
    touched = seen.where(F.col("epoch") == epoch).select("slot", "project").distinct()
    slots = [r["slot"] for r in touched.select("slot").distinct().collect()]  # LOG_SLOTS at most
    return seen.where(F.col("slot").isin(slots)).drop("epoch", "slot").join(touched.select("project"), "project", "left_semi")


def timelines_stream(spark: SparkSession, folder: str, out: str | None = None,
                     glob: str | None = None, files_per_trigger: int | None = None,
                     tables: str | None = None) -> DataFrame:
    """Follow the detection results until caught up; returns every project's timeline.

    Results stream from ``folder``; the processed record comes from ``tables``
    (``folder`` by default).
    """
    root = out or workspace(spark, "timelines_stream")
    processed = RunTables(spark, tables or folder).processed_chunks
    log, series = f"{root}/results", f"{root}/timelines"

    def handle(batch: DataFrame, epoch: int) -> None:
        store_results(batch, log, epoch)
        (project_timelines(results_of_touched(spark, log, epoch), processed, "coverage")
         .select("accid", "time_elapsed", "coverage", "project")
         .repartition("project")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("project").parquet(series))

    results = table_stream(spark, folder, "detection_results", glob, files_per_trigger).select(*TIMELINE_INPUTS)
    run(results, handle, f"{root}/checkpoint")
    return spark.read.schema(TIMELINE_SCHEMA).parquet(series) \
        .select("project", "accid", "time_elapsed", "coverage")


# Reference SQL (DuckDB, tables as views): the final state equals the batch timelines.
TIMELINES_STREAM_SQL = PROJECT_TIMELINES_SQL
