"""The combined report: workflows, elapsed times from metadata sheets, chart order.

The gallery draws one chart per accession (facet), points ordered by coverage,
one series per workflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.ranking import dense_rank_of, row_number_over
from readflow.operators.timeline import nan_to_null

REPORT_COLUMNS = ["row_idx", "sample", "run", "accid", "cov_pct", "time_elapsed", "description",
                  "mapped_reads"]


def scan_report(report: DataFrame) -> DataFrame:
    """Report rows with a fixed schema; NaN coverage or time reads as NULL."""
    return report.select(*[
        nan_to_null(c).alias(c) if c in ("cov_pct", "time_elapsed") else F.col(c)
        for c in REPORT_COLUMNS])


def workflow_of(run) -> F.Column:
    """Text after the last '_' of a run name; a name without '_' loses its first character."""
    run = F.col(run) if isinstance(run, str) else run
    return F.when(run.contains("_"), F.substring_index(run, "_", -1)) \
        .otherwise(F.substring(run, 2, 1 << 30))


def report_workflows(report: DataFrame) -> DataFrame:
    """Each report row's workflow, derived from its run name."""
    return report.select("row_idx", "run", workflow_of("run").alias("workflow"))


def scan_sheet_times(sheet_rows: DataFrame) -> DataFrame:
    """Each sheet's sample name and elapsed time, from its first data row only."""
    return (
        sheet_rows.where(F.col("row_idx") == 0)
        .select("sheet_file", "sample_name", "time_elapsed")
        .dropDuplicates(["sheet_file"])
    )


def sheet_sample_times(sheet_times: DataFrame) -> DataFrame:
    """Per sample name, the time from the greatest sheet file naming it (NULL included)."""
    return sheet_times.groupBy("sample_name").agg(
        F.max_by("time_elapsed", "sheet_file").alias("sheet_time"))


def report_attach_elapsed(report: DataFrame, sheet_times: DataFrame) -> DataFrame:
    """Report rows with elapsed time from the sheets where a sheet names their sample,
    else their own time."""
    times = sheet_sample_times(sheet_times).withColumn("_matched", F.lit(True))
    joined = scan_report(report).join(times, F.col("sample") == F.col("sample_name"), "left")
    return joined.withColumn(
        "time_elapsed",
        F.when(F.col("_matched"), F.col("sheet_time")).otherwise(F.col("time_elapsed")),
    ).drop("sample_name", "sheet_time", "_matched")


def facet_order(df: DataFrame, facet: str, y: str) -> DataFrame:
    """Add ``facet_rank`` (dense rank of the facet, descending) and ``point_rank``
    (1-based position within the facet by ``y`` ascending, NULLs last, ties by row_idx).

    Both are computed by range partitioning, so a facet holding most rows is
    still split over many tasks.
    """
    ranked = dense_rank_of(df, facet, F.col(facet).desc(), "facet_rank")
    return row_number_over(ranked, [facet], [F.col(y).asc_nulls_last(), F.col("row_idx")],
                           "point_rank")


def facet_series(report: DataFrame) -> DataFrame:
    """One chart per accession, points ordered by coverage, workflow as the series."""
    rows = scan_report(report).withColumn("workflow", workflow_of("run"))
    return facet_order(rows, "accid", "cov_pct").select(
        "row_idx", "accid", "facet_rank", "point_rank", "time_elapsed", "cov_pct", "workflow")


def report_gallery_series(report: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Sheet times attached, workflows derived and points ordered for the gallery."""
    timed = report_attach_elapsed(report, scan_sheet_times(sheet_rows)) \
        .withColumn("workflow", workflow_of("run"))
    return facet_order(timed, "accid", "cov_pct").select(
        "row_idx", "sample", "run", "accid", "cov_pct", "time_elapsed", "workflow",
        "facet_rank", "point_rank")
