"""Detection results over elapsed run time: the charted best-coverage series.

Results name the snapshot they were computed on (its stem); the processed-chunk
record gives each snapshot its elapsed time. Per project, every accession gets
a point at every elapsed time of the project's samples, holding the best value
among the samples taken at that time, or NULL when none of them found it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readflow.functions.pairs import pairs_by_key
from readflow.functions.paths import snapshot_number, stem
from readflow.operators.snapshots import chunk_totals

MEASURES = ["coverage", "depth", "ref_proportion", "mapped_reads"]
RESULT_COLUMNS = ["project", "row_idx", "sample_name", "accid", "description", "taxid", "run_id",
                  "leaf_id", "coverage", "depth", "ref_proportion", "mapped_reads"]


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that max() ignores it instead of ranking it highest."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def scan_results(results: DataFrame) -> DataFrame:
    """Result rows with a fixed schema; NaN measurements read as missing."""
    return results.select(*[
        nan_to_null(c).alias(c) if c in ("coverage", "depth", "ref_proportion") else F.col(c)
        for c in RESULT_COLUMNS])


def snapshot_times(processed: DataFrame) -> DataFrame:
    """Elapsed time per snapshot stem, from distinct processed rows.

    A stem carrying two different times (NULL counting as a value) would
    multiply result rows in a join, so it fails the job instead.
    """
    rows = processed.select(stem("merged").alias("stem"), "time").distinct()
    per_stem = rows.groupBy("stem").agg(
        F.min("time").alias("lo"), F.max("time").alias("hi"),
        F.count("time").alias("n_set"), F.count(F.lit(1)).alias("n_rows"))
    conflict = (F.col("lo") != F.col("hi")) | ((F.col("n_set") > 0) & (F.col("n_set") < F.col("n_rows")))
    return per_stem.select(
        "stem",
        F.when(conflict, F.raise_error(F.concat(F.lit("snapshot stem with two elapsed times: "),
                                                F.col("stem"))).cast("double"))
        .otherwise(F.col("hi")).alias("time_elapsed"),
    )


def attach_elapsed(results: DataFrame, processed: DataFrame) -> DataFrame:
    """Each result row with the elapsed time of the snapshot it was computed on (or NULL)."""
    times = snapshot_times(processed)
    return results.join(times, results["sample_name"] == times["stem"], "left").drop("stem")


def _samples(timed: DataFrame) -> DataFrame:
    """Per (project, sample): its time and the description and taxid of its first row."""
    first = F.min_by(F.struct("description", "taxid"), "row_idx")
    return timed.groupBy("project", "sample_name").agg(
        first.alias("first"), F.max("time_elapsed").alias("time_elapsed"))


def densify_accessions(results: DataFrame, processed: DataFrame) -> DataFrame:
    """Per project, every accession for every sample: real rows plus one filler per missing pair.

    Filler rows take description and taxid from the sample's first row (which
    may describe another accession) and have NULL measurements and leaf_id.
    """
    timed = attach_elapsed(scan_results(results), processed)
    samples = _samples(timed)
    accids = timed.select("project", "accid").distinct()
    grid = pairs_by_key(samples, accids, ["project"])
    found = timed.select("project", "sample_name", "accid", "row_idx", *MEASURES,
                         F.col("description").alias("r_description"),
                         F.col("taxid").alias("r_taxid"), "leaf_id")
    joined = grid.join(found, ["project", "sample_name", "accid"], "left")
    filled = F.col("row_idx").isNull()
    return joined.select(
        "project", "sample_name", "accid", "row_idx", filled.alias("is_filled"), "time_elapsed",
        *MEASURES,
        F.when(filled, F.col("first.description")).otherwise(F.col("r_description")).alias("description"),
        F.when(filled, F.col("first.taxid")).otherwise(F.col("r_taxid")).alias("taxid"),
        "leaf_id",
    )


def stat_timeline(results: DataFrame, processed: DataFrame, measures: list[str],
                  names: list[str]) -> DataFrame:
    """Best value of each measure per (project, accid, elapsed time).

    Equal to grouping the densified table, but without building it: filler
    rows carry no measurements, so they only guarantee that every accession
    has a point at every time of its project. That grid is (accessions x times)
    per project, and the maxima come from real rows alone.
    """
    timed = attach_elapsed(scan_results(results), processed).where(F.col("time_elapsed").isNotNull())
    accids = scan_results(results).select("project", "accid").distinct()
    times = timed.select("project", "time_elapsed").distinct()
    grid = pairs_by_key(accids, times, ["project"])
    best = timed.groupBy("project", "accid", "time_elapsed").agg(
        *[F.max(m).alias(n) for m, n in zip(measures, names)])
    return grid.join(best, ["project", "accid", "time_elapsed"], "left") \
        .select("project", "accid", "time_elapsed", *names)


def max_stat_timeline(results: DataFrame, processed: DataFrame) -> DataFrame:
    """Every detection measure's best value per (project, accid, elapsed time)."""
    return stat_timeline(results, processed, MEASURES, [f"max_{m}" for m in MEASURES])


def project_timelines(results: DataFrame, processed: DataFrame, stat: str = "coverage") -> DataFrame:
    """Each project's best ``stat`` per accession over elapsed run time, stacked."""
    return stat_timeline(results, processed, [stat], [stat])


def sample_runs(results: DataFrame) -> DataFrame:
    """Distinct analysis runs that produced results for each sample of each project."""
    return results.select("project", "sample_name", "run_id").distinct()


def sequencing_effort(processed: DataFrame, reads: DataFrame) -> DataFrame:
    """Per recorded snapshot, its elapsed time and the valid reads and bases sequenced for it.

    Snapshots named alike up to their number form a series; each holds every chunk recorded in
    its series under a number up to its own, once. Chunk totals are added up where a chunk first
    appears and then run on over the numbers, so no read is repeated per snapshot.
    """
    rows = processed.select(stem("merged").alias("sample_name"), snapshot_number("merged").alias("number"),
                            "dir", "fastq", "time").where("number is not null") \
        .withColumn("series", F.regexp_extract("sample_name", r"(?s)^(.*)_", 1))
    snapshots = rows.groupBy("sample_name", "series", "number").agg(F.max("time").alias("time_elapsed"))
    added = rows.groupBy("series", "dir", "fastq").agg(F.min("number").alias("number")) \
        .join(chunk_totals(reads), ["dir", "fastq"], "left") \
        .groupBy("series", "number").agg(F.sum("c_reads").alias("reads"), F.sum("c_bases").alias("bases"))
    so_far = Window.partitionBy("series").orderBy("number")
    totals = snapshots.select("series", "number").distinct().join(added, ["series", "number"], "left").select(
        "series", "number", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(f"n_{c}")
                              for c in ("reads", "bases")])
    return snapshots.join(totals, ["series", "number"])


def detection_effort(results: DataFrame, processed: DataFrame, reads: DataFrame) -> DataFrame:
    """Per project and accession, the earliest snapshot that detected it and what it took to sequence.

    An accession is detected where its coverage is above 0. Of snapshots taken at the same time
    the smallest number counts; snapshots without a time are left out.
    """
    detected = scan_results(results).where("coverage > 0") \
        .groupBy("project", "accid", "sample_name").agg(F.max("coverage").alias("coverage"))
    timed = sequencing_effort(processed, reads).where("time_elapsed is not null")
    first = F.min(F.struct("time_elapsed", "number", "sample_name", "coverage", "n_reads", "n_bases"))
    return detected.join(timed, "sample_name").groupBy("project", "accid").agg(first.alias("f")).select(
        "project", "accid", "f.time_elapsed", "f.sample_name", "f.coverage", "f.n_reads", "f.n_bases")
