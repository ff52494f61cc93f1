"""Worklists of the delivery and analysis cycles: what to copy, submit, launch,
clean up and refresh, from the ledger and the platform's replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.paths import basename, snapshot_number, stem
from readflow.functions.status import (
    ANALYSIS_SUBMITTED, ERROR, MISSING, SUBMITTED, UPLOADED, submission_reply_status,
)
from readflow.operators.ledger import FASTQ_TAG, LEDGER_COLUMNS, METADATA_TAG, staging_path
from readflow.operators.replies import (
    SUBMISSION, classify_launches, latest_reply, platform_sample_status,
)


def file_manifest(processed: DataFrame, staging_root: str) -> DataFrame:
    """Per snapshot: its stem, metadata sheet name and staging destination."""
    return processed.select(F.col("merged").alias("file_path")).distinct().select(
        "file_path",
        stem("file_path").alias("stem"),
        F.concat(stem("file_path"), F.lit("_metadata.tsv")).alias("sheet_name"),
        staging_path("file_path", staging_root).alias("remote_path"),
    )


def newest_snapshots(processed: DataFrame) -> DataFrame:
    """Per folder, the snapshot with the greatest number, with its sample and barcode."""
    best = F.max(F.struct(snapshot_number("merged").alias("_n"), "merged", "sample_id", "barcode"))
    return processed.groupBy("dir").agg(best.alias("b")) \
        .select("dir", "b.merged", "b.sample_id", "b.barcode")


def delivery_worklist(processed: DataFrame, replies: DataFrame, staging_root: str) -> DataFrame:
    """Newest snapshot per folder, to be copied when the platform reports it missing,
    failed, or never answered about it."""
    status = platform_sample_status(replies).select(
        F.col("key"), F.col("status").alias("platform_status"))
    selected = newest_snapshots(processed).withColumn("key", stem("merged"))
    return selected.join(status, "key", "left").select(
        F.col("merged").alias("file_path"), "sample_id", "barcode",
        staging_path("merged", staging_root).alias("remote_path"),
        "platform_status",
        (F.col("platform_status").isNull() | F.col("platform_status").isin(MISSING, ERROR))
        .alias("deliver"),
    )


def refresh_status(ledger: DataFrame, replies: DataFrame) -> DataFrame:
    """Sequence files take the platform's latest answer about their snapshot;
    files without an answer, and other tags, keep their status."""
    answers = platform_sample_status(replies).select("key", F.col("status").alias("answer"))
    named = ledger.withColumn("key", F.when(F.col("tag") == FASTQ_TAG, stem("file_path")))
    return named.join(answers, "key", "left").withColumn(
        "status", F.coalesce("answer", "status").cast("int")).select(*LEDGER_COLUMNS)


def launch_worklist(ledger: DataFrame, replies: DataFrame, project: str) -> DataFrame:
    """Submitted sequence files whose snapshot the platform also reports ready."""
    ready = platform_sample_status(replies).where(F.col("status") == SUBMITTED).select("key")
    files = ledger.where((F.col("tag") == FASTQ_TAG) & (F.col("status") == SUBMITTED)) \
        .withColumn("key", stem("file_path"))
    return files.join(ready, "key", "left_semi").select(
        F.lit(project).alias("project"), "sample_id", F.col("key").alias("sample_name"), "file_path")


def classify_submissions(ledger: DataFrame, replies: DataFrame) -> DataFrame:
    """For each metadata sheet waiting at 'uploaded', whether its latest submission
    reply says it was accepted (3) or not (7)."""
    waiting = ledger.where((F.col("tag") == METADATA_TAG) & (F.col("status") == UPLOADED)) \
        .withColumn("key", basename("file_path"))
    reply = latest_reply(replies, SUBMISSION)
    return waiting.join(reply, "key", "inner").select(
        "file_path", "remote_path", submission_reply_status("output").alias("status"),
        F.col("seq").alias("reply_seq"))


def submission_outcomes(ledger: DataFrame, replies: DataFrame) -> DataFrame:
    """Waiting metadata sheets that have a submission reply, as ledger rows with their new status."""
    settled = classify_submissions(ledger, replies).select("file_path", F.col("status").alias("outcome"))
    return ledger.join(settled, "file_path").withColumn("status", F.col("outcome")).select(*LEDGER_COLUMNS)


def cleanup_worklist(ledger: DataFrame, replies: DataFrame) -> DataFrame:
    """Staged files that may be removed: any submitted file, plus every file of a
    sample with a successful analysis launch. Lists paths; deletes nothing."""
    launched_keys = classify_launches(replies).where("to_ledger").select("key").distinct()
    launched_samples = (
        ledger.where(F.col("tag") == FASTQ_TAG).withColumn("key", stem("file_path"))
        .join(launched_keys, "key", "left_semi").select("sample_id").distinct()
        .withColumn("launched", F.lit(True))
    )
    flagged = ledger.join(launched_samples, "sample_id", "left")
    return flagged.where((F.col("status") == SUBMITTED) | F.col("launched").isNotNull()) \
        .select("remote_path").distinct()


def launched_files(ledger: DataFrame, replies: DataFrame) -> DataFrame:
    """Sequence files named by a successful launch reply, with their new status (4)."""
    ok = classify_launches(replies).where("to_ledger").select("key").distinct()
    files = ledger.where(F.col("tag") == FASTQ_TAG).withColumn("key", stem("file_path"))
    return files.join(ok, "key", "left_semi") \
        .withColumn("status", F.lit(ANALYSIS_SUBMITTED).cast("int")).select(*LEDGER_COLUMNS)
