"""The status ledger: which files are tracked, where they are staged, their status.

The ledger is never updated in place. Every write (a registration, a status
change) is appended to ``status_events`` with a unique, increasing ``seq``, and
the current ledger is a fold of that log: per trimmed ``file_path`` the
attributes of the first write and the status of the last. The fold is one
partially-aggregated shuffle on ``file_path``, so a path written very often
costs no more than a few map-side combined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.functions.paths import basename
from readflow.functions.status import ANALYSIS_SUBMITTED, MISSING
from readflow.functions.text import strip_ws

FILE_KEY = ["sample_id", "barcode", "file_path", "remote_path"]
FILE_COLUMNS = ["file_path", "sample_id", "barcode", "remote_path", "status"]
LEDGER_COLUMNS = FILE_COLUMNS + ["tag"]
FASTQ_TAG = "fastq"
METADATA_TAG = "metadata"


def trim_file_key(df: DataFrame) -> DataFrame:
    """Strip surrounding white space (tabs included) from the four identifying strings."""
    return df.withColumns({c: strip_ws(c) for c in FILE_KEY})


def ledger_upsert(events: DataFrame) -> DataFrame:
    """Current ledger from the write log: one row per trimmed ``file_path``.

    ``sample_id``, ``barcode``, ``remote_path`` and ``tag`` come from the path's
    first write (smallest ``seq``), so a known path only ever changes status and
    a path first seen in a status-only update keeps its placeholders. ``status``
    comes from the last write, whatever its value. Writes delivered twice carry
    the same ``seq`` and count once.
    """
    writes = trim_file_key(events.select("seq", *FILE_KEY, "status", "tag"))
    first = F.min_by(F.struct("sample_id", "barcode", "remote_path", "tag"), "seq")
    return (
        writes.groupBy("file_path")
        .agg(first.alias("first"), F.max_by("status", "seq").alias("status"),
             F.min("seq").alias("first_seq"))
        .select("file_path", "first.sample_id", "first.barcode", "first.remote_path",
                F.col("status").cast("int").alias("status"), "first.tag", "first_seq")
    )


def normalize_files(events: DataFrame) -> DataFrame:
    """Distinct file records after trimming; two records are equal when all five fields are."""
    return trim_file_key(events.select(*FILE_KEY, "status")).distinct()


def processed_to_files(processed: DataFrame) -> DataFrame:
    """One missing-status record per processed chunk, pointing at its snapshot."""
    return processed.select(
        "sample_id", "barcode",
        F.concat(F.col("dir"), F.lit("/"), F.col("fastq")).alias("file_path"),
        F.col("merged").alias("remote_path"),
        F.lit(MISSING).cast("int").alias("status"),
    ).distinct()


def ledger_fastq(ledger: DataFrame) -> DataFrame:
    """Sequence-file rows: tag exactly 'fastq'."""
    return ledger.where(F.col("tag") == FASTQ_TAG).select(*FILE_COLUMNS)


def ledger_by_status(ledger: DataFrame, status: int) -> DataFrame:
    """Rows of any tag (NULL included) whose current status is ``status``."""
    return ledger.where(F.col("status") == status).select(*LEDGER_COLUMNS)


def ledger_fastq_by_status(ledger: DataFrame, status: int) -> DataFrame:
    """Sequence files at ``status``; at 'uploaded' this is the submission queue."""
    return ledger.where((F.col("tag") == FASTQ_TAG) & (F.col("status") == status)) \
        .select(*FILE_COLUMNS)


def ledger_sample_files(ledger: DataFrame, samples) -> DataFrame:
    """Sequence files of the given samples, a list of ids or a one-column DataFrame."""
    fastq = ledger.where(F.col("tag") == FASTQ_TAG)
    if isinstance(samples, DataFrame):
        wanted = samples.select(F.col(samples.columns[0]).alias("sample_id")).distinct()
        fastq = fastq.join(wanted, "sample_id", "left_semi")
    else:
        fastq = fastq.where(F.col("sample_id").isin(list(samples)))
    return fastq.select(*FILE_COLUMNS)


def ledger_contains(paths: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each distinct ``file_path``, whether the ledger tracks exactly that path."""
    known = ledger.select("file_path", F.lit(True).alias("known"))
    return (
        paths.select("file_path").distinct().join(known, "file_path", "left")
        .select("file_path", F.coalesce("known", F.lit(False)).alias("present"))
    )


def ledger_status(paths: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each distinct ``file_path``, its current status, or missing (0) when untracked."""
    return (
        paths.select("file_path").distinct()
        .join(ledger.select("file_path", "status"), "file_path", "left")
        .select("file_path", F.coalesce("status", F.lit(MISSING)).cast("int").alias("status"))
    )


def ledger_set_status(ledger: DataFrame, updates: DataFrame, order: str) -> DataFrame:
    """Apply status updates ``(file_path, status, <order>)`` to tracked files.

    Of several updates of one path the one with the greatest ``order`` wins;
    updates of untracked paths are ignored, and all other columns stay.
    """
    latest = updates.groupBy("file_path").agg(F.max_by("status", order).alias("new_status"))
    return (
        ledger.join(latest, "file_path", "left")
        .withColumn("status", F.coalesce("new_status", "status").cast("int"))
        .select(*LEDGER_COLUMNS)
    )


def register_inserts(ledger: DataFrame, files: DataFrame, status: int = MISSING,
                     tag: str = FASTQ_TAG) -> DataFrame:
    """Registrations for files not tracked yet; tracked files keep status and attributes.

    ``files`` holds ``file_path, sample_id, barcode, remote_path``, at most one
    row per path.
    """
    return (
        files.join(ledger.select("file_path"), "file_path", "left_anti")
        .select("file_path", "sample_id", "barcode", "remote_path",
                F.lit(status).cast("int").alias("status"), F.lit(tag).alias("tag"))
    )


def ledger_register(ledger: DataFrame, files: DataFrame, status: int = MISSING,
                    tag: str = FASTQ_TAG) -> DataFrame:
    """The ledger after insert-if-absent registration of ``files``."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(register_inserts(ledger, files, status, tag))


def as_writes(rows: DataFrame, base_seq: Column | int) -> DataFrame:
    """Turn ledger rows into write-log rows with fresh unique ``seq`` values above ``base_seq``."""
    return rows.select(
        (F.lit(base_seq) + 1 + F.monotonically_increasing_id()).alias("seq"),
        *FILE_KEY, F.col("status").cast("int").alias("status"), "tag",
        F.current_timestamp().alias("logged_at"),
    )


def archive_lookup(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Archived records whose four identifying columns, as stored, equal a ledger file's."""
    keys = ledger.select(*FILE_KEY).distinct()
    return archive.join(keys, FILE_KEY, "left_semi").select(*archive.columns)


def archive_candidates(ledger: DataFrame, archive: DataFrame) -> DataFrame:
    """Ledger files whose trimmed key matches no trimmed archive row, without ids yet."""
    archived = trim_file_key(archive.select(*FILE_KEY)).distinct()
    return ledger.join(archived, FILE_KEY, "left_anti").select(*FILE_KEY, "status")


def ledger_samples(ledger: DataFrame) -> DataFrame:
    """Distinct sample ids, placeholders for sheets and unknown files included."""
    return ledger.select("sample_id").distinct()


def sample_status_sets(ledger: DataFrame) -> DataFrame:
    """Per sample, the ascending set of its files' current statuses (bounded by the code list)."""
    return ledger.groupBy("sample_id").agg(F.sort_array(F.collect_set("status")).alias("statuses"))


def sample_remote_paths(ledger: DataFrame) -> DataFrame:
    """Per sample, the staging paths of its files in the order they were first tracked."""
    ordered = F.sort_array(F.collect_list(F.struct("first_seq", "remote_path")))
    return ledger.groupBy("sample_id").agg(
        F.transform(ordered, lambda e: e["remote_path"]).alias("paths"))


def results_worklist(ledger: DataFrame, results_root: str) -> DataFrame:
    """Samples with an analysis launched, each with the local file its results go to."""
    return (
        ledger.groupBy("sample_id")
        .agg(F.bool_or(F.col("status") == ANALYSIS_SUBMITTED).alias("launched"))
        .where("launched")
        .select("sample_id",
                F.concat(F.lit(results_root.rstrip("/") + "/"), "sample_id", F.lit(".tsv"))
                .alias("result_file"))
    )


def staging_path(path, staging_root: str) -> Column:
    """Where a file lands on the platform: the staging folder plus its basename."""
    return F.concat(F.lit(staging_root.rstrip("/") + "/"), basename(path))
