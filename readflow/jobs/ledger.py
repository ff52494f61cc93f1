"""Jobs over the status ledger, folded from the write log ``status_events``.

Each job takes a Spark session and the folder holding the run's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.config import DEFAULT_RUN, RunConfig
from readflow.jobs import sqlparts as sp
from readflow.functions.status import UPLOADED
from readflow.operators import ledger as lg
from readflow.session import materialize, workspace
from readflow.sinks.tables import append_rows, rows_at
from readflow.sources.tables import RunTables


def current_ledger(t: RunTables) -> DataFrame:
    return lg.ledger_upsert(t.status_events)


def ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current ledger: per file, first-known attributes and latest status."""
    return current_ledger(RunTables(spark, folder))


def normalize_files(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trimmed file records of the write log."""
    return lg.normalize_files(RunTables(spark, folder).status_events)


def processed_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """One missing-status file record per processed chunk, pointing at its snapshot."""
    return lg.processed_to_files(RunTables(spark, folder).processed_chunks)


def ledger_fastq(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger's sequence files."""
    return lg.ledger_fastq(current_ledger(RunTables(spark, folder)))


def ledger_by_status(spark: SparkSession, folder: str, status: int = UPLOADED) -> DataFrame:
    """Tracked files of any kind at a status (uploaded by default)."""
    return lg.ledger_by_status(current_ledger(RunTables(spark, folder)), status)


def ledger_fastq_by_status(spark: SparkSession, folder: str, status: int = UPLOADED) -> DataFrame:
    """The submission queue: sequence files at 'uploaded'."""
    return lg.ledger_fastq_by_status(current_ledger(RunTables(spark, folder)), status)


# Samples whose files the sample-file listing reports by default.
DEFAULT_SAMPLES = ("barcode01_rt2603", "barcode00002_rt2603", "barcode00003_rt2603")


def ledger_sample_files(spark: SparkSession, folder: str,
                        samples: tuple[str, ...] = DEFAULT_SAMPLES) -> DataFrame:
    """Sequence files tracked for a set of samples."""
    return lg.ledger_sample_files(current_ledger(RunTables(spark, folder)), samples)


def recorded_snapshot_paths(t: RunTables) -> DataFrame:
    return t.processed_chunks.select(F.col("merged").alias("file_path")).distinct()


def ledger_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the ledger tracks each recorded snapshot path."""
    t = RunTables(spark, folder)
    return lg.ledger_contains(recorded_snapshot_paths(t), current_ledger(t))


def ledger_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of each recorded snapshot path, 0 when untracked."""
    t = RunTables(spark, folder)
    return lg.ledger_status(recorded_snapshot_paths(t), current_ledger(t))


def ledger_set_status(spark: SparkSession, folder: str) -> DataFrame:
    """Archived statuses restored into the ledger for the files it knows."""
    t = RunTables(spark, folder)
    updates = t.file_archive.select(lg.strip_ws("file_path").alias("file_path"), "status", "id")
    return lg.ledger_set_status(current_ledger(t), updates, "id")


def snapshot_files(processed: DataFrame, config: RunConfig) -> DataFrame:
    """One file record per recorded snapshot, attributes from its earliest processed row."""
    first = F.min_by(F.struct("sample_id", "barcode"), F.struct("batch_id", "fastq"))
    return processed.groupBy(F.col("merged").alias("file_path")).agg(first.alias("f")).select(
        "file_path", "f.sample_id", "f.barcode",
        lg.staging_path("file_path", config.staging_root).alias("remote_path"))


def events_with(spark: SparkSession, t: RunTables, log: str) -> DataFrame:
    """The write log of the run's tables with the writes that jobs have appended at ``log``."""
    earlier = rows_at(spark, log)
    return t.status_events if earlier is None else t.status_events.unionByName(earlier.select(t.status_events.columns))


def append_writes(rows: DataFrame, events: DataFrame, log: str) -> None:
    """Append ledger rows to ``log`` as the newest writes after ``events``."""
    last = events.agg(F.max("seq")).first()[0] or 0
    append_rows(lg.as_writes(materialize(rows), last), log)


def register_files(spark: SparkSession, t: RunTables, files: DataFrame, log: str) -> DataFrame:
    """The ledger after registering ``files``, whose registrations are appended to the write log at ``log``.

    Writes that are in the log already count, so a rerun adds nothing.
    """
    events = events_with(spark, t, log)
    ledger = lg.ledger_upsert(events)
    append_writes(lg.register_inserts(ledger, files), events, log)
    return lg.ledger_register(ledger, files)


def ledger_register(spark: SparkSession, folder: str, config: RunConfig = DEFAULT_RUN,
                    log: str | None = None) -> DataFrame:
    """The ledger after registering every recorded snapshot that is not tracked yet."""
    t = RunTables(spark, folder)
    return register_files(spark, t, snapshot_files(t.processed_chunks, config), log or workspace(spark, "ledger_log"))


def archive_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Archived records of the files the ledger tracks, matched on all four key columns."""
    t = RunTables(spark, folder)
    return lg.archive_lookup(t.file_archive, current_ledger(t))


def ledger_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sample ids of the ledger."""
    return lg.ledger_samples(current_ledger(RunTables(spark, folder)))


def sample_status_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, the set of its files' current statuses."""
    return lg.sample_status_sets(current_ledger(RunTables(spark, folder)))


def sample_remote_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, staging paths in the order its files were first tracked."""
    return lg.sample_remote_paths(current_ledger(RunTables(spark, folder)))


def results_worklist(spark: SparkSession, folder: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Samples with a launched analysis and the local file their results go to."""
    return lg.results_worklist(current_ledger(RunTables(spark, folder)), config.results_root)


# Reference SQL (DuckDB, tables as views) stating what each job above returns.

_L = f"WITH {sp.LEDGER_CTE}\n"
_FILE_COLS = "file_path, sample_id, barcode, remote_path, status"

LEDGER_UPSERT_SQL = _L + "SELECT file_path, sample_id, barcode, remote_path, status, tag, first_seq FROM ledger"

NORMALIZE_FILES_SQL = f"""
SELECT DISTINCT {sp.trim('sample_id')} AS sample_id, {sp.trim('barcode')} AS barcode,
       {sp.trim('file_path')} AS file_path, {sp.trim('remote_path')} AS remote_path, status
FROM status_events"""

PROCESSED_TO_FILES_SQL = """
SELECT DISTINCT sample_id, barcode, dir || '/' || fastq AS file_path, merged AS remote_path, 0 AS status
FROM processed_chunks"""

LEDGER_FASTQ_SQL = _L + f"SELECT {_FILE_COLS} FROM ledger WHERE tag = 'fastq'"

LEDGER_BY_STATUS_SQL = _L + f"SELECT {_FILE_COLS}, tag FROM ledger WHERE status = 2"

LEDGER_FASTQ_BY_STATUS_SQL = _L + f"SELECT {_FILE_COLS} FROM ledger WHERE tag = 'fastq' AND status = 2"

LEDGER_SAMPLE_FILES_SQL = _L + f"""
SELECT {_FILE_COLS} FROM ledger
WHERE tag = 'fastq' AND sample_id IN ('barcode01_rt2603', 'barcode00002_rt2603', 'barcode00003_rt2603')"""

LEDGER_CONTAINS_SQL = _L + """
SELECT p.file_path, EXISTS (SELECT 1 FROM ledger l WHERE l.file_path = p.file_path) AS present
FROM (SELECT DISTINCT merged AS file_path FROM processed_chunks) p"""

LEDGER_STATUS_SQL = _L + """
SELECT p.file_path, coalesce((SELECT l.status FROM ledger l WHERE l.file_path = p.file_path), 0) AS status
FROM (SELECT DISTINCT merged AS file_path FROM processed_chunks) p"""

LEDGER_SET_STATUS_SQL = _L + f""",
updates AS (SELECT {sp.trim('file_path')} AS file_path, arg_max(status, id) AS status
            FROM file_archive GROUP BY 1)
SELECT l.file_path, l.sample_id, l.barcode, l.remote_path, coalesce(u.status, l.status) AS status, l.tag
FROM ledger l LEFT JOIN updates u USING (file_path)"""

LEDGER_REGISTER_SQL = _L + f""",
files AS (
  SELECT DISTINCT ON (merged) merged AS file_path, sample_id, barcode,
         '/home/platform/uploads/rt2603/' || {sp.basename('merged')} AS remote_path
  FROM processed_chunks ORDER BY merged, batch_id, fastq)
SELECT file_path, sample_id, barcode, remote_path, status, tag FROM ledger
UNION ALL
SELECT file_path, sample_id, barcode, remote_path, 0, 'fastq' FROM files f
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.file_path = f.file_path)"""

ARCHIVE_LOOKUP_SQL = _L + """
SELECT a.id, a.sample_id, a.barcode, a.file_path, a.remote_path, a.status FROM file_archive a
WHERE EXISTS (SELECT 1 FROM ledger l WHERE l.sample_id = a.sample_id AND l.barcode = a.barcode
              AND l.file_path = a.file_path AND l.remote_path = a.remote_path)"""

LEDGER_SAMPLES_SQL = _L + "SELECT DISTINCT sample_id FROM ledger"

SAMPLE_STATUS_SETS_SQL = _L + """
SELECT sample_id, list_sort(list_distinct(list(status))) AS statuses FROM ledger GROUP BY sample_id"""

SAMPLE_REMOTE_PATHS_SQL = _L + """
SELECT sample_id, list(remote_path ORDER BY first_seq) AS paths FROM ledger GROUP BY sample_id"""

RESULTS_WORKLIST_SQL = _L + """
SELECT sample_id, '/data/seqrun_0302/results/' || sample_id || '.tsv' AS result_file
FROM ledger GROUP BY sample_id HAVING bool_or(status = 4)"""
