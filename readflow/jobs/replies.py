"""Jobs over the platform's replies and the worklists they drive.

Each job takes a Spark session and the folder holding the run's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readflow.config import DEFAULT_RUN, RunConfig
from readflow.jobs import sqlparts as sp
from readflow.jobs.ledger import append_writes, events_with, register_files, snapshot_files
from readflow.operators import policies as pol
from readflow.operators import replies as rp
from readflow.operators import worklists as wl
from readflow.operators.ledger import ledger_upsert
from readflow.session import workspace
from readflow.sources.tables import RunTables


def classify_sample_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Status code of each sample-status reply, flagging those that end the session."""
    return rp.classify_sample_replies(RunTables(spark, folder).platform_replies)


def platform_sample_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's or snapshot's current platform answer."""
    return rp.platform_sample_status(RunTables(spark, folder).platform_replies)


def classify_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Which analysis launches went through."""
    return rp.classify_launches(RunTables(spark, folder).platform_replies)


def classify_analysis_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis progress: error or still processing."""
    return rp.classify_analysis_replies(RunTables(spark, folder).platform_replies)


def result_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Platform path of each project's result file, when a reply ends with one."""
    return rp.result_locations(RunTables(spark, folder).platform_replies)


def classify_submissions(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Whether each sheet waiting for submission was accepted.

    Each outcome is appended to the ledger's write log at ``log``, unless the log has settled that sheet already.
    """
    t, log = RunTables(spark, folder), log or workspace(spark, "ledger_log")
    events = events_with(spark, t, log)
    append_writes(wl.submission_outcomes(ledger_upsert(events), t.platform_replies), events, log)
    return wl.classify_submissions(ledger_upsert(t.status_events), t.platform_replies)


def delivery_worklist(spark: SparkSession, folder: str, config: RunConfig = DEFAULT_RUN,
                      log: str | None = None) -> DataFrame:
    """Newest snapshot per sample and whether it must be copied to the platform.

    Every selected snapshot is registered in the ledger's write log, delivered or not.
    """
    t = RunTables(spark, folder)
    selected = snapshot_files(pol.apply_policy(t.processed_chunks, "last"), config)
    register_files(spark, t, selected, log or workspace(spark, "ledger_log"))
    return wl.delivery_worklist(t.processed_chunks, t.platform_replies, config.staging_root)


def refresh_status(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with sequence files set to the platform's latest answer."""
    t = RunTables(spark, folder)
    return wl.refresh_status(ledger_upsert(t.status_events), t.platform_replies)


def launch_worklist(spark: SparkSession, folder: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Submitted sequence files the platform reports ready, with their project."""
    t = RunTables(spark, folder)
    return wl.launch_worklist(ledger_upsert(t.status_events), t.platform_replies, config.tag)


def cleanup_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Staged files that may be removed from the platform."""
    t = RunTables(spark, folder)
    return wl.cleanup_worklist(ledger_upsert(t.status_events), t.platform_replies)


def file_manifest(spark: SparkSession, folder: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Per snapshot: stem, sheet name and staging destination."""
    return wl.file_manifest(RunTables(spark, folder).processed_chunks, config.staging_root)


# Reference SQL (DuckDB, tables as views) stating what each job above returns.


def _replies(kind: str) -> str:
    return (f"SELECT DISTINCT ON (seq) seq, key, coalesce(output, '') AS o FROM platform_replies "
            f"WHERE kind = '{kind}'")


CLASSIFY_SAMPLE_REPLIES_SQL = f"""
SELECT seq, key, {sp.sample_status('o')} AS status, {sp.sample_fatal('o')} AS fatal
FROM ({_replies('sample_status')})"""

PLATFORM_SAMPLE_STATUS_SQL = f"WITH {sp.PLATFORM_STATUS_CTE}\nSELECT key, status, fatal, seq, received_at FROM platform_status"

CLASSIFY_LAUNCHES_SQL = f"""
SELECT seq, key, CASE WHEN contains(o, 'submitted') THEN 4 ELSE 7 END AS status,
       contains(o, 'submitted') AS to_ledger
FROM ({_replies('launch')})"""

CLASSIFY_ANALYSIS_REPLIES_SQL = f"""
SELECT seq, key, CASE WHEN contains(o, 'Error') THEN 8 ELSE 5 END AS status
FROM ({_replies('analysis')})"""

RESULT_LOCATIONS_SQL = f"""
SELECT seq, key, result_path FROM (
  SELECT seq, key, regexp_extract(regexp_replace(o, '(\\r\\n|{sp.LINE_BREAKS})$', ''),
                                  '([^\\n\\x{{0b}}\\x{{0c}}\\r\\x{{1c}}\\x{{1d}}\\x{{1e}}\\x{{85}}\\x{{2028}}\\x{{2029}}]*)$', 1)
         AS result_path
  FROM ({_replies('results')}))
WHERE starts_with(result_path, '/')"""

CLASSIFY_SUBMISSIONS_SQL = f"""
WITH {sp.LEDGER_CTE},
latest AS (
  SELECT key, arg_max(o, seq) AS o, max(seq) AS seq FROM ({_replies('submission')}) GROUP BY key)
SELECT l.file_path, l.remote_path,
       CASE WHEN contains(r.o, 'Error') THEN 7
            WHEN contains(r.o, 'exists in database') OR contains(r.o, 'file was processed') THEN 3
            ELSE 7 END AS status,
       r.seq AS reply_seq
FROM ledger l JOIN latest r ON r.key = {sp.basename('l.file_path')}
WHERE l.tag = 'metadata' AND l.status = 2"""

DELIVERY_WORKLIST_SQL = f"""
WITH {sp.PLATFORM_STATUS_CTE},
selected AS (
  SELECT DISTINCT ON (dir) dir, merged, sample_id, barcode FROM processed_chunks
  ORDER BY dir, {sp.snapshot_number('merged')} DESC NULLS LAST, merged DESC, sample_id DESC, barcode DESC)
SELECT s.merged AS file_path, s.sample_id, s.barcode,
       '/home/platform/uploads/rt2603/' || {sp.basename('s.merged')} AS remote_path,
       p.status AS platform_status, (p.status IS NULL OR p.status IN (0, 8)) AS deliver
FROM selected s LEFT JOIN platform_status p ON p.key = {sp.stem('s.merged')}"""

REFRESH_STATUS_SQL = f"""
WITH {sp.LEDGER_CTE}, {sp.PLATFORM_STATUS_CTE}
SELECT l.file_path, l.sample_id, l.barcode, l.remote_path,
       CASE WHEN l.tag = 'fastq' AND p.status IS NOT NULL THEN p.status ELSE l.status END AS status, l.tag
FROM ledger l LEFT JOIN platform_status p ON p.key = {sp.stem('l.file_path')}"""

LAUNCH_WORKLIST_SQL = f"""
WITH {sp.LEDGER_CTE}, {sp.PLATFORM_STATUS_CTE}
SELECT 'rt2603' AS project, l.sample_id, {sp.stem('l.file_path')} AS sample_name, l.file_path
FROM ledger l JOIN platform_status p ON p.key = {sp.stem('l.file_path')}
WHERE l.tag = 'fastq' AND l.status = 3 AND p.status = 3"""

CLEANUP_WORKLIST_SQL = f"""
WITH {sp.LEDGER_CTE},
launched AS (
  SELECT DISTINCT l.sample_id FROM ledger l
  WHERE l.tag = 'fastq' AND EXISTS (
    SELECT 1 FROM platform_replies r
    WHERE r.kind = 'launch' AND r.key = {sp.stem('l.file_path')} AND contains(coalesce(r.output, ''), 'submitted')))
SELECT DISTINCT remote_path FROM ledger
WHERE status = 3 OR sample_id IN (SELECT sample_id FROM launched)"""

FILE_MANIFEST_SQL = f"""
SELECT DISTINCT merged AS file_path, {sp.stem('merged')} AS stem, {sp.stem('merged')} || '_metadata.tsv' AS sheet_name,
       '/home/platform/uploads/rt2603/' || {sp.basename('merged')} AS remote_path
FROM processed_chunks"""
