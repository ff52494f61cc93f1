"""The ledger kept current while writes arrive, in any order and possibly twice.

The fold of ``ledger_upsert`` runs as a streaming aggregation: per trimmed
path, the first write's attributes (smallest seq), the last write's status
(greatest seq) and the first seq. These aggregates merge the same way whatever
the arrival order, and a write delivered twice changes nothing. State lives in
the checkpoint; each micro-batch emits only the paths it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.jobs.ledger import LEDGER_UPSERT_SQL
from readflow.operators.ledger import ledger_upsert
from readflow.session import workspace
from readflow.streaming.runner import epoch_writer, latest_by_key, run, table_stream

LEDGER_STATE = ("file_path string, sample_id string, barcode string, remote_path string, "
                "status int, tag string, first_seq bigint")


def ledger_stream(spark: SparkSession, folder: str, out: str | None = None, glob: str | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Follow the write log until caught up; returns every tracked file's current record."""
    root = out or workspace(spark, "ledger_stream")
    writes = table_stream(spark, folder, "status_events", glob, files_per_trigger)
    run(ledger_upsert(writes), epoch_writer(f"{root}/changes"), f"{root}/checkpoint", "update")
    return latest_by_key(spark, f"{root}/changes", ["file_path"], LEDGER_STATE) \
        .select("file_path", "sample_id", "barcode", "remote_path", F.col("status").cast("int"),
                "tag", "first_seq")


# Reference SQL (DuckDB, tables as views): the final state equals the batch fold.
LEDGER_STREAM_SQL = LEDGER_UPSERT_SQL
