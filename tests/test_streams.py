"""Streams end equal to their batch jobs, also when stopped and restarted midway
and when rows arrive out of order."""

from __future__ import annotations

import math
import os
import re
import tempfile
from dataclasses import replace
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from readflow.sources.tables import TABLE_COLUMNS, RunTables, ddl, table_path
from brute import chunk_order
from conftest import data_root, rows_of
from readflow.jobs import ledger as ledger_jobs
from readflow.jobs import timeline as timeline_jobs
from readflow.streaming import ledger, timelines
from test_cycles import merge_rows


def load(folder: str, name: str) -> pd.DataFrame:
    """A table with its Arrow types kept, so that parts written back read the same."""
    return pd.read_parquet(table_path(folder, name), dtype_backend="pyarrow")


def split_into(frame: pd.DataFrame, folder: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Write rows as numbered Parquet parts (part-00, part-01, ...) in arrival order."""
    size = max(1, math.ceil(len(frame) / parts))
    for i in range(parts)[start:stop]:
        frame.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(folder, f"part-{i:02d}.parquet"))


def two_phase(run, frame: pd.DataFrame, parts: int = 4, **kwargs):
    """Run a stream over the first half of the parts, stop, add the rest and resume."""
    incoming = tempfile.mkdtemp(prefix="rf-in-")
    out = tempfile.mkdtemp(prefix="rf-stream-")
    split_into(frame, incoming, parts, 0, parts // 2)
    run(incoming, out, **kwargs)
    split_into(frame, incoming, parts, parts // 2)
    return run(incoming, out, **kwargs)


def test_ledger_stream_equals_fold_in_any_arrival_order(spark, folder):
    events = load(folder, "status_events").sort_values("logged_at", ascending=False)

    def run(src, out):
        return ledger.ledger_stream(spark, src, out, glob="part-*.parquet", files_per_trigger=1)

    assert rows_of(two_phase(run, events)) == rows_of(ledger_jobs.ledger_upsert(spark, folder))


def store_in_parts(spark, folder: str, name: str, rows: list[tuple]) -> None:
    """Store a table as a folder of part files, one for each row, or add to it."""
    for row in rows:
        spark.createDataFrame([row], ddl(name)).coalesce(1).write.mode("append").parquet(table_path(folder, name))


def test_ledger_stream_follows_a_table_of_part_files(spark):
    # Made-up writes.
    folder, out, at = tempfile.mkdtemp(prefix="rf-parts-"), tempfile.mkdtemp(prefix="rf-stream-"), datetime(2026, 3, 2, 9)
    write = lambda seq, path, status: (seq, "s1", "b1", path, f"/remote{path}", status, "fastq", at)
    found = lambda: {r.file_path: r.status for r in ledger.ledger_stream(spark, folder, out).collect()}
    store_in_parts(spark, folder, "status_events", [write(1, "/a", 1), write(2, "/b", 1), write(3, "/a", 2)])
    assert found() == {"/a": 2, "/b": 1}
    store_in_parts(spark, folder, "status_events", [write(4, "/b", 4)])
    assert found() == {"/a": 2, "/b": 4}


def expected_monitor(folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Rows and chunk order of the monitoring cycles, from plain rules: new chunks by (cycle, natural name)."""
    order = chunk_order(folder)
    listing = load(folder, "chunk_files")[["dir", "file_name", "path", "listed_at"]]
    listing["listed_at"] = pd.to_datetime(listing.listed_at.astype(object), utc=True).dt.tz_localize(None)
    first = listing.groupby(["dir", "file_name", "path"]).listed_at.min().groupby(level=[0, 1]).min()
    cycle = (first - pd.Timestamp("2026-03-02T08:00:00")) // pd.Timedelta(seconds=600)
    order["batch_id"] = [cycle.get((d, f)) if new else -1 for d, f, new in zip(order.dir, order.fastq, order.is_new)]
    order = order.sort_values(["dir", "batch_id", "seq"]).reset_index(drop=True)
    order["seq"] = order.groupby("dir").cumcount()
    rows = merge_rows(folder, order, LIMIT)
    return rows.merge(order[["dir", "fastq", "batch_id"]], on=["dir", "fastq"]), order


LIMIT = 60_000


def test_timelines_stream_equals_batch(spark, folder):
    results = load(folder, "detection_results").sample(frac=1.0, random_state=3)

    def run(src, out):
        return timelines.timelines_stream(spark, src, out, glob="part-*.parquet",
                                          files_per_trigger=1, tables=folder)

    assert rows_of(two_phase(run, results)) == rows_of(timeline_jobs.project_timelines(spark, folder))


def test_timelines_stream_follows_a_table_of_part_files(spark):
    # Made-up results.
    folder, out = tempfile.mkdtemp(prefix="rf-parts-"), tempfile.mkdtemp(prefix="rf-stream-")

    def add(row: int, accid: str, coverage: float) -> None:
        values = {"project": "p", "row_idx": row, "sample_name": "s_0", "accid": accid, "run_id": "r", "coverage": coverage}
        store_in_parts(spark, folder, "detection_results", [tuple(values.get(c) for c, _ in TABLE_COLUMNS["detection_results"])])

    store_in_parts(spark, folder, "processed_chunks", [("c_0.fastq", "/run/s", "/merged/s/s_0.fastq.gz", 60.0, "s", "s", 0)])
    found = lambda: {(r.accid, r.time_elapsed): r.coverage for r in timelines.timelines_stream(spark, folder, out).collect()}
    add(0, "A", 10.0)
    add(1, "B", 20.0)
    assert found() == {("A", 60.0): 10.0, ("B", 60.0): 20.0}
    add(2, "A", 30.0)
    assert found() == {("A", 60.0): 30.0, ("B", 60.0): 20.0}


def test_timelines_stream_follows_a_partitioned_table(spark):
    # Made-up results.
    folder, out = tempfile.mkdtemp(prefix="rf-parts-"), tempfile.mkdtemp(prefix="rf-stream-")

    def add(project: str, row: int, coverage: float) -> None:
        values = {"project": project, "row_idx": row, "sample_name": "s_0", "accid": "A", "run_id": "r", "coverage": coverage}
        row = tuple(values.get(c) for c, _ in TABLE_COLUMNS["detection_results"])
        spark.createDataFrame([row], ddl("detection_results")) \
            .write.mode("append").partitionBy("project").parquet(table_path(folder, "detection_results"))

    store_in_parts(spark, folder, "processed_chunks", [("c_0.fastq", "/run/s", "/merged/s/s_0.fastq.gz", 60.0, "s", "s", 0)])
    found = lambda: {(r.project, r.accid, r.time_elapsed): r.coverage for r in timelines.timelines_stream(spark, folder, out).collect()}
    add("p", 0, 10.0)
    add("q", 0, 20.0)
    assert found() == {("p", "A", 60.0): 10.0, ("q", "A", 60.0): 20.0}
    add("p", 1, 30.0)
    assert found() == {("p", "A", 60.0): 30.0, ("q", "A", 60.0): 20.0}


def test_timelines_stream_reads_results_with_counts_stored_as_doubles(spark):
    # Made-up results; writers turn whole numbers into doubles where some are missing.
    folder, out = tempfile.mkdtemp(prefix="rf-parts-"), tempfile.mkdtemp(prefix="rf-stream-")

    def add(row: int, coverage: float, reads: int | float | None, kind: str) -> None:
        values = {"project": "p", "row_idx": row, "sample_name": "s_0", "accid": "A", "run_id": "r", "coverage": coverage, "mapped_reads": reads}
        spark.createDataFrame([tuple(values.get(c) for c, _ in TABLE_COLUMNS["detection_results"])],
                              ddl("detection_results").replace("`mapped_reads` bigint", f"`mapped_reads` {kind}")) \
            .write.mode("append").parquet(table_path(folder, "detection_results"))

    store_in_parts(spark, folder, "processed_chunks", [("c_0.fastq", "/run/s", "/merged/s/s_0.fastq.gz", 60.0, "s", "s", 0)])
    add(0, 10.0, 7, "bigint")
    add(1, 30.0, 8.0, "double")
    add(2, 20.0, None, "double")
    found = rows_of(timelines.timelines_stream(spark, folder, out))
    assert found == rows_of(timeline_jobs.project_timelines(spark, folder))
    assert [r.coverage for r in timelines.timelines_stream(spark, folder, out).collect()] == [30.0]


def test_a_batch_of_results_reads_only_its_projects_slots(spark):
    folder, log = os.path.join(data_root(), "odd"), f"{tempfile.mkdtemp(prefix='rf-log-')}/log"
    results = RunTables(spark, folder).detection_results
    one = results.select("project").first()["project"]
    timelines.store_results(results, log, 0)
    timelines.store_results(results.where(F.col("project") == one), log, 1)
    rows = timelines.results_of_touched(spark, log, 1)
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", rows._jdf.queryExecution().executedPlan().toString())
    assert filters and all("slot" in f or "epoch" in f for f in filters)
    assert rows.count() == 2 * results.where(F.col("project") == one).count()
