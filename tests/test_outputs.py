"""Output jobs: files written once per key, read back exactly; cycles replaced, not
duplicated; archive ids fresh; deliveries idempotent."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute import load
from readflow.jobs import ledger, outputs, replies
from readflow.sources.tables import RunTables


def test_processed_cycles_are_replaced(spark, folder):
    out = tempfile.mkdtemp(prefix="rf-proc-")
    first = outputs.write_processed(spark, folder, out).count()
    again = outputs.write_processed(spark, folder, out).count()
    distinct = len(load(folder, "processed_chunks").drop_duplicates())
    assert first == again == distinct


def test_archive_append_adds_fresh_ids(spark, folder):
    out = tempfile.mkdtemp(prefix="rf-arch-")
    rows = outputs.archive_append(spark, folder, out).toPandas()
    archive = load(folder, "file_archive")
    assert rows.id.is_unique and (rows.id > archive.id.max()).all()
    stripped = archive.assign(**{c: archive[c].str.strip() for c in ["sample_id", "barcode", "file_path", "remote_path"]})
    keys = set(map(tuple, stripped[["sample_id", "barcode", "file_path", "remote_path"]].values))
    assert all(tuple(r) not in keys for r in rows[["sample_id", "barcode", "file_path", "remote_path"]].values)


def test_publish_is_idempotent(spark, folder):
    out = tempfile.mkdtemp(prefix="rf-pub-")
    first = outputs.publish_files(spark, folder, out).toPandas()
    assert (first.status == 2).all() and first.copied.all()
    second = outputs.publish_files(spark, folder, out).where(~F.col("copied")).toPandas()
    assert len(second) == len(first) and (second.status == 2).all()
    assert pd.Series(first.remote_path).is_unique


def test_snapshot_files_leave_no_member_folder(spark, folder):
    out = tempfile.mkdtemp(prefix="rf-snap-members-")
    t = RunTables(spark, folder)
    n = outputs.write_snapshot_files(t.processed_chunks, t.fastq_reads, out)
    assert n > 0
    assert not [name for name in os.listdir(out) if name.startswith("_")]


def test_snapshot_files_read_back_match_the_files(spark, folder):
    import gzip

    from readflow.operators.snapshots import snapshot_sizes

    out = tempfile.mkdtemp(prefix="rf-snap-files-")
    limit = 2_000
    got = outputs.snapshot_files(spark, folder, out, limit).toPandas().set_index("merged")
    t = RunTables(spark, folder)
    sizes = snapshot_sizes(t.processed_chunks, t.fastq_reads).toPandas().set_index("merged")
    written = sizes
    assert sorted(got.index) == sorted(written.index)
    for merged, row in got.iterrows():
        path = os.path.join(out, merged.lstrip("/"))
        with gzip.open(path, "rb") as fh:
            text = fh.read()
        assert row.file_bytes == os.path.getsize(path)
        assert row.n_bytes == len(text) == written.loc[merged, "n_bytes"]
        assert row.n_reads == text.count(b"\n") // 4 == written.loc[merged, "n_reads"]
        assert row.dir == written.loc[merged, "dir"]
        assert bool(row.over_limit) == (os.path.getsize(path) > limit)


def test_reruns_archive_and_register_nothing_twice(spark, folder):
    out = tempfile.mkdtemp(prefix="rf-rerun-")
    assert outputs.archive_append(spark, folder, f"{out}/archive").count() > 0
    assert outputs.archive_append(spark, folder, f"{out}/archive").count() == 0
    first = ledger.ledger_register(spark, folder, log=f"{out}/log").count()
    written = spark.read.parquet(f"{out}/log").count()
    assert ledger.ledger_register(spark, folder, log=f"{out}/log").count() == first
    assert spark.read.parquet(f"{out}/log").count() == written


def test_submission_outcomes_are_logged_once(spark, folder):
    log = f"{tempfile.mkdtemp(prefix='rf-submitted-')}/log"
    found = {r.file_path: r.status for r in replies.classify_submissions(spark, folder, log).collect()}
    assert found
    replies.classify_submissions(spark, folder, log)
    writes = spark.read.parquet(log).collect()
    assert len(writes) == len(found) and {w.file_path: w.status for w in writes} == found
    events = ledger.events_with(spark, RunTables(spark, folder), log)
    now = {r.file_path: r.status for r in ledger.lg.ledger_upsert(events).collect()}
    assert all(now[path] == status for path, status in found.items())
