"""Whole cycles against plain pandas versions of their rules."""

from __future__ import annotations

import gzip
import os
import tempfile
from dataclasses import replace

import pandas as pd
import pytest

from brute import chunk_order, latest_listing, per_name, stem, valid_reads
from readflow.jobs.results import fetch_results
from readflow.sources.tables import ddl

START = pd.Timestamp("2026-03-02T08:00:00")


def expected_merge(folder: str, limit: int) -> pd.DataFrame:
    return merge_rows(folder, chunk_order(folder), limit)


def merge_rows(folder: str, order: pd.DataFrame, limit: int) -> pd.DataFrame:
    order = order.sort_values(["dir", "seq"]).reset_index(drop=True)
    order["cum"] = order.fillna({"size_bytes": 0}).groupby("dir")["size_bytes"].cumsum()
    order["kept"] = (order.cum <= limit) | (order.seq == 0)
    reads = valid_reads(folder).groupby(["dir", "fastq"]).size().rename("c").reset_index()
    order = order.merge(reads, on=["dir", "fastq"], how="left").fillna({"c": 0})
    order["n_reads"] = order.c.where(order.kept, 0).groupby(order.dir).cumsum().astype(int)
    new = order[order.is_new].copy()
    latest = per_name(latest_listing(folder)).rename(columns={"file_name": "fastq"})
    new = new.merge(latest[["dir", "fastq", "mtime"]], on=["dir", "fastq"])
    new["barcode"] = new.dir.str.rsplit("/", n=1).str[-1]
    new["sample_id"] = new.barcode + "_rt2603"
    new["merged"] = "/data/seqrun_0302/merged/" + new.barcode + "/" + new.sample_id + "_" + new.seq.astype(str) + ".fastq.gz"
    mtime = new.mtime.dt.tz_localize(None) if new.mtime.dt.tz is not None else new.mtime
    new["time"] = (mtime - START).dt.total_seconds().round(6)
    return new[["dir", "fastq", "seq", "barcode", "sample_id", "merged", "time", "n_reads"]]


def assert_files_hold(out: str, folder: str, order: pd.DataFrame, limit: int, rows: pd.DataFrame) -> None:
    """Each snapshot's file holds the valid reads of its chunks, in (seq, read_idx) order, and there are no other files."""
    files = {os.path.join(root, f)[len(out):] for root, _, names in os.walk(out) for f in names if not f.endswith(".crc")}
    assert files == set(rows.merged)
    order = order.sort_values(["dir", "seq"]).copy()
    order["cum"] = order.fillna({"size_bytes": 0}).groupby("dir")["size_bytes"].cumsum()
    kept = order[(order.cum <= limit) | (order.seq == 0)]
    reads = valid_reads(folder).merge(kept[["dir", "fastq", "seq"]], on=["dir", "fastq"]).sort_values(["dir", "seq", "read_idx"])
    for row in rows.itertuples():
        own = reads[(reads.dir == row.dir) & (reads.seq <= row.seq)]
        with gzip.open(out + row.merged, "rt", newline="") as fh:
            text = fh.read()
        assert text == "".join(f"{h}\n{s}\n+\n{q}\n" for h, s, q in zip(own.header, own.sequence, own.quality))
        assert len(own) == row.n_reads


def test_fetched_text_survives_a_round_trip(spark):
    # Made-up results, replies and ledger writes.
    texts = ['a\tb', '"quoted" \'x\'', 'two\nlines', 'dos\r\nlines', '  spaces ', '\\n', '', None, 'NaN', '#é😀', 'old\rmac', '""']
    results = spark.createDataFrame([("s 1+%", i, "n", "a", t, None, "r", t, float("nan") if i % 2 else 0.1 + i, None, 1e-17, i) for i, t in enumerate(texts)],
                                    ddl("detection_results"))
    writes = spark.createDataFrame([("f", "s 1+%", 4), ("g", "other", 3), ("h", "nothing yet", 4)], "file_path string, sample_id string, status int")
    said = [("s 1+%", 1, "ok\n/old.tsv"), ("s 1+%", 5, "done\n/new.tsv\n"), ("s 1+%", 9, "busy"), ("other", 3, "/x.tsv")]
    said = spark.createDataFrame([("results", k, n, o, None) for k, n, o in said], ddl("platform_replies"))
    out = tempfile.mkdtemp(prefix="rf-fetch-")
    for _ in range(2):
        got = fetch_results(writes, said, results, out).orderBy("row_idx").collect()
        assert [(r.description, r.leaf_id) for r in got] == [(t or None, t or None) for t in texts]
        assert [r.coverage for r in got] == [None if i % 2 else 0.1 + i for i in range(len(texts))]
        assert {(r.project, r.source_path, r.ref_proportion) for r in got} == {("s 1+%", "/new.tsv", 1e-17)}
    assert os.listdir(f"{out}/files") == ["s 1+%.tsv"]
