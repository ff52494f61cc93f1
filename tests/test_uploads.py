"""Files made for upload, compared byte for byte with plain versions, and the decoder of chunk files."""

from __future__ import annotations

import gzip
import hashlib
import os
import tempfile
import zlib

import pandas as pd
from pyspark.sql import functions as F

from brute import chunk_order, load, valid_reads
from readflow.jobs import uploads


def plain_records(content: bytes) -> list[tuple] | None:
    """Records of one file's bytes; None if they can't be decoded."""
    try:
        text = (gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content).decode()
    except (EOFError, OSError, zlib.error, UnicodeDecodeError):
        return None
    *lines, rest = text.split("\n")
    lines = [line.removesuffix("\r") for line in lines] + [rest] * bool(rest)
    records = [(i // 4, *(lines[i:i + 4] + [None] * 4)[:4]) for i in range(0, len(lines), 4)]
    return [(i, h, s, q) for i, h, s, _, q in records if h.startswith("@")]


def plain_fastq(rows: pd.DataFrame) -> bytes:
    return "".join(f"{h}\n{s}\n+\n{q}\n" for h, s, q in zip(rows.header, rows.sequence, rows.quality)).encode()


def read(path: str) -> bytes:
    with open(path, "rb") as fh:
        content = fh.read()
    return gzip.decompress(content) if path.endswith(".gz") else content


def sheet_lines(out: str) -> int:
    [name] = [f for f in os.listdir(f"{out}/metadata_dir") if f.endswith(".tsv")]
    return len(read(f"{out}/metadata_dir/{name}").splitlines()) - 1


def test_chunk_files_are_read_from_disk(spark, folder):
    out, blobs = tempfile.mkdtemp(prefix="rf-blobs-"), load(folder, "chunk_blobs")
    found = {p: plain_records(c) for p, c in zip(blobs.path, blobs.content)}
    got = sorted((tuple(r) for r in uploads.chunk_reads_from_files(spark, folder, out).collect()), key=repr)
    assert got == sorted(((p, *r) for p, rows in found.items() for r in rows or []), key=repr)
    assert {r.path for r in spark.read.parquet(f"{out}/quarantine").collect()} == {p for p, rows in found.items() if rows is None}
    assert all(os.path.getsize(f"{out}/files{p}") == len(c) for p, c in zip(blobs.path, blobs.content))


def test_downsized_snapshots_hold_the_leading_run(spark, folder):
    out, budget = tempfile.mkdtemp(prefix="rf-down-"), 30_000
    reads = valid_reads(folder).merge(chunk_order(folder)[["dir", "fastq"]], on=["dir", "fastq"])
    reads["md5"] = [hashlib.md5(f"42{h}".encode()).hexdigest() for h in reads.header]
    reads = reads.sort_values(["dir", "md5", "fastq", "read_idx"])
    reads = reads[reads.groupby("dir").n_bytes.cumsum() <= budget]
    want = {d: b"" for d in chunk_order(folder).dir} | {d: plain_fastq(g) for d, g in reads.groupby("dir")}
    for _ in range(2):
        got = uploads.downsized_snapshot_files(spark, folder, out, budget=budget).collect()
        assert {r.dir: (r.n_reads, r.n_bytes, r.content_md5) for r in got} == {
            d: (t.count(b"\n") // 4, len(t.decode()), hashlib.md5(t).hexdigest()) for d, t in want.items()}
    for d, text in want.items():
        name = d.rsplit("/", 1)[-1]
        assert read(f"{out}/data/seqrun_0302/upload/{name}/{name}_rt2603.fastq.gz") == text
    assert sheet_lines(out) == len(want)


def test_named_files_fit_the_limit_and_keep_their_names(spark, folder):
    out, budget = tempfile.mkdtemp(prefix="rf-named-"), 12_000
    got = uploads.downsize_named_files(spark, folder, out, budget=budget).collect()
    reads = valid_reads(folder)
    own = {k: g.sort_values("read_idx") for k, g in reads.groupby(["dir", "fastq"])}
    listed = {(r.dir, r.fastq) for r in got}
    assert len(listed) == len(got) > 0
    for r in got:
        assert r.out_path == f"/data/seqrun_0302/upload/{r.dir.rsplit('/', 1)[-1]}/{r.fastq}"
        text, mine = read(out + r.out_path).decode(), own.get((r.dir, r.fastq), reads[:0])
        assert (r.n_reads, r.bytes_in, r.bytes_kept) == (len(mine), mine.n_bytes.sum(), len(text))
        assert r.bytes_kept == r.bytes_in if r.bytes_in <= budget else budget - mine.n_bytes.max() < r.bytes_kept <= budget
        records = iter(zip(mine.header, mine.sequence, mine.quality))
        lines = text.split("\n")[:-1]
        assert all(record in records for record in zip(lines[0::4], lines[1::4], lines[3::4]))  # a subsequence


def test_flow_cells_are_merged_per_sample(spark, folder):
    out, blobs = tempfile.mkdtemp(prefix="rf-cells-"), load(folder, "chunk_blobs")
    second = [(p, *r) for p, c in zip(blobs.path, blobs.content) for r in plain_records(c) or []]
    second = pd.DataFrame(second, columns=["path", "read_idx", "header", "sequence", "quality"])
    second = second[second.quality.notna() & (second.quality.str.len() == second.sequence.str.len())].assign(cell=2)
    first = valid_reads(folder).assign(cell=1)
    first["path"] = first.dir + "/" + first.fastq
    reads = pd.concat([first, second])
    reads["barcode"] = reads.path.str.split("/").str[-2]
    reads["bytes"] = reads.path.map(str.encode)
    want = {b: (len(g), int((g.cell == 2).sum()), plain_fastq(g.sort_values(["cell", "bytes", "read_idx"]))) for b, g in reads.groupby("barcode")}
    got = uploads.merge_flow_cells(spark, folder, out).collect()
    assert {r.barcode: (r.n_reads, r.n_added, r.content_md5) for r in got} == {b: (n, a, hashlib.md5(t).hexdigest()) for b, (n, a, t) in want.items()}
    for r in got:
        assert r.merged == f"/data/seqrun_0302/merged_cells/{r.barcode}/{r.barcode}_rt2603.fastq.gz" and read(out + r.merged) == want[r.barcode][2]
    assert sheet_lines(out) == len(want)


def test_reads_are_counted_while_they_are_written(spark, folder, monkeypatch):
    out, write = tempfile.mkdtemp(prefix="rf-once-"), uploads.write_keyed_text

    def write_and_hide(*args, **more):
        written = write(*args, **more)
        os.rename(f"{out}/files", f"{out}/hidden")  # whoever decodes the second cell's files again fails
        return written

    monkeypatch.setattr(uploads, "write_keyed_text", write_and_hide)
    got = uploads.merge_flow_cells(spark, folder, out).collect()
    assert got and all(0 <= r.n_added <= r.n_reads for r in got)


def test_counted_lines_follow_their_file(spark):
    # Made-up lines; NULL conditions don't count.
    rows = [("a", i, f"a{i}") for i in range(40)] + [("b", None, "b"), ("b", 1, "b1"), ("c", 2, "c2"), ("c", 2, "c2")]
    table = spark.createDataFrame(rows, "name string, n int, line string").repartition(5)
    out = tempfile.mkdtemp(prefix="rf-counted-")
    got = uploads.write_keyed_text(table, "name", ["n"], F.col("line"), out, counted=F.col("n") % 2 == 0).collect()
    assert sorted(map(tuple, got)) == [("a", 20), ("b", 0), ("c", 2)]
    assert read(f"{out}/a").decode().split() == [f"a{i}" for i in range(40)] and read(f"{out}/b") == b"b\nb1\n"
