"""Chunk numbering, cumulative snapshots, size caps and downsizing against plain
pandas versions and their stated properties."""

from __future__ import annotations

import pytest

from brute import chunk_order, load, number, stem, valid_reads
from readflow.jobs import chunks


def test_sequence_chunks_follow_natural_order(spark, folder):
    expected = chunk_order(folder)
    expected = sorted((d, f, s) for d, f, s, new in
                      expected[["dir", "fastq", "seq", "is_new"]].itertuples(index=False) if new)
    got = sorted(tuple(r) for r in chunks.sequence_chunks(spark, folder).collect())
    assert got == expected


def test_name_snapshots(spark, folder):
    got = chunks.name_snapshots(spark, folder).collect()
    merged = [r.merged for r in got]
    assert len(merged) == len(set(merged))
    recorded = load(folder, "processed_chunks")
    assert not set(merged) & set(recorded.merged)
    last = {d: max(map(number, g.merged)) for d, g in recorded.groupby("dir")}
    for d in {r.dir for r in got}:
        numbers = sorted(r.seq for r in got if r.dir == d)
        assert numbers == list(range(last.get(d, -1) + 1, last.get(d, -1) + 1 + len(numbers)))
    for r in got:
        barcode = r.dir.rsplit("/", 1)[-1]
        assert r.barcode == barcode and r.sample_id == f"{barcode}_rt2603"
        assert r.merged == f"/data/seqrun_0302/merged/{barcode}/{barcode}_rt2603_{r.seq}.fastq.gz"
        assert number(r.merged) == r.seq and stem(r.merged) == f"{r.sample_id}_{r.seq}"


def test_cumulative_merge_is_running_total(spark, folder):
    order = chunk_order(folder)
    reads = valid_reads(folder)
    per = reads.groupby(["dir", "fastq"]).agg(
        n_reads=("read_idx", "size"), n_bases=("sequence", lambda s: s.str.len().sum()),
        n_bytes=("n_bytes", "sum")).reset_index()
    m = order.merge(per, on=["dir", "fastq"], how="left").fillna({"n_reads": 0, "n_bases": 0, "n_bytes": 0})
    m = m.sort_values(["dir", "seq"])
    for c in ["n_reads", "n_bases", "n_bytes"]:
        m[c] = m.groupby("dir")[c].cumsum().astype(int)
    expected = sorted(m[["dir", "fastq", "seq", "n_reads", "n_bases", "n_bytes"]].itertuples(index=False, name=None))
    got = sorted(tuple(r) for r in chunks.cumulative_merge(spark, folder).collect())
    assert got == expected


def test_size_capped_merge_keeps_a_leading_run(spark, folder):
    order = chunk_order(folder).sort_values(["dir", "seq"])
    order["cum"] = order.fillna({"size_bytes": 0}).groupby("dir")["size_bytes"].cumsum().astype(int)
    order["kept"] = (order.cum <= 250_000) | (order.seq == 0)
    expected = sorted(order[["dir", "fastq", "seq", "cum", "kept"]].itertuples(index=False, name=None))
    got = sorted(tuple(r) for r in chunks.size_capped_merge(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("budget", [250_000, 20_000, 900])
def test_downsize_reads_respects_budget(spark, folder, budget):
    reads = valid_reads(folder)
    order = chunk_order(folder)
    reads = reads.merge(order[["dir", "fastq"]], on=["dir", "fastq"])
    kept = chunks.downsize_reads(spark, folder, budget=budget).toPandas()
    keyed = reads.set_index(["dir", "fastq", "read_idx"])
    assert not kept.duplicated().any()
    for d, g in reads.groupby("dir"):
        k = kept[kept.dir == d]
        total = int(keyed.loc[[tuple(x) for x in k.itertuples(index=False)], "n_bytes"].sum()) if len(k) else 0
        if g.n_bytes.sum() <= budget:
            assert len(k) == len(g)
        else:
            assert budget - g.n_bytes.max() < total <= budget


def test_downsize_ignores_partitioning(spark, folder):
    from readflow.jobs.chunks import reads_with_seq
    from readflow.operators.snapshots import downsize, downsize_scored, score_reads
    from readflow.sources.tables import RunTables
    _, reads = reads_with_seq(RunTables(spark, folder))
    a = downsize(reads.repartition(1), ["dir"], 20_000, 7).select("dir", "fastq", "read_idx").collect()
    b = downsize(reads.repartition(7, "read_idx"), ["dir"], 20_000, 7).select("dir", "fastq", "read_idx").collect()
    assert sorted(a) == sorted(b)
    c = downsize_scored(score_reads(reads.repartition(1), 7), ["dir"], 20_000) \
        .select("dir", "fastq", "read_idx").collect()
    d = downsize_scored(score_reads(reads.repartition(7, "read_idx"), 7), ["dir"], 20_000) \
        .select("dir", "fastq", "read_idx").collect()
    assert sorted(c) == sorted(d) == sorted(a)


@pytest.mark.parametrize("budget", [250_000, 20_000, 900])
def test_build_snapshots_bounds(spark, folder, budget):
    got = chunks.build_snapshots(spark, folder, max_bytes=budget).toPandas()
    cum = {(r[0], r[1]): r[5] for r in chunks.cumulative_merge(spark, folder).collect()}
    reads = valid_reads(folder)
    largest = reads.groupby("dir").n_bytes.max().to_dict()
    for r in got.itertuples(index=False):
        assert r.bytes_in == cum[(r.dir, r.fastq)]
        assert r.bytes_kept <= min(r.bytes_in, budget)
        if r.bytes_in <= budget:
            assert r.bytes_kept == r.bytes_in
        else:
            assert r.bytes_kept > budget - largest[r.dir]


@pytest.mark.parametrize("budget", [250_000, 20_000, 900])
def test_build_snapshots_matches_prefix_rule(spark, folder, budget):
    """Each snapshot keeps the longest prefix of its reads, ordered by (hash bucket,
    chunk position, hash, fastq, read_idx), that fits the budget. The hashes come
    from Spark; the rule is applied snapshot by snapshot in pandas."""
    from readflow.config import DEFAULT_RUN
    from readflow.jobs.chunks import reads_with_seq
    from readflow.operators.snapshots import score_reads
    from readflow.sources.tables import RunTables
    ordered, reads = reads_with_seq(RunTables(spark, folder))
    scored = score_reads(reads, DEFAULT_RUN.seed).toPandas()
    positions = ordered.select("dir", "seq").toPandas()
    expected = {}
    for d, snaps in positions.groupby("dir"):
        mine = scored[scored.dir == d]
        for s in snaps.seq:
            snap = mine[mine.seq <= s].sort_values(["_b", "seq", "_h", "fastq", "read_idx"])
            run = snap._w.cumsum()
            fit = run[run <= budget]
            expected[(d, int(s))] = (int(snap._w.sum()), int(fit.iloc[-1]) if len(fit) else 0)
    got = chunks.build_snapshots(spark, folder, max_bytes=budget).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        assert (r.bytes_in, r.bytes_kept) == expected[(r.dir, r.seq)]


def test_reads_with_equal_content_spread_over_buckets(spark):
    """A folder whose reads all have the same content still fills many hash
    buckets, and downsizing it keeps whole reads within the budget."""
    from readflow.operators.snapshots import GRID_BUCKET_BITS, downsize_scored, score_reads
    rows = [("/run/barcode01", 0, "c0.fastq", i, "@same read", "ACGT", "IIII") for i in range(2000)]
    rows += [("/run/barcode02", 0, "c0.fastq", 0, "@lone read", "A", "I")]
    reads = spark.createDataFrame(
        rows, "dir string, seq int, fastq string, read_idx bigint, header string, sequence string, quality string")
    scored = score_reads(reads, 0)
    buckets = scored.where("dir = '/run/barcode01'").select("_b").distinct().count()
    assert buckets > (1 << GRID_BUCKET_BITS) // 2
    record = len("@same read") + 4 + 4 + 5
    kept = downsize_scored(scored, ["dir"], 100 * record + 3).groupBy("dir").count().collect()
    assert dict((r.dir, r["count"]) for r in kept) == {"/run/barcode01": 100, "/run/barcode02": 1}
