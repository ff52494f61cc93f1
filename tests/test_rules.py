"""Small hand-built cases for the string rules, the reply rules and the result
joins, including awkward rows (NULLs, NaN, repeats, odd names)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from readflow.functions.paths import natural_key, snapshot_number, stem
from readflow.functions.text import last_line, read_id, strip_ws
from readflow.operators import replies as rp
from readflow.operators import reports as rep
from readflow.operators import timeline as tl
from readflow.operators.ledger import ledger_register, ledger_upsert


def one_col(spark, values, expr, name="v"):
    df = spark.createDataFrame([(v,) for v in values], f"{name} string")
    return [r[0] for r in df.select(expr(F.col(name))).collect()]


def test_stems(spark):
    names = ["/x/a.fastq.gz", "a.b.fastq", "a.gz", ".gz", "/r/s1.fastq.gz", "noext", "..a.gz", "a..b", "dir/.hidden"]
    assert one_col(spark, names, stem) == ["a", "a.b", "a", ".gz", "s1", "noext", "..a", "a.", ".hidden"]


def test_snapshot_numbers(spark):
    names = ["/o/b_rt_12.fastq.gz", "/o/b_rt_x.fastq.gz", "/o/b_rt_007.fq", "/o/nounderscore12.fastq"]
    assert one_col(spark, names, snapshot_number) == [12, None, 7, None]


def test_natural_order(spark):
    names = ["f_10", "f_2", "f_0", "f_01", "f_1a", "2x", "10x", "f_", "f_2_b"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.n for r in df.orderBy(natural_key("n"), "n").collect()]
    assert got == ["2x", "10x", "f_", "f_0", "f_01", "f_1a", "f_2", "f_2_b", "f_10"]


def test_strip_and_read_id(spark):
    values = ["\t a b  ", " x", "y ", None, "\x1cz\n"]
    assert one_col(spark, values, strip_ws) == ["a b", "x", "y", None, "z"]
    headers = ["@r1 runid=x ch=2", "@r2\tx", "r3 y", "@", "@only"]
    assert one_col(spark, headers, read_id) == ["r1", "r2", "r3", "", "only"]


def test_last_line(spark):
    # Made-up platform replies for the test.
    texts = ["ok\r\n/r/a.tsv\r\n", "/r/a.tsv\n\n", "", "a\n/b", "x /c", "/d\r", "/e\x1c"]
    assert one_col(spark, texts, last_line) == ["/r/a.tsv", "", "", "/b", "/c", "/d", "/e"]


def replies_frame(spark, kind, outputs):
    rows = [(kind, f"k{i}", i, o) for i, o in enumerate(outputs)]
    return spark.createDataFrame(rows, "kind string, key string, seq long, output string") \
        .withColumn("received_at", F.current_timestamp())


def test_sample_reply_rules(spark):
    # Made-up platform replies for the test.
    outs = ["does not exist", "Is Ready: True", "Is Ready: False", "", None, "Session terminated by host",
            "is ready: true", "Sample x does not exist, Is Ready: True"]
    got = {r.key: (r.status, r.fatal) for r in rp.classify_sample_replies(replies_frame(spark, "sample_status", outs)).collect()}
    assert [got[f"k{i}"] for i in range(len(outs))] == [
        (0, False), (3, False), (1, False), (8, False), (8, False), (8, True), (8, False), (0, False)]


def test_launch_and_analysis_rules(spark):
    outs = ["already submitted", "not submitted", "Submitted", "", None]
    got = {r.key: (r.status, r.to_ledger) for r in rp.classify_launches(replies_frame(spark, "launch", outs)).collect()}
    assert [got[f"k{i}"] for i in range(len(outs))] == [(4, True), (4, True), (7, False), (7, False), (7, False)]
    outs = ["Error: x", "error", "running", None]
    got = {r.key: r.status for r in rp.classify_analysis_replies(replies_frame(spark, "analysis", outs)).collect()}
    assert [got[f"k{i}"] for i in range(len(outs))] == [8, 5, 5, 5]


def test_workflows(spark):
    runs = ["run_a_12", "run_", "run", "r", "", "a_b_"]
    assert one_col(spark, runs, rep.workflow_of) == ["12", "", "un", "", "", ""]


def results_case(spark):
    processed = spark.createDataFrame(
        [("c1", "/i", "/o/s1.fastq.gz", 10.0, "s", "b", 0), ("c2", "/i", "/o/s2.fastq.gz", 20.0, "s", "b", 1)],
        "fastq string, dir string, merged string, time double, sample_id string, barcode string, batch_id long")
    rows = [("p", 0, "s1", "A", "alpha", 5.0), ("p", 1, "s1", "A", "alpha", 7.0), ("p", 2, "s2", "A", "alpha", 9.0),
            ("p", 3, "s2", "B", "beta", 3.0), ("p", 4, "s3", "B", "beta", 99.0)]
    results = spark.createDataFrame(
        [(p, i, s, a, d, "t", "run_1", "l", c, float("nan"), 0.1, 5) for p, i, s, a, d, c in rows],
        "project string, row_idx long, sample_name string, accid string, description string, taxid string, "
        "run_id string, leaf_id string, coverage double, depth double, ref_proportion double, mapped_reads long")
    return results, processed


def test_densify_and_timeline_golden(spark):
    results, processed = results_case(spark)
    dense = tl.densify_accessions(results, processed).collect()
    assert len(dense) == 7
    filled = {(r.sample_name, r.accid): r.description for r in dense if r.is_filled}
    assert filled == {("s1", "B"): "alpha", ("s3", "A"): "beta"}
    assert all(r.depth is None for r in dense)
    timeline = sorted((r.accid, r.time_elapsed, r.coverage) for r in tl.project_timelines(results, processed).collect())
    assert timeline == [("A", 10.0, 7.0), ("A", 20.0, 9.0), ("B", 10.0, None), ("B", 20.0, 3.0)]


def test_conflicting_stem_times_fail(spark):
    results, processed = results_case(spark)
    clash = processed.unionByName(spark.createDataFrame(
        [("c9", "/j", "/p/s1.fastq.gz", 11.0, "s", "b", 2)], processed.schema))
    with pytest.raises(Exception, match="two elapsed times"):
        tl.attach_elapsed(results, clash).collect()
    with_null = processed.unionByName(spark.createDataFrame(
        [("c9", "/j", "/p/s2.fq", None, "s", "b", 2)], processed.schema))
    with pytest.raises(Exception, match="two elapsed times"):
        tl.attach_elapsed(results, with_null).collect()


def test_nan_coverage_is_ignored(spark):
    results, processed = results_case(spark)
    nan = results.withColumn("coverage", F.when(F.col("row_idx") == 1, float("nan")).otherwise(F.col("coverage")))
    got = {(r.accid, r.time_elapsed): r.coverage for r in tl.project_timelines(nan, processed).collect()}
    assert got[("A", 10.0)] == 5.0 and not any(isinstance(v, float) and math.isnan(v) for v in got.values())


def ledger_writes(spark, rows):
    return spark.createDataFrame(
        rows, "seq long, sample_id string, barcode string, file_path string, remote_path string, status int, "
              "tag string, logged_at timestamp")


def test_ledger_fold_cases(spark):
    # Made-up ledger writes for the test: a registration, a status-only update of
    # an unknown path, a repeated write and a later, smaller status.
    writes = ledger_writes(spark, [
        (1, "s", "b", " /f/a ", "/r/a", 0, "fastq", None),
        (2, "NA", "NA", "/f/x", "NA", 2, None, None),
        (3, "s", "b", "/f/a", "/r/other", 4, "fastq", None),
        (3, "s", "b", "/f/a", "/r/other", 4, "fastq", None),
        (4, "s", "b", "/f/a\t", "/r/a", 1, "fastq", None),
    ])
    got = {r.file_path: r for r in ledger_upsert(writes).collect()}
    assert set(got) == {"/f/a", "/f/x"}
    assert (got["/f/a"].status, got["/f/a"].remote_path, got["/f/a"].first_seq) == (1, "/r/a", 1)
    assert (got["/f/x"].sample_id, got["/f/x"].tag, got["/f/x"].status) == ("NA", None, 2)


def test_register_twice_changes_nothing(spark):
    writes = ledger_writes(spark, [(1, "s", "b", "/f/a", "/r/a", 3, "fastq", None)])
    ledger = ledger_upsert(writes)
    files = spark.createDataFrame([("/f/a", "s", "b", "/r/a"), ("/f/b", "s", "b", "/r/b")],
                                  "file_path string, sample_id string, barcode string, remote_path string")
    once = ledger_register(ledger, files)
    twice = ledger_register(once, files)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.file_path: r.status for r in once.collect()} == {"/f/a": 3, "/f/b": 0}
