"""Row numbers over groups that span many range partitions."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from readflow.functions.ranking import row_number_over
from readflow.functions.text import last_line


def test_row_numbers_of_many_rows_equal_a_plain_window(spark):
    # Enough rows that range borders are sampled, in several files, with a column that isn't ranked by.
    path = tempfile.mkdtemp(prefix="rf-rank-")
    spark.range(400_000, numPartitions=6).select(
        (F.xxhash64("id") % 3).alias("g"), F.xxhash64("id", F.lit(1)).alias("x"), F.col("id").cast("string").alias("extra")
    ).write.mode("append").parquet(path)
    rows = spark.read.parquet(path)
    row_number_over(rows, ["g"], [F.col("x")], "n", 8).write.parquet(f"{path}/ranked")
    got = spark.read.parquet(f"{path}/ranked")
    plain = rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("x")))
    assert got.count() == 400_000
    assert got.select("g", "x", "extra", "n").exceptAll(plain.select("g", "x", "extra", "n")).count() == 0


def test_last_line_of_a_very_long_reply(spark):
    texts = ["a\n/b\n", "a\n\n", "x\r\ny\u2028z", "", None, "w" * 1_000_000 + "\n" + "v" * 1_000_000]
    got = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(last_line("t")).collect()]
    assert got == ["/b", "", "z", "", None, "v" * 1_000_000]
