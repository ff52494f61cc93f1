"""Row numbers over large groups without sending a group to a single task.

``Window.partitionBy(g).orderBy(o)`` moves every row of a group into one task,
so one hot group (a third of all rows, say) becomes one huge sort. Here the
rows are range-partitioned on (group, order) instead, which splits a hot group
over many tasks; each task numbers its rows locally, and a small table of
per-task counts gives every (task, group) its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readflow.session import materialize


def _sort_key(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_number_over(df: DataFrame, group_cols: list[str], order_cols: list, name: str,
                    num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number within ``group_cols`` in ``order_cols`` order.

    Equal to ``row_number().over(Window.partitionBy(group_cols).orderBy(order_cols))``
    but distributed by range, so no group has to fit in one task. ``order_cols``
    may hold sort expressions such as ``F.col("x").desc_nulls_last()``; for a
    deterministic result they must break all ties.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group_cols] + [_sort_key(o) for o in order_cols]
    # Stored once: range borders are sampled anew by every exchange, so the counts and
    # the rows must come from the same one.
    ordered = materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rn_part", F.spark_partition_id())
        .withColumn("_rn_pos", F.monotonically_increasing_id())
    )
    # One row per (task, group): where the group starts in the task and how many rows it has.
    per_task = ordered.groupBy("_rn_part", *group_cols).agg(
        F.min("_rn_pos").alias("_rn_start"), F.count(F.lit(1)).alias("_rn_count")
    )
    before = Window.partitionBy(*group_cols).orderBy("_rn_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_task.select(
        F.col("_rn_part").alias("_rn_part_o"),
        *[F.col(g).alias(f"_rn_group_{i}") for i, g in enumerate(group_cols)],
        "_rn_start",
        F.coalesce(F.sum("_rn_count").over(before), F.lit(0)).alias("_rn_offset"),
    )
    cond = F.col("_rn_part") == F.col("_rn_part_o")
    for i, g in enumerate(group_cols):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_rn_group_{i}"))
    joined = ordered.join(offsets, on=cond, how="inner").drop(
        "_rn_part_o", *[f"_rn_group_{i}" for i in range(len(group_cols))])
    return joined.withColumn(
        name, (F.col("_rn_offset") + F.col("_rn_pos") - F.col("_rn_start") + 1).cast("int")
    ).drop("_rn_part", "_rn_pos", "_rn_start", "_rn_offset")


def dense_rank_of(df: DataFrame, col: str, order: Column, name: str) -> DataFrame:
    """Add the dense rank of ``col``'s value among all its distinct values.

    Only the distinct values are ranked (a range-partitioned sort), then joined
    back by value; ``order`` is the sort expression, e.g. ``F.col(col).desc()``.
    """
    ranks = row_number_over(df.select(col).distinct(), [], [order], name) \
        .withColumnRenamed(col, "_dr_value")
    return df.join(ranks, on=F.col(col).eqNullSafe(F.col("_dr_value")), how="left").drop("_dr_value")
