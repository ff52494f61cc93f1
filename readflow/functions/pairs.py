"""Every pair of rows that share a key, spread over many tasks when a key is hot.

Some results are products by definition (every accession of a project against
every sample of it). A plain equi-join computes a key's whole product in one
task. Here each key gets a number of salts sized to its own product, the left
side is spread over them by a hash of the row and the right side is repeated
once per salt, so a hot key's product is split while small keys keep one salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pairs one task should produce for one key before the key is split further.
PAIRS_PER_TASK = 2_000_000


def pairs_by_key(left: DataFrame, right: DataFrame, keys: list[str],
                 pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """All (left row, right row) pairs with equal ``keys``: an inner equi-join, salted per key."""
    n_left = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_left"))
    n_right = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_right"))
    salts = n_left.join(n_right, keys).select(
        *keys,
        F.greatest(F.lit(1), F.least(
            F.col("_n_left"),
            F.ceil(F.col("_n_left") * F.col("_n_right") / F.lit(pairs_per_task)),
        )).cast("int").alias("_n_salt"),
    )
    left_cols = [c for c in left.columns if c not in keys]
    spread = left.join(salts, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in left_cols] or [F.lit(0)]), F.col("_n_salt")))
    repeated = right.join(salts, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), (F.col("_n_salt") - 1).cast("bigint"))))
    return spread.drop("_n_salt").join(repeated.drop("_n_salt"), [*keys, "_salt"]).drop("_salt")
