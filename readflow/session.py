"""Spark session settings and the shared folders jobs write into.

Jobs that must persist something (snapshots, sheets, archive rows, stream
checkpoints) write below the folder named by ``spark.checkpoint.dir``. On a
cluster that setting names shared storage and must be set by whoever starts
the session; only a local session without it gets a fresh scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_PARTITIONS = 8


def build_session(master: str = "local[*]", app_name: str = "readflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time, adaptive execution with partition coalescing and skew-join
    splitting, ANSI mode as shipped, no web UI. Without ``shuffle_partitions``, a
    local session gets ``LOCAL_PARTITIONS`` and a cluster keeps its own setting.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = LOCAL_PARTITIONS
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from the session. A local session without the setting gets its own
    fresh folder; a cluster session without it is an error, because a folder on
    one machine is not visible to the executors of another.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="readflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/readflow/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and continue from the stored copy.

    For an intermediate that several later branches read: without it every
    branch recomputes it from the source tables, and a lost executor replays the
    whole lineage. The copy lives in the shared checkpoint folder, so any
    executor can read it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
