"""Session helpers: a tuned session for command-line runs and the shared
scratch folder that jobs use for checkpoints and intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "aerolytics", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on, for ``spark-submit`` or local runs.

    Streaming state lives in RocksDB, which keeps large per-key state (the
    feed jobs hold one entry per flight or event) on local disk instead of
    the JVM heap.  On a cluster ``master`` stays unset so the submitter's
    choice holds.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local run or a test), a fresh local folder
    is created and registered, so ``DataFrame.checkpoint`` works either way.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        conf = tempfile.mkdtemp(prefix="aerolytics-checkpoint-")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    Jobs that need to write intermediate tables or default outputs use it,
    so every executor sees the same storage on a cluster.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/aerolytics-scratch/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a scratch folder and read again.

    It is computed once, outlives lost executors, and its size is known when a
    later join is planned: Spark then broadcasts it if it is small, without
    shuffling the other side first.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """The local file-system path of a ``file:`` URI (other paths unchanged)."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
