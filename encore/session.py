"""Session settings and shared locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it, so on a cluster it must be a shared
    file system. Only when a local session names none, as in tests, does this pick a fresh
    local folder and register it as the session's checkpoint directory; on a cluster, where
    executors would each write to their own disk, a missing setting is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="encore-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/encore/{name}-{uuid.uuid4().hex[:12]}"


def run_namespace(name: str) -> str:
    """A unique catalog database name for one run of a job."""
    return f"{name}_{uuid.uuid4().hex[:10]}"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser take objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
