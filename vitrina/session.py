"""Helpers that read settings from the caller's Spark session.

Operators never create a session.  Jobs that must cut lineage or write
scratch tables use the shared folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets
a fresh private folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if the session is local and has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for checkpoints"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitrina-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Unlike a cache, the checkpoint survives the loss of the executors that
    computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows, reading at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit
