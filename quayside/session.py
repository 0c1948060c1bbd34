"""Session settings and shared-storage helpers for the depot jobs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every depot job relies on: adaptive execution (skew-join splitting,
#: partition coalescing, runtime broadcast conversion) and UTC wall time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quayside",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint location.

    It comes from ``spark.checkpoint.dir``, else from the folder already given to
    ``SparkContext.setCheckpointDir``. It must be shared storage on a cluster,
    because executors can be lost and a machine-local folder would go with them.
    Only a local session without either gets a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        base = tempfile.mkdtemp(prefix="quayside-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return base


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint location."""
    return os.path.join(checkpoint_base(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared checkpoint location."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = checkpoint_base(spark)
    spark.sparkContext.setCheckpointDir(base)
    return base
