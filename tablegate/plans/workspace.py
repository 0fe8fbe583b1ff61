"""Shared working folders for jobs that write intermediate tables.

Jobs that cut lineage or stage results write into the shared folder the
cluster names in ``spark.checkpoint.dir``, never into a machine-local
temporary folder. Each run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no ``spark.checkpoint.dir``."""


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder all executors share")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tablegate/{purpose}/{uuid.uuid4().hex}/"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared root."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(shared_root(spark) + "/tablegate/rdd-checkpoints")
