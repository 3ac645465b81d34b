"""Where jobs keep the tables they write, and how they read their inputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session setting naming a shared folder for written tables.  When it is not
# set, tables go below the cluster's checkpoint folder.
STORE_CONF = "spark.driftcheck.store"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint
    folder.  Only a local-mode session that has neither gets a fresh folder of
    its own; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    found = spark.conf.get(CHECKPOINT_CONF, None)
    if not found:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            found = jdir.get()
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster"
            )
        found = tempfile.mkdtemp(prefix="driftcheck-checkpoint-")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(found)
    return found


def store_dir(spark: SparkSession) -> str:
    """Root folder of written tables: ``spark.driftcheck.store`` or below the checkpoints."""
    found = spark.conf.get(STORE_CONF, None)
    if found:
        return found
    return _join(checkpoint_dir(spark), "driftcheck-store")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return _join(store_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def _join(base: str, leaf: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + leaf
    return os.path.join(base, leaf)


class Tables:
    """Lazy access to the landed input tables of one folder.

    Each table is ``<root>/<name>.parquet``.  Reading is lazy, so column
    pruning and filters reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)
