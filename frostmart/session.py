"""Session helpers: the shared folder for intermediate tables and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Intermediate tables, snapshots and exports of the jobs go below it, so
    that every executor can reach them and they survive executor loss. In
    local mode, where every executor runs on this machine, a session without
    the setting gets a fresh folder of its own; on a cluster it is an error.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure `DataFrame.checkpoint()` has somewhere to write."""
    shared_folder(spark)


def checkpointed(df):
    """`df.checkpoint()` into the shared folder: cuts the lineage so later
    passes read the written rows instead of recomputing them."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
