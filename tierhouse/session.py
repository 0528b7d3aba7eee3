"""Where a job keeps what it writes: the shared folder the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach.

    Lineage cuts (`DataFrame.checkpoint`) and the warehouse tables of a job live below it. The folder
    is set by whoever starts the session; a job never picks a machine-local folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_id() -> str:
    """A fresh run id, used to name the versions a run writes."""
    return uuid.uuid4().hex[:16]
