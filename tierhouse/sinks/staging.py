"""Folders that a load makes and removes again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierhouse.session import new_run_id


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def staged(df: DataFrame, root: str, *partition_by: str) -> Iterator[DataFrame]:
    """`df` written to a new folder below `root` and read from there; the folder goes when the block ends."""
    path = f"{root}/_staging/{new_run_id()}"
    df.write.partitionBy(*partition_by).parquet(path)
    try:
        yield df.sparkSession.read.parquet(path)
    finally:
        remove_own_folder(df.sparkSession, path)
