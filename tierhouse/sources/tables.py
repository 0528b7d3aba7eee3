"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.schemas import BRONZE


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a bronze table with its declared schema (no schema inference pass over the files)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return spark.read.schema(BRONZE[name]).parquet(path)
