"""Exact comparison of two DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def surplus(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that one side holds more often: the columns of `a`, and by how much in `_surplus` (negative: `b` does).

    Exact (no hashing shortcuts), and one distributed aggregation over both.
    """
    cols = a.columns
    both = a.withColumn("_surplus", F.lit(1)).unionAll(b.select(*cols).withColumn("_surplus", F.lit(-1)))
    return both.groupBy(*cols).agg(F.sum("_surplus").alias("_surplus")).where(F.col("_surplus") != 0)


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same rows with the same multiplicities."""
    return surplus(a, b).isEmpty()
