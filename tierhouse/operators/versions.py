"""Version intervals of slowly changing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_start(key: str, start: str, tiebreak: Sequence[str] = ()) -> Column:
    """Start of the next version of the same key, ordered by start (then `tiebreak`); NULL for the last."""
    w = Window.partitionBy(key).orderBy(F.col(start).asc_nulls_first(), *[F.col(t).asc_nulls_first() for t in tiebreak])
    return F.lead(start).over(w)


def close_versions(
    df: DataFrame, key: str, start: str, end: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Set `end` to the day before the next version's start within `key`; the last version gets NULL.

    Versions of one key are few, so the per-key sort is cheap; the only shuffle is the one by `key`.
    """
    return df.withColumn(end, F.date_sub(next_start(key, start, tiebreak), 1))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Rows with no end date: the current version of each key."""
    return df.where(F.col(end).isNull())
