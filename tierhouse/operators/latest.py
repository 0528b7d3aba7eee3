"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[Column],
) -> DataFrame:
    """Keep one row per key: the first under the `newest_first` ordering.

    Pass a full tie-breaker in `newest_first` (for example every other column, descending) so the
    choice is fixed. The plan is `row_number() = 1` over a window; Catalyst turns it into a
    `WindowGroupLimit` on both sides of the shuffle, so each map task forwards at most one row per
    key and a key holding a large share of the rows does not overload its reducer.
    """
    rank = "_latest_rank"
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)
