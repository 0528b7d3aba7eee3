"""Joins with lookup tables. Adaptive execution chooses a broadcast by size and splits hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.session import shared_folder

# Keys that are sent to every executor; more are joined by a shuffle.
BROADCAST_BYTES = 64_000_000


def left_lookup(big: DataFrame, small: DataFrame, big_key: str, small_key: str) -> DataFrame:
    """Left join `big` to every matching row of `small` on `big_key` = `small_key`."""
    return big.join(small, big[big_key] == small[small_key], "left")


def not_in(left: DataFrame, left_key: Column, right: DataFrame, right_key: Column) -> DataFrame:
    """Rows of `left` whose key is NOT IN the keys of `right`, with SQL semantics.

    A NULL left key is never returned, and a NULL among the right keys makes the result empty.
    """
    keys = right.select(right_key.alias("_not_in_key"))
    if not keys.where(F.col("_not_in_key").isNull()).isEmpty():
        return left.where(F.lit(False))
    keys = keys.distinct()
    return left.where(left_key.isNotNull()).join(keys, left_key == keys["_not_in_key"], "left_anti")


def small_side(keys: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """`keys` computed once, and marked for broadcast if they take at most `limit` bytes as text."""
    shared_folder(keys.sparkSession)
    keys = keys.checkpoint()
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in keys.columns]
    size = keys.agg(F.sum(sum(sizes[1:], sizes[0]))).first()[0] or 0
    return F.broadcast(keys) if size <= limit else keys


def rows_not_in(
    left: DataFrame, left_key: str, right: DataFrame, right_key: Column, broadcast_bytes: int = BROADCAST_BYTES, counted: bool = False
) -> DataFrame:
    """`not_in` for a `left` with few distinct keys or few that are missing.

    Each task sends every key once, however many rows have it. The keys without a match then pick their rows
    where these are. With `counted`, the result is these keys with their number of `rows`, and `left` is read once.
    """
    if counted:
        return not_in(left.groupBy(left_key).agg(F.count(F.lit(1)).alias("rows")), F.col(left_key), right, right_key)
    missing = not_in(left.select(left_key).distinct(), F.col(left_key), right, right_key)
    return left.join(small_side(missing, broadcast_bytes), left_key, "left_semi")
