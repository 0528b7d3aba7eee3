"""Operators: positions, lookups, null-aware anti-joins, latest rows, versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tierhouse.operators import (
    assign_positions,
    close_versions,
    latest_per_key,
    not_in,
    rows_not_in,
    same_multiset,
    surplus,
)


def test_positions_equal_global_row_number(spark):
    rows = [(i % 97, f"k{i % 13}") for i in range(2000)] + [(None, "n")] * 3
    df = spark.createDataFrame(rows, "a int, b string")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    got = assign_positions(df, order, "pos", partitions=16)
    keys = [r["pos"] for r in got.collect()]
    assert sorted(keys) == list(range(1, len(rows) + 1))
    expected = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert same_multiset(got.select("a", "b", "pos"), expected.select("a", "b", "pos"))


def test_positions_empty(spark):
    df = spark.createDataFrame([], "a int")
    assert assign_positions(df, [F.col("a")], "pos").count() == 0


def test_not_in_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,), (3,), (3,)], "k int")
    right = spark.createDataFrame([(1,), (1,)], "r int")
    assert sorted(r[0] for r in not_in(left, F.col("k"), right, F.col("r")).collect()) == [2, 3, 3]
    with_null = spark.createDataFrame([(1,), (None,)], "r int")
    assert not_in(left, F.col("k"), with_null, F.col("r")).count() == 0


def test_keys_that_match_nothing_are_counted_with_their_rows(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3), ("c", 4)], "k string, v int")
    right = spark.createDataFrame([("a",), ("a",)], "r string")
    counted = rows_not_in(left, "k", right, F.col("r"), counted=True)
    assert sorted(tuple(r) for r in counted.collect()) == [("b", 2), ("c", 1)]
    assert rows_not_in(left, "k", right, F.col("r")).count() == 3
    with_null = right.unionAll(spark.createDataFrame([(None,)], "r string"))
    assert rows_not_in(left, "k", with_null, F.col("r"), counted=True).isEmpty()


def test_latest_per_key_with_ties(spark):
    d1, d2 = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    df = spark.createDataFrame(
        [(1, d1, "a"), (1, d2, "b"), (1, d2, "c"), (2, None, "x"), (2, None, "y"), (3, None, "z"), (3, d1, "w")],
        "id int, d date, t string")
    got = latest_per_key(df, ["id"], [F.col("d").desc_nulls_last(), F.col("t").desc_nulls_last()])
    assert sorted(tuple(r) for r in got.collect()) == [(1, d2, "c"), (2, None, "y"), (3, d1, "w")]


def test_close_versions(spark):
    d = dt.date
    df = spark.createDataFrame(
        [(1, "K", d(2020, 1, 1)), (2, "K", d(2020, 3, 1)), (3, "K", d(2020, 3, 1)), (4, "J", d(2019, 1, 1))],
        "id int, key string, start date")
    got = {r["id"]: r["end"] for r in close_versions(df, "key", "start", "end", ["id"]).collect()}
    assert got == {1: d(2020, 2, 29), 2: d(2020, 2, 29), 3: None, 4: None}


def test_surplus_counts_both_directions(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "k int, v string")
    b = spark.createDataFrame([("x", 1), (None, 2), (None, 2), ("z", 3)], "v string, k int")
    assert sorted(tuple(r) for r in surplus(a, b).collect()) == [(1, "x", 1), (2, None, -1)]
    assert surplus(a, a).isEmpty() and not same_multiset(a, b)
