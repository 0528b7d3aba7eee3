"""Publishing: atomic switch, restart, schema enforcement, failure keeps the old version."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tierhouse.schemas import SILVER
from tierhouse.sinks import SchemaMismatch, Warehouse


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_publish_switches_and_keeps_old_until_done(spark):
    wh = _warehouse(spark)
    wh.publish(spark.range(3), "silver", "t", "r1")
    assert wh.read("silver", "t").count() == 3
    assert wh.is_committed("silver", "t", "r1")
    wh.publish(spark.range(5), "silver", "t", "r2")
    assert wh.read("silver", "t").count() == 5
    assert wh.rows("silver", "t") == 5


def test_failed_write_leaves_previous_version(spark):
    wh = _warehouse(spark)
    wh.publish(spark.range(3), "silver", "t", "r1")
    # Division by zero raises under ANSI mode while the new version is being written.
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("long").alias("id"))
    with pytest.raises(Exception):
        wh.publish(bad, "silver", "t", "r2")
    assert wh.read("silver", "t").count() == 3
    assert not wh.is_committed("silver", "t", "r2")


def test_declared_schema_is_enforced(spark):
    wh = _warehouse(spark)
    with pytest.raises(SchemaMismatch):
        wh.publish(spark.range(1), "silver", "crm_cust_info", "r1", SILVER["crm_cust_info"])
    assert not os.path.exists(os.path.join(wh.root, "_commits"))
    assert not os.path.exists(os.path.join(wh.root, "silver", "crm_cust_info"))


def test_empty_table_round_trip(spark):
    wh = _warehouse(spark)
    wh.publish(spark.createDataFrame([], "a int, b string"), "gold", "empty", "r1")
    df = wh.read("gold", "empty")
    assert df.count() == 0 and df.columns == ["a", "b"]


def test_audit_rows(spark):
    wh = _warehouse(spark)
    wh.record("r1", "bronze", "x", 3, 0.5, "ok")
    wh.record("r1", "bronze", None, 3, 0.7, "ok")
    wh.record("r1", "bronze", "y", None, 0.1, "failed", "boom")
    rows = sorted((r["table_name"] or "", r["status"]) for r in wh.audit().collect())
    assert rows == [("", "ok"), ("x", "ok"), ("y", "failed")]


def test_another_reader_sees_the_newest_commit(spark):
    wh = _warehouse(spark)
    wh.publish(spark.range(3), "gold", "t", "r1")
    wh.publish(spark.range(4), "gold", "u", "r1")
    wh.publish(spark.range(6), "gold", "t", "r2")
    reader = Warehouse(spark, wh.root)
    assert reader.read("gold", "t").count() == 6
    assert reader.rows("gold", "u") == 4
    assert reader.read("gold", "t", "r1").count() == 3
    assert reader.is_committed("gold", "t", "r1") and not reader.is_committed("gold", "u", "r2")


def test_tables_published_together(spark):
    wh = _warehouse(spark)
    wh.publish_together([wh.write(spark.range(n), "gold", t, "r1") for t, n in (("a", 1), ("b", 2))])
    new = [wh.write(spark.range(n), "gold", t, "r2") for t, n in (("a", 3), ("b", 4))]
    reader = Warehouse(spark, wh.root)
    sizes = lambda w: [w.read("gold", t).count() for t in "ab"]
    assert sizes(wh) == sizes(reader) == [1, 2] and wh.open(new[1]).count() == 4
    wh.publish_together(new)
    assert sizes(reader) == [1, 2]
    reader.reload()
    assert sizes(wh) == sizes(reader) == [3, 4]


def test_only_the_versions_asked_for_stay(spark):
    wh = _warehouse(spark)
    folders = lambda: len([f for f in os.listdir(f"{wh.root}/gold/t") if f.startswith("run=")])
    for i in range(10):
        wh.publish(spark.range(i), "gold", "t", f"r{i}")
    other = Warehouse(spark, wh.root)
    assert len(other.drop_replaced()) == 9 and folders() == 10  # not its own
    assert wh.drop_replaced(keep=2) == [] and folders() == 2
    assert wh.read("gold", "t").count() == 9 and wh.read("gold", "t", "r8").count() == 8
    with pytest.raises(ValueError):
        wh.drop_replaced(keep=0)


def test_sql_names_switch_in_one_step(spark):
    wh = _warehouse(spark)
    # Run ids that look like a number and a date.
    for run, n in (("007", 2), ("2026-01-01", 3)):
        wh.publish_together([wh.write(spark.range(n), "shown", t, run) for t in "ab"])
        wh.name_in_sql("shown", ["a", "b"])
        assert spark.sql("SELECT count(*) FROM shown.a JOIN shown.b USING (id)").first()[0] == n
    wh.publish_together([wh.write(spark.range(9), "shown", t, "next") for t in "ab"])
    assert spark.table("shown.a").count() == 3
    wh.drop_replaced()
    assert spark.table("shown.a").count() == 3
    wh.publish(spark.range(1), "shown", "a", "alone")
    with pytest.raises(ValueError):
        wh.name_in_sql("shown", ["a", "b"])
