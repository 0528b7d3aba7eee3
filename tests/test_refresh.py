"""The whole run: layer counts, audit, rerun idempotence and restart after a stop."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests.conftest import data_dir
from tierhouse.plans import gold, quality, refresh
from tierhouse.plans.silver import FailedChecks, load_silver, nondate_cells, read_bronze_tables
from tierhouse.schemas import BRONZE, GOLD, SILVER
from tierhouse.sinks import Warehouse


TABLES = [("bronze", t) for t in BRONZE] + [("silver", t) for t in SILVER] + [("gold", t) for t in refresh.GOLD_TABLES]


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _stop_at(monkeypatch, table):
    """Make writing one table fail, as if the run had been stopped there (made up for the tests)."""
    original = Warehouse.write

    def write(self, df, layer, name, run_id, schema=None):
        if name == table:
            raise RuntimeError("stopped")
        return original(self, df, layer, name, run_id, schema)

    monkeypatch.setattr(Warehouse, "write", write)


def test_readers_never_join_two_stars(spark, monkeypatch):
    wh, folder, as_of = _warehouse(spark), data_dir("sf0.001"), dt.date(2026, 1, 1)
    bronze_in = read_bronze_tables(spark, folder)
    load = lambda run, bronze, **more: refresh.load_gold(gold.Star(spark, None, as_of, wh, run, bronze=bronze), **more)

    def customers_of_orders(table):
        joined = table("fact_sales").join(table("dim_customers"), "customer_key")
        return sorted(tuple(r) for r in joined.select("order_number", "customer_id").distinct().collect())

    load("first", bronze_in, sql_names=True)
    before = customers_of_orders(lambda t: wh.read("gold", t))
    # Fewer customers shift all surrogate keys.
    fewer = bronze_in | {"crm_cust_info": bronze_in["crm_cust_info"].where("cst_id % 3 > 0")}
    for table in refresh.GOLD_TABLES:
        with monkeypatch.context() as m, pytest.raises(RuntimeError):
            _stop_at(m, table)
            load("second", fewer)
        for reader in (wh, Warehouse(spark, wh.root)):
            assert customers_of_orders(lambda t: reader.read("gold", t)) == before
    load("second", fewer)
    after = customers_of_orders(lambda t: wh.read("gold", t))
    assert 0 < len(after) < len(before) and set(after) < set(before)
    # The names were not asked for, so they stay.
    assert customers_of_orders(lambda t: spark.table(f"gold.{t}")) == before
    load("second", fewer, sql_names=True)
    assert customers_of_orders(lambda t: spark.table(f"gold.{t}")) == after


def test_clean_tables_that_fail_a_check_stay_unpublished(spark):
    wh, bronze_in = _warehouse(spark), read_bronze_tables(spark, data_dir("sf0.001"))
    as_of = dt.date(2026, 1, 1)
    check = lambda silver: quality.silver_violations(silver, as_of)
    load_silver(spark, bronze_in, wh, "r1", as_of)
    with pytest.raises(FailedChecks) as failed:
        load_silver(spark, bronze_in, wh, "r2", as_of, check=check)
    assert "chk_sales_consistency" in failed.value.violations and "chk_pk_silver" not in failed.value.violations
    assert wh.runs("silver", "crm_sales_details") == ["r1"]
    assert "chk_sales_consistency" in wh.audit().where("status = 'failed'").first()["error"]
    # Made up: one good row per table.
    good = {
        "crm_cust_info": [(1, "AW1", "Ann", "Lee", "S", "F", as_of)], "crm_prd_info": [(1, "BI-RD-X", "Bike", 5, "R", as_of, None)],
        "crm_sales_details": [("SO1", "X", 1, 20250101, 20250102, 20250103, 6, 2, 3)], "erp_cust_az12": [("AW1", dt.date(1990, 1, 1), "F")],
        "erp_loc_a101": [("AW-1", "DE")], "erp_px_cat_g1v2": [("BI_RD", "Bikes", "Road", "Yes")],
    }
    tables = {t: spark.createDataFrame(rows, BRONZE[t]) for t, rows in good.items()}
    load_silver(spark, tables, wh, "r3", as_of, check=check)
    assert all(wh.runs("silver", t) == ["r1", "r3"] for t in SILVER)


def test_oversized_sales_lines_are_kept_and_listed(spark):
    wh, bronze_in = _warehouse(spark), read_bronze_tables(spark, data_dir("sf0.001"))
    big = 70_000
    # Made up: amounts beyond 32 bits, at its limits, and one line as it should be.
    lines = [("A", "P", 1, 0, 0, 0, 5, big, big), ("B", "P", 1, 0, 0, 0, None, big, -big), ("C", "P", 1, 0, 0, 0, -2**31, 1, None),
             ("D", "P", 1, 0, 0, 0, 5, 1, -2**31), ("E", "P", 1, 0, 0, 0, 6, 2, 3)]
    load_silver(spark, bronze_in | {"crm_sales_details": spark.createDataFrame(lines, BRONZE["crm_sales_details"])}, wh, "r1")
    clean = {r["sls_ord_num"]: (r["sls_sales"], r["sls_price"]) for r in wh.read("silver", "crm_sales_details").collect()}
    assert clean == {"A": (None, big), "B": (None, None), "C": (None, None), "D": (None, 5), "E": (6, 3)}
    assert sorted(r["sls_ord_num"] for r in wh.read("silver", "_oversized_sales").collect()) == ["A", "B", "C", "D"]


@pytest.mark.parametrize("table", ["crm_sales_details", "_nondate_cells"])
def test_failed_silver_load_is_audited_once(spark, monkeypatch, table):
    wh, bronze = _warehouse(spark), read_bronze_tables(spark, data_dir("sf0.001"))
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        _stop_at(m, table)
        load_silver(spark, bronze, wh, "r1")
    assert [r["layer"] for r in wh.audit().where("status = 'failed'").collect()] == ["silver"]
    load_silver(spark, bronze, wh, "r1")
    counted = wh.read("silver", "_nondate_cells")
    assert sorted(counted.collect()) == sorted(nondate_cells(bronze["crm_sales_details"]).collect())


def test_a_refresh_reads_no_table_only_to_count_it(spark, monkeypatch):
    tables = read_bronze_tables(spark, data_dir("sf0.001"))
    with monkeypatch.context() as m:
        m.setattr(type(spark.range(0)), "count", lambda df: pytest.fail("a table is read again to count its rows"))
        rows = refresh.refresh(spark, tables, _warehouse(spark), "r1", dt.date(2026, 1, 1)).collect()
        loaded = load_silver(spark, tables, _warehouse(spark), "r1").collect()
    read = {t: df.count() for t, df in tables.items()}
    assert {r["table_name"]: r["rows"] for r in rows if r["layer"] == "bronze"} == read
    assert {r["table_name"]: r["rows_read"] for r in loaded} == read
    assert {r["table_name"]: r["rows_written"] for r in loaded} == {r["table_name"]: r["rows"] for r in rows if r["layer"] == "silver"}


def test_idempotent_and_audit(spark, monkeypatch):
    folder = data_dir("sf0.001")
    with monkeypatch.context() as m:
        m.setattr(type(spark.range(0)), "count", lambda df: pytest.fail("a table is read again to count its rows"))
        rows = refresh.full_refresh_idempotent(spark, folder).collect()
    assert len(rows) == 12
    raw = read_bronze_tables(spark, folder)
    assert all(r["rows_first"] == raw[r["table_name"]].count() for r in rows if r["layer"] == "silver" and r["table_name"] != "crm_cust_info")
    assert all(r["same"] and r["rows_first"] == r["rows_second"] for r in rows)
    audit = {(r["layer"], r["table_name"]): r["rows"] for r in refresh.load_audit_counts(spark, folder).collect()}
    bronze_in = read_bronze_tables(spark, folder)
    assert audit[("silver", None)] == sum(v for (layer, t), v in audit.items() if layer == "silver" and t)
    assert audit[("silver", "crm_sales_details")] == bronze_in["crm_sales_details"].count()


def test_table_schemas_match_declared(spark):
    rows = refresh.table_schemas(spark, data_dir("sf0.001")).collect()
    want = []
    for layer, tables in (("bronze", BRONZE), ("silver", SILVER), ("gold", {k: GOLD[k] for k in refresh.GOLD_TABLES})):
        for t, schema in tables.items():
            want += [(layer, t, f.name, i, f.dataType.simpleString()) for i, f in enumerate(schema, start=1)]
    assert sorted(tuple(r) for r in rows) == sorted(want)


def test_strict_silver_load_refuses_nondates(spark):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), new=True)
    bronze = read_bronze_tables(spark, folder)
    # Made-up sales line with 30 February as its order date.
    bad = spark.createDataFrame(
        [("SO1", "AB-1", 1, 20200230, 20200301, 20200305, 10, 1, 10)], bronze["crm_sales_details"].schema)
    bronze["crm_sales_details"] = bronze["crm_sales_details"].unionByName(bad)
    with pytest.raises(ValueError):
        load_silver(spark, bronze, wh, "r1", strict=True)
    assert wh.audit().where("status = 'failed'").count() == 1
    rows = {r["table_name"]: r["rows_written"] for r in load_silver(spark, bronze, wh, "r1").collect()}
    assert rows["crm_sales_details"] == bronze["crm_sales_details"].count()
