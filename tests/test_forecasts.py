"""Forecasts: their accuracy on given sales, and that nothing after the cutoff has an influence."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tierhouse.operators import same_multiset
from tierhouse.plans.forecasts import DEFAULT_CUTOFF, demand_forecast, repeat_customers
from tierhouse.plans.params import DEFAULT_AS_OF, run_stamp
from tierhouse.plans.silver import clean_customers, clean_sales
from tierhouse.schemas import SILVER
from tierhouse.sources import read_bronze


@pytest.fixture(scope="module")
def silver(spark):
    stamp, folder = run_stamp(DEFAULT_AS_OF), data_dir("sf0.01")
    return (clean_sales(read_bronze(spark, folder, "crm_sales_details"), stamp),
            clean_customers(read_bronze(spark, folder, "crm_cust_info"), stamp))


def _changed_later(sales):
    """The sales with every line from the cutoff on made ten times as large, and some left out."""
    later = F.coalesce(F.col("sls_order_dt") >= F.lit(DEFAULT_CUTOFF), F.lit(False))
    return sales.withColumn("sls_quantity", F.when(later, F.col("sls_quantity") * 10).otherwise(F.col("sls_quantity"))).where(
        ~later | (F.hash("sls_ord_num") % 2 == 0))


def _sales(spark, rows):
    """Silver lines of (order, product, customer, date, quantity)."""
    return spark.createDataFrame([(o, p, c, d, None, None, 1, q, 1, None) for o, p, c, d, q in rows], SILVER["crm_sales_details"])


def test_demand_beats_repeating_the_last_half_year(silver):
    sales, _ = silver
    rows = demand_forecast(sales, DEFAULT_CUTOFF).collect()
    assert len(rows) >= 300 and all(math.isfinite(r["forecast_quantity"]) and r["forecast_quantity"] >= 0 for r in rows)
    error = lambda c: sum(abs(r[c] - r["actual_quantity"]) for r in rows)
    assert error("forecast_quantity") <= 0.9 * error("previous_quantity")
    columns = ["product_number", "previous_quantity", F.round("forecast_quantity", 6)]
    assert same_multiset(demand_forecast(sales, DEFAULT_CUTOFF).select(*columns), demand_forecast(_changed_later(sales), DEFAULT_CUTOFF).select(*columns))


def test_demand_of_few_lines(spark):
    # Made up: steady sales of 4 a month, one product only just sold, one sold later only, and lines without date or quantity.
    day = dt.date(2025, 6, 15)
    rows = [("S", "steady", 1, dt.date(2024 + m // 12, m % 12 + 1, 3), 4) for m in range(24)]
    rows += [("N", "new", 1, day, 2), ("N", "new", 1, day, None), ("L", "later", 1, dt.date(2025, 7, 1), 9), ("U", "undated", 1, None, 9)]
    found = {r["product_number"]: tuple(r)[1:] for r in demand_forecast(_sales(spark, rows), DEFAULT_CUTOFF).collect()}
    assert found.keys() == {"steady", "new"}
    assert found["steady"] == pytest.approx((24, 24, 24)) and found["new"] == pytest.approx((2, 0, 12))
    assert demand_forecast(_sales(spark, []), DEFAULT_CUTOFF).collect() == []


def _ranked_right(rows, score):
    """Share of pairs of a buyer and another in which the buyer has the higher score; ties count half."""
    yes, no = ([score(r) for r in rows if r["bought_later"] is x] for x in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_repeat_customers_are_told_apart(silver):
    sales, customers = silver
    rows = repeat_customers(sales, customers, DEFAULT_CUTOFF).collect()
    bought = sum(r["bought_later"] for r in rows)
    assert min(bought, len(rows) - bought) >= 100 and len({r["customer_id"] for r in rows}) == len(rows)
    assert abs(sum(r["probability"] for r in rows) - bought) / len(rows) <= 0.05
    assert _ranked_right(rows, lambda r: r["probability"]) >= _ranked_right(rows, lambda r: r["past_orders"])
    columns = ["customer_id", "past_orders", F.round("probability", 6)]
    assert same_multiset(repeat_customers(sales, customers, DEFAULT_CUTOFF).select(*columns),
                         repeat_customers(_changed_later(sales), customers, DEFAULT_CUTOFF).select(*columns))


def test_repeat_customers_after_an_observed_write(spark, silver):
    counted = Observation()
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("rows")).collect()
    assert counted.get["rows"] == 3
    assert all(0 < r["probability"] < 1 for r in repeat_customers(*silver, DEFAULT_CUTOFF).collect())


def test_repeat_customers_of_few_lines(spark):
    customers = spark.createDataFrame([(i, *[None] * 7) for i in (1, 2)], SILVER["crm_cust_info"])
    rows = [("A", "p", 1, dt.date(2025, 6, 1), 1), ("A", "p", 1, dt.date(2025, 6, 1), 1), ("B", "p", 2, dt.date(2025, 5, 1), 1),
            ("C", "p", 2, dt.date(2025, 12, 31), 1), ("D", "p", 3, dt.date(2025, 5, 1), 1), ("E", "p", 1, dt.date(2026, 1, 1), 1)]
    found = sorted(tuple(r) for r in repeat_customers(_sales(spark, rows), customers, DEFAULT_CUTOFF).collect())
    assert found == [(1, 1, False, 0.5), (2, 1, True, 0.5)]
    assert repeat_customers(_sales(spark, []), customers, DEFAULT_CUTOFF).collect() == []


def test_what_the_fit_reads_is_computed_once(silver, monkeypatch):
    levels, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, df: levels.append(df.storageLevel.useDisk) or fit(self, df))
    repeat_customers(*silver, DEFAULT_CUTOFF)
    assert levels == [True]
