"""Cleaning rules on literal rows, including every NULL and sign case of the amount repair."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierhouse.functions import (
    decode_erp_gender,
    decode_gender,
    decode_marital_status,
    decode_product_line,
    decode_yyyymmdd,
    is_nondate_yyyymmdd,
    is_out_of_range_yyyymmdd,
    is_untrimmed,
    master_gender,
    remove_dashes_after,
    repair_price,
    repair_sales,
    standardize_country,
    strip_prefix_once,
)

# (sales, quantity, price) in, (sales, quantity, price) out.
REPAIRS = [
    ((10, 2, 5), (10, 2, 5)),
    ((None, 2, 5), (10, 2, 5)),
    ((0, 2, 5), (10, 2, 5)),
    ((-10, 2, 5), (10, 2, 5)),
    ((7, 2, 5), (10, 2, 5)),
    ((10, 2, None), (10, 2, 5)),
    ((10, 2, -5), (10, 2, 5)),
    ((7, 2, -5), (10, 2, 3)),
    ((10, -2, 5), (-10, -2, 5)),
    ((10, 2, 0), (0, 2, 5)),
    ((None, 2, None), (None, 2, None)),
    ((-10, 2, None), (None, 2, 5)),
    ((None, 2, -5), (10, 2, None)),
    ((10, 0, 5), (0, 0, 5)),
    ((10, 0, None), (10, 0, None)),
    ((10, None, 5), (10, None, 5)),
    ((7, 2, None), (7, 2, 3)),
]


def test_amount_repair_truth_table(spark):
    df = spark.createDataFrame([r[0] for r in REPAIRS], "s int, q int, p int")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    got = df.select(repair_sales(s, q, p), q, repair_price(s, q, p)).collect()
    assert [tuple(r) for r in got] == [r[1] for r in REPAIRS]


def _one(spark, col_type, values, fn):
    df = spark.createDataFrame([(v,) for v in values], f"v {col_type}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_customer_codes(spark):
    values = ["S", " s ", "M", "m", None, "", " ", "X", "D"]
    assert _one(spark, "string", values, decode_marital_status) == [
        "Single", "Single", "Married", "Married", "n/a", None, None, None, None]
    assert _one(spark, "string", ["F", "f ", "M", None, "U", ""], decode_gender) == [
        "Female", "Female", "Male", "n/a", None, None]


def test_product_line_and_erp_gender(spark):
    assert _one(spark, "string", ["M", "r ", "s", "T", None, "", "X"], decode_product_line) == [
        "Mountain", "Road", "Other Sales", "Touring", "n/a", "n/a", "n/a"]
    assert _one(spark, "string", ["female", " MALE", "F", "m", "?", None, "Unknown"], decode_erp_gender) == [
        "Female", "Male", "Female", "Male", "n/a", "n/a", "n/a"]


def test_country(spark):
    values = ["DE", " de ", "US", "usa", "USA ", "", "   ", None, "Deutschland", " France "]
    assert _one(spark, "string", values, standardize_country) == [
        "Germany", "Germany", "United States", "United States", "United States", "n/a", "n/a", "n/a",
        "Deutschland", "France"]


def test_key_cleaning(spark):
    assert _one(spark, "string", ["NASAW1", "NASNASAW1", "nasAW1", "AW1", None, "NAS"], strip_prefix_once) == [
        "AW1", "NASAW1", "nasAW1", "AW1", None, ""]
    assert _one(spark, "string", ["AW-1-2", "aw-1", "AW1", None], remove_dashes_after) == [
        "AW12", "aw-1", "AW1", None]


def test_dates(spark):
    values = [20200131, 20200230, 20211301, 20240229, 20230229, 0, -20200101, 2020011, None, 202001011]
    assert _one(spark, "int", values, decode_yyyymmdd) == [
        dt.date(2020, 1, 31), None, None, dt.date(2024, 2, 29), None, None, None, None, None, None]
    assert _one(spark, "int", values, is_nondate_yyyymmdd) == [
        False, True, True, False, True, False, False, False, False, False]
    assert _one(spark, "int", [0, -1, 2020011, 20500102, 18991231, 20200230, None, 20200101], is_out_of_range_yyyymmdd) == [
        True, True, True, True, True, False, False, False]


def test_untrimmed_counts_only_spaces(spark):
    # Made-up values: a tab and a no-break space are data, not padding.
    values = [" a", "a ", "a", "\ta", "a ", None]
    assert _one(spark, "string", values, is_untrimmed) == [True, True, False, False, False, False]


@pytest.mark.parametrize(
    "crm, erp, out",
    [("Male", "Female", "Male"), ("n/a", "Female", "Female"), ("n/a", None, "n/a"), (None, "Female", None)],
)
def test_master_gender(spark, crm, erp, out):
    df = spark.createDataFrame([(crm, erp)], "c string, e string")
    assert df.select(master_gender(F.col("c"), F.col("e"))).collect()[0][0] == out


def test_every_day_is_decoded_without_parsing_text(spark):
    numbers = [y * 10000 + m * 100 + d for y in (1000, 1900, 2000, 2023, 2024, 9999) for m in range(14) for d in range(34)]

    def day(n):
        try:
            return dt.date(n // 10000, n // 100 % 100, n % 100)
        except ValueError:
            return None

    assert _one(spark, "int", numbers, decode_yyyymmdd) == [day(n) for n in numbers]
    assert _one(spark, "int", numbers, is_nondate_yyyymmdd) == [day(n) is None for n in numbers]
    plan = spark.range(1).select(decode_yyyymmdd(F.col("id")))._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan.lower()
