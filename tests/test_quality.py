"""Quality checks on literal rows with NULLs, repeats and ties."""

from __future__ import annotations

import datetime as dt

from tierhouse.plans.quality import latest_ties, raw_sales_violations
from tierhouse.schemas import BRONZE

EARLY, LATE = dt.date(2024, 1, 1), dt.date(2025, 1, 1)


def test_customers_with_several_latest_rows(spark):
    rows = [
        (1, "a", LATE), (1, "b", LATE), (1, "b", LATE), (1, "c", EARLY),  # a tie, with a repeat
        (2, "a", LATE), (2, "a", LATE), (2, "b", EARLY), (2, "c", EARLY),  # one latest row, repeated
        (3, "a", None), (3, None, None),  # no date at all
        (4, "a", None), (4, "b", None), (4, "c", EARLY),  # a date comes after none
        (None, "a", LATE), (None, "b", LATE),
    ]
    customers = spark.createDataFrame([(i, key, None, None, None, None, date) for i, key, date in rows], BRONZE["crm_cust_info"])
    assert sorted(tuple(r) for r in latest_ties(customers).collect()) == [(1, LATE, 3, 2), (3, None, 2, 2)]


def test_violations_of_raw_sales_lines(spark):
    good, none = 20240105, None
    lines = [
        ("A", "p", 1, good, good, good, 1, 1, 1),
        (none, none, none, none, none, none, none, none, none),
        (" B", "p", 1, 0, good, good, 1, 1, 1),
        (" B", "p", 1, 0, good, good, 1, 1, 1),
        ("C", "x" * 51, 1, 20240230, good, 20240110, 1, 1, 1),
        ("D", "x" * 51, 1, good, 20501231, 123, 1, 1, 1),
    ]
    found = raw_sales_violations(spark.createDataFrame(lines, BRONZE["crm_sales_details"]))
    assert {r["check_name"]: r["violations"] for r in found.collect()} == {
        "chk_invalid_yyyymmdd": 3,  # 0 as order date counts once; 20501231 and 123
        "chk_text_length": 1,
        "chk_nondate_yyyymmdd": 1,
        "chk_untrimmed": 2,
        "chk_date_order_sales_bronze": 2,
    }
