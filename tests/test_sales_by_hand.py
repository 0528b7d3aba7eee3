"""The star and the sales analyses on a few silver rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tierhouse.plans.gold import dim_customers, dim_products, fact_sales
from tierhouse.plans.sales_analysis import customer_cohorts, product_margin, products_together
from tierhouse.schemas import SILVER

NOW = dt.datetime(2026, 1, 1)


def day(month: int, number: int = 1) -> dt.date:
    return dt.date(2024, month, number)


def silver(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame([(*r, NOW) for r in rows], SILVER[table])


def line(order: str, product: str, customer: int, date: dt.date | None, sales: int, quantity: int = 1) -> tuple:
    return (order, product, customer, date, None, None, sales, quantity, sales // quantity)


@pytest.fixture
def customers(spark):
    return silver(spark, "crm_cust_info", [
        (20, "C20", "Bo", "Li", "Single", "n/a", day(1)),
        (10, "C10", "Al", "Ng", "Married", "Male", day(1)),
        (30, "C30", "Cy", "Ek", "Single", "n/a", day(1)),
    ])


@pytest.fixture
def products(spark):
    return silver(spark, "crm_prd_info", [
        (1, "AA_BB", "P1", "one", 5, "Road", day(1), day(2, 29)),
        (2, "AA_BB", "P1", "one", 7, "Road", day(3), None),
        (3, "ZZ_ZZ", "P0", "zero", 0, "Road", day(1), None),
    ])


def test_a_repeated_natural_key_multiplies_sales_lines(spark, customers, products):
    birth = silver(spark, "erp_cust_az12", [("C10", day(5), "Female"), ("C20", day(6), "Female"), ("C20", day(7), "n/a")])
    where = silver(spark, "erp_loc_a101", [("C10", "Germany")])
    categories = silver(spark, "erp_px_cat_g1v2", [("AA_BB", "Bikes", "Road Bikes", "Yes")])
    buyers, goods = dim_customers(customers, birth, where), dim_products(products, categories)

    # Customer 20 has two birth dates and so two rows; the gender of the first system wins over the second's.
    assert [tuple(r) for r in buyers.orderBy("customer_key").select(
        "customer_key", "customer_id", "country", "gender", "birthdate").collect()] == [
        (1, 10, "Germany", "Male", day(5)), (2, 20, None, "Female", day(6)), (3, 20, None, "n/a", day(7)), (4, 30, None, "n/a", None),
    ]
    # Only current versions, by product number; P0 has no category.
    assert [tuple(r) for r in goods.orderBy("product_key").select("product_key", "product_id", "category").collect()] == [
        (1, 3, None), (2, 2, "Bikes"),
    ]
    sales = silver(spark, "crm_sales_details", [
        line("O1", "P1", 10, day(1), 9), line("O2", "P1", 20, day(1), 9), line("O3", "P9", 99, day(1), 9),
        line("O1", "P1", 10, day(1), 9),
    ])
    got = fact_sales(sales, buyers, goods).select("order_number", "customer_key", "product_key").collect()
    assert sorted(map(tuple, got), key=str) == [("O1", 1, 2), ("O1", 1, 2), ("O2", 2, 2), ("O2", 3, 2), ("O3", None, None)]


def test_cohorts(spark, customers):
    sales = silver(spark, "crm_sales_details", [
        line("O1", "P1", 10, day(1, 31), 10), line("O2", "P1", 20, day(1, 2), 20), line("O3", "P1", 10, day(2, 1), 5),
        line("O3", "P0", 10, day(2, 1), 5), line("O4", "P1", 30, day(4), 1),
        # No date, and an unknown customer.
        line("O5", "P1", 10, None, 99), line("O6", "P1", 77, day(1), 99),
    ])
    assert sorted(map(tuple, customer_cohorts(sales, customers).collect())) == [
        (day(1), 0, 2, 2, 2, 30, 1.0), (day(1), 1, 2, 1, 1, 10, 0.5), (day(4), 0, 1, 1, 1, 1, 1.0),
    ]


def test_margin_takes_the_version_of_the_order_date(spark, products):
    raw_keys = spark.createDataFrame([(1, "AA-BB-P1"), (2, "AA-BB-P1"), (3, "ZZ-ZZ-P0")], "prd_id long, raw_key string")
    sales = silver(spark, "crm_sales_details", [
        line("O1", "P1", 10, day(2, 29), 20, 2), line("O2", "P1", 10, day(3, 1), 20, 2), line("O3", "P1", 10, day(9), 10),
        line("O4", "P1", 10, dt.date(2023, 12, 31), 10), line("O5", "P1", 10, None, 10),
    ])
    assert sorted(map(tuple, product_margin(sales, products, raw_keys).collect()), key=str) == [
        (1, "P1", day(1), 5, 1, 2, 20, 10, 10), (2, "P1", day(3), 7, 2, 3, 30, 21, 9),
        (None, None, None, None, 2, 2, 20, None, None),
    ]


def test_products_together(spark):
    sales = silver(spark, "crm_sales_details", [
        line("O1", "b", 1, day(1), 1), line("O1", "a", 2, day(2), 1), line("O1", "a", 1, day(1), 1),
        line("O2", "a", 1, day(1), 1), line("O3", "B", 1, day(1), 1), line("O3", "b", 1, day(1), 1), line("O4", "c", 1, day(1), 1),
    ])
    # Four orders; a and b are in two each, B in one.
    assert sorted(map(tuple, products_together(sales).collect())) == [("B", "b", 1, 1, 2, 2.0), ("a", "b", 1, 2, 2, 1.0)]
