"""Repair rules for sales line amounts.

Both rules read the raw values: the repaired sales amount uses the raw price and the repaired price
uses the raw sales amount, so a repaired line can still break sales = quantity * price. The quality
checks report such lines.

Amounts are whole numbers of 32 bits. They are worked out in 64 bits, and one that doesn't fit is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _expected(quantity: Column, price: Column) -> Column:
    return quantity.cast("long") * F.abs(price.cast("long"))


def _sales_differ(sales: Column, quantity: Column, price: Column) -> Column:
    return sales.isNull() | (sales <= 0) | (sales != _expected(quantity, price))


def _derived_price(sales: Column, quantity: Column) -> Column:
    return F.call_function("div", F.abs(sales.cast("long")), F.nullif(quantity, F.lit(0)))


def repair_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """quantity * |price| when sales is NULL, not positive, or differs from it; else sales.

    A comparison with NULL is no difference, so a positive sales amount next to a NULL price stays.
    """
    return F.when(_sales_differ(sales, quantity, price), _expected(quantity, price).try_cast("int")).otherwise(sales)


def repair_price(sales: Column, quantity: Column, price: Column) -> Column:
    """|sales| / quantity truncated toward zero when price is NULL or not positive; else price.

    A zero or NULL quantity, or a NULL sales amount, gives NULL. The division is exact integer
    division (`div`), not a rounded floating-point one.
    """
    return F.when(price.isNull() | (price <= 0), _derived_price(sales, quantity).try_cast("int")).otherwise(price)


def beyond_range(sales: Column, quantity: Column, price: Column) -> Column:
    """True when a repaired amount or price is NULL because it doesn't fit."""
    too_big = lambda value: value.isNotNull() & value.try_cast("int").isNull()
    amount = _sales_differ(sales, quantity, price) & too_big(_expected(quantity, price))
    return F.coalesce(amount, F.lit(False)) | ((price.isNull() | (price <= 0)) & too_big(_derived_price(sales, quantity)))


def amounts_consistent(sales: Column, quantity: Column, price: Column) -> Column:
    """True when all three are present and positive and sales = quantity * price."""
    ok = (sales > 0) & (quantity > 0) & (price > 0) & (sales == quantity.cast("long") * price)
    return F.coalesce(ok, F.lit(False))
