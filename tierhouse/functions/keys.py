"""Key cleaning rules that connect the ERP and CRM systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix the ERP system puts in front of some CRM customer numbers.
ERP_CUSTOMER_PREFIX = "NAS"
# Prefix of ERP location ids written with dashes.
LOCATION_DASHED_PREFIX = "AW-"


def strip_prefix_once(c: Column, prefix: str = ERP_CUSTOMER_PREFIX) -> Column:
    """Drop `prefix` once when the value starts with it (case-sensitive); else keep the value."""
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 2**31 - 1)).otherwise(c)


def remove_dashes_after(c: Column, prefix: str = LOCATION_DASHED_PREFIX) -> Column:
    """Remove every '-' when the value starts with `prefix` (case-sensitive); else keep the value."""
    return F.when(c.startswith(prefix), F.replace(c, F.lit("-"), F.lit(""))).otherwise(c)


def category_id(raw_product_key: Column) -> Column:
    """Category id of a raw product key: its first five characters with '-' written as '_'."""
    return F.replace(F.substring(raw_product_key, 1, 5), F.lit("-"), F.lit("_"))


def product_number(raw_product_key: Column) -> Column:
    """Product number of a raw product key: the key from its seventh character on."""
    return F.substring(raw_product_key, 7, 2**31 - 1)
