"""Decoding of source-system codes into labels.

Codes are compared after trimming spaces and upper-casing. What an unknown code becomes differs per
column and is part of each rule: CRM marital status and gender turn unknown codes into NULL and only a
missing code into 'n/a', while product line and ERP gender turn everything unknown into 'n/a'.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# CRM marital status codes and their labels.
MARITAL_LABELS = {"S": "Single", "M": "Married"}
# CRM gender codes and their labels.
GENDER_LABELS = {"F": "Female", "M": "Male"}
# CRM product line codes and their labels.
PRODUCT_LINE_LABELS = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender spellings and their labels.
ERP_GENDER_LABELS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# ERP country codes that are replaced by a standard country name.
COUNTRY_NAMES = {"DE": "Germany", "US": "United States", "USA": "United States"}

UNKNOWN = "n/a"


def _normalized(c: Column) -> Column:
    return F.upper(F.trim(c))


def decode_code(
    c: Column,
    labels: Mapping[str, str],
    *,
    null_label: str | None = UNKNOWN,
    other_label: str | None = None,
) -> Column:
    """Map a code to its label.

    A NULL code gives `null_label`; a code missing from `labels` (blank included) gives `other_label`.
    """
    code = _normalized(c)
    out = F.when(c.isNull(), F.lit(null_label))
    for key, label in labels.items():
        out = out.when(code == key, F.lit(label))
    return out.otherwise(F.lit(other_label))


def decode_marital_status(c: Column) -> Column:
    """S to Single, M to Married, NULL to 'n/a', anything else (blank included) to NULL."""
    return decode_code(c, MARITAL_LABELS, null_label=UNKNOWN, other_label=None)


def decode_gender(c: Column) -> Column:
    """F to Female, M to Male, NULL to 'n/a', anything else (blank included) to NULL."""
    return decode_code(c, GENDER_LABELS, null_label=UNKNOWN, other_label=None)


def decode_product_line(c: Column) -> Column:
    """M, R, S, T to their line names; anything else, NULL and blank included, to 'n/a'."""
    return decode_code(c, PRODUCT_LINE_LABELS, null_label=UNKNOWN, other_label=UNKNOWN)


def decode_erp_gender(c: Column) -> Column:
    """F/FEMALE to Female, M/MALE to Male; anything else, NULL and blank included, to 'n/a'."""
    return decode_code(c, ERP_GENDER_LABELS, null_label=UNKNOWN, other_label=UNKNOWN)


def standardize_country(c: Column) -> Column:
    """Country codes to names; blank or NULL to 'n/a'; anything else the trimmed value, case kept."""
    trimmed = F.trim(c)
    code = F.upper(trimmed)
    out = F.when(trimmed.isNull() | (trimmed == ""), F.lit(UNKNOWN))
    for key, name in COUNTRY_NAMES.items():
        out = out.when(code == key, F.lit(name))
    return out.otherwise(trimmed)


def master_gender(crm: Column, erp: Column) -> Column:
    """CRM gender wins; only 'n/a' falls back to ERP (or 'n/a'). A NULL CRM value stays NULL."""
    return F.when(crm == UNKNOWN, F.coalesce(erp, F.lit(UNKNOWN))).otherwise(crm)
