"""Integer dates written as yyyymmdd."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of plausible business dates used by the range check, as yyyymmdd integers.
EARLIEST_YYYYMMDD = 19000101
LATEST_YYYYMMDD = 20500101


def _has_8_digits(c: Column) -> Column:
    return c.between(10_000_000, 99_999_999)


def _as_calendar_date(c: Column) -> Column:
    """The date of a positive 8-digit integer, NULL if there is no such day. Arithmetic, as parsing text is slow."""
    month, day = F.call_function("div", c, F.lit(100)) % 100, c % 100
    first = F.when(month.between(1, 12), F.make_date(F.call_function("div", c, F.lit(10000)).cast("int"), month.cast("int"), F.lit(1)))
    date = F.date_add(first, (day - 1).cast("int"))
    return F.when((day >= 1) & (F.month(date) == month), date)


def decode_yyyymmdd(c: Column) -> Column:
    """Decode an integer yyyymmdd date.

    NULL, zero, negative and values without exactly 8 digits give NULL; so does an 8-digit value that
    is no calendar date (month 13, 30 February).
    """
    return F.when(_has_8_digits(c), _as_calendar_date(c))


def is_out_of_range_yyyymmdd(c: Column) -> Column:
    """True for values that cannot be a plausible yyyymmdd date; NULL is never flagged."""
    return F.coalesce(~c.between(EARLIEST_YYYYMMDD, LATEST_YYYYMMDD), F.lit(False))


def is_nondate_yyyymmdd(c: Column) -> Column:
    """True for positive 8-digit values that read as no real Gregorian date."""
    return F.coalesce(_has_8_digits(c) & _as_calendar_date(c).isNull(), F.lit(False))
