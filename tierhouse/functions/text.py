"""Text helpers with exact space semantics.

Only U+0020 counts as a space: tabs and no-break spaces are data, not padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces (Spark's `trim` strips exactly these)."""
    return F.trim(c)


def is_untrimmed(c: Column) -> Column:
    """True when the value has a leading or trailing space; NULL never counts."""
    return F.coalesce(c != F.trim(c), F.lit(False))


def over_length(c: Column, limit: int = 50) -> Column:
    """True when the value has more than `limit` characters (Unicode code points); NULL never counts."""
    return F.coalesce(F.length(c) > limit, F.lit(False))
