"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.session import shared_folder

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Largest table that is sent to every executor.
BROADCAST_BYTES = 16_000_000


def settle(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it in the session's shared checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small_side(ids: DataFrame, most_bytes: int | None = None) -> DataFrame:
    """`ids` (a settled table) marked for broadcast if it takes at most `most_bytes` (BROADCAST_BYTES if not given).

    A larger table is returned as it is, and the join shuffles both sides. Numbers count eight bytes.
    """
    varying = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in ids.schema if f.dataType.simpleString() in ("string", "binary")]
    row = sum(varying, F.lit(8 * len(ids.columns)))
    size = ids.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(ids) if size <= (BROADCAST_BYTES if most_bytes is None else most_bytes) else ids


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_text(text: str) -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))
