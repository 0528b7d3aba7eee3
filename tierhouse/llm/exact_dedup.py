"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Two texts are equal when they are identical after every run of white space became one space. Finding
that out by grouping whole texts would shuffle the whole corpus, so the work is split:

1. Every document gets a 48-bit fingerprint of its normalised text. The rows of a partition form
   blocks of a million.
2. A block sends each owner (their number grows with the corpus, and each has its own range of fingerprints) the
   sorted distinct fingerprints of that range, Golomb-coded: about four bytes a document.
3. An owner sends each block a bitmap that says which of these another block also has.
4. Only the texts behind marked fingerprints, the suspects, are shuffled and grouped by their bytes. A
   group's copies collapse within each map task first, so a text that fills a third of the corpus
   reaches its group as one row per task.

A null text counts as empty. Rows without an id are never taken for copies. A row that repeats both
id and text of another is a copy of it, and one of the two stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.llm import golomb
from tierhouse.llm.frames import free_name, settle, small_side, whole_text
from tierhouse.sources.tables import read_table

PRINT_BITS = 48
BLOCK_BITS = 20
# Fingerprints that one owner compares, about; there are at least as many owners as shuffle partitions.
OWNED = 4_000_000

_MESSAGE = "block long, owner int, n int, width int, unary binary, remainders binary"
_BITMAP = "block long, owner int, shared binary"


def normalised(text: str) -> Column:
    """The text with every run of white space replaced by one space (single spaces are left alone)."""
    return F.regexp_replace(whole_text(text), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _owners_of(prints: np.ndarray, owners: int) -> np.ndarray:
    return ((prints >> np.uint64(16)) * np.uint64(owners)) >> np.uint64(PRINT_BITS - 16)


def _messages(block: int, parts: list[np.ndarray], owners: int) -> pd.DataFrame:
    prints = np.unique(np.concatenate(parts))
    owner = _owners_of(prints, owners)
    to, first = np.unique(owner, return_index=True)
    return pd.DataFrame(
        [{"block": block, "owner": int(o), **golomb.encode(p)} for o, p in zip(to, np.split(prints, first[1:]))]
    )


def _send(owners: int):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts = None, []
        for batch in batches:
            for block, prints in batch.groupby("block")["print"]:
                if parts and block != current:
                    yield _messages(current, parts, owners)
                    parts = []
                current = block
                parts.append(prints.to_numpy().astype(np.uint64))
        if parts:
            yield _messages(current, parts, owners)

    return send


def _compare(messages: pd.DataFrame) -> pd.DataFrame:
    """An owner's answer: for each block's fingerprints, one bit saying whether another block has it too."""
    lists = [golomb.decode(m.n, m.width, m.unary, m.remainders) for m in messages.itertuples()]
    _, which, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(times[which] > 1, np.cumsum([len(x) for x in lists])[:-1])
    return pd.DataFrame(
        {"block": messages["block"], "owner": messages["owner"], "shared": [np.packbits(x).tobytes() for x in shared]}
    )


def _mark(owners: int):
    def mark(docs: pd.DataFrame, bitmaps: pd.DataFrame) -> pd.DataFrame:
        prints, which, times = np.unique(
            docs["print"].to_numpy().astype(np.uint64), return_inverse=True, return_counts=True
        )
        owner, suspect = _owners_of(prints, owners), times > 1
        for b in bitmaps.itertuples():
            own = np.flatnonzero(owner == b.owner)
            suspect[own] |= np.unpackbits(np.frombuffer(b.shared, dtype=np.uint8), count=len(own)).astype(bool)
        return docs.loc[suspect[which], ["doc_id"]]

    return mark


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    keep_id is the smallest id among the documents with the same text, group_size their number, and
    kept is true for the one row that stays.
    """
    prints = settle(
        docs.select(F.col(doc_id).alias("doc_id"), F.sha2(normalised(text), 256).alias("text_sha256"))
        .withColumn("print", F.conv(F.substring("text_sha256", 1, PRINT_BITS // 4), 16, 10).cast("long"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("block", F.shiftright("row", BLOCK_BITS))
    )
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), prints.count() // OWNED + 1)
    # The bits of a bitmap are numbered by the fingerprints sent, so both sides take the same rows.
    named = prints.select("block", "doc_id", "print").where(F.col("doc_id").isNotNull())
    bitmaps = (
        named.select("block", "print").mapInPandas(_send(owners), _MESSAGE)
        .groupBy("owner").applyInPandas(_compare, _BITMAP)
    )
    suspects = settle(
        named.groupBy("block").cogroup(bitmaps.groupBy("block"))
        .applyInPandas(_mark(owners), prints.select("doc_id").schema)
        .distinct()
    )
    groups = (
        docs.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("body"))
        .join(small_side(suspects), "doc_id", "left_semi")
        .groupBy("body").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
        .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    suspected = small_side(suspects)
    alone = prints.join(suspected, "doc_id", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    # Before the join, so that the join comes last and Spark can split the copies of one text.
    same_id = Window.partitionBy("doc_id", "text_sha256").orderBy("row")
    found = F.col("group_size").isNotNull()
    return (
        prints.join(suspected, "doc_id", "left_semi").withColumn("turn", F.row_number().over(same_id))
        .join(groups, "text_sha256", "left")
        .select(
            "doc_id",
            F.when(found, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
            F.when(found, F.col("group_size")).otherwise(F.lit(1)).cast("long").alias("group_size"),
            F.when(found, (F.col("keep_id") == F.col("doc_id")) & (F.col("turn") == 1)).otherwise(F.lit(True)).alias("kept"),
            "text_sha256",
        )
        .unionByName(alone)
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each group of equal texts, the one with the smallest id."""
    copies = settle(find_copies(docs, doc_id, text).where(~F.col("kept")))
    body = free_name(docs, "body")
    others = copies.where(F.col("doc_id") != F.col("keep_id")).select(F.col("doc_id").alias(doc_id))
    kept = docs.join(small_side(others), doc_id, "left_anti")
    if copies.where(F.col("doc_id") == F.col("keep_id")).isEmpty():
        return kept
    # Rows that repeat an id together with its text cannot be told apart by id. Rows without an id stay.
    named = kept.where(F.col(doc_id).isNotNull()).withColumn(body, F.sha2(normalised(text), 256))
    return named.dropDuplicates([doc_id, body]).drop(body).unionByName(kept.where(F.col(doc_id).isNull()))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Job: for every document of a folder, the document that stays for its text."""
    return find_copies(read_table(spark, folder, "documents"))
