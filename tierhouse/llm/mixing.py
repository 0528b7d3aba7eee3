"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is counted in words. Every source gets a target number of words from its weight. The targets
are apportioned as equal blocks of words: a block goes to the source with the highest quotient
target / (2 * blocks so far + 1). Each source is cut into shards, a block quota per shard follows by the
same rule, and the shard hands out its blocks: its documents lie in an order drawn from the seed, cut
into blocks, and the quota takes blocks from the front, starting over at the end.

The driver holds one row per source and per shard. The number of shards is a parameter, and a shard
grows with the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.llm.frames import WORD, free_name, settle, small_side, whole_text
from tierhouse.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)


def sainte_lague(votes: list[float], seats: int) -> list[int]:
    """Seats by the highest quotients votes / (2s + 1); the first of equal quotients goes first."""
    v = np.maximum(np.asarray(votes, dtype=float), 0.0)
    if seats <= 0 or v.sum() == 0:
        return [0] * len(v)
    # Every seat with a quotient above q is taken: round(v / 2q) seats. Find the q that leaves few seats open.
    low, high = 0.0, float(v.max()) * 2
    for _ in range(200):
        q = (low + high) / 2
        if q in (low, high):
            break
        if np.floor(v / (2 * q) + 0.5).sum() > seats:
            low = q
        else:
            high = q
    won = np.floor(v / (2 * high) + 0.5).astype(np.int64)
    for _ in range(seats - int(won.sum())):
        won[int(np.argmax(v / (2 * won + 1)))] += 1
    return [int(x) for x in won]


def target_words(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split share * sum(sizes) by weight; no target exceeds most * size, and the excess is split again."""
    left, unmet, targets = share * sum(sizes), list(range(len(sizes))), [0.0] * len(sizes)
    while unmet:
        unit = left / sum(weights[i] for i in unmet)
        full = [i for i in unmet if weights[i] * unit > most * sizes[i]]
        for i in full or unmet:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        unmet = [i for i in unmet if i not in full] if full else []
    return targets


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 32,
    shards: int = 1024,
    seed: int = 7,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken, and the `carried` columns.

    `weights` repeat over the sources in code point order, null last. `taken` is the number of the
    document's words in the mix: each full pass takes the whole document, and the block at which a
    shard's quota ends may cut one document. No document is taken more than `most` times. Repeated rows
    count as documents of their own. An empty text has size 0 and is never taken.
    """
    spark = docs.sparkSession
    sized = settle(docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        F.regexp_count(whole_text(text), F.lit(f"({WORD})")).cast("long").alias("size"),
        F.xxhash64(whole_text(text)).alias("print"),
        *carried,
    ))
    # Documents without an id are placed by their text, or they would all share one shard.
    unnamed = F.when(F.col("doc_id").isNull(), F.col("print"))
    sources = sorted(
        sized.groupBy("source").agg(F.sum("size").alias("size")).collect(),
        key=lambda r: (r["source"] is None, r["source"] or ""),
    )
    sizes = [r["size"] for r in sources]
    total = sum(sizes)
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    plan = spark.createDataFrame(
        [(r["source"], i, r["size"], t, max(1, -(-r["size"] * shards // max(1, total))))
         for i, (r, t) in enumerate(zip(sources, targets))],
        "source string, source_no int, source_size long, target double, shards long",
    )
    placed = (
        sized.join(F.broadcast(plan.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
        .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", unnamed))
        .withColumn("shard", F.pmod("place", "shards"))
    )
    shard_sizes: dict[int, list] = {i: [] for i in range(len(sources))}
    for r in placed.groupBy("source_no", "shard").agg(F.sum("size").alias("size")).orderBy("source_no", "shard").collect():
        shard_sizes[r["source_no"]].append((r["shard"], r["size"]))
    quotas = []
    for i, blocks in enumerate(sainte_lague(targets, round(sum(targets) / block_words))):
        for (shard, size), won in zip(shard_sizes[i], sainte_lague([s for _, s in shard_sizes[i]], blocks)):
            quotas.append((i, shard, size, min(won * block_words, int(most * size))))
    quota = spark.createDataFrame(quotas, "source_no int, shard long, shard_size long, quota long")
    shard = Window.partitionBy("source_no", "shard")
    order = (
        shard.orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", unnamed), "doc_id", "size", "print")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    passes = F.floor(F.col("quota") / F.greatest("shard_size", F.lit(1)))
    cut = F.col("quota") - passes * F.col("shard_size") - (F.col("upto") - F.col("size"))
    return (
        placed.join(F.broadcast(quota), ["source_no", "shard"])
        .withColumn("upto", F.sum("size").over(order))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (passes * F.col("size") + F.greatest(F.lit(0), F.least(cut, F.col("size")))).cast("long").alias("taken"),
            *carried,
        )
    )


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents that the mix takes, with a further column: the number of their words that it takes.

    The column is called `taken`, or `taken_` where the documents have such a column. Rows whose id is
    missing or repeated cannot be found again by it, so they go through the mix whole.
    """
    taken, repeats, row = free_name(docs, "taken"), free_name(docs, "repeats"), free_name(docs, "whole_row")
    repeated = settle(
        docs.where(F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.count(F.lit(1)).alias(repeats)).where(F.col(repeats) > 1)
    )
    whole = F.when(F.col(doc_id).isNull() | F.col(repeats).isNotNull(), F.struct(*docs.columns))
    marked = docs.join(small_side(repeated), doc_id, "left").withColumn(row, whole)
    mix = settle(
        mix_sources(marked, doc_id=doc_id, carried=(row,), **options).where(F.col("taken") > 0)
        .select(F.col("doc_id").alias(doc_id), F.col("taken").alias(taken), row)
    )
    named = docs.join(small_side(mix.where(F.col(row).isNull()).select(doc_id, taken)), doc_id)
    return named.unionByName(mix.where(F.col(row).isNotNull()).select(f"{row}.*", taken))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Job: how many words of each document of a folder the weighted mix takes."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
