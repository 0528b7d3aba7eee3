"""Benchmark passages inside documents, by size-partitioned MinHash containment search.

A document contains an item when it holds at least `threshold` of the item's distinct 5-word shingles.
Items are short and documents long, so their Jaccard similarity says little. The search looks for
containment instead:

- Items are partitioned by size: those with 2^c to 2^(c+1)-1 shingles form class c. An item's MinHash
  sketch is the k smallest hashes of its shingles, with k one more than the shingles that a document
  may lack of the largest item of the class. So every document that contains the item has a hash of
  the sketch.
- A document's hashes first meet a filter, a table with one place for each of the first bits of a hash. Only
  those whose place some sketch has set go to the lookup.
- Each found pair is verified with the exact shingle sets of both texts.

Everything runs as built-in functions. The sketches grow with the benchmark, not with the corpus, and
Spark broadcasts them only below its own size limit.

Words are runs of characters other than white space, in lower case. An item of fewer than five words is
one shingle of that length, and documents are searched for runs of each such length that occurs. Empty and null texts contain nothing and are contained nowhere. Rows without an id are
never reported; of rows that share an id, the best match counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.frames import SPACES, settle, small_side, whole_text
from tierhouse.sources.tables import read_table

SHINGLE_WORDS = 5


def _words(text: str) -> Column:
    """The hashes of the words of a text."""
    words = F.filter(F.split(F.lower(whole_text(text)), SPACES), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _runs(width: int) -> Column:
    """The hashes of all runs of `width` in the column `words`."""
    count, w = F.size("words"), F.col("words")
    runs = F.transform(
        F.sequence(F.lit(0), count - width), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])
    )
    return F.when(count >= width, runs).otherwise(F.array().cast("array<bigint>"))


def _with_shingles(texts: DataFrame, text: str, widths: list[int]) -> DataFrame:
    """`texts` with a column `shingles`: the hashes of all runs of as many words as one of `widths`."""
    shingles = F.concat(*[_runs(width) for width in widths])
    return texts.withColumn("words", _words(text)).withColumn("shingles", shingles).drop("words")


def _filter_of(sketches: DataFrame, hashes: int) -> Callable[[Column], Column]:
    """A condition that is true for every hash of `sketches`, and for few others.

    It has 64 places per hash at least, up to 16 million; a benchmark of more than 250,000 hashes lets more pass.
    """
    bits = min(max(16, (64 * hashes).bit_length()), 24)
    place = lambda h: F.shiftrightunsigned(h, 64 - bits).cast("int")
    taken = bytearray(1 << bits)
    for row in sketches.select(place(F.col("hash"))).distinct().toLocalIterator():
        taken[row[0]] = 1
    table, set_ = F.lit(bytes(taken)), F.lit(b"\x01")
    return lambda h: F.substr(table, place(h) + 1, F.lit(1)) == set_


def find_contained(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Pairs (doc_id, item_id, containment) of documents and the items that they contain."""
    sets = settle(
        items.select(F.col(item_id).alias("item_id"), _words(text).alias("words"))
        .withColumn("width", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
        .withColumn("shingles", F.coalesce(*[F.when(F.col("width") == w, _runs(w)) for w in range(1, SHINGLE_WORDS + 1)]))
        .select("item_id", "width", F.array_sort(F.array_distinct("shingles")).alias("item_shingles"))
        .withColumn("n", F.size("item_shingles"))
        .where((F.col("n") > 0) & F.col("item_id").isNotNull())
    )
    largest_of_class = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    sketch_size = F.floor(F.lit(1 - threshold) * largest_of_class).cast("int") + 1
    sketches = settle(
        sets.select("item_id", "width", F.explode(F.slice("item_shingles", F.lit(1), F.least("n", sketch_size))).alias("hash"))
    )
    hashes, widths = sketches.agg(F.count("hash"), F.sort_array(F.collect_set("width"))).first()
    in_filter = _filter_of(sketches, hashes)
    bodies = docs.select(F.col(doc_id).alias("doc_id"), text).where(F.col(doc_id).isNotNull())
    candidates = settle(
        _with_shingles(bodies, text, widths or [SHINGLE_WORDS])
        .select("doc_id", F.explode(F.filter("shingles", in_filter)).alias("hash"))
        .join(sketches.drop("width"), "hash").select("doc_id", "item_id").distinct()
    )
    suspects = settle(candidates.select("doc_id").distinct())
    return (
        _with_shingles(bodies.join(small_side(suspects), "doc_id", "left_semi"), text, widths or [SHINGLE_WORDS])
        .select("doc_id", "shingles")
        .join(candidates, "doc_id").join(sets.drop("width"), "item_id")
        .select("doc_id", "item_id", (F.size(F.array_intersect("item_shingles", "shingles")) / F.col("n")).alias("containment"))
        .where(F.col("containment") >= threshold)
        .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """`docs` without those that contain an item."""
    found = settle(
        find_contained(docs, items, doc_id=doc_id, **options).select(F.col("doc_id").alias(doc_id)).distinct()
    )
    return docs.join(small_side(found), doc_id, "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Job: which documents of a folder contain which benchmark items."""
    return find_contained(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
