"""The documents that match each query text best, by rare shared words.

Every document is a vector with one coordinate per query word: the word's impact in that document. A score is
the product of a query's vector and a document's. Most products are never worked out:

1. One pass over the documents counts words, and keeps those of each document that any query has.
2. Each partition sorts its vectors by length, longest first, and cuts them into buckets.
3. By Cauchy and Schwarz no score exceeds the product of both lengths. A bucket whose longest vector can't
   reach a query's tenth best score so far is skipped for that query.
4. Inside a bucket the query's heaviest coordinates are looked up first. They are as many as it takes for the
   remaining ones to be too short to reach that score alone, so that a document without any of them is out.
   The others are kept if what they have there and the lengths of what remains can reach it.
5. The scores of those that are left are worked out exactly, in integers.

Queries are taken in blocks, so that the driver and the executors hold the words of one block at a time.

A null or empty text has no words, and such a document is neither found nor counted. Rows that repeat an id are
documents, or queries, of their own. Equal scores are ordered by ascending id, null last.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.llm.frames import settle
from tierhouse.sources.tables import read_table

TOP = 10
# Queries whose words are held at a time, and vectors in a bucket.
BLOCK_QUERIES = 5_000
BUCKET = 2_048

# Letters and digits of ASCII and all other characters, as UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

_FOUND = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case."""
    return _WORD.findall(text.encode().lower()) if text else []


def _keep_query_words(numbers: Broadcast):
    """Per document its number of words, and the query words that it has with their counts."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = numbers.value.get
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch["text"]:
                own = words(text.as_py())
                counts = Counter(map(number_of, own))
                counts.pop(None, None)
                lengths.append(len(own))
                found.append(list(counts.keys()))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["doc_id", "length", "words", "times"],
            )

    return keep


def _flat(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64)


def _sizes(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().to_numpy(zero_copy_only=False)


def _measure(weights: Broadcast, documents: int, total: int):
    """Turn counts into impacts, in billionths before the weight, and add the squared length of the vector."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, times, found = _sizes(batch["words"]), _flat(batch["times"]), _flat(batch["words"])
            # A longer document than the average needs more occurrences for the same impact.
            slower = 25 + 75 * batch["length"].to_numpy() * documents // max(total, 1)
            impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(slower, sizes))
            squares = impacts.astype(float) ** 2 * weights.value[found]
            length2 = np.bincount(np.repeat(np.arange(len(sizes)), sizes), squares, len(sizes))
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(impacts.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["words"], lists, pa.array(length2, pa.float64())], ["doc_id", "words", "impacts", "length2"])

    return measure


class _Queries:
    """The vectors of a block of queries, and the best documents of each so far."""

    def __init__(self, queries: list[dict[int, int]], weights: np.ndarray, top: int) -> None:
        self.top, self.weights = top, weights
        self.best: list[list[tuple]] = [[] for _ in queries]
        self.words, self.factors, self.rest = [], [], []
        for counts in queries:
            own = np.array(list(counts), dtype=np.int64)
            times = np.array(list(counts.values()), dtype=np.int64)
            heavy = np.argsort(-(times * np.sqrt(weights[own])), kind="stable")
            own, times = own[heavy], times[heavy]
            self.words.append(own)
            self.factors.append(times * weights[own])
            # Length of what remains of the vector from each coordinate on, and 0 behind the last.
            squares = times.astype(float) ** 2 * weights[own]
            self.rest.append(np.sqrt(np.append(np.cumsum(squares[::-1])[::-1], 0.0)))
        self.lengths = np.array([r[0] for r in self.rest])

    def floor(self, query: int) -> int:
        """The score that a document must reach to be among the best."""
        best = self.best[query]
        return best[0][0] if len(best) == self.top else 1

    def search(self, ids: list, starts: np.ndarray, found: np.ndarray, impacts: np.ndarray) -> None:
        """Take in a bucket: document i has the words found[starts[i]:starts[i + 1]] with these impacts."""
        rows = np.repeat(np.arange(len(ids)), np.diff(starts))
        squares = impacts.astype(float) ** 2 * self.weights[found]
        lengths2 = np.bincount(rows, squares, len(ids))
        by_word = np.argsort(found, kind="stable")
        ends = np.cumsum(np.bincount(found, minlength=len(self.weights)))
        longest = math.sqrt(lengths2.max(initial=0.0)) * (1 + 1e-9)
        floors = np.array([self.floor(q) for q in range(len(self.best))])
        for query in np.flatnonzero(self.lengths * longest >= floors):
            own, factors, rest = self.words[query], self.factors[query], self.rest[query]
            floor = self.floor(query)
            focus = int(np.count_nonzero(rest[:-1] * longest >= floor))
            scores, seen2 = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids))
            postings = [by_word[(ends[w - 1] if w else 0):ends[w]] for w in own]
            for factor, at in zip(factors[:focus], postings):
                scores[rows[at]] += factor * impacts[at]
                seen2[rows[at]] += squares[at]
            unseen = np.sqrt(np.maximum(lengths2 - seen2, 0.0) + 1e-9 * lengths2)
            left = (scores > 0) & (scores + rest[focus] * unseen * (1 + 1e-9) >= floor)
            if not left.any():
                continue
            for factor, at in zip(factors[focus:], postings[focus:]):
                at = at[left[rows[at]]]
                scores[rows[at]] += factor * impacts[at]
            self._keep(query, ids, scores, np.flatnonzero(left & (scores >= floor)))

    def _keep(self, query: int, ids: list, scores: np.ndarray, rows: np.ndarray) -> None:
        if len(rows) > self.top:  # more than can stay: leave out what is below the last one's score
            rows = rows[scores[rows] >= np.partition(scores[rows], -self.top)[-self.top]]
        best = self.best[query]
        for row in rows.tolist():
            # The heap's first entry is the worst one: lowest score, then no id, then the greatest id.
            entry = (int(scores[row]), ids[row] is not None, 0 if ids[row] is None else -ids[row])
            if len(best) < self.top:
                heapq.heappush(best, entry)
            elif entry > best[0]:
                heapq.heapreplace(best, entry)


def _search(queries: Broadcast, weights: Broadcast, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Queries(queries.value, weights.value, top)
        for batch in batches:
            for first in range(0, batch.num_rows, BUCKET):
                part = batch.slice(first, BUCKET)
                starts = np.append(0, np.cumsum(_sizes(part["words"])))
                block.search(part["doc_id"].to_pylist(), starts, _flat(part["words"]), _flat(part["impacts"]))
        rows = [(q, -minus_id if known else None, score) for q, best in enumerate(block.best) for score, known, minus_id in best]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_FOUND.names, row)) for row in rows], schema=_FOUND)

    return search


def _search_block(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    spark = docs.sparkSession
    counts = [Counter(words(text)) for _, text in items]
    numbers = {word: n for n, word in enumerate(dict.fromkeys(w for own in counts for w in own))}
    vectors = settle(docs.mapInArrow(
        _keep_query_words(spark.sparkContext.broadcast(numbers)), "doc_id long, length long, words array<int>, times array<int>"))
    documents, total = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    having = np.zeros(len(numbers), dtype=np.int64)
    for word, count in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        having[word] = count
    weights = spark.sparkContext.broadcast(
        np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in having.tolist()], dtype=np.int64))
    queries = spark.sparkContext.broadcast([{numbers[w]: n for w, n in own.items()} for own in counts])
    found = (
        vectors.where(F.size("words") > 0)
        .mapInArrow(_measure(weights, documents, total), "doc_id long, words array<int>, impacts array<int>, length2 double")
        .sortWithinPartitions(F.desc("length2"))
        .mapInArrow(_search(queries, weights, top), "query int, doc_id long, score long")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ids = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(items)], "query int, item_id long")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
    )


def search(
    docs: DataFrame, queries: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The `top` best documents of every row of `queries`: item_id, rank, doc_id and score.

    A query without a word that any document has gets no rows.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    items = queries.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).cast("string").alias("text"))
    found, block = [], []
    for item in items.toLocalIterator():
        block.append(tuple(item))
        if len(block) == block_queries:
            found.append(_search_block(docs, block, top))
            block = []
    if block or not found:
        found.append(_search_block(docs, block, top))
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the ten documents of a folder that match each of its benchmark items best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
