"""Near duplicates by an n-gram Jaccard join over parity sketches.

Documents link when the Jaccard similarity of their sets of 5-word shingles is at least 0.75.

**Sketch.** The shingles of a document are dealt by hash into parts, and the hashes in a part are XORed.
Equal parts give equal values, and a part's value differs only if the symmetric difference of two sets
reaches into it. By the pigeonhole principle similar sets agree in some part. A part holds 2.5 to 5
shingles, so two sets at similarity 0.75 agree in any one part with a probability of 0.24 to 0.49, and
64 parts miss a pair with a probability below 3 in 100 million. Sets with too few shingles for 64 parts
are dealt several times with other hashes.

**Buckets** are the documents that agree in a part. Each range of part values has an owner. A task sends an
owner the values of many documents in one packed message, about six bytes a value after compression, and the
owner answers with the members of its buckets. Most values occur once and go no further.

**Size bands.** The number of parts doubles with the set size. A document also joins the next band when a
partner of a permitted size could be in it, so every pair meets in the band of its larger set.

**Hamming filter.** A second sketch keeps one parity bit for each of 1024 hash values. The number of
differing bits never exceeds the symmetric difference, which drops most unlike pairs. For sets of more than
about 600 shingles the sketch covers a share of them, and the limit allows six standard deviations.

**Verification** intersects the whole shingle sets, in two rounds so that a large group never becomes all
of its pairs:

1. In each bucket (documents with equal part) every document is compared with the one of smallest id.
   Verified links join the copies of a text into components.
2. Only documents of a bucket that are still in different components are compared with each other. Those
   of its largest component are compared with the others alone, never among themselves, so a family of
   copies costs its size times the number of strangers in its buckets. This goes block by block, and only
   pairs that pass the Hamming filter leave the task.

Equal sets are represented by one document from the start. Only an id with several different sets stays in
the search with all of them, because each may link with other documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.components import connected_components
from tierhouse.llm.frames import settle, small_side, whole_text
from tierhouse.llm.shingles import Shingler, scramble
from tierhouse.sources.tables import read_table

PARTS = 64
# Parts whose shingles count in the parity bits.
SKETCHED = 128
PART_SHINGLES = 2.5
BITS = 1024
# Documents of a bucket that one task compares with each other at a time.
BLOCK = 1024
# Parts that a task holds before it sends them, and parts that one owner compares, about.
SENT = 2_000_000
OWNED = 4_000_000

_SKETCHES = "doc_id long, n_shingles long, same binary, own boolean, band int, parts array<int>, bits array<long>"


def band_of(n: int) -> int:
    """Binary logarithm of the number of parts for a set of n shingles."""
    return max(1, int(np.floor(np.log2(max(n, 1) / PART_SHINGLES))))


def _sketch(shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit key for the value of each part (0 for an empty one), and the parity bits as 64-bit integers."""
    deals = max(1, PARTS >> band)
    hashes = scramble(shingles[None, :] ^ scramble(np.arange(1, deals + 1, dtype=np.uint64))[:, None])
    part = (hashes >> np.uint64(64 - band)).astype(np.int64)
    held = part < PARTS
    slot = (part + (np.arange(deals) << band)[:, None])[held]
    values = np.zeros(PARTS, dtype=np.uint64)
    np.bitwise_xor.at(values, slot, hashes[held])
    salts = scramble(np.arange(band * PARTS, (band + 1) * PARTS, dtype=np.uint64))
    keys = np.where(values == 0, np.uint64(0), np.maximum(scramble(values ^ salts) >> np.uint64(32), np.uint64(1)))
    parity = np.bincount((hashes[0][part[0] < SKETCHED] % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return keys.astype(np.uint32).view(np.int32), np.packbits(parity.astype(np.uint8)).view(np.int64)


def _make_sketches(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                s = shingler(text)
                n = len(s)
                same = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                bands = sorted({band_of(n), band_of(int(n / similarity + 1e-9))}) if n and doc_id is not None else []
                if not bands:
                    rows.append((doc_id, n, same, True, None, np.empty(0, np.int32), np.empty(0, np.int64)))
                for i, band in enumerate(bands):
                    rows.append((doc_id, n, same, i == 0, band, *_sketch(s, band)))
            columns = list(zip(*rows)) if rows else [[]] * 7

            def lists(arrays, kind) -> pa.Array:
                ends = np.cumsum([0, *map(len, arrays)])
                flat = np.concatenate([*arrays, np.empty(0, kind)])
                return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary()),
                    pa.array(columns[3], pa.bool_()), pa.array(columns[4], pa.int32()), lists(columns[5], np.int32), lists(columns[6], np.int64),
                ],
                names=["doc_id", "n_shingles", "same", "own", "band", "parts", "bits"],
            )

    return run


def _pack(numbers: np.ndarray) -> bytes:
    """Integers with their first bytes together, then their second ones and so on, which compresses well."""
    return np.ascontiguousarray(numbers, dtype=np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _send_parts(owners: int):
    """Messages to the owners of buckets: the buckets of many documents, and the document of each."""

    def messages(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        buckets, ids = (np.concatenate(x) for x in zip(*held))
        owner = (buckets & 0xFFFFFFFF) * owners >> 32
        order = np.lexsort((buckets, owner))
        to, starts = np.unique(owner[order], return_index=True)
        packed = [[_pack(x) for x in np.split(column[order], starts[1:])] for column in (buckets, ids)] if len(to) else [[], []]
        return pa.RecordBatch.from_arrays(
            [pa.array(to, pa.int32()), pa.array(packed[0], pa.binary()), pa.array(packed[1], pa.binary())], names=["owner", "buckets", "ids"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids, band = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            parts = batch.column(2).flatten().to_numpy().view(np.uint32).astype(np.int64).reshape(-1, PARTS)
            row, slot = np.nonzero(parts)
            held.append(((band[row] * PARTS + slot) << 32 | parts[row, slot], ids[row]))
            size += len(row)
            if size >= SENT:
                yield messages(held)
                held, size = [], 0
        if held:
            yield messages(held)

    return run


def _bucket_members(messages: pd.DataFrame) -> pd.DataFrame:
    """The documents of an owner's buckets, each with the smallest id of its bucket; that one has no row."""
    part, ids = (np.concatenate([_unpack(x) for x in messages[c]]) for c in ("buckets", "ids"))
    order = np.lexsort((ids, part))
    part, ids = part[order], ids[order]
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    leader = np.repeat(ids[starts], np.diff(np.append(starts, len(part))))
    new = (ids != leader) & np.append(True, (part[1:] != part[:-1]) | (ids[1:] != ids[:-1]))
    part = part[new]
    return pd.DataFrame({"part": part, "band": (part >> 32) // PARTS, "doc_id": ids[new], "leader": leader[new]})


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shingler = Shingler()
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingler(t).view(np.int64) for t in batch["text"]]})


def _alike(a: str, b: str, similarity: float) -> Column:
    """True unless the sizes or the parity bits of two sketches rule out that their sets are similar."""
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    distance = F.aggregate(
        F.zip_with(F.col(f"{a}.bits"), F.col(f"{b}.bits"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x
    )
    differing = (n_a + n_b) * ((1 - similarity) / (1 + similarity)) + 1e-6
    seen = differing * SKETCHED / F.pow(F.lit(2.0), F.col("band"))
    most = F.when(F.pow(F.lit(2), F.col("band")) <= SKETCHED, differing).otherwise(seen + 6 * F.sqrt(seen) + 1)
    return (F.least(n_a, n_b) >= similarity * F.greatest(n_a, n_b) - 1e-6) & (distance <= most)


def _compare(similarity: float):
    """Pairs of a bucket's documents that are in different components and may be similar.

    The rows arrive sorted by bucket and cell. A cell of two blocks compares only across them, going through
    the smaller one. A pair that meets in several buckets is compared in the first one only.
    """

    def pairs_of(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        ids, comp, n = (rows[c].to_numpy() for c in ("doc_id", "component", "n_shingles"))
        block, band = rows["block"].to_numpy(), int(rows["band"].iloc[0])
        in_low = block == rows["low"].iloc[0]
        few, many = sorted((np.flatnonzero(in_low), np.flatnonzero(~in_low)), key=len)
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            few, many = np.arange(len(ids)), None
        bits = np.stack(rows["bits"].to_numpy()).view(np.uint64)
        parts, here = np.stack(rows["parts"].to_numpy()), (int(rows["part"].iloc[0]) >> 32) % PARTS
        left, right = [], []
        for i in few:
            later = np.arange(i + 1, len(ids)) if many is None else many
            differing = (n[later] + n[i]) * ((1 - similarity) / (1 + similarity)) + 1e-6
            seen = differing * SKETCHED / 2.0**band
            most = differing if 2**band <= SKETCHED else seen + 6 * np.sqrt(seen) + 1
            near = np.bitwise_count(bits[later] ^ bits[i]).sum(axis=1) <= most
            near &= comp[later] != comp[i]
            found = later[near]
            first = np.argmax((parts[found] == parts[i]) & (parts[i] != 0), axis=1)
            found = found[first == here]
            left.append(np.full(len(found), ids[i]))
            right.append(ids[found])
        return np.concatenate([*left, np.empty(0, np.int64)]), np.concatenate([*right, np.empty(0, np.int64)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, held = ["part", "low", "high"], None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = rows[cell].to_numpy()
            starts = np.append(0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1) if len(rows) else [0]
            held = rows.iloc[starts[-1]:]
            found = [pairs_of(rows.iloc[s:e]) for s, e in zip(starts[:-1], starts[1:]) if e - s > 1]
            yield _as_pairs(found)
        if held is not None and len(held) > 1:
            yield _as_pairs([pairs_of(held)])

    return run


def _as_pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    a = np.concatenate([*[x for x, _ in found], np.empty(0, np.int64)])
    b = np.concatenate([*[x for _, x in found], np.empty(0, np.int64)])
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()


def _verified(pairs: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    pairs = settle(pairs)
    wanted = settle(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    sets = settle(
        bodies.join(small_side(wanted), "doc_id", "left_semi").mapInPandas(_shingle_sets, "doc_id long, shingles array<long>")
    )
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    joined = pairs.join(a, "a").join(b, "b").withColumn("shared", shared)
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return settle(joined.where(F.col("shared") >= similarity * union - 1e-9).select("a", "b").distinct())


def group_near_duplicates(
    docs: DataFrame, similarity: float = 0.75, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id (smallest id reachable by links).

    A null or empty text has no shingles and links with nothing. Rows without an id get no component.
    Rows that share an id are one document with several texts: it links wherever one of them does.
    """
    bodies = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text"))
    sketches = settle(bodies.mapInArrow(_make_sketches(similarity), _SKETCHES))
    linkable = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    # Equal sets: the smallest id stands for all.
    copies = settle(
        linkable.where("own").groupBy("same").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where(F.col("first") < F.col("last")).select("same", "first")
    )
    copied = settle(
        linkable.where("own").join(small_side(copies), "same").where(F.col("doc_id") != F.col("first"))
        .select("doc_id", "first").distinct()
    )
    several = settle(
        linkable.where("own").select("doc_id", "same").join(small_side(copied.select("doc_id")), "doc_id", "left_semi")
        .groupBy("doc_id").agg(F.min("same").alias("low"), F.max("same").alias("high"))
        .where(F.col("low") < F.col("high")).select("doc_id")
    )
    others = settle(copied.join(small_side(several), "doc_id", "left_anti"))
    single = linkable.join(small_side(others.select("doc_id")), "doc_id", "left_anti")

    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), sketches.count() * PARTS // OWNED + 1)
    members = settle(
        single.select("doc_id", "band", "parts").mapInArrow(_send_parts(owners), "owner int, buckets binary, ids binary")
        .groupBy("owner").applyInPandas(_bucket_members, "part long, band int, doc_id long, leader long")
    )
    # Members are never copies, so the copies' sketches find no partner here.
    bits = linkable.select("doc_id", "band", "n_shingles", "bits", "parts")

    led = members.select("leader", "doc_id", "band").distinct()
    sketch = lambda name, key: bits.select(F.col("doc_id").alias(key), "band", F.struct("n_shingles", "bits").alias(name))
    starred = (
        led.join(sketch("x", "leader"), ["leader", "band"]).join(sketch("y", "doc_id"), ["doc_id", "band"])
        .where(_alike("x", "y", similarity)).select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    )
    links = _verified(starred, bodies, similarity)
    joined = connected_components(links)

    placed = members.join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "part", "band", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    unsettled = settle(
        placed.groupBy("part", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("part")
        .agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("size"))
        .where(F.col("size") > F.col("largest.size"))
        .select("part", F.col("largest.component").alias("largest"), blocks(F.col("size") - F.col("largest.size")).alias("others"),
                blocks(F.col("largest.size")).alias("of_largest"))
    )
    # The blocks of the largest component follow those of the others, and meet only these.
    hashed, in_largest = F.xxhash64("doc_id"), F.col("component") == F.col("largest")
    cells = (
        placed.join(small_side(unsettled), "part").join(bits, ["doc_id", "band"])
        .withColumn("block", F.when(in_largest, F.col("others") + F.pmod(hashed, "of_largest")).otherwise(F.pmod(hashed, "others")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") + F.when(in_largest, 0).otherwise(F.col("of_largest")) - 1)))
        .select("part", "band", "doc_id", "component", "n_shingles", "bits", "parts", "block",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    crossed = (
        cells.repartition("part", "low", "high").sortWithinPartitions("part", "low", "high")
        .mapInPandas(_compare(similarity), "a long, b long").distinct()
    )
    more = _verified(crossed, bodies, similarity)
    groups = connected_components(links.union(more))
    first = F.coalesce("first", "doc_id")
    return (
        sketches.where("own").select("doc_id", "n_shingles").join(small_side(others), "doc_id", "left")
        .withColumn("first", first).join(small_side(groups), F.col("first") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """`docs` with one document of each group of near duplicates, the one with the smallest id."""
    others = settle(
        group_near_duplicates(docs, doc_id=doc_id, **options).where(F.col("doc_id") != F.col("component_id"))
        .select(F.col("doc_id").alias(doc_id)).distinct()
    )
    return docs.join(small_side(others), doc_id, "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the group of near duplicates of every document of a folder."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
