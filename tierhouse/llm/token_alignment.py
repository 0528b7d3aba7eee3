"""How the tokens of two tokenizers correspond, and how common each correspondence is.

Both tokenizers cut the same bytes. Two tokens are linked where their bytes overlap, and a group ends where
tokens of both end. A pair of token ids counts once for every document that links it.

1. Every document is aligned, and each task sends how many of its documents link each pair.
2. The distinct pairs get a minimal perfect hash. Each task adds its counts to a dense vector with one place
   per pair, and the vectors are summed in a tree.
3. Every document is aligned again. The hash finds a pair's count, and the key stored beside it confirms it.

Texts are aligned in pieces that start at a space behind another character. No token of either vocabulary
reaches over such a place, so a piece has the same tokens everywhere, and a task aligns each piece once.

The pairs are worked through in blocks of whole first-tokenizer ids, so what reaches the driver and every
executor stays below `block_pairs` pairs plus one id's. With more than one block, step 3 runs for each.

A text that is null, empty, or that one of the tokenizers can't give back byte for byte has no tokens: its
numbers are 0 and its groups are ''. Repeated rows and ids count as documents of their own.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import chain, count, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from tierhouse.llm.frames import settle
from tierhouse.llm.perfect_hash import PerfectHash
from tierhouse.sources.tables import read_table

# Pairs whose counts every executor holds at once: 16 bytes each, 64 MB.
BLOCK_PAIRS = 4_000_000
# Pieces that a task remembers, and their characters, before it starts anew. More than two parts can have.
REMEMBERED = 600_000
REMEMBERED_CHARS = 20_000_000
# Characters that are cut into pieces at a time: many short texts, or a part of a long one.
PART = 500_000
# New pieces that the second tokenizer gets as one text.
RUN = 20
# Pairs that a task gathers before it adds them up, and sends the sums on if they are half as many.
COUNTED = 2_000_000

# From a space behind another character, or the start, to the next such space that has a word behind it.
_PIECE = re.compile(r" (?:\s*+\S++(?:[^\S ]\s*+\S++)*+(?:\s++\Z)?|\s*+\Z)")
_PIECE_START = re.compile(r"(?<=\S)(?= \s*\S)")
# Where byte-level vocabularies cut a text before they merge bytes.
_BYTE_LEVEL_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_level_encoding(vocabulary: bytes) -> Encoding:
    """The encoding of a byte-level BPE vocabulary in the JSON format, special tokens left out."""
    # A token is written with a letter per byte: the byte's own if it is visible, else one from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    described = json.loads(vocabulary)
    special = {token["content"] for token in described["added_tokens"]}
    ids = {token: i for token, i in described["model"]["vocab"].items() if token not in special}
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in described["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the vocabulary do not follow the order of its merges")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in ids.items()}
    return Encoding("byte_level", pat_str=_BYTE_LEVEL_WORD, mergeable_ranks=ranks, special_tokens={})


class PairCounts:
    """How many documents link each pair of a block, and the highest such count of each first id."""

    def __init__(self, index: PerfectHash, keys: np.ndarray, counts: np.ndarray) -> None:
        self.index, self.counts = index, counts
        self.keys = np.empty_like(keys)
        self.keys[index.index(keys)] = keys
        self.first = int(keys.min() >> 32) if len(keys) else 0
        self.highest = np.zeros(int(keys.max() >> 32) - self.first + 1 if len(keys) else 0, dtype=np.int64)
        np.maximum.at(self.highest, (self.keys >> 32) - self.first, counts)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, is the highest of its first id) of each pair; 0 and False for one outside the block."""
        counts, best = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        at = self.index.index(keys)
        own = np.flatnonzero(at >= 0)
        own = own[self.keys[at[own]] == keys[own]]
        counts[own] = self.counts[at[own]]
        best[own] = counts[own] == self.highest[(keys[own] >> 32) - self.first]
        return counts, best


def _parts(text: str | None) -> Iterator[str]:
    """A text, with a space before it, in parts that end where a piece does. No text is one empty part."""
    rest, start = " " + text if text else "", 0
    while cut := _PIECE_START.search(rest, start + PART):
        yield rest[start:cut.start()]
        start = cut.start()
    yield rest[start:]


def _running(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


class Aligner:
    """Aligns texts piece by piece. With `counts`, also sums the counts of their links."""

    def __init__(self, byte_level: bytes, piece_model: bytes, counts: PairCounts | None = None) -> None:
        self.a, self.b, self.counts = byte_level_encoding(byte_level), SentencePieceProcessor(model_proto=piece_model), counts
        self.a_bytes = [b""] * self.a.n_vocab
        for token in self.a.token_byte_values():
            self.a_bytes[self.a.encode_single_token(token)] = token
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in own]) for own in (self.a_bytes, self.b_bytes))
        self.as_text = [f"{i}{mark}" for i in range(max(map(len, (self.a_bytes, self.b_bytes)))) for mark in ",|,;"]
        self._forget()

    def _forget(self) -> None:
        # Every piece gets the next number when it is first looked up. The first `known` ones are aligned.
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.known = self.chars = 0
        # The links of piece i are links[starts[i]:starts[i + 1]].
        self.links, self.starts = np.empty(1 << 16, dtype=np.int64), np.zeros(REMEMBERED + 1, dtype=np.int64)
        self.groups: list[str] = []
        self.sums = np.zeros((REMEMBERED, len(_NUMBERS)), dtype=np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces, as if they were one text."""
        # White space at the end of a text would join the next piece, and the second vocabulary's sign for a
        # space can't be given back.
        alone = [i for i, p in enumerate(pieces) if p[-1].isspace() or "▁" in p]
        for start, end in pairwise(sorted({0, len(pieces), *alone, *(i + 1 for i in alone)})):
            self._align(pieces[start:end])

    def _align(self, pieces: list[str]) -> None:
        ids_a = np.array(self.a.encode_ordinary("".join(pieces)), dtype=np.int64)
        # It puts a space before a text itself, and is slow on very long ones.
        runs = self.b.encode(["".join(pieces[i:i + RUN])[1:] for i in range(0, len(pieces), RUN)], num_threads=1)
        ids_b = np.fromiter(chain.from_iterable(runs), dtype=np.int64)
        piece_ends = _running(np.fromiter(map(len, map(str.encode, pieces)), dtype=np.int64, count=len(pieces)))
        if b"".join([self.b_bytes[i] for i in ids_b.tolist()]) != "".join(pieces).encode():
            if len(pieces) > 1:
                self._align(pieces[:len(pieces) // 2])
                self._align(pieces[len(pieces) // 2:])
                return
            ids_a = ids_b = ids_a[:0]
            piece_ends[:] = 0
        ends_a, ends_b = np.cumsum(self.a_sizes[ids_a]), np.cumsum(self.b_sizes[ids_b])
        # Between two neighbouring token ends lies the overlap of one token of each.
        cuts, group_ends = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b, assume_unique=True)
        links = ids_a[np.searchsorted(ends_a, cuts)] << 32 | ids_b[np.searchsorted(ends_b, cuts)]
        first_a, first_b, first_group, first_link = (
            np.searchsorted(ends, piece_ends, side="right") for ends in (ends_a, ends_b, group_ends, cuts))

        first, self.known = self.known, self.known + len(pieces)
        self.chars += sum(map(len, pieces))
        sums = self.sums[first:self.known]
        sums[:, :4] = np.column_stack([np.diff(own) for own in (first_a, first_b, first_group, first_link)])
        if self.counts is None:
            start = self.starts[first]
            if start + len(links) > len(self.links):
                self.links = np.concatenate([self.links[:start], np.empty(start + 2 * len(links), dtype=np.int64)])
            self.links[start:start + len(links)] = links
            self.starts[first:self.known + 1] = start + first_link
            return
        pairs, which = np.unique(links, return_inverse=True)
        counts, best = self.counts.look_up(pairs)
        sums[:, 4], sums[:, 5] = (np.diff(_running(own[which])[first_link]) for own in (best, counts))
        self.groups += self._written(ids_a, ids_b, ends_a, ends_b, group_ends, (first_a + first_b).tolist())

    def _written(self, ids_a, ids_b, ends_a, ends_b, group_ends, first_token: list[int]) -> list[str]:
        """The groups of each piece, each with `;` behind it."""
        group_a, group_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
        # Four ways to write an id, by its side and by whether it is the last one of its group there.
        tokens = np.concatenate([
            4 * ids_a + (group_ends[group_a] == ends_a), 4 * ids_b + 2 + (group_ends[group_b] == ends_b)])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        ordered = list(map(self.as_text.__getitem__, tokens[order].tolist()))
        return ["".join(ordered[i:j]) for i, j in zip(first_token, first_token[1:])]

    def _know(self, parts: list[tuple[int, list[str]]]) -> list[tuple[int, list[int]]]:
        """The same parts with the numbers of their pieces, after the new ones have been learned."""
        if self.chars > REMEMBERED_CHARS:
            self._forget()
        number = self.numbers.__getitem__
        found = [(n, list(map(number, pieces))) for n, pieces in parts]
        new = len(self.numbers) - self.known
        if self.known and len(self.numbers) > REMEMBERED:
            self._forget()
            return self._know(parts)
        if new:
            self._learn(list(islice(reversed(self.numbers), new))[::-1])
        return found

    def _pieces(self, texts: Iterable[str | None]) -> Iterator[Iterator[list[int]]]:
        """For each text the numbers of its pieces, in lists that are valid until the next one is taken."""

        def known() -> Iterator[tuple[int, list[int]]]:
            ahead, chars = [], 0
            for n, text in enumerate(texts):
                for part in _parts(text):
                    ahead.append((n, _PIECE.findall(part)))
                    chars += len(part)
                    if chars >= PART:
                        yield from self._know(ahead)
                        ahead, chars = [], 0
            yield from self._know(ahead)

        for _, parts in groupby(known(), key=itemgetter(0)):
            yield map(itemgetter(1), parts)

    def pairs(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The distinct pairs that each text links."""
        for parts in self._pieces(texts):
            found, whole = [], True
            for part in parts:
                numbers = np.array(part, dtype=np.int64)
                starts, sizes = self.starts[numbers], self.sums[numbers, 3]
                whole = whole and sizes.all()
                ends = np.cumsum(sizes)
                at = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if part else 0)
                found.append(np.unique(self.links[at]))
            found = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            yield found if whole else found[:0]

    def summaries(self, texts: Iterable[str | None]) -> Iterator[tuple]:
        """Each text's numbers and the hash of its groups."""
        for parts in self._pieces(texts):
            sums, whole, digest, written = np.zeros(len(_NUMBERS), dtype=np.int64), True, sha256(), ""
            for numbers in parts:
                own = self.sums[np.array(numbers, dtype=np.int64)]
                whole = whole and own[:, 3].all()
                sums += own.sum(axis=0)
                digest.update(written.encode())
                written = "".join(map(self.groups.__getitem__, numbers))
            digest.update(written[:-1].encode())
            yield (*sums.tolist(), digest.hexdigest()) if whole and written else (*[0] * len(_NUMBERS), "")


def _send_counts(files: Broadcast):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files.value)
        pairs = documents = np.zeros(0, dtype=np.int64)
        gathered, size = [], 0

        def add_up() -> tuple[np.ndarray, np.ndarray]:
            one_each = np.ones(size, dtype=np.int64)
            distinct, which = np.unique(np.concatenate([pairs, *gathered]), return_inverse=True)
            return distinct, np.bincount(which, np.append(documents, one_each), len(distinct)).astype(np.int64)

        for batch in batches:
            for own in aligner.pairs(batch["text"]):
                gathered.append(own)
                size += len(own)
                if size > COUNTED:
                    pairs, documents = add_up()
                    gathered, size = [], 0
                    if 2 * len(pairs) > COUNTED:
                        yield pd.DataFrame({"pair": pairs, "documents": documents})
                        pairs = documents = pairs[:0]
        pairs, documents = add_up()
        yield pd.DataFrame({"pair": pairs, "documents": documents})

    return send


def _sum_vectors(counted: DataFrame, index: PerfectHash, parts: int) -> np.ndarray:
    """The documents of every pair, each at its place in the hash."""
    shared = counted.sparkSession.sparkContext.broadcast(index)

    def as_vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(shared.value.size, dtype=np.int64)
        for batch in batches:
            np.add.at(vector, shared.value.index(batch["pair"].to_numpy()), batch["documents"].to_numpy())
        yield pa.RecordBatch.from_pydict({"vector": [vector.tobytes()]})

    vectors = counted.coalesce(parts).mapInArrow(as_vector, "vector binary").rdd
    return vectors.map(lambda row: np.frombuffer(row[0], dtype=np.int64)).treeReduce(np.add)


def _blocks(counted: DataFrame, block_pairs: int) -> Iterator[PairCounts]:
    """The counts of all pairs, in blocks of whole first ids."""
    per_id = (
        counted.select("pair").distinct().groupBy(F.shiftright("pair", 32).cast("long").alias("a")).count()
        .orderBy("a").collect()
    )
    rows, pairs = counted.count(), sum(r["count"] for r in per_id)
    blocks, size = [[0, 0]], 0
    for a, count in per_id:
        if size and size + count > block_pairs:
            blocks.append([a, a])
            size = 0
        blocks[-1][1], size = a + 1, size + count
    for first, end in blocks:
        own = counted.where((F.col("pair") >= first << 32) & (F.col("pair") < end << 32))
        keys = own.select("pair").distinct().toArrow()["pair"].to_numpy()
        index = PerfectHash(keys)
        # No more vectors than it takes to hold as many numbers as there are rows.
        counts = _sum_vectors(own, index, max(1, rows // pairs)) if len(keys) else np.zeros(0, dtype=np.int64)
        yield PairCounts(index, keys, counts)


def _summaries(files: Broadcast, counts: Broadcast):
    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files.value, counts.value)
        for batch in batches:
            found = pd.DataFrame(aligner.summaries(batch["text"]), columns=[*_NUMBERS, "groups_sha256"])
            yield pd.concat([batch.drop(columns="text").reset_index(drop=True), found], axis=1)

    return look_up


def align_tokenizers(
    docs: DataFrame, byte_level: str, piece_model: str, doc_id: str = "doc_id", text: str = "text",
    block_pairs: int = BLOCK_PAIRS,
) -> DataFrame:
    """One row per row of `docs`: doc_id, tokens of both tokenizers, groups, links, and how common the links are.

    `byte_level` is the path of a byte-level BPE vocabulary in the JSON format, `piece_model` that of a
    sentence-piece model; the driver reads both. n_best counts the links whose pair is the commonest of its
    first id in all documents, count_sum adds up the documents of every link's pair, and groups_sha256 is the
    hash of the groups written as `a1,a2|b1;a3|b2,b3`.
    """
    spark = docs.sparkSession
    files = []
    for path in (byte_level, piece_model):
        with open(path, "rb") as file:
            files.append(file.read())
    files = spark.sparkContext.broadcast(tuple(files))
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    counted = settle(docs.select("text").mapInPandas(_send_counts(files), "pair long, documents long"))
    blocks = [spark.sparkContext.broadcast(block) for block in _blocks(counted, block_pairs)]
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    found = ", ".join(f"{c} long" for c in _NUMBERS) + ", groups_sha256 string"
    if len(blocks) == 1:
        return docs.mapInPandas(_summaries(files, blocks[0]), f"{columns}, {found}")
    rows = settle(docs.withColumn("row", F.monotonically_increasing_id()))
    parts = [rows.mapInPandas(_summaries(files, block), f"{columns}, row long, {found}") for block in blocks]
    same = [F.first(c).alias(c) for c in ("doc_id", *_NUMBERS[:4])]
    return (
        reduce(DataFrame.unionByName, parts).groupBy("row")
        .agg(*same, *[F.sum(c).alias(c) for c in _NUMBERS[4:]], F.first("groups_sha256").alias("groups_sha256"))
        .drop("row")
    )


def token_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """Job: align the two vocabularies of the folder TOKENIZER_DIR over the documents of `folder`."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(
        read_table(spark, folder, "documents"),
        os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"),
    )
