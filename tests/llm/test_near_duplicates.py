"""Near duplicates against all pairs of shingle sets."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.rows import ODD, altered, documents, given, prose
from tierhouse.llm import near_duplicates
from tierhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    """(doc_id, n_shingles, component_id) by comparing every pair."""
    sets = [(i, shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in sets if i is not None}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[x + 1:]:
            if i is None or j is None or not a or not b or min(len(a), len(b)) * 100 < 75 * max(len(a), len(b)):
                continue
            shared = len(a & b)
            if 100 * shared >= 75 * (len(a) + len(b) - shared):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return sorted(((i, len(s), None if i is None else root(i)) for i, s in sets), key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.select("doc_id", "n_shingles", "component_id").collect()), key=str)


def test_groups_equal_all_pairs(spark):
    texts = []
    for k in range(40):
        base = prose([6, 9, 14, 30, 80, 300, 1500][k % 7], k)
        texts += [(1000 * k + v, altered(base, v * max(1, len(base.split()) // 120), v)) for v in range(6)]
    texts += [(50_000 + i, prose(40, 99) + f"tail{i}") for i in range(150)] + ODD
    docs = documents(spark, texts).repartition(5)
    want = plain(texts)
    assert rows_of(group_near_duplicates(docs)) == want
    kept = drop_near_duplicates(docs)
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {i for i, _, c in want if i == c}
    assert kept.columns == docs.columns


def test_large_bucket_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("tierhouse.llm.near_duplicates.BLOCK", 8)
    # Chains: each text shares most of its words with the next, few with the first.
    words = prose(400, 5).split()
    texts = [(i, " ".join(words[3 * i:3 * i + 60])) for i in range(100)]
    assert rows_of(group_near_duplicates(documents(spark, texts))) == plain(texts)


def test_a_family_of_copies_beside_strangers(spark, monkeypatch):
    """Copies are compared with the texts that share their buckets, but not with each other."""
    monkeypatch.setattr("tierhouse.llm.near_duplicates.BLOCK", 16)
    base = prose(300, 1).split()
    # Texts that share a third of the family's words meet it in some buckets without being similar.
    texts = [(i, " ".join([*base, f"copy{i}"])) for i in range(10, 210)]
    texts += [(i, " ".join(base[:100] + prose(200, i).split())) for i in range(8)] + [(300, " ".join(base[:240] + ["x"] * 5))]
    assert rows_of(group_near_duplicates(documents(spark, texts))) == plain(texts)


def test_unlike_families_are_told_apart_by_their_sketches(spark, monkeypatch):
    """Whole shingle sets are only fetched for pairs that are likely to link."""
    fetched = []

    def counted(pairs, *rest):
        fetched.append(pairs.count())
        return verified(pairs, *rest)

    verified = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", counted)
    # Texts of one family share nearly all shingles, those of different ones about 60%.
    shared = prose(300, 1)
    texts = [(100 * f + i, f"{shared} {prose(100, 50 + f)} copy{i}") for f in range(6) for i in range(10)]
    assert rows_of(group_near_duplicates(documents(spark, texts))) == plain(texts)
    assert sum(fetched) < 3 * len(texts)


def test_members_of_buckets(monkeypatch):
    monkeypatch.setattr(near_duplicates, "SENT", 200)
    rng = np.random.default_rng(3)
    ids, bands, parts = np.arange(40) // 2 * 10**12 - 5, rng.integers(1, 3, 40), rng.integers(0, 9, (40, 64)) * 500_000_000
    batches = [
        pa.RecordBatch.from_arrays(
            [pa.array(ids[s]), pa.array(bands[s], pa.int32()), pa.array(list(parts[s].astype(np.uint32).view(np.int32)), pa.list_(pa.int32()))],
            names=["doc_id", "band", "parts"],
        )
        for s in (slice(0, 7), slice(7, 7), slice(7, 40))
    ]
    messages = pd.concat([m.to_pandas() for m in near_duplicates._send_parts(5)(iter(batches))])
    found = pd.concat([near_duplicates._bucket_members(m) for _, m in messages.groupby("owner")])
    buckets = {}
    for i, band, row in zip(ids, bands, parts):
        for slot, value in enumerate(row):
            if value:
                buckets.setdefault((band, slot, value), set()).add(i)
    want = sorted((band, i, min(b)) for (band, _, _), b in buckets.items() for i in b if i != min(b))
    assert sorted(zip(found["band"], found["doc_id"], found["leader"])) == want


def test_each_text_of_an_id_links(spark):
    a, b, c, d = (prose(60, 70 + i) for i in range(4))
    texts = [(1, a), (5, a), (5, b), (9, altered(b, 1, 1)), (2, c), (3, d), (7, c), (7, d), (8, d), (20, "")]
    texts += [(20, a)]
    assert rows_of(group_near_duplicates(documents(spark, texts))) == plain(texts)


def test_no_documents(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_documents(spark, name):
    docs = given(spark, name, "documents")
    assert rows_of(group_near_duplicates(docs)) == plain([(r["doc_id"], r["text"]) for r in docs.collect()])
