"""Exact duplicates against a plain dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, given, prose
from tierhouse.llm import golomb
from tierhouse.llm.exact_dedup import drop_copies, find_copies


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def plain(rows):
    groups = defaultdict(list)
    for i, text in rows:
        if i is not None:
            groups[normal(text)].append(i)
    out, done = [], set()
    for i, text in rows:
        sha = hashlib.sha256(normal(text).encode()).hexdigest()
        if i is None:
            out.append((i, None, 1, True, sha))
        else:
            same = groups[normal(text)]
            first = i == min(same) and sha not in done
            done |= {sha} if first else set()
            out.append((i, min(same), len(same), first, sha))
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()), key=str)


def test_golomb_round_trip():
    for n, top in [(0, 1), (1, 1), (1, 2**48), (5000, 2**48), (1000, 1001)]:
        values = np.sort(np.random.default_rng(n).choice(top, n, replace=False) if top < 2**20 else np.unique(np.random.default_rng(n).integers(0, top, n))).astype(np.uint64)
        assert (golomb.decode(**golomb.encode(values)) == values).all()


def test_copies_equal_plain_grouping(spark):
    texts = [(i, prose(30, i % 40)) for i in range(300)] + [(i, re.sub(r"\s+", "\n ", prose(30, i))) for i in range(300, 320)]
    texts += [(i, "one text that a third of all rows hold") for i in range(400, 600)] + ODD
    docs = documents(spark, texts).repartition(7)
    assert rows_of(find_copies(docs)) == plain(texts)
    kept = [(r["doc_id"], r["text"]) for r in drop_copies(docs).collect()]
    assert sorted(i for i, _ in kept if i is not None) == sorted(r[0] for r in plain(texts) if r[3] and r[0] is not None)
    assert sum(i is None for i, _ in kept) == 2
    assert drop_copies(docs).columns == docs.columns


def test_copies_in_other_partitions_beside_rows_without_id(spark):
    texts = [(None, prose(20, 1000 + i)) for i in range(50)] + [(i, prose(20, i)) for i in range(50)]
    texts += [(100 + i, prose(20, i if i % 5 == 0 and i < 50 else 100 + i)) for i in range(100)]
    docs = documents(spark, texts).repartitionByRange(2, F.coalesce("doc_id", F.lit(0)))
    assert rows_of(find_copies(docs)) == plain(texts)


def test_no_documents(spark):
    assert find_copies(documents(spark, [])).count() == 0
    assert drop_copies(documents(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_documents(spark, name):
    docs = given(spark, name, "documents")
    assert rows_of(find_copies(docs)) == plain([(r["doc_id"], r["text"]) for r in docs.collect()])
