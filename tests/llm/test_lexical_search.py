"""Ranked search against a plain version that scores every document for every query."""

from __future__ import annotations

import math
import re

import pytest

from tests.llm.rows import ODD, documents, given, prose
from tierhouse.llm import lexical_search
from tierhouse.llm.lexical_search import search


def plain(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower))
    own = [(i, w) for i, t in docs if (w := split(t))]
    n_docs, total = len(own), sum(len(w) for _, w in own)
    sets, out = [set(w) for _, w in own], []
    for item, text in items:
        terms, scored = split(text), []
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in s for s in sets) + 1))) for t in set(terms)}
        for (i, w), s in zip(own, sets):
            m = 100 - 75 + 75 * len(w) * n_docs // total
            score = sum(weight[t] * (10**9 * w.count(t) // (1000 * w.count(t) + 8 * m)) for t in terms if t in s)
            if score > 0:
                scored.append((-score, i is None, i or 0))
        out += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


ITEMS = [(1, prose(12, 1, 60)), (2, "w1 w1 W2 w3, w3"), (3, None), (4, "nowhere"), (5, "ünï TEXT two"), (5, "long words"), (6, "")]


@pytest.mark.parametrize("top, block, bucket", [(10, 5000, 2048), (3, 2, 7)])
def test_search_equals_scoring_everything(spark, monkeypatch, top, block, bucket):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    rows = ODD + [(i, prose(5 + i % 90, i // 2, 60)) for i in range(300)]
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = search(documents(spark, rows).repartition(3), items, top, block_queries=block).collect()
    assert sorted(map(tuple, found), key=str) == plain(rows, ITEMS, top)


def test_given_benchmark(spark):
    docs, items = given(spark, "odd", "documents"), given(spark, "odd", "benchmark")
    as_rows = lambda df, key: [tuple(r) for r in df.select(key, "text").collect()]
    found = sorted(map(tuple, search(docs, items).collect()), key=str)
    assert found == plain(as_rows(docs, "doc_id"), as_rows(items, "item_id"), 10)


def test_nothing_to_search(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search(documents(spark, []), items).collect() == []
    assert search(documents(spark, ODD), items.limit(0)).collect() == []
