"""Benchmark passages against exact containment of every item in every document."""

from __future__ import annotations

import pytest

from tests.llm.rows import ODD, altered, documents, given, prose
from tierhouse.llm.decontamination import drop_contaminated, find_contained


def words_of(text):
    return (text or "").lower().replace("\x1c", "?").split()


def runs(words, width):
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def plain(docs, items):
    held = [(i, runs(words, min(5, len(words))) if words else set()) for i, words in ((i, words_of(t)) for i, t in items)]
    widths = {len(run) for _, want in held for run in want}
    found = {}
    for d, text in docs:
        s = set().union(*[runs(words_of(text), width) for width in widths])
        for i, want in held:
            if d is not None and i is not None and want and len(want & s) >= 0.75 * len(want):
                found[d, i] = max(found.get((d, i), 0), round(len(want & s) / len(want), 9))
    return found


def test_found_equals_exact_containment(spark):
    items = [(i, prose([3, 5, 8, 12, 20, 45, 60][i % 7], i)) for i in range(60)] + [(70, None), (71, ""), (None, prose(20, 71)), (72, "one")]
    texts = [(i, prose(400, 1000 + i) + altered(items[i % 60][1], i % 5, i) + " " + prose(300, 2000 + i)) for i in range(200)] + ODD
    docs, bench = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    want = plain(texts, items)
    got = {(r["doc_id"], r["item_id"]): round(r["containment"], 9) for r in find_contained(docs, bench).collect()}
    assert got == want and len(want) > 50
    kept = drop_contaminated(docs, bench)
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(str(i) for i, _ in texts if i not in {d for d, _ in want})
    assert kept.columns == docs.columns


def test_short_items_inside_longer_documents(spark):
    items = [(1, "Forty two"), (2, "paris"), (3, "the red fox ran"), (4, "two forty")]
    texts = [(10, "the answer to it all is forty  two they say"), (11, "and then the red fox\nran away"), (12, "paris"), (13, "the red fox sat down")]
    found = find_contained(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(10, 1, 1.0), (11, 3, 1.0), (12, 2, 1.0)}


def test_no_documents_or_items(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contained(documents(spark, ODD), none).count() == 0
    assert find_contained(documents(spark, []), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_documents(spark, name):
    docs, items = given(spark, name, "documents"), given(spark, name, "benchmark")
    want = plain([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()])
    got = {(r["doc_id"], r["item_id"]): round(r["containment"], 9) for r in find_contained(docs, items).collect()}
    assert got == want
