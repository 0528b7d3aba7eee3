"""Toxicity: the fuzzy trie against edit distances, and accuracy on documents whose labels were held out."""

from __future__ import annotations

import random

from tests.llm.rows import ODD, altered, documents, given, prose
from tierhouse.llm.toxicity import FUZZY_LENGTH, FuzzyTrie, held_out, score_toxicity, without_copies


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain(word, terms):
    """Least edits between a term and a prefix of the word, up to one."""
    best = min((distance(word[:n], t) for t in terms for n in range(len(word) + 1) if distance(word[:n], t) == 0 or len(t) >= FUZZY_LENGTH), default=2)
    return best if best < 2 else None


def test_trie_equals_edit_distances():
    r = random.Random(3)
    some = lambda n: "".join(r.choice("abc") for _ in range(n))
    for _ in range(30):
        terms = [some(r.randrange(3, 8)) for _ in range(4)]
        trie = FuzzyTrie(terms)
        for word in [some(r.randrange(0, 10)) for _ in range(60)]:
            assert trie.edits(word) == plain(word, terms), (word, terms)


def test_held_out_accuracy(spark):
    docs, labels = given(spark, "sf0.1", "documents"), given(spark, "sf0.1", "labels")
    scored = score_toxicity(docs, labels.where(~held_out()))
    rows = scored.join(labels.where(held_out()), "doc_id").select("toxic", "predicted").collect()
    right = [sum(r["toxic"] == r["predicted"] == k for r in rows) / max(1, sum(r["toxic"] == k for r in rows)) for k in (0, 1)]
    assert min(right) > 0.9, right


def test_only_one_of_near_copies_teaches_terms(spark):
    apart = [(i, prose(200, i)) for i in range(1, 31)]
    copies = [(100 + i, altered(apart[0][1], 2, i)) for i in range(60)]
    left = [r["doc_id"] for r in without_copies(documents(spark, apart + copies)).collect()]
    assert sorted(left) == list(range(1, 31))
    texts = [r["doc_id"] for r in without_copies(documents(spark, [(1, None), (2, ""), (3, " ")])).collect()]
    assert sorted(texts) == [1, 2, 3]


def test_odd_rows(spark):
    labels = spark.createDataFrame([(900, 0, 1), (903, 1, None), (None, 0, 0)], "doc_id long, quality int, toxic int")
    rows = score_toxicity(documents(spark, ODD), labels).collect()
    assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert score_toxicity(documents(spark, []), labels).count() == 0
