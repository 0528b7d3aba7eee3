"""Source mixing: apportionment against the seat-by-seat rule, and what the mix takes against its targets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tests.llm.rows import ODD, documents, given, prose
from tierhouse.llm.mixing import mix_sources, mixed_documents, sainte_lague, target_words


def test_seats_equal_the_seat_by_seat_rule():
    r = random.Random(1)
    for _ in range(200):
        votes, seats = [r.choice([0, 1, 5, r.randrange(1000)]) for _ in range(r.randrange(1, 8))], r.randrange(60)
        won = [0] * len(votes)
        for _ in range(seats if sum(votes) else 0):
            won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        assert sainte_lague(votes, seats) == won, (votes, seats)


def test_targets_share_out_the_excess():
    assert target_words([100, 100, 100], [3, 1, 2], 1.5, 2.0) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert target_words([0, 10], [3, 1], 1.5, 2.0) == [0, 15]
    assert target_words([], [], 1.5, 2.0) == []


def check(docs):
    rows = mix_sources(docs).collect()
    texts = [(r["doc_id"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))) for r in docs.collect()]
    assert sorted(((r["doc_id"], r["size"]) for r in rows), key=str) == sorted(texts, key=str)
    taken, sizes, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        assert r["target"] <= 2 * r["source_size"] + 1e-6
    for s in target:
        assert abs(taken[s] - target[s]) <= max(64, 0.01 * target[s]), s
    assert {r["source"]: r["source_size"] for r in rows} == dict(sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_documents(spark, name):
    check(given(spark, name, "documents"))


def test_rows_without_an_id_or_with_a_repeated_one_keep_what_is_taken(spark):
    texts = [(None if i % 3 == 0 else i // 2 if i % 3 == 1 else 1000 + i, prose(20 + i % 50, i)) for i in range(300)]
    texts += [(7000, prose(40, 7000)), (7000, prose(90, 7001))]
    docs = documents(spark, texts)
    want = sorted((str(r["doc_id"]), r["size"], r["taken"]) for r in mix_sources(docs).collect() if r["taken"])
    mixed = mixed_documents(docs).collect()
    assert sorted((str(r["doc_id"]), len(r["text"].split()), r["taken_"]) for r in mixed) == want
    assert {(r["doc_id"], r["text"]) for r in mixed} <= set(texts) and any(r["doc_id"] is None for r in mixed)


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    check(docs)
    mixed = mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "taken_"]
    assert mix_sources(documents(spark, [])).count() == 0
    assert mixed_documents(documents(spark, [])).count() == 0
