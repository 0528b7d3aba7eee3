"""The corpus pipeline from documents to the mix."""

from __future__ import annotations

import os
import tempfile

import pytest

import corpus_pipeline
from tests.llm.rows import ODD, altered, given
from tierhouse.llm import frames


def test_stages_keep_the_columns_and_the_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = given(spark, "sf0.01", "documents")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "taken"]
    ids = [r["doc_id"] for r in out.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and len(ids) > 0.5 * docs.count()


def test_all_stages_take_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = given(spark, "sf0.001", "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_copies_poor_texts_and_benchmark_passages_go(spark, monkeypatch, broadcast_bytes):
    """The same with small tables sent to all executors, and with every join shuffled."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    docs, labels, items = (given(spark, "sf0.01", t) for t in ("documents", "labels", "benchmark"))
    judged = {r["doc_id"]: r["quality"] for r in labels.collect()}
    rows, leaked = docs.collect(), items.first()["text"]
    good = [r for r in rows if judged.get(r["doc_id"]) == 1 and len(r["text"].split()) > 150][:10]
    plant = lambda first, change: [(first + i, change(r["text"], i), r["lang"], r["source"], None) for i, r in enumerate(good)]
    planted = plant(10**6, lambda t, i: t.replace(" ", "  ")) + plant(10**6 + 100, lambda t, i: altered(t, 2, i)) + plant(
        10**6 + 200, lambda t, i: " ".join([*t.split()[:60], leaked, *(f"{w}{i}" for w in t.split()[60:])]))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    more = spark.createDataFrame([*planted, *((None if i is None else 10**7 + i, t, "en", None, None) for i, t in ODD)], docs.schema)
    for name, table in (("documents", docs.unionByName(more)), ("labels", labels), ("benchmark", items)):
        table.write.parquet(f"{folder}/{name}.parquet")
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert not ids & {i for i, *_ in planted}
    poor = {i for i, quality in judged.items() if quality == 0}
    assert len(ids & poor) <= 0.05 * len(poor)
    assert len(ids) > 0.5 * len(rows)
