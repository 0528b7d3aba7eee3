"""Document quality: accuracy on documents whose labels were held out, and sites without evidence of their own."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, given
from tierhouse.llm.quality import drop_poor, score_quality


def test_held_out_accuracy(spark):
    docs, labels = given(spark, "sf0.1", "documents"), given(spark, "sf0.1", "labels")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(docs, labels.where(~held))
    rows = scored.join(labels.where(held), "doc_id").select("quality", F.col("kept").cast("int").alias("kept")).collect()
    right = [sum(r["quality"] == r["kept"] == k for r in rows) / max(1, sum(r["quality"] == k for r in rows)) for k in (0, 1)]
    assert min(right) > 0.9, right


def test_sparse_sites_shrink_toward_their_host(spark):
    """A site with one document takes its host's rate, a large one keeps its own."""
    good, bad = "The quick fox ran over a hill, and then it slept. " * 5, "ZX## ZX## ZX## 99$$ 99$$ " * 12
    rows = [(i, bad if i % 10 else good, "bad", "h") for i in range(200)] + [(i, good if i % 10 else bad, "good", "h") for i in range(200, 400)]
    rows += [(1000, good, "small", "h"), (1001, good, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(t == good)) for i, t, *_ in rows[:400:3]], "doc_id long, quality int")
    site = {r["doc_id"]: r["site_rate"] for r in score_quality(docs, labels).collect()}
    assert site[10] < 0.2 < 0.8 < site[300] and 0.4 < site[1000] < 0.6 and 0.4 < site[1001] < 0.6


def _plain_posterior(rows):
    """(site rate, score) of (host, path, evidence), document by document from the lists of their sites."""
    mean = lambda x: sum(x) / len(x)
    corpus, hosts, paths = [e for *_, e in rows], defaultdict(list), defaultdict(list)
    for host, path, e in rows:
        hosts[host].append(e)
        paths[host, path].append(e)

    def weight(groups):
        """Documents at which a group counts as much as its parent, from the variances inside and between groups."""
        n = sum(len(own) for own, _ in groups)
        inside = max(sum((e - mean(own)) ** 2 for own, _ in groups for e in own) / (n - len(groups)), 1e-9)
        between = sum(len(own) * (mean(own) - mean(parent)) ** 2 for own, parent in groups)
        spread = (between - len(groups) * inside) / max(n - sum(len(own) ** 2 / len(parent) for own, parent in groups), 1e-9)
        return min(1e9, inside / spread) if spread > 0 else 1e9

    of_host = weight([(own, corpus) for own in hosts.values()])
    of_path = weight([(own, hosts[host]) for (host, _), own in paths.items()])
    odds = lambda p: math.log(min(max(p, 1e-6), 1 - 1e-6) / (1 - min(max(p, 1e-6), 1 - 1e-6)))
    for host, path, e in rows:
        host_rate = (sum(hosts[host]) + of_host * mean(corpus)) / (len(hosts[host]) + of_host)
        site = (sum(paths[host, path]) - e + of_path * host_rate) / (len(paths[host, path]) - 1 + of_path)
        yield site, 1 / (1 + math.exp(-(odds(e) - odds(mean(corpus)) + odds(site))))


def test_posterior_equals_a_plain_one(spark):
    docs, labels = given(spark, "sf0.01", "documents"), given(spark, "sf0.01", "labels")
    rows = score_quality(docs, labels).join(docs.select("doc_id", "source", "lang"), "doc_id").where("source IS NOT NULL").collect()
    assert len(rows) == docs.count()
    want = _plain_posterior([(r["source"], r["lang"] or "", r["evidence"]) for r in rows])
    for r, (site, score) in zip(rows, want):
        assert r["site_rate"] == pytest.approx(site, abs=1e-6) and r["score"] == pytest.approx(score, abs=1e-6)


def test_odd_rows(spark):
    labels = spark.createDataFrame([(900, 0), (903, 1), (903, None), (None, 0), (906, 1)], "doc_id long, quality int")
    docs = documents(spark, ODD)
    assert score_quality(docs, labels).count() == len(ODD)
    assert score_quality(docs, labels.limit(0)).where("score IS NULL").count() == 0
    assert score_quality(documents(spark, []), labels).count() == 0
    kept = drop_poor(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id IS NULL").count() == 2
