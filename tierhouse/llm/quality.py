"""Document quality by hierarchical empirical Bayes.

A classifier reads each document alone. Sites add what their other documents show: junk comes in
clusters. The rates of good documents are estimated per host and per path of a host, and each is
shrunk toward the level above it (a path toward its host, a host toward the corpus) by the credibility
weight n / (n + within / between), where `within` and `between` are the variances inside and between the
groups of a level. A site with few documents, or a level whose groups do not differ, thus keeps the rate
of the level above.

The posterior odds of a document are the odds of its path, without the document itself, times the
likelihood ratio that the classifier gives the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.frames import settle, small_side, whole_text
from tierhouse.llm.logistic import Logistic, fit_logistic
from tierhouse.sources.tables import read_table

FEATURES = ("words", "repeated", "distinct", "shouted", "word_length", "marks", "stops", "odd_signs", "digits", "lines")

_STOPS = np.frombuffer(b".,;:?'\"-()", dtype=np.uint8)
_SIGNS = np.array([c for c in range(33, 127) if not chr(c).isalnum() and c not in _STOPS])


def text_features(text: str) -> tuple[float, ...]:
    """What the shape of a text says about it; see FEATURES."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), sum(map(len, words))
    bytes_of = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    return (
        float(np.log1p(n)),
        repeated / n,
        (pairs + 1) / n,
        sum(map(str.isupper, words)) / n,
        min(size / n, 50.0),
        float(np.log1p(100 * bytes_of[_SIGNS].sum() / size)),
        bytes_of[_STOPS].sum() / n,
        sum(1 for w in words if not w[-1].isalnum() and w[-1] not in ".,;:?'\"-()") / n,
        bytes_of[48:58].sum() / size,
        bytes_of[10] / n,
    )


def _classifier(model: Logistic | None):
    """Probabilities that texts are good, or their features where there is no model yet."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([text_features(t) for t in batch["text"]]).reshape(len(batch), len(FEATURES))
            rest = batch.drop(columns="text")
            if model is None:
                yield pd.concat([rest.reset_index(drop=True), pd.DataFrame(x, columns=list(FEATURES))], axis=1)
            else:
                yield rest.assign(evidence=model.predict(x))

    return run


def _credibility(groups: DataFrame, within: str, parent_n: str, parent_rate: str) -> float:
    """The number of documents at which a group's own rate weighs as much as its parent's."""
    r = groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("n"),
        F.sum(within).alias("within"),
        F.sum(F.col("n") * F.pow(F.col("rate") - F.col(parent_rate), 2)).alias("between"),
        F.sum(F.col("n") * F.col("n") / F.col(parent_n)).alias("own"),
    ).first()
    if not r["groups"] or r["n"] <= r["groups"]:
        return 1e9
    inside = max(r["within"] / (r["n"] - r["groups"]), 1e-9)
    spread = (r["between"] - r["groups"] * inside) / max(r["n"] - r["own"], 1e-9)
    return min(1e9, inside / spread) if spread > 0 else 1e9


def _odds(p: Column) -> Column:
    safe = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(safe / (1 - safe))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int, doc_id: str, text: str, label: str) -> Logistic:
    """The text classifier, from at most `sample_docs` labelled documents, chosen by a hash of the id."""
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias("doc_id")).agg(F.min(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    )
    sample = (
        docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text")).join(F.broadcast(known), "doc_id")
        .select("text", "label")
        .mapInPandas(_classifier(None), "label int, " + ", ".join(f"{f} double" for f in FEATURES)).toPandas()
    )
    return fit_logistic(sample[list(FEATURES)].to_numpy(dtype=float), sample["label"].to_numpy(dtype=float))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str = "source",
    path: str = "lang",
    sample_docs: int = 20_000,
    least_score: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> DataFrame:
    """One row per row of `docs`: doc_id, evidence, site_rate, score, kept.

    evidence is the classifier's probability that the text is good, site_rate the rate of its path
    without the document, score the posterior, and kept says whether it reaches `least_score`. Rows
    without a host use the rate of the corpus; rows without a path form one path of their host. A null
    text counts as empty, and a text without words is judged like the labelled ones of that kind. Rows that
    share an id are judged one by one, and the label of the id counts for each of their texts.
    """
    model = fit_quality(docs, labels, sample_docs, doc_id, text, label)
    bodies = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(host).cast("string").alias("host"),
        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), whole_text(text).alias("text"),
    )
    id_type = bodies.schema["doc_id"].dataType.simpleString()
    judged = settle(bodies.mapInPandas(_classifier(model), f"doc_id {id_type}, host string, path string, evidence double"))
    total = judged.agg(F.count("evidence").alias("n"), F.avg("evidence").alias("rate")).first()
    corpus_rate, corpus_n = total["rate"] if total["n"] else 0.5, total["n"] or 1

    e = F.col("evidence")
    paths = settle(
        judged.where(F.col("host").isNotNull()).groupBy("host", "path")
        .agg(F.count(e).alias("n"), F.sum(e).alias("good"), F.sum(e * e).alias("squares"))
        .withColumn("rate", F.col("good") / F.col("n"))
    )
    inside = lambda: F.greatest(F.lit(0.0), F.col("squares") - F.col("n") * F.col("rate") * F.col("rate"))
    hosts = (
        paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("squares").alias("squares"))
        .withColumn("rate", F.col("good") / F.col("n"))
        .withColumns({"inside": inside(), "corpus_n": F.lit(corpus_n), "corpus_rate": F.lit(corpus_rate)})
    )
    host_weight = _credibility(hosts, "inside", "corpus_n", "corpus_rate")
    sites = paths.withColumn("inside", inside()).join(
        hosts.select(
            "host", F.col("n").alias("host_n"), F.col("rate").alias("host_mean"),
            ((F.col("good") + host_weight * corpus_rate) / (F.col("n") + host_weight)).alias("host_rate"),
        ),
        "host",
    )
    path_weight = _credibility(sites, "inside", "host_n", "host_mean")
    site_rate = (F.col("good") - e + path_weight * F.col("host_rate")) / (F.col("n") - 1 + path_weight)
    prior = F.coalesce(site_rate, F.lit(corpus_rate))
    score = 1 / (1 + F.exp(-(_odds(e) - _odds(F.lit(corpus_rate)) + _odds(prior))))
    return (
        judged.join(sites.select("host", "path", "n", "good", "host_rate"), ["host", "path"], "left")
        .select("doc_id", "evidence", prior.alias("site_rate"), score.alias("score"))
        .withColumn("kept", F.col("score") >= least_score)
    )


def drop_poor(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """`docs` without those that `score_quality` rejects. Rows without an id stay; of rows that share an id, all stay if one does."""
    rejected = settle(
        score_quality(docs, labels, doc_id=doc_id, **options).where(F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias(doc_id)).agg(F.max("kept").alias("kept")).where(~F.col("kept")).select(doc_id)
    )
    return docs.join(small_side(rejected), doc_id, "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Job: quality of every document of a folder, with its source as the host and its language as the path."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
