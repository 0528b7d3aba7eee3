"""Toxicity scores from a learned lexicon that also catches misspelled terms.

1. The lexicon is learned from labelled documents: words and word stems that toxic documents have far
   more often than others. Of near copies only one counts, or the harmless words of one toxic text would
   look like terms that many have in common.
2. The lexicon is a trie. Running a word through the trie together with a Levenshtein automaton finds the
   terms that the word starts with, exactly or with one wrong, missing or extra character. The combined
   states are worked out when a word first needs them.
3. A hit inside quotation marks or behind a reporting word counts as a quotation, any other as abuse.
4. A logistic regression turns the counts of a document into a score.

Only the text enters the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.frames import settle, whole_text
from tierhouse.llm.logistic import Logistic, fit_logistic
from tierhouse.llm.shingles import Shingler, scramble
from tierhouse.sources.tables import read_table

STEM_LENGTHS = range(4, 10)
# Terms shorter than this must match exactly: one wrong character would make them other words.
FUZZY_LENGTH = 5
# Words and automaton states that a task remembers before it starts anew.
REMEMBERED = 500_000
WINDOW_CHARS = 60
# Pairs of smallest shingle hashes by which near copies find each other: 8 miss 1 in 900 at similarity 0.75.
COPY_KEYS = 8

_WORD = re.compile(r"\w+")
_QUOTES = re.compile("[\"“”„«»]")
_REPORTS = re.compile(
    r"\b(?:said|says|wrote|called|quote|quoted|quoting|sagte|schrieb|nannte|zitat|dit|écrit|appelé|dijo|escribió|llamó)\b"
)


class FuzzyTrie:
    """Terms that a word starts with, with at most one edit."""

    def __init__(self, terms: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}
        for term in terms:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            self.term[node] = term
        self._forget()

    def _forget(self) -> None:
        self.states: dict[tuple, int] = {}
        self.members: list[tuple] = []
        self.accepts: list[int | None] = []
        self.moves: list[dict[str, int]] = []
        self.words: dict[str, int | None] = {}
        self.start = self._state({0: 0})

    def _state(self, edits: dict[int, int]) -> int:
        """Number of the state with these trie nodes and edits, after adding nodes behind a missing character."""
        for node, e in list(edits.items()):
            if e == 0:
                for child in self.children[node].values():
                    edits.setdefault(child, 1)
        key = tuple(sorted(edits.items()))
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            found = [e for node, e in key if (t := self.term.get(node)) and (e == 0 or len(t) >= FUZZY_LENGTH)]
            self.accepts.append(min(found, default=None))
            self.moves.append({})
        return self.states[key]

    def _move(self, state: int, c: str) -> int:
        edits: dict[int, int] = {}
        for node, e in self.members[state]:
            if (child := self.children[node].get(c)) is not None:
                edits[child] = min(e, edits.get(child, 1))
            if e == 0:
                for other in (node, *self.children[node].values()):
                    edits.setdefault(other, 1)
        self.moves[state][c] = to = self._state(edits)
        return to

    def edits(self, word: str) -> int | None:
        """0 if the word starts with a term, 1 if one edit makes it so, else None."""
        if word in self.words:
            return self.words[word]
        if len(self.words) + len(self.members) > REMEMBERED:
            self._forget()
        state, best = self.start, None
        for c in word:
            to = self.moves[state].get(c)
            state = self._move(state, c) if to is None else to
            if (e := self.accepts[state]) is not None and (best is None or e < best):
                best = e
            if best == 0 or not self.members[state]:
                break
        self.words[word] = best
        return best


def _is_quoted(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - WINDOW_CHARS):start], text[end:end + WINDOW_CHARS]
    return len(_QUOTES.findall(before)) % 2 == 1 and bool(_QUOTES.search(after)) or bool(_REPORTS.search(before))


FEATURES = ("abuse", "misspelled", "quoted", "share")


def _features(text: str, trie: FuzzyTrie) -> tuple[float, ...]:
    """Abusive, misspelled and quoted hits (as logarithms), and hits per hundred words."""
    low = text.lower()
    words = _WORD.findall(low)
    if not any(trie.edits(w) is not None for w in set(words)):
        return 0.0, 0.0, 0.0, 0.0
    counts = Counter()
    for m in _WORD.finditer(low):
        if (e := trie.edits(m[0])) is not None:
            counts["quoted" if _is_quoted(low, m.start(), m.end()) else ("abuse", "misspelled")[e]] += 1
    share = 100 * counts.total() / len(words)
    return tuple(float(np.log1p(x)) for x in (counts["abuse"], counts["misspelled"], counts["quoted"], share))


def _copy_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keys of which near copies share at least one. A text without words has none."""
    shingler, salts = Shingler(), scramble(np.arange(1, 2 * COPY_KEYS + 1, dtype=np.uint64))

    def keys(text: str) -> np.ndarray:
        shingles = shingler(text)
        if not len(shingles):
            return np.empty(0, dtype=np.int64)
        one, two = np.array([scramble(shingles ^ salt).min() for salt in salts]).reshape(2, COPY_KEYS)
        return scramble(one ^ scramble(two)).view(np.int64)

    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "keys": [keys(t) for t in batch["text"]]})


def without_copies(texts: DataFrame) -> DataFrame:
    """`texts` (doc_id, text, ...) without documents that share a key with one of smaller id."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    keyed = settle(
        texts.select("doc_id", whole_text("text").alias("text")).mapInPandas(_copy_keys, f"doc_id {id_type}, keys array<long>")
        .select("doc_id", F.explode("keys").alias("key"))
    )
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("first"))
    copies = keyed.join(first, "key").where(F.col("doc_id") > F.col("first")).select("doc_id").distinct()
    return texts.join(copies, "doc_id", "left_anti")


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with each word stem, toxic and other, summed over a batch."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"]):
            words = set(_WORD.findall(text.lower()))
            counts[label].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def learn_lexicon(labelled: DataFrame, least_evidence: float = 25.0) -> list[str]:
    """Stems (of `text`) that mark `label` 1, strongest first.

    Evidence is the log-likelihood ratio of the stem's two document shares; 25 is far beyond what chance
    gives among millions of stems. A stem is left out if another one in the list begins it or is begun by it.
    The list is as long as the sample of labelled documents makes it.
    """
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    both = (F.col("toxic") + F.col("clean")) / (toxic + clean)

    def gain(held: str, rows: int) -> Column:
        return F.when(F.col(held) > 0, F.col(held) * F.log(F.col(held) / rows / both)).otherwise(0.0)

    strongest = (
        labelled.select("text", "label").mapInPandas(_count_terms, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") / toxic > 5 * F.col("clean") / clean)
        .withColumn("evidence", 2 * (gain("toxic", toxic) + gain("clean", clean)))
        .where(F.col("evidence") >= least_evidence)
        .orderBy(F.desc("evidence"), F.desc(F.length("term")), "term").collect()
    )
    chosen: dict[str, None] = {}
    begun: set[str] = set()
    for row in strongest:
        stems = [row["term"][:n] for n in range(1, len(row["term"]) + 1)]
        if row["term"] not in begun and not any(s in chosen for s in stems):
            chosen[row["term"]] = None
            begun.update(stems)
    return list(chosen)


def _featurizer(terms: list[str], model: Logistic | None):
    """Scores of texts, or their features where there is no model yet."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = FuzzyTrie(terms)
        for batch in batches:
            x = np.array([_features(t, trie) for t in batch["text"]]).reshape(len(batch), len(FEATURES))
            if model is None:
                yield pd.DataFrame(x, columns=list(FEATURES)).assign(label=batch["label"].to_numpy())
            else:
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.predict(x)})

    return run


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 10_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> DataFrame:
    """One row per row of `docs`: doc_id, score (0 to 1), predicted (1 from 0.5).

    Learns from the labelled documents, of which it takes `sample_docs` at most, chosen by a hash of the
    id. Labels other than 0 and 1 are left out. A null text counts as empty and gets the score of a text
    without hits. Without usable labels every score is one half or less. Rows that share an id are scored one
    by one, and the label of the id counts for each of their texts.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    )
    bodies = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    labelled = settle(without_copies(settle(bodies.join(F.broadcast(known), "doc_id"))))
    terms = learn_lexicon(labelled)
    sample = labelled.mapInPandas(_featurizer(terms, None), ", ".join(f"{f} double" for f in FEATURES) + ", label int").toPandas()
    model = fit_logistic(sample[list(FEATURES)].to_numpy(dtype=float), sample["label"].to_numpy(dtype=float))
    id_type = bodies.schema["doc_id"].dataType.simpleString()
    return bodies.mapInPandas(_featurizer(terms, model), f"doc_id {id_type}, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are kept for measuring, chosen by the id's CRC-32."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Job: toxicity of every document of a folder, learned without the held-out fifth of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_toxicity(docs, labels.where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
