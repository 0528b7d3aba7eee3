"""Secrets in texts, found through a trigram index.

Each rule is a regular expression. Its mandatory trigrams give a Boolean query (alternatives are ORed,
what stands in sequence is ANDed). Every batch of documents is indexed by the trigrams that the queries
name, the postings are combined by the query, and only the candidates are scanned with the expression. A
rule without mandatory trigrams scans all texts.

The index lives with its documents: a batch's postings are intersected in the task that read the
batch, so no text is shuffled and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.frames import whole_text
from tierhouse.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    base: bool = False
    any_case: bool = False
    # Least number of characters of the match, or of its group `measured`.
    least: int = 0
    measured: int = 0


# The base kinds, then tokens with a fixed mark by which their issuers label them.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         base=True, any_case=True, least=6, measured=2),
    Rule("access", r"AKIA[A-Z0-9]+", base=True, least=20),
    Rule("hex", r"[0-9a-f]{24,}", base=True),
    Rule("repository", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

Query = tuple  # ("all", parts) | ("any", parts) | ("has", trigram); ("all", ()) is always true


def _literals(nodes: list) -> list:
    """The parsed expression with neighbouring characters joined into strings, in lower case."""
    out: list = []
    for kind, value in nodes:
        if kind is op.LITERAL:
            if out and isinstance(out[-1], str):
                out[-1] += chr(value).lower()
            else:
                out.append(chr(value).lower())
        elif kind is op.SUBPATTERN:
            out.append(("any", [list(value[3])]))
        elif kind is op.BRANCH:
            out.append(("any", [list(b) for b in value[1]]))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
            out.append(("any", [list(value[2])]))
        else:
            out.append(None)
    return out


def trigram_query(nodes: list) -> Query:
    """What trigrams every match of the expression has, in lower case."""
    parts: list[Query] = []
    for piece in _literals(nodes):
        if isinstance(piece, str):
            parts += [("has", piece[i:i + 3]) for i in range(len(piece) - 2)]
        elif piece is not None:
            choices = [trigram_query(branch) for branch in piece[1]]
            if all(c != ("all", ()) for c in choices):
                parts.append(choices[0] if len(choices) == 1 else ("any", tuple(choices)))
    return parts[0] if len(parts) == 1 else ("all", tuple(parts))


def _trigrams(query: Query) -> set[str]:
    return {query[1]} if query[0] == "has" else set().union(*[_trigrams(q) for q in query[1]])


def _candidates(query: Query, postings: dict[str, np.ndarray], rows: int) -> np.ndarray:
    if query[0] == "has":
        return postings[query[1]]
    combine = np.logical_and if query[0] == "all" else np.logical_or
    found = np.full(rows, query[0] == "all")
    for part in query[1]:
        found = combine(found, _candidates(part, postings, rows))
    return found


def _scanner(rules: tuple[Rule, ...]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    queries = [trigram_query(list(parser.parse(r.pattern))) for r in rules]
    named = sorted(set().union(*[_trigrams(q) for q in queries]))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)) for r in rules]
        for batch in batches:
            texts = batch["text"].tolist()
            postings = {g: np.zeros(len(texts), dtype=bool) for g in named}
            for i, text in enumerate(texts):
                low = text.lower()
                for g in named:
                    if g in low:
                        postings[g][i] = True
            spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for k, (rule, query) in enumerate(zip(rules, queries)):
                for i in np.flatnonzero(_candidates(query, postings, len(texts))):
                    for m in compiled[k].finditer(texts[i]):
                        if m.end(rule.measured) - m.start(rule.measured) >= rule.least:
                            spans[i].append((m.start(), k, m.end()))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "spans": [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(x)] for x in spans],
            })

    return scan


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of `docs`: doc_id and spans, an array of (kind, start, end) by start, then kind as in `rules`.

    Positions count code points, the end is exclusive. A kind's matches are leftmost and do not overlap;
    those shorter than the rule asks are left out. A null text counts as empty and has no spans.
    """
    bodies = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    id_type = bodies.schema["doc_id"].dataType.simpleString()
    return bodies.mapInPandas(_scanner(rules), f"doc_id {id_type}, spans array<struct<kind:string,start:int,end:int>>")


def digest_secrets(found: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as text, per document."""
    base = [r.kind for r in rules if r.base]
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the secrets in every document of a folder."""
    return digest_secrets(find_secrets(read_table(spark, folder, "documents")))
