"""Secrets against a scan of every text with every rule."""

from __future__ import annotations

import hashlib
import re
from re import _parser as parser

import pytest

from tests.llm.rows import ODD, documents, given
from tierhouse.llm.secrets import RULES, digest_secrets, find_secrets, trigram_query

# Made up for the test; none of these is a real credential.
TEXTS = [
    (1, "Password = 'abcdef' pass token:12345 TOKEN:123456"), (2, "AKIA" + "Z" * 15 + " AKIA" + "Q" * 16 + "x"), (3, "a" * 23 + " " + "0f" * 12 + "G"),
    (4, 'api_key": "' + "9a" * 20 + '" apikey=secret=abcdefg'), (5, "xoxb-1234567890ab ghp_" + "A1" * 18), (6, "-----BEGIN RSA PRIVATE KEY-----"),
    (7, "paſſword=abcdefg toKen=abcdefg"), (8, "𝒳𝒳 secret: s3cr3t"), (9, "eyJhbGciOiJI.eyJzdWIiOiIx.abcdefghij"), (10, "deadbeef" * 9000),
]


# The base kinds: expression, whether letters stand for either case, what is measured, and its least length.
BASE = [
    ("assign", r"""(?a)(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
               r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def base_columns(rows):
    """Counts and digest of the base kinds."""
    out = []
    for i, text in rows:
        spans = sorted((m.start(), k, m.end()) for k, (_, p, group, least) in enumerate(BASE) for m in re.finditer(p, text or "") if len(m[group]) >= least)
        digest = hashlib.sha256(",".join(f"{BASE[k][0]}:{s}:{e}" for s, k, e in spans).encode()).hexdigest()
        out.append((i, *[sum(k == x for _, x, _ in spans) for k in range(3)], digest))
    return sorted(out, key=str)


def plain(rows):
    out = []
    for i, text in rows:
        spans = []
        for k, rule in enumerate(RULES):
            for m in re.finditer(rule.pattern, text or "", re.ASCII | (re.I if rule.any_case else 0)):
                if len(m[rule.measured]) >= rule.least:
                    spans.append((m.start(), k, m.end()))
        spans.sort()
        write = lambda only: ",".join(f"{RULES[k].kind}:{s}:{e}" for s, k, e in spans if RULES[k].base or not only)
        counts = [sum(k == x for _, x, _ in spans) for k, r in enumerate(RULES) if r.base]
        out.append((i, *counts, hashlib.sha256(write(True).encode()).hexdigest(), write(False)))
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_spans_equal_a_full_scan(spark):
    found = rows_of(digest_secrets(find_secrets(documents(spark, TEXTS + ODD))))
    assert found == plain(TEXTS + ODD) and sorted((r[:5] for r in found), key=str) == base_columns(TEXTS + ODD)
    assert {s.split(":")[0] for r in plain(TEXTS) for s in r[5].split(",") if s} == {r.kind for r in RULES}


def test_queries_hold_the_mandatory_trigrams():
    query = lambda p: trigram_query(list(parser.parse(p)))
    assert query("AKIA[A-Z]+") == ("all", (("has", "aki"), ("has", "kia")))
    assert query("(abc|xyz)d?") == ("any", (("has", "abc"), ("has", "xyz")))
    assert query("[0-9a-f]+") == query("(abc|x)") == query("(abc)*") == ("all", ())


def test_no_documents(spark):
    assert find_secrets(documents(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_documents(spark, name):
    docs = given(spark, name, "documents")
    found, rows = rows_of(digest_secrets(find_secrets(docs))), [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert found == plain(rows) and sorted((r[:5] for r in found), key=str) == base_columns(rows)
