"""Personal data against plain expressions and checksums."""

from __future__ import annotations

import hashlib
import re

import pytest

from tests.llm.rows import ODD, documents, given
from tierhouse.llm.personal_data import digest_personal_data, find_personal_data

# Made up for the test; the numbers only satisfy their checksums.
TEXTS = [
    (1, "Write to a.b@c.de, or x@y or @z.com; q@r.s.t. and a@b@c.d"), (2, "host 10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8 0001.2.3.4 1.2.3"),
    (3, "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 22"), (4, "call +49 (30) 1234-5678, +1 2, +123456789012345678"),
    (5, "IBAN DE89 3704 0044 0532 0130 00 or DE88370400440532013000"), (6, "𝒳 ünï a@b.co +4930123456."), (7, "1.2.3.4" * 3000), (8, "a" * 150_000 + "@"),
    (9, "1" * 100_000), (10, "a@b-.c-d.e_f@g.h"), (11, "١٢.1.1.1 +1 ١٢٣٤٥٦٧٨"), (12, "a@b..c a@b.c.\n\nx@y.z"),
]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True, "ip": lambda: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def matches(kind, text):
    # Python's expressions take quadratic time on a long run without the sign that an address needs.
    return re.finditer(BASE[kind], text) if kind != "email" or re.search("@[A-Za-z0-9-]", text) else ()


def plain(rows):
    out = []
    for i, text in rows:
        found = {k: [(m.start(), m.end()) for m in matches(k, text or "") if holds(k, m[0])] for k in BASE}
        written = ",".join(f"{k}:{s}:{e}" for k in BASE for s, e in found[k])
        out.append((i, *map(len, found.values()), hashlib.sha256(written.encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r)[:6] for r in df.collect()), key=str)


def test_spans_equal_plain_expressions(spark):
    found = digest_personal_data(find_personal_data(documents(spark, TEXTS + ODD)))
    assert rows_of(found) == plain(TEXTS + ODD)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows[5]["spans"].split(",")[-1] == "iban:5:32" and rows[5]["spans"].count("iban") == 1
    assert rows[1]["score"] == 0.95 and rows[6]["score"] == 0.7


def test_no_documents(spark):
    assert find_personal_data(documents(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_documents(spark, name):
    docs = given(spark, name, "documents")
    assert rows_of(digest_personal_data(find_personal_data(docs))) == plain([(r["doc_id"], r["text"]) for r in docs.collect()])
