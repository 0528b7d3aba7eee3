"""License phrases against a plain scan of the word sequence."""

from __future__ import annotations

import re

import pytest

from tests.llm.rows import ODD, documents, given, prose
from tierhouse.llm.licenses import TEMPLATES, scan_licenses


BASE = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
# How each license's own text begins to speak of what it grants, without its name.
FULL_TEXTS = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction""",
    "apache": """Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide,
        non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce""",
    "gpl": "To protect your rights, we need to prevent others from denying you these rights",
    "lgpl": "You may convey a Combined Work under terms of your choice that, taken together, effectively do not restrict",
    "agpl": "your modified version must prominently offer all users interacting with it remotely through a computer network",
    "mpl": 'Covered Software is provided under this License on an "as is" basis',
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}


def plain(rows):
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    out = []
    for i, text in rows:
        words = re.findall(word, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = lambda phrase: [k for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        found = {label: at(phrase) for label, phrase in BASE.items()}
        base = sorted(k for places in found.values() for k in places)
        out.append((i, len(words), len(base), base[0] if base else None, base[-1] if base else None,
                    ",".join(sorted(label for label in found if found[label])), ",".join(sorted({t.label for t in TEMPLATES if at(t.phrase)}))))
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r)[:7] for r in df.collect()), key=str)


def test_notices_equal_a_plain_scan(spark):
    texts = [(i, prose(40, i) + t.notice.upper() + "\n" + prose(20, i) + t.phrase + "; " + t.phrase) for i, t in enumerate(TEMPLATES)]
    texts += [(50, "MIT-License"), (51, "the mit licensed"), (52, "ΜIT license"), (53, "mit mit license license"), (54, "İ MIT License K")] + ODD
    found = scan_licenses(documents(spark, texts))
    assert rows_of(found) == plain(texts)
    scores = {r["doc_id"]: r["score"] for r in found.collect()}
    assert scores[0] > 0.99 and 0 < scores[50] < scores[0] and scores[51] == 0


def test_full_texts_are_known_without_their_names(spark):
    texts = [(i, prose(20, i) + text + "\n" + prose(20, i)) for i, text in enumerate(FULL_TEXTS.values())]
    found = {r["doc_id"]: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert [found[i]["labels"] for i, _ in texts] == list(FULL_TEXTS)
    assert all(r["n_base"] == 0 and r["base_labels"] == "" and r["score"] > 0.5 for r in found.values())


def test_no_documents(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_documents(spark, name):
    docs = given(spark, name, "documents")
    assert rows_of(scan_licenses(docs)) == plain([(r["doc_id"], r["text"]) for r in docs.collect()])
