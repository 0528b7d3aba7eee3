"""Tokenizer alignment against a plain version that encodes whole texts and compares every byte range."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.rows import ODD, documents, prose
from tierhouse.llm.perfect_hash import PerfectHash
from tierhouse.llm.token_alignment import align_tokenizers

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR names no tokenizers")

# Made up: white space of all kinds, control strings of tokenizers inside texts, and a letter that stands for a space.
TEXTS = [
    " ", "  ", " x", "x ", "a\n\n b \n", "\n", "tab\there  and   there ", "ends <|endoftext|> <s> here </s>", "a▁b",
    "It's 12345 o'clock!!! (really)", "x\r\n y", "日本語 のテキスト 🎉🎉", "\x1c \x1f y", " wide", "same words here", "same words here",
]


def plain(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    spans = []
    for text in texts:
        own = []
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            # The vocabulary's letters stand for bytes: Latin letters and, for the others in order, letters from 256 on.
            hidden = [i for i in range(256) if not (33 <= i < 127 or 161 <= i < 173 or i > 173)]
            byte = lambda c: hidden[ord(c) - 256] if ord(c) > 255 else ord(c)
            bytes_a = [bytes(map(byte, a.id_to_token(i))) for i in ids_a]
            bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                for ids, parts in ((ids_a, bytes_a), (ids_b, bytes_b)):
                    ends = np.cumsum([len(p) for p in parts]).tolist()
                    own.append(list(zip(ids, [0, *ends], ends)))
        spans.append(own or [[], []])
    links = []
    for of_a, of_b in spans:
        found, j = [], 0
        for i, start, end in of_a:
            while of_b[j][2] <= start:
                j += 1
            k = j
            while k < len(of_b) and of_b[k][1] < end:
                found.append((i, of_b[k][0]))
                k += 1
        links.append(found)
    counts = Counter(pair for found in links for pair in set(found))
    highest: dict[int, int] = {}
    for (i, _), n in counts.items():
        highest[i] = max(n, highest.get(i, 0))
    out = []
    for (of_a, of_b), found in zip(spans, links):
        cuts = sorted({e for *_, e in of_a} & {e for *_, e in of_b})
        groups = [[[str(i) for i, s, e in own if start <= s and e <= end] for own in (of_a, of_b)] for start, end in zip([0, *cuts], cuts)] \
            if len(cuts) < 3000 else None
        digest = "" if not of_a else None if groups is None else sha256(";".join("|".join(map(",".join, g)) for g in groups).encode()).hexdigest()
        out.append((len(of_a), len(of_b), len(cuts), len(found), sum(counts[p] == highest[p[0]] for p in found), sum(counts[p] for p in found), digest))
    return out


@pytest.mark.parametrize("block_pairs", [4_000_000, 150])
def test_alignment_equals_whole_texts_compared_byte_by_byte(spark, block_pairs):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(100 + i, prose(200, i, 80)) for i in range(20)] + ODD
    found = align_tokenizers(documents(spark, rows), *FILES, block_pairs=block_pairs).collect()
    order = lambda row: tuple((x is None, x) for x in row[:-1])
    got, wanted = sorted(map(tuple, found), key=order), sorted(((i, *r) for (i, _), r in zip(rows, plain([t for _, t in rows]))), key=order)
    assert len(got) == len(rows)
    for g, w in zip(got, wanted):
        assert g[:-1] == w[:-1] and (w[-1] is None or g[-1] == w[-1])


def test_no_documents(spark):
    assert align_tokenizers(documents(spark, []), *FILES).collect() == []
    assert [r[1:] for r in align_tokenizers(documents(spark, [(1, None), (1, "")]), *FILES).collect()] == [(0,) * 6 + ("",)] * 2


def test_perfect_hash_numbers_every_key_once():
    for size in (0, 1, 2, 1000, 100_000):
        keys = np.unique(np.random.default_rng(size).integers(0, 2**47, size))
        assert sorted(PerfectHash(keys).index(keys)) == list(range(len(keys)))
