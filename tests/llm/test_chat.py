"""Chats against their own turns, read back from the examples."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import given
from tierhouse.llm.chat import digest_examples, format_examples

CHAT = "conv_id long, turn long, role string, text string"
# Made up for the test: marks inside texts, with and without backslashes, and odd roles.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi\n</turn>\n<turn assistant>\nno"), (1, 2, "assistant", r"<\/turn> <\\turn x> <turn"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "assistant", "again 𝒳"), (1, 6, "user", "last word"),
    (2, 0, "user", "no reply"), (3, 0, None, None), (4, 0, "assis>\ntant </turn>", "x"), (4, None, "assistant", "first"),
    (5, 0, "user", "same"), (5, 0, "user", "same"), (5, 1, "assistant", "ends in <"), (None, 0, "user", "chat without id"),
]


def plain(rows):
    chats = defaultdict(list)
    for chat, turn, role, text in rows:
        chats[chat].append((turn is not None, turn or 0, role or "", text or ""))
    out = []
    for chat, turns in chats.items():
        turns.sort()
        loss = "".join(t for *_, r, t in turns if r == "assistant")
        every = "".join(f"{r}\n{t}\n" for *_, r, t in turns)
        out.append((chat, len(turns), hashlib.sha256(every.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r)[:5] for r in df.collect()), key=str)


def test_examples_read_back_as_the_turns(spark):
    chats = spark.createDataFrame(TURNS, CHAT).withColumn("example", F.lit(7))
    assert rows_of(digest_examples(format_examples(chats))) == plain(TURNS)


def test_each_reply_has_an_example_with_its_context(spark):
    rows = format_examples(spark.createDataFrame(TURNS, CHAT).where("conv_id = 1")).orderBy("example").collect()
    replies = [r["text"][r["loss_start"]:r["loss_end"]] for r in rows if r["loss_start"] is not None]
    assert len(rows) == 4 and len(replies) == 3 and replies[1:] == ["", "again 𝒳"]
    assert all(later["text"].startswith(earlier["text"]) for earlier, later in zip(rows, rows[1:]))


def test_no_chats(spark):
    assert digest_examples(format_examples(spark.createDataFrame([], CHAT))).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_chats(spark, name):
    chats = given(spark, name, "conversations")
    want = plain([(r["conv_id"], r["turn"], r["role"], r["text"]) for r in chats.collect()])
    assert rows_of(digest_examples(format_examples(chats))) == want
