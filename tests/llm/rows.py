"""Made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession

from tierhouse.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(words: int, seed: int, vocabulary: int = 5000) -> str:
    """Random words with random white space between them."""
    r = random.Random(seed)
    return "".join(f"w{r.randrange(vocabulary)}" + r.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(words))


def altered(text: str, changes: int, seed: int) -> str:
    """`text` with some words replaced."""
    r, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[r.randrange(len(words))] = f"x{r.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents of these (id, text), with columns named like those that operators add."""
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in texts], SCHEMA)
    return docs.selectExpr("*", "7 AS kept", "7 AS taken", "7 AS body", "7 AS block", "7 AS words", "7 AS score", "7 AS component")


# No text, no words, one word, repeated rows, an id with two texts, and no id.
ODD = [
    (900, None), (901, ""), (902, " \t\n"), (903, "One"), (904, "one"), (905, "two words"), (905, "two words"),
    (906, "first text of an id"), (906, "second text of that id"), (None, "a text without an id"), (None, None),
    (907, "ünï  cödé 𝒳 \x0b text\x0c here"), (908, "x" * 200_000), (909, "long " * 60_000),
]


def given(spark: SparkSession, name: str, table: str) -> DataFrame:
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], name), table)
