r"""Training examples from chats by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it as context, and only its reply
trainable. An example is one text

    <turn user>
    question</turn>
    <turn assistant>
    reply</turn>

with the code-point span [loss_start, loss_end) of the reply. Turns behind the last reply, or of a chat
without any, come as an example without a trainable span, so that no turn is lost.

A `<turn` or `</turn` inside a text would read as a mark, so it gets a backslash behind its `<`, and one
more if it already has some; reading takes one away. Roles are percent-encoded. Both ways lose nothing.

Turns are ordered by turn number, then role and text, nulls first. Null texts and roles count as empty.
A chat is one training sequence and is put together in one row; its examples grow with the square of
its turns, because each repeats its context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"


def escape(text: Column) -> Column:
    """The text with its turn marks made harmless."""
    return F.regexp_replace(text, r"<(\\*+/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*+/?turn)", "<$1")


def format_examples(
    turns: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per example: conv_id, example (from 0), text, loss_start, loss_end (null without a reply)."""
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    ordered = turns.groupBy(F.col(chat).alias("conv_id")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(turn).alias("turn"), empty(role).alias("role"), empty(text).alias("text")))).alias("turns")
    )
    parts = ordered.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"),
            F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n")).alias("head"),
            escape(t["text"]).alias("body"),
        )).alias("parts"),
    )
    last = F.size("parts") - 1
    targets = F.filter(F.sequence(F.lit(0), last), lambda i: F.get(F.col("parts"), i)["reply"] | (i == last))
    target = F.get("parts", F.col("at"))
    written = lambda p: F.concat(p["head"], p["body"], F.lit(END))
    return (
        parts.select("conv_id", "parts", F.posexplode(targets).alias("example", "at"))
        .select(
            "conv_id", "example", target.alias("target"),
            F.array_join(F.transform(F.slice("parts", F.lit(1), F.col("at")), written), "").alias("context"),
        )
        .withColumn("start", F.length("context") + F.length("target.head"))
        .select(
            "conv_id", "example",
            F.concat("context", "target.head", "target.body", F.lit(END)).alias("text"),
            F.when(F.col("target.reply"), F.col("start")).alias("loss_start"),
            F.when(F.col("target.reply"), F.col("start") + F.length("target.body")).alias("loss_end"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) written in an example."""
    written = F.filter(F.split(text, END, -1), lambda t: t != "")

    def read(t: Column) -> Column:
        head = F.instr(t, ">\n")
        return F.struct(
            F.url_decode(t.substr(F.lit(7), head - 7)).alias("role"),
            unescape(t.substr(head + 2, F.length(t))).alias("text"),
        )

    return F.transform(written, read)


def digest_examples(examples: DataFrame) -> DataFrame:
    """What the examples hold, read back from their texts, per chat.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for every turn), loss_chars and
    loss_sha256 (all trainable text in order), formatted_chars (length of all examples), n_examples.
    """
    reply = F.col("text").substr(F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    chats = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.array_sort(F.collect_list(F.struct("example", F.coalesce(unescape(reply), F.lit("")).alias("reply")))).alias("replies"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
        F.count(F.lit(1)).alias("n_examples"),
    )
    return (
        chats.withColumn("turns", read_turns(F.col("longest")))
        .withColumn("loss", F.array_join(F.transform("replies", lambda r: r["reply"]), ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )
