r"""Personal data in texts: expressions propose spans, checksums confirm them, context adjusts the score.

Kinds are e-mail addresses, IPv4 addresses (parts up to 255), payment cards (16 to 19 digits, Luhn),
phone numbers (8 to 15 digits) and bank accounts (IBAN, mod 97). A kind's matches are leftmost and do
not overlap; a match that fails its check is dropped, and the search does not go back into it.

All steps are built-in functions. A text is split at the matches of a kind, so a match starts where the
pieces and matches before it end. The expressions use possessive quantifiers and start a match only
where a run of characters starts or the last match ended (\G). That finds the same spans, and a run of
a hundred thousand letters is read once instead of once per letter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.frames import whole_text
from tierhouse.sources.tables import read_table

# Characters before a match in which context words are looked for.
CONTEXT_CHARS = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _always(match: Column) -> Column:
    return F.lit(True)


def _small_parts(match: Column) -> Column:
    part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _luhn(match: Column) -> Column:
    """16 to 19 digits whose sum, every second one from the right doubled and cast out by nines, ends in 0."""
    digits = _digits(match)
    n = F.length(digits)
    at = lambda i: F.reverse(digits).substr(i, F.lit(1)).cast("int")
    worth = lambda i: F.when(i % 2 == 1, at(i)).when(at(i) > 4, at(i) * 2 - 9).otherwise(at(i) * 2)
    total = F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.lit(0), lambda s, i: s + worth(i))
    return F.when(n.between(16, 19), total % 10 == 0).otherwise(False)


def _phone_length(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _mod_97(match: Column) -> Column:
    """An account number: moved behind the rest, its first four characters make the number 1 modulo 97."""
    code = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(code.substr(F.lit(5), F.length(code)), code.substr(F.lit(1), F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        value = F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
        return F.when(value < 10, rest * 10 + value).otherwise(rest * 100 + value) % 97

    characters = F.filter(F.split(moved, ""), lambda c: c != "")
    return F.when(F.length(code).between(15, 34), F.aggregate(characters, F.lit(0), step) == 1).otherwise(False)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    # A cheap expression that every text with a match also matches.
    hint: str
    confirmed: object
    context: str
    base: bool = True


_LOCAL = "A-Za-z0-9._%+-"

KINDS = (
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", _always,
         r"(?i)\b(?:e-?mail|mail|contact|write to)\b"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _small_parts,
         r"(?i)\b(?:ip|host|address|server)\b"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9][\x20-]?[0-9]", _luhn,
         r"(?i)\b(?:card|credit|debit|visa|payment)\b"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _phone_length,
         r"(?i)\b(?:phone|tel|call|mobile|fax)\b"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
         "[A-Z]{2}[0-9]{2}", _mod_97, r"(?i)\b(?:iban|account|bank|transfer)\b", base=False),
)

_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _spans(kind: Kind) -> Column:
    """Confirmed spans of one kind in the column `body`, in order.

    `<kind>_gaps` holds the text between the matches, `<kind>_hits` the matches.
    """
    gaps, hits = F.col(f"{kind.name}_gaps"), F.col(f"{kind.name}_hits")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def step(state: Column, i: Column) -> Column:
        gap, hit = F.get(gaps, i), F.get(hits, i)
        start = state["at"] + F.length(gap)
        end = start + F.length(hit)
        near = F.right(gap, F.lit(CONTEXT_CHARS)).rlike(kind.context)
        span = F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
            F.when(near, 0.95).otherwise(0.7).alias("score"),
        )
        found = F.when(kind.confirmed(hit), F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    every = F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), begin, step)["found"]
    return F.when(F.size(hits) > 0, every).otherwise(F.array().cast(_SPANS))


def find_personal_data(
    docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of `docs`: doc_id and spans, an array of (kind, start, end, score) by kind, then start.

    Positions count code points, the end is exclusive. The score is 0.7 for a confirmed span and 0.95
    with a context word before it. A null text counts as empty and has no spans.
    """
    body = F.col("body")
    none = F.array().cast("array<string>")
    pieces = {}
    for k in kinds:
        pieces[f"{k.name}_hits"] = F.when(body.rlike(k.hint), F.regexp_extract_all(body, F.lit(k.pattern), F.lit(0))).otherwise(none)
    gaps = {
        f"{k.name}_gaps": F.when(F.size(f"{k.name}_hits") > 0, F.split(body, k.pattern, -1)).otherwise(none) for k in kinds
    }
    return (
        docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("body"))
        .withColumns(pieces).withColumns(gaps)
        .select("doc_id", F.concat(*[_spans(k) for k in kinds]).alias("spans"))
    )


def digest_personal_data(found: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, all spans as text and the highest score, per document."""
    base = [k.name for k in kinds if k.base]
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the personal data in every document of a folder."""
    return digest_personal_data(find_personal_data(read_table(spark, folder, "documents")))
