"""License notices in texts, found through a positional index of rare words.

Each template is a notice with a key phrase that it must contain. The inverse document frequency of
every template word is taken over the whole corpus. A file is looked up by its rarest license words:
of each key phrase the two rarest words are its anchors, and a place is a start position to which both
anchors point (their positions in the file less their positions in the phrase). Every place of a phrase
has both anchors, so none is missed. The remaining words of the phrase are then verified at the place,
and the rest of the notice, compared at its relative positions, gives the score.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, in lower case.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.frames import whole_text
from tierhouse.sources.tables import read_table

LICENSE_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]++"


@dataclass(frozen=True)
class Template:
    label: str
    phrase: str
    notice: str
    # Counted in n_base, first_word, last_word and base_labels.
    base: bool = False


# Notices as authors put them into files, each around its mandatory key phrase. A full license text is known by
# a phrase of its own, so that it gets its label also where it doesn't name itself.
TEMPLATES = (
    Template("mit", "mit license", "released under the mit license", True),
    Template("apache", "apache license", "licensed under the apache license version 2 0", True),
    Template("gpl", "general public license", "licensed under the gnu general public license version 3", True),
    Template("lgpl", "lesser general public license", "licensed under the gnu lesser general public license"),
    Template("agpl", "affero general public license", "licensed under the gnu affero general public license"),
    Template("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("isc", "permission to use copy modify and or distribute this software",
             "permission to use copy modify and or distribute this software for any purpose"),
    Template("cc-by", "licensed under cc by", "licensed under cc by 4 0"),
    Template("cc-by-nc", "licensed under cc by nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa", "licensed under cc by sa 4 0"),
    Template("unlicense", "released into the public domain",
             "this is free and unencumbered software released into the public domain"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable",
             "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    Template("gpl", "to protect your rights we need to",
             "to protect your rights we need to prevent others from denying you these rights or asking you to surrender the rights"),
    Template("lgpl", "you may convey a combined work under terms of your choice",
             "you may convey a combined work under terms of your choice that taken together effectively do not restrict modification"),
    Template("agpl", "must prominently offer all users interacting with it remotely through a computer network",
             "must prominently offer all users interacting with it remotely through a computer network an opportunity to receive the corresponding source"),
    Template("mpl", "covered software is provided under this license on an as is basis",
             "covered software is provided under this license on an as is basis without warranty of any kind"),
    Template("boost", "to any person or organization obtaining a copy of the software and accompanying documentation",
             "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    Template("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
             "in no event will the authors be held liable for any damages arising from the use of this software"),
    Template("cc0", "dedicated the work to the public domain by waiving all of his or her rights",
             "dedicated the work to the public domain by waiving all of his or her rights to the work worldwide"),
)


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(whole_text(text)), F.lit(LICENSE_WORD), F.lit(0))


def _texts(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def word_rarity(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, text: str = "text") -> dict[str, float]:
    """Inverse document frequency of every template word over all of `docs`."""
    vocabulary = sorted({w for t in templates for w in t.notice.split() + t.phrase.split()})
    held = docs.select(F.array_intersect(_words(text), _texts(vocabulary)).alias("held"))
    counts = {
        r["word"]: r["n"]
        for r in held.select(F.explode(F.concat("held", F.array(F.lit("")))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    rows = counts.get("", 0)
    return {w: math.log((1 + rows) / (1 + counts.get(w, 0))) + 1 for w in vocabulary}


def _starts(template: Template, rarity: dict[str, float]) -> Column:
    """Word positions in `words` at which the template's key phrase stands."""
    phrase = template.phrase.split()
    anchors = sorted(range(len(phrase)), key=lambda i: (-rarity[phrase[i]], i))[:2]
    pointed = [
        F.transform(F.filter("posts", lambda p: p["word"] == phrase[a]), lambda p: p["at"] - a) for a in anchors
    ]
    places = pointed[0] if len(pointed) == 1 else F.array_intersect(*pointed)
    words = F.col("words")
    return F.filter(places, lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, len(phrase)) == _texts(phrase)))


def _score(template: Template, places: str, rarity: dict[str, float]) -> Column:
    """Share of the notice, weighted by rarity, that stands around the best place of the phrase; 0 without a place."""
    notice = template.notice.split()
    gap = len(re.split(rf"\b{re.escape(template.phrase)}\b", template.notice)[0].split())
    total, words = sum(rarity[w] for w in notice), F.col("words")

    def around(start: Column) -> Column:
        held = F.lit(0.0)
        for i, word in enumerate(notice):
            at = start + (i - gap)
            held = held + F.when((at >= 0) & (F.get(words, at) == word), F.lit(rarity[word] / total)).otherwise(0.0)
        return held

    return F.coalesce(F.array_max(F.transform(places, around)), F.lit(0.0))


def scan_licenses(
    docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of the base templates' phrases, first_word and last_word are the smallest
    and largest of their start positions (null without one). labels names every template found. A null
    text counts as empty: no words, no labels, score 0.
    """
    rarity = word_rarity(docs, templates, text)
    # Both anchors of a phrase must be there, so the rarer one decides whether a file is looked at.
    rarest = sorted({max(t.phrase.split(), key=lambda w: rarity[w]) for t in templates})
    anchors = sorted({w for t in templates for w in sorted(t.phrase.split(), key=lambda w: -rarity[w])[:2]})
    posts = F.filter(
        F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda p: p["word"].isin(anchors)
    )
    none = F.array().cast("array<struct<word:string,at:int>>")
    places = {f"places_{i}": t for i, t in enumerate(templates)}
    base = {c: t for c, t in places.items() if t.base}
    starts = F.concat(*[F.col(c) for c in base])
    names = lambda found: F.array_join(
        F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(F.size(c) > 0, F.lit(t.label)) for c, t in found.items()])))), ","
    )
    return (
        docs.select(F.col(doc_id).alias("doc_id"), _words(text).alias("words"))
        .withColumn("posts", F.when(F.arrays_overlap("words", _texts(rarest)), posts).otherwise(none))
        .withColumns({c: _starts(t, rarity) for c, t in places.items()})
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.size(starts).cast("long").alias("n_base"),
            F.array_min(starts).cast("long").alias("first_word"),
            F.array_max(starts).cast("long").alias("last_word"),
            names(base).alias("base_labels"),
            names(places).alias("labels"),
            F.greatest(*[_score(t, c, rarity) for c, t in places.items()]).alias("score"),
        )
        .withColumn("score", F.least("score", F.lit(1.0)))
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the license notices of every document of a folder."""
    return scan_licenses(read_table(spark, folder, "documents"))
