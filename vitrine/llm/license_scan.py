"""Find licence notices in texts through a positional index of rare words.

Each notice is indexed under its rarest words, rarity being the inverse
document frequency over all texts scanned. An indexed word in a text proposes
the place where the notice would have to start; the notice is there if all
words of its key phrase stand at their own distances from that start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import words_of


@dataclass(frozen=True)
class Notice:
    """A licence notice. ``key`` is the part of ``text`` that must be there word for word."""

    label: str
    text: str
    key: str
    name: bool = False


#: Licence names, then the opening sentences of well-known public licence texts.
NOTICES = (
    Notice("gpl", "gnu general public license", "gnu general public license", name=True),
    Notice("apache", "apache license", "apache license", name=True),
    Notice("cc-by", "cc by", "cc by", name=True),
    Notice("mit", "mit license", "mit license", name=True),
    Notice("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Notice("mpl", "mozilla public license", "mozilla public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose",
           "permission to use copy modify and or distribute"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
)
INDEXED_WORDS = 2


def _document_counts(texts: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many texts each of the notices' words occurs; one row per word at most."""
    vocabulary = F.array(*map(F.lit, words))
    rows = (
        texts.select(F.explode(F.array_intersect("words", vocabulary)).alias("word"))
        .groupBy("word").count().collect()
    )
    return {r["word"]: r["count"] for r in rows}


def _index(notices: tuple[Notice, ...], counts: dict[str, int]) -> Column:
    """Postings of each notice's rarest key words, with what is needed to verify the notice."""
    postings = []
    for number, notice in enumerate(notices):
        text, key = notice.text.split(), notice.key.split()
        first = next(i for i in range(len(text)) if text[i : i + len(key)] == key)
        rarest = sorted(set(key), key=lambda w: (counts.get(w, 0), w))[:INDEXED_WORDS]
        # The rarest word finds every place; the next one only has to agree with it.
        anchor = rarest[0]
        postings.append(F.struct(
            F.lit(anchor).alias("word"),
            F.lit(text.index(anchor, first)).alias("at"),
            F.lit(number).alias("notice"),
            F.lit(rarest[-1]).alias("second"),
            F.lit(text.index(rarest[-1], first)).alias("second_at"),
            F.lit(first).alias("key_at"),
            F.array(*map(F.lit, key)).alias("key"),
            F.array(*map(F.lit, text)).alias("text"),
            F.lit(notice.label).alias("label"),
            F.lit(notice.name).alias("name"),
        ))
    return F.array(*postings)


def license_places(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Where licence notices stand in each text.

    ``documents`` has doc_id and text; other columns are ignored. One row per
    document row: doc_id, n_words, and places, an array of (start, label,
    name, share) by start. ``start`` is the word where the notice begins
    (from 0), ``name`` tells a licence's name from a passage of its text, and
    ``share`` is the part of the notice's words standing in place. A null or
    empty text has no words and no places. Cost follows the length of the
    texts; nothing is shuffled but the counts of the notices' own words.
    """
    texts = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    key_words = sorted({w for n in notices for w in n.key.split()})
    counts = _document_counts(texts, key_words)
    anchors = {min(set(n.key.split()), key=lambda w: (counts.get(w, 0), w)) for n in notices}

    def proposed(i: Column) -> Column:
        here = F.get("words", i)
        return F.transform(
            F.filter("index", lambda e: (e["word"] == here)
                     & (F.get("words", i - e["at"] + e["second_at"]) == e["second"])),
            lambda e: F.struct((i - e["at"]).alias("start"), e.alias("notice")),
        )

    def in_place(place: Column) -> Column:
        n = place["notice"]
        key_start = place["start"] + n["key_at"]
        return (key_start >= 0) & (F.slice("words", F.greatest(key_start, F.lit(0)) + 1, F.size(n["key"])) == n["key"])

    def share(place: Column) -> Column:
        text = place["notice"]["text"]
        agreeing = F.filter(
            F.transform(text, lambda w, p: F.get("words", place["start"] + p) == w), lambda same: same
        )
        return F.size(agreeing) / F.size(text)

    return (
        texts
        .withColumn("anchored", F.filter(
            F.transform("words", lambda w, i: F.when(w.isin(*sorted(anchors)), i)), lambda i: i.isNotNull()
        ))
        .withColumn("index", F.when(F.size("anchored") > 0, _index(notices, counts)))
        .withColumn("found", F.filter(F.flatten(F.transform("anchored", proposed)), in_place))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.array_sort(F.transform("found", lambda p: F.struct(
                p["start"].cast("long").alias("start"), p["notice"]["label"].alias("label"),
                p["notice"]["name"].alias("name"), share(p).alias("share"),
            ))).alias("places"),
        )
    )
