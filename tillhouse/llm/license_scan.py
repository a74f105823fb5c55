"""Licence notices in texts, found through a positional index of rare words.

The words of the notices' key phrases are ranked by how few documents of the corpus hold
them.  Each place of a key phrase's rarest word aligns the notice with the text; there the
key phrase has to stand word for word, and it alone decides.  So every key phrase is found,
and the ranking changes the work but not the labels.  Built from DataFrame functions only;
each row is scanned in place, so nothing but word counts is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything that is neither an ASCII letter or digit nor beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a licence wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Notice:
    """A notice as it usually reads, and the part of it that must be there."""

    label: str
    text: str
    key: str


NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "licensed under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           "use copy modify and or distribute this software"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
           "under the terms of the gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
)


def text_words(text: Column) -> Column:
    """The words of a text in their own case: letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(text, NOT_WORD), "")


def ascii_lower(word: Column) -> Column:
    return F.translate(word, UPPER, LOWER)


def word_rarity(texts: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every word of the key phrases, over all rows of ``text``.

    The result has one entry per word of the keys of ``NOTICES``, so it is small for any corpus.
    """
    known = sorted({w for n in NOTICES for w in n.key.split()})
    held = F.array_intersect(F.transform(text_words(F.col("text")), F.lower), F.array(*map(F.lit, known)))
    # The NULL entry that every row adds counts the rows.
    counts = dict(
        texts.select(F.explode(F.array_append(held, F.lit(None))).alias("word")).groupBy("word").count().collect()
    )
    total = counts.get(None, 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) for w in known}


def _where_phrase(words: Column, starts: Column, phrase: str, offset: int = 0) -> Column:
    """Those ``starts`` at which ``phrase`` follows word for word, after ``offset`` words."""

    def follows(start: Column) -> Column:
        same = [ascii_lower(F.get(words, start + offset + i)) == w for i, w in enumerate(phrase.split())]
        return reduce(Column.__and__, same)

    return F.filter(starts, follows)


def _starts(hits: Column, word: str, offset: int) -> Column:
    """Where a phrase would start, for each hit of the word that it has at ``offset``."""
    return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - offset)


def _best_share(words: Column, starts: Column, text: str) -> Column:
    """The largest share of a notice's words that stand in their place, over all ``starts``."""

    def share(start: Column) -> Column:
        same = [F.when(ascii_lower(F.get(words, start + i)) == w, 1).otherwise(0) for i, w in enumerate(text.split())]
        return reduce(Column.__add__, same) / len(same)

    return F.array_max(F.transform(starts, share))


def _joined(labels: list[Column]) -> Column:
    return F.concat_ws(",", F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the licence phrases and notices of its text.

    Columns: id, ``n_words``, ``n_base`` (places of all ``PHRASES``), ``first_word`` and
    ``last_word`` (smallest and largest start among them, NULL if none), ``base_labels``,
    ``labels`` (with those of notices), ``score`` (1 with a phrase, else the largest share
    of a notice's words found in place, 0 without any).

    A NULL text counts as empty: no words, no labels.  Ids may be NULL or repeat.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rarity = word_rarity(rows)
    # Place of each key phrase in its notice, and place and text of its rarest word in the phrase.
    index = {
        notice: (notice.text.split(notice.key)[0].count(" "), *max(enumerate(notice.key.split()), key=lambda p: rarity[p[1]]))
        for notice in NOTICES
    }
    # A phrase is looked up by its last word, the rarest of each.
    anchors = {phrase: (len(phrase.split()) - 1, phrase.split()[-1]) for phrase in PHRASES}
    listed = sorted({w for *_, w in index.values()} | {w for _, w in anchors.values()})

    words = F.col("words")
    spotted = F.transform(
        words, lambda w, i: F.when(F.lower(w).isin(listed), F.struct(ascii_lower(w).alias("word"), i.alias("at")))
    )
    hits = F.col("hits")
    scanned = rows.select("id", text_words(F.col("text")).alias("words")).select(
        "id", "words", F.filter(spotted, lambda h: h.isNotNull()).alias("hits")
    )

    places = [
        _where_phrase(words, _starts(hits, word, offset), phrase).alias(f"p{i}")
        for i, (phrase, (offset, word)) in enumerate(anchors.items())
    ]
    shares = []
    for i, (notice, (key_at, offset, word)) in enumerate(index.items()):
        found = _where_phrase(words, _starts(hits, word, key_at + offset), notice.key, key_at)
        shares.append(_best_share(words, found, notice.text).alias(f"s{i}"))
    labelled = scanned.select("id", F.size("words").cast("long").alias("n_words"), *places, *shares)

    starts = F.concat(*[F.col(f"p{i}") for i in range(len(PHRASES))])
    base = [F.when(F.size(f"p{i}") > 0, F.lit(label)) for i, label in enumerate(PHRASES.values())]
    more = [F.when(F.col(f"s{i}").isNotNull(), F.lit(n.label)) for i, n in enumerate(NOTICES)]
    best = F.greatest(F.lit(0.0), *[F.col(f"s{i}") for i in range(len(NOTICES))])
    return labelled.select(
        F.col("id").alias(id_col),
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        _joined(base).alias("base_labels"),
        _joined(base + more).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(best).alias("score"),
    )
