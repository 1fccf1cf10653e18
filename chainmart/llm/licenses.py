"""Finding licence notices in texts by the words they share with known notices.

A notice is found where a stretch of text holds at least a given share of a template's
different words, however they are ordered, and among them all that tell its licence from others. To avoid comparing every stretch, a template's
words are ordered by the number of documents that have them: a stretch with enough of the
words must have one of the rarest few (the template's prefix), so only texts with such a
word, and in them only stretches around it, are counted out. All of it is column
expressions on the document's row, so nothing is shuffled but the word frequencies.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINMENT = 0.8
# A stretch may be longer than the template by this factor, for inserted words.
STRETCH = 1.25

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that are licence statements by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Words without which a notice is not one of that licence.
DECIDING = {
    "agpl": "affero",
    "apache-2.0": "apache",
    "cc-by-4.0": "attribution",
    "cc-by-nc-4.0": "nc",
    "cc-by-sa-4.0": "sa",
    "gpl-3.0": "general 3",
    "lgpl": "lesser",
    "mit": "mit",
    "mpl-2.0": "mozilla",
}

# Usual notices of licences, in lower case and without punctuation.
TEMPLATES = {
    "agpl": "gnu affero general public license",
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-4.0": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under cc by sa 4 0",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee",
    "lgpl": "gnu lesser general public license",
    "mit": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def _joined_words(text: Column) -> Column:
    """The words in lower case with single blanks between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS, " "))


def word_frequencies(docs: DataFrame, words: list[str], text_col: str = "text") -> dict[str, int]:
    """In how many documents each of the given words stands (at most a row for each word)."""
    found = docs.select(F.split(_joined_words(F.col(text_col)), " ").alias("words"))
    found = found.select(F.explode(F.array_intersect("words", _texts(words))).alias("word"))
    return {word: 0 for word in words} | {r.word: r["count"] for r in found.groupBy("word").count().collect()}


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _phrase_places(padded: Column, phrase: str) -> tuple[Column, Column, Column]:
    """(number of places, first word, last word) where the phrase's words stand together;
    ``padded`` has a blank before and after each word."""
    there = padded.contains(f" {phrase} ")
    count = F.when(there, F.regexp_count(padded, F.lit(f" {phrase}(?= )"))).otherwise(0).cast("long")
    first = _spaces(F.left(padded, F.locate(f" {phrase} ", padded) - 1))
    from_end = F.locate(f" {phrase[::-1]} ", F.reverse(padded))
    last = _spaces(F.left(padded, F.length(padded) - from_end + 1 - len(phrase) - 2))
    return count, F.when(there, first), F.when(there, last)


def _notices(words: Column, label: str, template: str, order: dict[str, int], containment: float) -> Column:
    """(label, first_word, last_word, score) of every stretch that is a notice like ``template``.

    Stretches begin with one of the template's words. Of those that overlap, the first gives the
    place, and the largest share of words that any of them holds the score.
    """
    own = sorted(set(template.split()), key=lambda w: (order[w], w))
    least = math.ceil(containment * len(own) - 1e-9)
    prefix, length = _texts(own[: len(own) - least + 1]), math.ceil(STRETCH * len(template.split()))
    deciding = [w for w in DECIDING.get(label, "").split() if w in own]
    starts = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.array_contains(_texts(own), F.get(words, i - 1)))
    near = F.filter(starts, lambda i: F.arrays_overlap(F.slice(words, i, length), prefix))

    def held(i: Column) -> Column:
        found = F.array_intersect(F.slice(words, i, length), _texts(own))
        decided = [F.array_contains(found, w) for w in deciding]
        return F.when(reduce(Column.__and__, decided, F.lit(True)), F.size(found)).otherwise(0)

    full = F.filter(F.transform(near, lambda i: F.struct(i.alias("at"), held(i).alias("held"))), lambda x: x["held"] >= least)
    blocks = F.aggregate(
        full,
        F.array().cast("array<struct<label:string,first_word:long,last_word:long,score:double>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (x["at"] <= F.get(done, F.size(done) - 1)["last_word"] + 1),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(_block(label, F.get(done, F.size(done) - 1)["first_word"], F.get(done, F.size(done) - 1)["last_word"],
                               F.greatest(F.get(done, F.size(done) - 1)["score"], x["held"] / len(own)))),
            ),
        ).otherwise(F.array_append(done, _block(label, x["at"] - 1, F.least(x["at"] + length - 2, F.size(words) - 1), x["held"] / len(own)))),
    )
    return F.when(F.arrays_overlap(words, prefix), blocks).otherwise(F.array())


def _block(label: str, first: Column, last: Column, score: Column) -> Column:
    return F.struct(
        F.lit(label).alias("label"), first.cast("long").alias("first_word"), last.cast("long").alias("last_word"), score.cast("double").alias("score")
    )


def license_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: dict[str, str] | None = None,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_base`` (places with one of PHRASES),
    ``first_word`` and ``last_word`` of those places, ``base_labels``, ``labels`` (those of
    notices too), ``score``, 1 for a phrase and else the largest share of a notice found, and
    ``notices``, each with its label, the first and last word of the stretch, and its score.

    A null text counts as empty; repeated rows get a row each.
    """
    templates = TEMPLATES if templates is None else templates
    vocabulary = sorted({w for t in templates.values() for w in t.split()})
    order = word_frequencies(docs, vocabulary, text_col)
    joined = docs.select(F.col(id_col).alias("id"), _joined_words(F.col(text_col)).alias("joined"))
    split = joined.select("id", F.concat(F.lit(" "), "joined", F.lit(" ")).alias("padded"), F.split("joined", " ").alias("words"))
    places = {label: _phrase_places(F.col("padded"), phrase) for phrase, label in PHRASES.items()}
    rare = set()
    for template in templates.values():
        own = sorted(set(template.split()), key=lambda w: (order[w], w))
        rare |= set(own[: len(own) - math.ceil(containment * len(own) - 1e-9) + 1])
    notices = F.flatten(F.array(*(_notices(F.col("words"), k, t, order, containment) for k, t in templates.items()))) if templates else None
    none = F.array().cast("array<struct<label:string,first_word:long,last_word:long,score:double>>")
    found = none if notices is None else F.when(F.arrays_overlap("words", _texts(sorted(rare))), notices).otherwise(none)
    measured = split.select(
        F.col("id"),
        F.when(F.col("padded") == "  ", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
        sum((count for count, _, _ in places.values()), F.lit(0).cast("long")).alias("n_base"),
        F.least(*(first for _, first, _ in places.values())).alias("first_word"),
        F.greatest(*(last for _, _, last in places.values())).alias("last_word"),
        F.array_compact(F.array(*(F.when(count > 0, F.lit(label)) for label, (count, _, _) in places.items()))).alias("base"),
        found.alias("notices"),
    )
    labels = F.array_sort(F.array_union("base", F.col("notices.label")))
    return measured.select(
        F.col("id").alias(id_col),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"),
        "notices",
    )
