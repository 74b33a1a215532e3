"""Licence detection through a positional index of each notice's rarest words.

A notice is known by its key phrase, which must stand word for word; the rest of
its words may be edited or missing. It is looked up by the words of that phrase
with the highest inverse document frequency in the corpus at hand: where they
stand in a text as far apart as they do in the notice, they agree on where it
would start, and the whole phrase is tested there. Nothing is joined or
shuffled: a text is split once, and all further work follows the number of rare
words that it holds.

Defined results: a null text counts as empty, without words, places or labels;
repeated rows get equal results; an empty table gives an empty result; other
columns of the input play no part.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read_corpus
from loanlytics.llm.words import alphanumeric_words, positions


class Notice(NamedTuple):
    """A licence's wording; ``key`` is the part of it that must stand word for word."""

    label: str
    text: str
    key: str


# Names of licences: the whole name is the key phrase.
NAMES = (
    Notice("mit", "mit license", "mit license"),
    Notice("apache", "apache license", "apache license"),
    Notice("gpl", "general public license", "general public license"),
)

# Opening words of common grants, in lower case and without punctuation.
GRANTS = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
           "and associated documentation files", "free of charge to any person obtaining a copy"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation",
           "it under the terms of the gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
           "lesser general public license"),
    Notice("agpl", "under the terms of the gnu affero general public license as published by the free software foundation",
           "affero general public license"),
    Notice("zlib", "this software is provided as is without any express or implied warranty in no event will the authors "
           "be held liable for any damages arising from the use of this software",
           "in no event will the authors be held liable for any damages"),
    Notice("apache", "you may not use this file except in compliance with the license",
           "except in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "source and binary forms with or without modification"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           "for any purpose with or without fee"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license",
           "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "unencumbered software released into the public domain"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)

# Rare words that must agree on a notice's place.
RARE_WORDS = 2


def _vocabulary(notices: tuple[Notice, ...]) -> list[str]:
    return sorted({word for notice in notices for word in notice.text.split()})


def document_frequencies(words: DataFrame, notices: tuple[Notice, ...], column: str) -> dict[str, int]:
    """In how many texts each word of the notices occurs; as many rows as the notices have words."""
    vocabulary = F.array(*map(F.lit, _vocabulary(notices)))
    found = words.select(F.explode(F.array_intersect(column, vocabulary)).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return {word: counts.get(word, 0) for word in _vocabulary(notices)}


def rare_words(notice: Notice, frequency: dict[str, int]) -> list[tuple[str, int]]:
    """(word, position in the notice) of the rarest words of its key phrase, of those that the phrase has once."""
    key, offset = notice.key.split(), key_offset(notice)
    once = [(word, offset + at) for at, word in enumerate(key) if key.count(word) == 1]
    return sorted(once, key=lambda x: (frequency[x[0]], x[1]))[:RARE_WORDS]


def key_offset(notice: Notice) -> int:
    """Where in the notice its key phrase starts."""
    text, key = notice.text.split(), notice.key.split()
    return next(i for i in range(len(text)) if text[i:i + len(key)] == key)


def _starts(notice: Notice, rare: list[tuple[str, int]], words: Column, hits: Column) -> Column:
    """Where the notice starts in a text: its rare words agree, its key phrase is there."""
    def starts(word: str, at: int) -> Column:
        return F.transform(F.filter(hits, lambda i: F.get(words, i) == word), lambda i: i - at)

    agreed = starts(*rare[0])
    for word, at in rare[1:]:
        agreed = F.array_intersect(agreed, starts(word, at))
    key, offset = notice.key.split(), key_offset(notice)

    def has_key(start: Column) -> Column:
        test = F.lit(True)
        for k, word in enumerate(key):
            test = test & (F.get(words, start + offset + k) == word)
        return test

    return F.filter(agreed, has_key)


def license_places(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NAMES + GRANTS) -> DataFrame:
    """``docs`` with the column ``license``: struct(n_words, places).

    ``places`` has a struct for each notice, in order: its label, the places
    (word numbers from 0) where it starts, and the greatest share of its words
    that stand in order at one of them.
    """
    frequency = document_frequencies(docs.select(alphanumeric_words(docs[text]).alias("words")), notices, "words")
    rare = {notice: rare_words(notice, frequency) for notice in notices}
    indexed = sorted({word for chosen in rare.values() for word, _ in chosen})

    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    split = docs.select(row, alphanumeric_words(docs[text]).alias("words"))
    hits = split.select("row", "words", F.filter(
        positions(F.size("words")), lambda i: F.get("words", i).isin(indexed)).alias("hits"))
    words = F.col("words")
    starts = hits.select("row", "words", F.when(F.size("hits") > 0, F.array(*[
        F.struct(F.lit(n.label).alias("label"), _starts(n, rare[n], words, F.col("hits")).alias("starts"),
                 F.array(*map(F.lit, n.text.split())).alias("text"))
        for n in notices])).alias("found"))

    def share(place: Column) -> Column:
        """Of a notice's words, the part that is in place where most of them are."""
        return F.array_max(F.transform(place["starts"], lambda s: F.size(F.filter(
            positions(F.size(place["text"])),
            lambda k: F.get(words, s + k) == F.get(place["text"], k))) / F.size(place["text"])))

    places = F.transform("found", lambda p: F.struct(p["label"].alias("label"), p["starts"].alias("starts"),
                                                     share(p).alias("share")))
    return starts.select("row.*", F.struct(F.size("words").cast("bigint").alias("n_words"),
                                           places.alias("places")).alias("license"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are of the
    places of licence names; ``labels`` adds those of the grants. ``score`` is
    the greatest share of a found notice's words that are in place.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = license_places(docs).select("doc_id", "license.*")
    named = found.select(
        "doc_id", "n_words",
        F.coalesce(F.filter("places", lambda p: F.size(p["starts"]) > 0),
                   F.array().cast(found.schema["places"].dataType)).alias("all"),
        F.coalesce(F.flatten(F.transform(F.slice("places", 1, len(NAMES)), lambda p: p["starts"])),
                   F.array().cast("array<int>")).alias("named"),
        F.filter(F.slice("places", 1, len(NAMES)), lambda p: F.size(p["starts"]) > 0).alias("names"))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return named.select(
        "doc_id", "n_words", F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named").cast("bigint").alias("first_word"),
        F.array_max("named").cast("bigint").alias("last_word"),
        F.coalesce(labels("names"), F.lit("")).alias("base_labels"), labels("all").alias("labels"),
        F.coalesce(F.array_max(F.transform("all", lambda p: p["share"])), F.lit(0.0)).alias("score"))
