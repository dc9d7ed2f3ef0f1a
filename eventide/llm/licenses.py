"""License notices in texts, by an exact set-similarity join of text blocks with notice templates.

A template is found in a block that holds at least a given share of its distinct words, in any order, so
rewrapped and slightly changed notices count. Words are ordered by how often the corpus has them, rarest
first. A block with enough of a template's words must hold one of its first few (prefix filter), must hold
enough of the template's vocabulary at all (length filter), and the words left after each match must suffice
(positional filter).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import with_text_columns

#: Phrases that name a license wherever they stand: phrase, label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices by which texts are put under a license: label, wording.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]

#: Share of a template's distinct words that a block must hold.
THRESHOLD = 0.9

#: A-Z to lower case; ASCII other than letters and digits to a space.
FOLDED = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case: letters, digits and everything beyond ASCII."""
    return text.encode().translate(FOLDED).split() if text else []


@dataclass(frozen=True)
class Template:
    """A notice ready for the join."""

    label: str
    #: Words in a row that a block must be able to hold whole.
    length: int
    #: Distinct words, rarest first.
    words: tuple[bytes, ...]
    #: How many of them a block must hold.
    needed: int


def word_frequencies(texts: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How many texts hold each word of the vocabulary. ``texts`` has one column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(vocabulary.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    rows = texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in rows.collect()}  # at most one row for each word of the templates


def order_templates(templates: list[tuple[str, str]], frequency: dict[bytes, int], threshold: float) -> list[Template]:
    """Templates with their words in the corpus's order, rarest first, ties by spelling."""
    ready = []
    for label, wording in templates:
        words = words_of(wording)
        distinct = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
        ready.append(Template(label, len(words), tuple(distinct), math.ceil(round(threshold * len(distinct), 9))))
    return ready


class BlockJoin:
    """Joins the blocks of one text after another with all templates.

    A template of w words is looked for in blocks of 2 w words that begin every w words, so wherever it
    stands, one block holds it whole."""

    def __init__(self, templates: list[Template]):
        self.templates = templates
        # Prefix filter: a block without any of these words lacks more words than the threshold allows.
        self.prefixes: dict[bytes, list[int]] = {}
        for number, t in enumerate(templates):
            for word in t.words[: len(t.words) - t.needed + 1]:
                self.prefixes.setdefault(word, []).append(number)

    def matches(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """Template number, first word of the block and share of the template found, for every block that
        reaches the template's threshold."""
        present = self.prefixes.keys() & set(words)
        if not present:
            return []
        candidates = set()
        for at, word in enumerate(words):
            if word in present:
                for number in self.prefixes[word]:
                    block = at // self.templates[number].length
                    candidates.update({(number, block), (number, max(block - 1, 0))})
        found = []
        for number, block in sorted(candidates):
            t = self.templates[number]
            held = set(words[block * t.length : (block + 2) * t.length])
            if len(held) < t.needed:
                continue
            common = 0
            for place, word in enumerate(t.words):
                common += word in held
                if common + len(t.words) - place - 1 < t.needed:
                    break
            else:
                found.append((number, block * t.length, common / len(t.words)))
        return found


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[str, int]]:
    """Label and first word of every place where a phrase's words stand in a row, in text order."""
    joined, places = b" %b " % b" ".join(words), []
    for phrase, label in phrases.items():
        wanted = b" %b " % phrase.encode()
        at = joined.find(wanted)
        while at >= 0:
            places.append((label, joined.count(b" ", 0, at)))
            at = joined.find(wanted, at + 1)
    return sorted(places, key=lambda p: p[::-1])


FOUND = "n_words bigint, places array<struct<label: string, word: bigint>>, notices array<struct<label: string, word: bigint, share: double>>"


def find_licenses(
    df: DataFrame,
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Find license phrases and notices in each whole text. Adds:

    * ``n_words``
    * ``places``: every place where a phrase stands: label and first word (from 0)
    * ``notices``: every block that holds ``threshold`` or more of a template's distinct words: label, first
      word of the block, and the share it holds

    Null and empty texts have no words, and empty arrays. Columns of the same names are replaced."""
    vocabulary = {word for _, wording in templates for word in words_of(wording)}
    ordered = order_templates(templates, word_frequencies(df.select(text_col), vocabulary), threshold)

    def make():
        join = BlockJoin(ordered)

        def compute(texts):
            words = [words_of(t) for t in texts]
            places = [[{"label": label, "word": at} for label, at in phrase_places(w, phrases)] for w in words]
            notices = [[{"label": ordered[n].label, "word": at, "share": share} for n, at, share in join.matches(w)] for w in words]
            place = pa.struct([("label", pa.string()), ("word", pa.int64())])
            notice = pa.struct([*place, ("share", pa.float64())])
            return [pa.array(map(len, words), pa.int64()), pa.array(places, pa.list_(place)), pa.array(notices, pa.list_(notice))]

        return compute

    return with_text_columns(df, text_col, FOUND, make)
