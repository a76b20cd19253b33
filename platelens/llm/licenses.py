"""Find license notices: an exact containment join between text blocks and notice templates.

A block (by default a line) matches a template when it holds at least
``threshold`` of the template's distinct words. The join is exact and compares
few pairs: words are ordered from rare to frequent over the whole corpus, and a
block can only reach the threshold if it holds one of the template's first
``n - ceil(threshold * n) + 1`` words in that order (prefix filter), has enough
words at all (length filter), and if the words after the first shared one
suffice (positional filter).

Notices are often wrapped, so that no line holds enough of one. In paragraphs of several
lines, runs of words about as long as the template are therefore judged too, across lines.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.llm.text import map_texts

#: Phrases whose words, standing together, name a license by themselves.
PHRASES = {
    "apache license": "apache",
    "cc by": "cc-by",
    "gnu general public license": "gpl",
    "mit license": "mit",
}

class Notice(NamedTuple):
    """A license's label and a sentence of its notice, with words that must stand there or must not."""
    label: str
    text: str
    needed: str = ""
    foreign: str = ""


#: Opening sentences of common license notices.
TEMPLATES = (
    Notice("agpl", "GNU Affero General Public License as published by the Free Software Foundation", "affero"),
    Notice("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    Notice("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
                  " that the following conditions are met"),
    Notice("bsd", "Released under the BSD License", "bsd"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
           "commons attribution", "sharealike noncommercial noderivatives noderivs"),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
           "commons sharealike", "noncommercial"),
    Notice("epl", "made available under the terms of the Eclipse Public License", "eclipse"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                  " General Public License as published by the Free Software Foundation", "gnu", "lesser library affero"),
    Notice("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu", "lesser library affero"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
                  " is hereby granted"),
    Notice("lgpl", "GNU Lesser General Public License as published by the Free Software Foundation", "lesser"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                  " associated documentation files, to deal in the Software without restriction"),
    Notice("mit", "Released under the MIT License", "mit"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered"),
)

#: ASCII characters other than digits and lower-case letters separate words; the new line also ends a block.
_SPACED = bytes(b if b >= 128 or chr(b).isdigit() or "a" <= chr(b) <= "z" or b == 10 else 32 for b in range(256))


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]  # distinct, from rare to frequent
    needed: int               # so many of them make a match
    length: int               # words in a run of text that can hold the notice
    marks: frozenset[bytes]   # these must be among them
    foreign: frozenset[bytes]  # and these must not stand there


def spaced(text: str | None) -> bytes:
    """The text in ASCII lower case, with blanks for all that separates words (new lines stay)."""
    return (text or "").encode("utf-8", "replace").lower().translate(_SPACED)


def word_frequencies(docs: DataFrame, text_col: str, words: frozenset[bytes]) -> dict[bytes, int]:
    """In how many texts each of ``words`` occurs, over all rows."""
    def prepare():
        return lambda texts: [[[w.decode() for w in words.intersection(spaced(t).split())] for t in texts]]

    found = map_texts(docs, text_col, {"word": "array<string>"}, prepare, keep=[])
    rows = found.select(F.explode("word").alias("word")).groupBy("word").count().collect()  # a row per template word
    return {r["word"].encode(): r["count"] for r in rows}


def order_templates(templates: Sequence[Notice], frequency: dict[bytes, int],
                    threshold: float) -> list[Template]:
    """Templates with their distinct words in the corpus order, rare words first."""
    out = []
    for label, text, marks, foreign in templates:
        standing = spaced(text).split()
        words = sorted(set(standing), key=lambda w: (frequency.get(w, 0), w))
        if words:
            out.append(Template(label, tuple(words), max(1, math.ceil(threshold * len(words) - 1e-9)),
                                math.ceil(len(standing) / max(threshold, 0.5)),
                                frozenset(spaced(marks).split()), frozenset(spaced(foreign).split())))
    return out


def matches(block: frozenset[bytes] | set[bytes], templates: Sequence[Template]) -> list[tuple[str, float]]:
    """Label and containment of each template that the block matches."""
    found = []
    for label, words, needed, _, marks, foreign in templates:
        if len(block) < needed or not marks <= block or not foreign.isdisjoint(block):
            continue
        n = len(words)
        first = next((i for i in range(n - needed + 1) if words[i] in block), None)
        if first is None or n - first < needed:
            continue
        shared = sum(w in block for w in words[first:])
        if shared >= needed:
            found.append((label, shared / n))
    return found


def wrapped_matches(paragraph: Sequence[bytes], templates: Sequence[Template]) -> list[tuple[str, float]]:
    """Label and containment of each template that a run of the paragraph's words matches."""
    found, distinct = [], set(paragraph)
    for template in templates:
        if not matches(distinct - template.foreign, [template]):
            continue
        wanted, held, counts, best = template.foreign.union(template.words), deque(), Counter(), 0
        for i, word in enumerate(paragraph):
            if word in wanted:
                held.append((i, word))
                counts[word] += 1
                while held[0][0] <= i - template.length:
                    _, gone = held.popleft()
                    counts[gone] -= 1
                    if not counts[gone]:
                        del counts[gone]
                if len(counts) > best and template.marks <= counts.keys() and template.foreign.isdisjoint(counts):
                    best = len(counts)
        if best >= template.needed:
            found.append((template.label, best / len(template.words)))
    return found


def phrase_places(words: bytes, phrase: bytes) -> list[int]:
    """Word positions at which ``phrase`` starts, in words that single blanks enclose."""
    places, at, seen, count = [], words.find(phrase), 0, 0
    while at >= 0:
        count += words.count(b" ", seen, at)
        seen = at
        places.append(count)
        at = words.find(phrase, at + 1)
    return places


def scan_licenses(docs: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None,
                  templates: Sequence[Notice] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  threshold: float = 0.8, separator: str = "\n") -> DataFrame:
    """Label each text with the licenses it names or quotes.

    Appends to the ``keep`` columns: ``n_words``; ``n_phrases``, the places where a
    phrase of ``phrases`` stands; ``first_word`` and ``last_word``, the first and last
    of these (in words from 0, null without any); ``phrase_labels`` and ``labels``,
    distinct and sorted, the second with the labels of matching templates; and
    ``score``, 1 for a phrase, else the best containment of a template, else 0.

    ``separator`` is the pattern between blocks. Notices that are wrapped over several lines
    of a paragraph are found whatever it is; blank lines end a paragraph. A null text counts as empty; repeated rows give repeated rows;
    an empty table gives none. ``templates`` is configuration and travels with the tasks.
    """
    vocabulary = frozenset(w for notice in templates for w in spaced(notice.text).split())
    ordered = order_templates(templates, word_frequencies(docs, text_col, vocabulary), threshold)
    prefixes = frozenset(w for t in ordered for w in t.words[:len(t.words) - t.needed + 1])
    sought = [(b" " + b" ".join(spaced(p).split()) + b" ", label) for p, label in phrases.items()]

    def prepare():
        cut = re.compile(separator.encode()).split
        paragraphs = re.compile(rb"\n *\n").split

        def one(text: str | None) -> tuple:
            plain = spaced(text)
            words = plain.split()
            known = prefixes.intersection(words)
            places: list[int] = []
            named: set[str] = set()
            joined = b" " + b" ".join(words) + b" "
            for phrase, label in sought:
                if phrase in joined:
                    places += phrase_places(joined, phrase)
                    named.add(label)
            quoted: list[tuple[str, float]] = []
            if known:
                for block in cut(plain):
                    block_words = set(block.split())
                    if not known.isdisjoint(block_words):
                        quoted += matches(block_words, ordered)
                for paragraph in paragraphs(plain):
                    if b"\n" in paragraph.strip() and not known.isdisjoint(run := paragraph.split()):
                        quoted += wrapped_matches(run, ordered)
            labels = named | {label for label, _ in quoted}
            score = 1.0 if places else max((s for _, s in quoted), default=0.0)
            return (len(words), len(places), min(places, default=None), max(places, default=None),
                    sorted(named), sorted(labels), score)

        return lambda texts: list(zip(*map(one, texts)))

    return map_texts(docs, text_col, {
        "n_words": "bigint", "n_phrases": "bigint", "first_word": "bigint", "last_word": "bigint",
        "phrase_labels": "array<string>", "labels": "array<string>", "score": "double"}, prepare, keep)
