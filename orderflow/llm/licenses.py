"""License notices in texts, found through a positional index of their rarest words.

Each notice template is listed under its words that fewest texts have. Where such
a word occurs in a text, the index tells where each notice would have to start;
starts on which a template's rare words agree are candidates. A candidate
counts when its mandatory key phrases stand there, at most a few words off their
place, and enough words match in order.
The names of licenses are templates too, of which every word must match.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tables import read
from orderflow.llm.text import plain_words

# License names: phrase and label.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Notice:
    """A notice's label, its words in order, and phrases without which it is not that license."""

    label: str
    text: str
    keys: tuple[str, ...]


NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction",
           ("free of charge", "without restriction")),
    Notice("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                     "with the license",
           ("apache license", "except in compliance")),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation", ("gnu general public license",)),
    Notice("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu "
                   "lesser general public license as published by the free software foundation",
           ("gnu lesser general public license",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met", ("source and binary forms",)),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", ("mozilla public license",)),
    Notice("cc-by", "licensed under cc by 4 0", ("cc by 4 0",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ("commons attribution 4",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("public domain",)),
    Notice("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                   "affero general public license as published by the free software foundation",
           ("gnu affero general public license",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
           ("with or without fee",)),
    Notice("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
                    "software and accompanying documentation covered by this license", ("person or organization",)),
    Notice("boost", "distributed under the boost software license version 1 0", ("boost software license",)),
    Notice("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications "
                   "and to alter it and redistribute it freely", ("alter it and redistribute it freely",)),
    Notice("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license",
           ("eclipse public license",)),
]
# What follows "SPDX-License-Identifier:" in a source file's header, and the label.
IDENTIFIERS = {
    "mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "bsd": "bsd", "mpl": "mpl", "isc": "isc",
    "bsl": "boost", "zlib": "zlib", "epl": "epl", "unlicense": "unlicense", "cc by 4": "cc-by", "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
}
NOTICES += [Notice(label, f"spdx license identifier {name}", (f"license identifier {name}",)) for name, label in IDENTIFIERS.items()]


@dataclass(frozen=True)
class Template:
    label: str
    words: list[bytes]
    keys: list[tuple[int, list[bytes]]]
    name: bool


def _templates() -> list[Template]:
    names = [Template(label, phrase.encode().split(), [], True) for phrase, label in NAMES.items()]

    def notice(n: Notice) -> Template:
        words = n.text.encode().split()
        keys = [key.encode().split() for key in n.keys]
        at = lambda key: next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        return Template(n.label, words, [(at(key), key) for key in keys], False)

    return names + [notice(n) for n in NOTICES]


def _in_order(a: list[bytes], b: list[bytes]) -> int:
    """The most words that ``a`` and ``b`` have in common in the same order."""
    row = [0] * (len(b) + 1)
    for x in a:
        corner = 0
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], corner + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


class RareWordIndex:
    """Templates listed by their rarest words: for each word, the templates and the word's place in them.

    ``texts_with`` tells how many of ``texts`` have each word. A name needs its rarest
    word, a notice ``agree`` of its ``rare`` rarest ones in the right places. Words left
    out or put in may move parts of a notice by up to ``shift`` words.
    """

    def __init__(self, texts: int, texts_with: dict[bytes, int], rare: int = 4, agree: int = 2, matching: float = 0.7,
                 shift: int = 3) -> None:
        self.agree, self.matching, self.shift, self.templates = agree, matching, shift, _templates()
        self.rarity = {w: log((texts + 1) / (texts_with.get(w, 0) + 0.5)) for t in self.templates for w in t.words}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, template in enumerate(self.templates):
            places = sorted(range(len(template.words)), key=lambda i: -self.rarity[template.words[i]])
            for place in places[:1 if template.name else rare]:
                self.postings[template.words[place]].append((number, place))

    def find(self, words: list[bytes]) -> list[tuple[int, Template, float]]:
        """Start, template and share of matching words of every license name and notice in a text."""
        votes = Counter((number, at - place) for at, word in enumerate(words) if word in self.postings
                        for number, place in self.postings[word])
        found = []
        for number, start in votes:
            template = self.templates[number]
            shifts = range(1) if template.name else range(-self.shift, self.shift + 1)
            if sum(votes[number, start + k] for k in shifts) < (1 if template.name else self.agree):
                continue
            # Behind moved words a vote misses the start by as much; the first word tells it.
            start = next((start + k for k in sorted(shifts, key=abs) if start + k >= 0 and words[start + k:start + k + 1] == template.words[:1]), start)
            if start < 0:
                continue
            if all(any(words[max(0, at + k):at + k + len(key)] == key for k in shifts)
                   for at, key in ((start + at, key) for at, key in template.keys)):
                size = len(template.words)
                in_place = sum(a == b for a, b in zip(template.words, words[start:start + size]))
                same = in_place if template.name or in_place == size else _in_order(template.words, words[start:start + size + self.shift])
                if same >= size * (1 if template.name else self.matching):
                    found.append((-in_place, start, number, same / size))
        # Parts of one notice may still tell different starts; the one with most words in place counts.
        best: dict[tuple[int, int], float] = {}
        for _, start, number, share in sorted(found):
            if self.templates[number].name or not any((number, start + k) in best for k in range(-self.shift, self.shift + 1)):
                best[number, start] = share
        return [(start, self.templates[number], share) for (number, start), share in best.items()]


def rare_word_index(docs: DataFrame) -> RareWordIndex:
    """An index of all templates, with word rarities counted over every ``text`` of ``docs``."""
    vocabulary = {w for t in _templates() for w in t.words}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(w for text in batch["text"] for w in vocabulary.intersection(plain_words(text)))
            yield pd.DataFrame({"word": ["", *(w.decode() for w in found)], "n": [len(batch), *found.values()]})

    # At most one row per word of the templates; the empty word counts the texts.
    counts = dict(map(tuple, docs.select("text").mapInPandas(count, "word string, n bigint")
                      .groupBy("word").agg(F.sum("n")).collect()))
    return RareWordIndex(counts.pop("", 0), {w.encode(): n for w, n in counts.items()})


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places`` for each row of ``docs`` (``doc_id``, ``text``).

    ``places`` lists each license name or notice with ``label``, ``start`` (in words,
    from 0), ``share`` of matching words, and whether it is a ``name``. NULL and empty
    texts have no words and no places.
    """
    index = docs.sparkSession.sparkContext.broadcast(rare_word_index(docs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, places = [], []
            for text in batch["text"]:
                words = plain_words(text)
                sizes.append(len(words))
                places.append([{"label": t.label, "start": start, "share": share, "name": t.name}
                               for start, t, share in index.value.find(words)])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": sizes, "places": places})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_words bigint, places array<struct<label:string,start:bigint,share:double,name:boolean>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses of every stored document: names found, all labels, and the best match (0 to 1)."""
    names = F.filter("places", lambda p: p["name"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(names, lambda p: p["start"])
    return find_licenses(read(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(names).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
