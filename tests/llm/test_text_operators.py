"""Operators that read whole texts, against plain single-process versions. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import unicodedata
import zlib
from collections import Counter

import pytest

from orderflow.llm.benchmark_leaks import drop_leaks, find_leaks
from orderflow.llm.language_model import score_texts
from orderflow.llm.languages import detect, fit_languages
from orderflow.llm.licenses import find_licenses
from orderflow.llm.quality import assess, keep_good

ENGLISH = "the river runs past the old mill and the children watch the water turn the wheel every morning"
GERMAN = "der fluss fliesst an der alten muehle vorbei und die kinder sehen jeden morgen dem wasserrad zu"
DOCS = [
    (1, ENGLISH, "en"), (1, ENGLISH, "en"), (2, GERMAN, "de"), (3, None, None), (4, "", "en"), (5, " 12 % \n", "de"),
    (None, "The Water turns\x0bthe wheel", "en"), (6, " ".join([ENGLISH] * 400), None), (7, "déjà vu \U0001f600 mill mill", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    # An unrelated column with a name that the operators use themselves.
    return spark.createDataFrame([(*row, "x") for row in DOCS], "doc_id long, text string, lang string, score string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_languages(spark, docs, nothing):
    train = spark.createDataFrame([(f"{ENGLISH} {i}", "en") for i in range(20)] + [(f"{GERMAN} {i}", "de") for i in range(20)],
                                  "text string, lang string")
    models = fit_languages(train)
    found = {r.doc_id: r for r in detect(docs, models, "doc_id").collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5, 6, None)] == ["en", "de", "und", "und", "und", "en", "en"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[1].accepted and not found[3].accepted
    assert fit_languages(nothing) is None
    assert {r.lang_pred for r in detect(docs, None, "doc_id").collect()} == {"und"}
    assert detect(nothing, models, "doc_id").count() == 0


def test_language_model_matches_plain_counts(spark, docs, nothing):
    learn = docs.selectExpr("doc_id", "text", "coalesce(doc_id, 0) % 3 != 1 as learn")
    tokens = lambda text: (text or "").encode().lower().split() + ["end"]
    counts = Counter(t for i, text, _ in DOCS if (i or 0) % 3 != 1 for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    base = lambda text: sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens(text))
    rows = score_texts(learn).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == sorted(
        (i or 0, len(tokens(t)), sum(x in counts for x in tokens(t)), total, round(base(t), 6)) for i, t, _ in DOCS)
    assert all(-1e5 < r.score < 0 for r in rows)
    assert score_texts(nothing.selectExpr("doc_id", "text", "true as learn")).count() == 0


def test_model_predicts_text_it_has_not_seen_better_than_single_words(spark):
    rows = [(i, " ".join(ENGLISH.split()[(i + k) % 18] for k in range(12)), i % 5 != 0) for i in range(100)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"))
    sums = scored.filter("doc_id % 5 = 0").selectExpr("sum(score)", "sum(base_score)").first()
    assert sums[0] > 0.6 * sums[1]


def test_leaks(spark, docs, nothing):
    question = "Which animal guards the northern gate of the hidden city? The silver heron guards it at night."
    items = spark.createDataFrame([(1, question), (2, "short one"), (3, None), (None, "a b"), (4, "")], "item_id long, text string")
    filler = " ".join(f"word{i}" for i in range(500))
    rows = [(10, f"{filler} {question} {filler}", None, "x"), (11, question.upper(), None, "x"),
            (12, "Which animal guards the gate? Nobody knows.", None, "x"), (13, f"{filler} short one", None, "x")]
    some = docs.union(spark.createDataFrame(rows, docs.schema))
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(some, items).collect()) == [(10, 1), (11, 1), (13, 2)]
    kept = drop_leaks(some, items)
    assert kept.columns == docs.columns and kept.count() == len(DOCS) + 1
    assert find_leaks(nothing, items).count() == find_leaks(docs, items.limit(0)).count() == 0


def test_a_long_item_does_not_widen_the_search_for_short_ones(spark, docs):
    question = "Which animal guards the northern gate of the hidden city? The silver heron guards it at night."
    long = " ".join(f"entry{i}" for i in range(5000))
    items = spark.createDataFrame([(1, question), (2, long)], "item_id long, text string")
    filler = " ".join(f"word{i}" for i in range(300))
    scattered = f" {filler} ".join(["Which animal guards the northern", "gate of the hidden city", "The silver heron guards it at night"])
    some = spark.createDataFrame([(1, scattered, None, "x"), (2, f"{filler} {question}", None, "x"), (3, f"{filler} {long}", None, "x")], docs.schema)
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(some, items).collect()) == [(2, 1), (3, 2)]


def test_licenses(spark, nothing):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files, to deal in the Software without restriction")
    texts = ["Released under the MIT License. mit license", notice, "a permit license", None, "", "GNU General-Public Licenseé general public license",
             "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: sorted((p.label, p.start, p.name) for p in r.places) for r in find_licenses(docs).collect()}
    assert found == {0: [("mit", 3, True), ("mit", 5, True)], 1: [("mit", 0, False)], 2: [], 3: [], 4: [],
                     5: [("gpl", 4, True)], 6: [("cc-by-nc", 0, False)]}
    assert find_licenses(nothing).count() == 0


def test_standard_license_notices(spark):
    mit = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation '
           'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy')
    apache = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
              'License. You may obtain a copy of the License at')
    texts = [mit, f"Copyright 2020 A. Author {apache}", mit.replace("any person", "any person or company"), mit.replace("without restriction", "")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(p.label, p.start, p.share == 1) for p in r.places if not p.name] for r in find_licenses(docs).collect()}
    assert found == {0: [("mit", 0, True)], 1: [("apache", 4, True)], 2: [("mit", 0, True)], 3: []}


def test_other_license_notices_and_source_headers(spark):
    texts = {
        "agpl": "modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
               "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "apache": "// Copyright 2020\n// SPDX-License-Identifier: Apache-2.0\npackage main",
        "lgpl": "/* SPDX-License-Identifier: LGPL-2.1-or-later */",
        "": "The license identifier of SPDX is a short name. Any license, MIT or not, has one.",
    }
    texts["agpl"] = "This program is free software: you can redistribute it and/or " + texts["agpl"]
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {r.doc_id: {p.label for p in r.places if not p.name} for r in find_licenses(docs).collect()}
    assert found == {i: {label} - {""} for i, label in enumerate(texts)}


def test_quality_measures_match_a_plain_count(spark, docs, nothing):
    repeated = "a b c a b c a b\nx y\nx y\n \n \n#$ <b> c a"
    some = docs.union(spark.createDataFrame([(20, repeated, None, "x"), (21, "SPAM!! $$$ " * 60, None, "x")], docs.schema))

    def plain(text):
        words = [w for w in re.split(r"[ \t-\r]+", text or "") if w]
        windows: dict = {}
        for i in range(len(words) - 2):
            windows.setdefault(tuple(words[i:i + 3]), []).append(i)
        lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len({i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}))

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in assess(some).collect()}
    assert got == {r.doc_id: plain(r.text) for r in some.collect()}
    good = " ".join(f"{a} {b}" for a, b in zip(ENGLISH.split() * 4, GERMAN.split() * 4 + ["so"] * 9))
    rows = spark.createDataFrame([(i, f"{i} {good}", None, "x") for i in range(9)] + [(21, "SPAM!! $$$ " * 60, None, "x")], docs.schema)
    assert {r.doc_id for r in keep_good(rows).collect()} == set(range(9))
    assert keep_good(nothing).columns == docs.columns and assess(nothing).count() == 0


def test_clean_text_with_vowel_signs_or_separate_accents_is_kept(spark, docs):
    hindi = "नदी पुरानी चक्की के पास बहती है और बच्चे हर सुबह पानी को पहिया घुमाते हुए देखते हैं फिर स्कूल जाते हैं".split()
    french = unicodedata.normalize("NFD", "élève vélo été forêt là déjà bientôt fenêtre rivière thé château où très près père mère frère").split()
    texts = [" ".join(random.Random(i).choices(words, k=60)) for i, words in enumerate((hindi, french))]
    rows = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], docs.schema)
    assert keep_good(rows).count() == 2


def test_parts_follow_the_id_alone(spark):
    from orderflow.llm.text import part_of
    from pyspark.sql import functions as F

    rows = spark.range(50).select("id", part_of(F.col("id")).alias("part")).collect()
    assert [r.part for r in rows] == [zlib.crc32(str(r.id).encode()) % 5 for r in rows]
