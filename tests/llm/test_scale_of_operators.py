"""Operators on inputs that grow in one direction: template pages, parts of a test set, clashing names. All rows are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderflow.llm import near_duplicates as duplicates
from orderflow.llm.benchmark_leaks import Match, drop_leaks, leak_finders
from orderflow.llm.near_duplicates import Similarity, near_duplicates
from orderflow.llm.privacy import sanitise
from orderflow.llm.quality import measures, votes


def test_pages_of_one_template_are_not_all_paired(spark, monkeypatch):
    rnd = random.Random(2)
    frame = [f"w{i}" for i in range(300)]
    pages = []
    for i in range(400):
        words = list(frame)
        for place in range(15, 300, 36):
            words[place] = f"v{rnd.randrange(10 ** 9)}"
        pages.append(" ".join(words))
    pages += [pages[5].replace("w100", "other"), pages[9] + " more"]
    met = []
    places = duplicates._fitting_places

    def fitting_places(rare, how):
        fitting = places(rare, how)
        other = rare.select("shingle", F.col("size").alias("other_size"), F.col("place").alias("other_place"))
        met.append((rare.count(), rare.join(fitting, ["shingle", "size", "place"]).join(other, ["shingle", "other_size", "other_place"]).count()))
        return fitting

    monkeypatch.setattr(duplicates, "_fitting_places", fitting_places)
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string"),
                                                                Similarity(shingle_words=5)).collect()}
    assert {i: c for i, c in found.items() if i != c} == {400: 5, 401: 9}
    # Every page has the frame's words, but hardly any two are paired for them.
    assert met[0][0] > 10 * len(pages) and met[0][1] < len(pages)


def test_leaks_do_not_depend_on_the_parts_of_the_test_set(spark):
    rnd = random.Random(8)
    vocabulary = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("ado", "ine", "ulo", "esk", "orin")]
    items = [(i, " ".join(rnd.choice(vocabulary) for _ in range(12)) + "? " + rnd.choice(vocabulary)) for i in range(60)]
    docs = [(i, " ".join(rnd.choice(vocabulary) for _ in range(40)) + " " + text + " and so on", "x") for i, text in items[::2]] + [(500, "clean text", "x")]
    items, docs = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string, leak string")
    results = []
    for part_items in (50_000, 20):
        finders = leak_finders(items, Match(), part_items)
        found = [docs.select("doc_id", F.explode(find("text")).alias("found")).select("doc_id", "found.item_id", "found.score") for find in finders]
        results.append(sorted((r.doc_id, r.item_id, round(r.score, 9)) for part in found for r in part.collect()))
    assert results[0] == results[1] and {(a, b) for a, b, _ in results[0]} >= {(i, i) for i in range(0, 60, 2)}
    assert [r.doc_id for r in drop_leaks(docs, items).collect()] == [500]


def test_sanitising_keeps_columns_of_any_name(spark):
    names = ["spans", "base", "private", "revealed", "others", "term", "a.b", "none"]
    docs = spark.createDataFrame([(1, "write to jo@home.net", *names)], ["doc_id", "text", *names])
    assert sanitise(docs).collect() == [(1, "write to <email>", *names)] and sanitise(docs).columns == docs.columns


def test_poor_vocabulary_counts_at_any_length(spark):
    texts = [" ".join(f"word{chr(97 + i % 7)}{chr(97 + i // 7 % kinds)}" for i in range(size)) for size, kinds in ((1500, 3), (30_000, 3), (1500, 26))]
    texts.append(" ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}" for i in range(30_000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("m", measures(F.col("text")))
    vote = {r.doc_id: r.v for r in docs.select("doc_id", votes(F.col("m"))["vocabulary"].alias("v")).collect()}
    assert vote[0] == vote[1] != vote[3] and vote[0] < 0
