"""Operators that compare, sanitise, format, mix and filter rows. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from urllib.parse import urljoin

from pyspark.sql import functions as F

from orderflow.llm.chat import digest, format_chats, records_of_turns
from orderflow.llm.components import connected_components
from orderflow.llm.mixture import Plan, placed_documents, with_positions
from orderflow.llm.near_duplicates import Similarity, drop_near_duplicates, near_duplicates
from orderflow.llm.privacy import sanitise, sanitised_spans, span_digest
from orderflow.llm.urls import RULES, judge, page_links, standard_address

DOCS = "doc_id long, text string, source string, content string"


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(5)
    base = [" ".join(rnd.choice("abcdefghij") + rnd.choice("klmnop") for _ in range(60)) for _ in range(6)]
    texts = [None, "", "  ", "One two", "one TWO", *base]
    # One text has many different near copies, some changed too much to be linked.
    for text in base * 6 + base[:1] * 80:
        words = text.split()
        for _ in range(rnd.choice([0, 1, 1, 2, 4])):
            words[rnd.randrange(60)] = rnd.choice(["zz", "zy", "zx"])
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)] + [(None, base[0], None, "x")], DOCS)

    def runs(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, group = [runs(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r for r in near_duplicates(docs, Similarity(shingle_words=4)).collect()}
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]
    kept = drop_near_duplicates(docs, Similarity(shingle_words=4))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*group, None}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_and_copies_without_an_id_are_dropped(spark):
    rows = [(1, "one text", None, "x"), (1, "one text", None, "x"), (None, "other words", None, "x"), (None, "other words", None, "x"), (None, "third", None, "x")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "other words"), (0, "third"), (1, "one text")]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(1000, 999), (1000, 1000), (5, None), (2000, 2000)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 301)}, 999: 999, 1000: 999, 2000: 2000}


def test_personal_data(spark):
    texts = ["mail é a.b@ex-ample.co.uk, x@y z@@w.de _q@r.st", "10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
             "call +49 (0)30 123456 or +1 2", None, "", "nothing here"]
    texts += [f"{word} Zorblat wrote from jo@home.net {word}" for word in ("red", "green", "blue", "white")] + [f"plain {i} words" for i in range(150)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(x) <= 255 for x in value.split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    expected = {i: {k: [m.span() for m in re.finditer(p, t or "") if valid(k, m[0])] for k, p in patterns.items()} for i, t in enumerate(texts)}
    found = {r.doc_id: r.private for r in sanitised_spans(docs).collect()}
    assert {i: {k: [(s.start, s.end) for s in p[k]] for k in patterns} for i, p in found.items()} == expected
    listed = {i: ",".join(f"{k}:{a}:{b}" for k in patterns for a, b in spans[k]) for i, spans in expected.items()}
    digests = {r.doc_id: r for r in span_digest(sanitised_spans(docs)).collect()}
    assert {i: r.base_sha256 for i, r in digests.items()} == {i: sha256(s.encode()).hexdigest() for i, s in listed.items()}
    assert all(digests[i].spans.startswith(s) for i, s in listed.items()) and digests[7].n_email == 1
    # The nickname and the two words around it stand only beside one address, so they go as well.
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert clean[7] == "red    <email> red"
    assert clean[0] == "mail é <email>, x@y z@@w.de <email>" and clean[4] is None and clean[6] == "nothing here"
    assert sanitise(docs).columns == docs.columns and sanitise(docs.limit(0)).count() == 0


def test_names_in_copied_documents_are_hidden(spark):
    texts = [f"{word} Zorblat wrote from jo@home.net" for word in ("red", "green", "blue", "white") for _ in range(10)]
    texts += [f"they wrote from here, plain {i} words" for i in range(1000)]
    clean = sanitise(spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)).orderBy("doc_id").collect()
    assert not any("Zorblat" in r.text for r in clean) and all("wrote from" in r.text for r in clean)


def test_names_beside_an_address_in_one_or_two_texts_are_hidden(spark):
    texts = ["they wrote Quixby from q@home.net", "today Zorblat wrote from jo@home.net", "they say Zorblat wrote jo@home.net"]
    texts += [f"today they say they wrote from here, plain {i} words" for i in range(1000)]
    clean = {r.doc_id: r.text for r in sanitise(spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)).collect()}
    assert [clean[i] for i in range(4)] == ["they wrote <name> from <email>", "today <name> wrote from <email>",
                                            "they say <name> wrote <email>", texts[3]]


def test_mixture_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 7 + 1)), "abc"[i % 3] if i % 10 else None, "x") for i in range(6000)] + [(9000, None, "a", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    placed = with_positions(docs, Plan()).withColumn("size", F.size(F.split("text", " ")))
    sums = placed.groupBy("source").agg(F.first("mix.target").alias("target"), F.first("mix.source_size").alias("size"),
                                        F.sum(F.when(F.col("text").isNotNull(), F.col("size")).otherwise(0) * F.size("mix.positions")).alias("taken")).collect()
    assert abs(sum(r.target for r in sums) - 1.5 * sum(r.size for r in sums)) < 1
    assert all(r.target <= 2 * r.size and abs(r.taken - r.target) < 0.05 * r.target for r in sums)
    stream = placed_documents(docs).select("doc_id", "position").collect()
    assert stream == placed_documents(docs.repartition(7)).select("doc_id", "position").collect()
    assert all(a.position <= b.position for a, b in zip(stream, stream[1:])) and placed_documents(docs.limit(0)).count() == 0


def test_positions_follow_the_words_before_a_document(spark):
    # Sizes differ a hundredfold, so a place guessed from the number of documents would be far off.
    sizes = {i: 500 if i % 10 == 0 else 5 for i in range(900)}
    docs = spark.createDataFrame([(i, " ".join(["w"] * n), "abc"[i % 3], "x") for i, n in sizes.items()], DOCS)
    stream = placed_documents(docs, Plan(cells=2)).select("doc_id", "source", "position").collect()
    given, total = 0, sum(sizes[r.doc_id] for r in stream)
    for r in stream:
        # A position is the share of the mix that lies before it; each source adds at most one document of error.
        assert abs(r.position * total - given) <= 3 * 500
        given += sizes[r.doc_id]
    for source in "abc":
        mix = with_positions(docs, Plan(cells=2)).filter(F.col("source") == source)
        taken = mix.agg(F.sum(F.size(F.split("text", " ")) * F.size("mix.positions")), F.first("mix.target")).first()
        assert 0 <= taken[0] - taken[1] < 500


def test_chats_read_back_exactly(spark):
    turns = [("user", r"\### Assistant: </turn> ok"), ("assistant", "a\\</turn>\n### user: b"), (None, None), ("assistant", "")]
    rows = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn int, role string, text string")
    row = digest(format_chats(records_of_turns(rows))).withColumns({
        "want": F.sha2(F.lit("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)), 256), "learn": F.sha2(F.lit(turns[1][1]), 256)}).first()
    assert (row.n_turns, row.turns_sha256, row.loss_sha256, row.loss_chars) == (4, row.want, row.learn, len(turns[1][1]))


def test_url_rules_reach_aliases(spark):
    urls = ["http://a.example.com/de/x", "https://example.net/en/1", "http://example.net/fr", "http://MIT.org/fr/1?q", "http://mirror.io/a",
            "http://free.io/b", None, "no scheme", "http://mirror.io/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([("http://mirror.io/a", urls[2]), ("http://free.io/b", urls[2]), ("http://free.io/b", urls[1])], "url string, alias string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge(pages, spark.createDataFrame(RULES, "verdict string, host string, path string"), links.limit(1)).collect()}
    assert found == {0: ("example.com/de/", "block"), 1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: ("org/fr/", "allow"),
                     4: (None, "block"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "block")}
    # One allowed address outweighs the blocked ones of its group.
    found = judge(pages, spark.createDataFrame(RULES, "verdict string, host string, path string"), links)
    assert {r.verdict for r in found.filter("page_id in (4, 5)").collect()} == {"allow"}


def test_pages_of_one_script_are_no_aliases(spark):
    urls = ["http://www.shop.io/view?id=1&utm_source=x#top", "https://shop.io/view?id=1", "https://shop.io/view?id=2", "https://shop.io/view/?gclid=3"]
    found = spark.createDataFrame([(u,) for u in urls], "url string").select(standard_address(F.col("url"))).collect()
    assert [r[0] for r in found] == ["https://shop.io/view?id=1", "https://shop.io/view?id=1", "https://shop.io/view?id=2", "https://shop.io/view"]


def test_relative_links_lead_to_aliases(spark):
    base = "http://example.com/a/b?q=1"
    links = ["/de/x", "//host.io/x", "page.html", "../c/./d?e=1&amp;f=2", "?id=2", "../../..", "https://b.io/x", "HTTP://b.io", ".", "x/..",
             "#top", "mailto:a@b.io"]
    pages = spark.createDataFrame([(i, base, f'<link rel="canonical" href="{link}">') for i, link in enumerate(links)], "page_id long, url string, html string")
    found = [[r.alias for r in page_links(pages.filter(F.col("page_id") == i)).collect()][1:] for i in (10, 11)]
    assert found == [[], []]
    found = {r.alias for r in page_links(pages).collect()} - {"https://example.com/a/b?q=1"}
    assert found == {urljoin(base, link.replace("&amp;", "&")) if "//b.io" not in link else link for link in links[:10]}
    page = [(1, "http://example.com/x", '<meta http-equiv="refresh" content="0; url=/de/x">')]
    page = spark.createDataFrame(page, "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    assert [r.verdict for r in judge(page, rules, page_links(page)).collect()] == ["block"]
