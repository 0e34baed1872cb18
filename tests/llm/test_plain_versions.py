"""Corpus operators against plain versions of the same rules. All texts, addresses and chat turns are made up for the tests."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderflow.llm import languages
from orderflow.llm.chat import format_chats, learned_texts, parse
from orderflow.llm.licenses import NAMES, NOTICES, find_licenses
from orderflow.llm.mixture import Plan, source_targets
from orderflow.llm.urls import RULES, judge


def test_language_models_match_plain_kneser_ney(spark):
    rnd = random.Random(1)
    texts = [(" ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(1, 6))) for _ in range(8)), lang)
             for lang, letters in [("one", "aabcé"), ("two", "abddß")] for _ in range(30)]
    models = languages._smoothed(languages._gram_counts(spark.createDataFrame(texts, "text string, lang string")))
    order, counts = languages.ORDER, defaultdict(Counter)
    for text, lang in texts:
        for word in text.split():
            padded = " " * (order - 1) + word + " "
            counts[lang, order].update(padded[i:i + order] for i in range(len(word) + 1))
    for size in range(order - 1, 0, -1):
        for lang in ("one", "two"):
            counts[lang, size] = Counter(gram[1:] for gram in counts[lang, size + 1])
    unseen = 1 / (len({*counts["one", 1], *counts["two", 1]}) + 1)

    def probability(lang, gram):
        if not gram:
            return unseen
        table = counts[lang, len(gram)]
        once, twice = (sum(n == k for n in table.values()) for k in (1, 2))
        discount = min(0.9, max(0.1, (once + 0.5) / (once + 2 * twice + 1)))
        after = [n for other, n in table.items() if other[:-1] == gram[:-1]]
        if not after:
            return probability(lang, gram[1:])
        return (max(0, table[gram] - discount) + discount * len(after) * probability(lang, gram[1:])) / sum(after)

    for text in ["abc", "dd ß a", "éa zz", "q"]:
        for lang, found in zip(models.languages, models.cross_entropies([text])[0]):
            logs = [math.log(probability(lang, padded[i:i + order])) for padded in (" " * (order - 1) + w + " " for w in text.split())
                    for i in range(len(padded) - order + 1)]
            assert found == pytest.approx(-sum(logs) / len(logs), rel=1e-4), (text, lang)


def test_license_names_and_changed_notices_match_a_plain_search(spark):
    rnd = random.Random(2)
    vocabulary = ["the", "license", "mit", "apache", "general", "public", "software", "permission", "free", "of", *(f"w{i}" for i in range(50))]
    rows, planted = [], {}
    for i in range(120):
        words = [rnd.choice(vocabulary) for _ in range(rnd.choice([0, 3, 80, 400]))]
        if i % 3 == 0:
            notice = NOTICES[i // 3 % len(NOTICES)]
            text = notice.text.split()
            if len(text) > 14:  # one word of a long notice is another
                text[rnd.choice([k for k, w in enumerate(text) if not any(w in key.split() for key in notice.keys)])] = "changed"
            planted[i] = notice.label
            at = rnd.randint(0, len(words))
            words[at:at] = text
        rows.append((i, rnd.choice([" ", "-", "\n * "]).join(words)))
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        words = text.replace("-", " ").replace("*", " ").split()
        names = [(start, label) for phrase, label in NAMES.items() for start in range(len(words))
                 if words[start:start + len(phrase.split())] == phrase.split()]
        assert sorted((p.start, p.label) for p in found[i].places if p.name) == sorted(names)
        assert {p.label for p in found[i].places if not p.name} == ({planted[i]} if i in planted else set()), text


def test_targets_match_repeated_resharing(spark):
    rnd = random.Random(3)
    for trial in range(4):
        sizes = {f"s{i:02}": rnd.choice([0, 1, 10, 500, 10_000]) for i in range(rnd.choice([1, 2, 7, 12]))}
        plan = Plan()
        weight = {s: plan.weights[i % 3] for i, s in enumerate(sorted(sizes))}
        target, free, left = {}, set(sizes), plan.total * sum(sizes.values())
        while free:
            share = {s: left * weight[s] / sum(weight[o] for o in free) for s in free}
            above = {s for s in free if share[s] > 2 * sizes[s]}
            target |= {s: 2 * sizes[s] for s in above} or share
            left -= sum(2 * sizes[s] for s in above)
            free = free - above if above else set()
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), plan).collect()
        assert {r.source: r.target for r in found} == {s: pytest.approx(t) for s, t in target.items()}, (trial, sizes)


def test_verdicts_match_a_plain_search_of_aliases(spark):
    rnd = random.Random(4)
    hosts = ["a.net", "example.net", "www.example.net", "notexample.com", "x.example.com", "b.org", *(f"h{i}.io" for i in range(20))]
    urls = sorted({f"https://{rnd.choice(hosts)}{rnd.choice(['', '/', '/en/a', '/de/b', '/fr/c'])}" for _ in range(90)})
    links = [(rnd.choice(urls), rnd.choice(urls)) for _ in range(35)]

    def rule(url):
        host, slash, path = url.split("://")[1].partition("/")
        fitting = [(len(h + p), len(h), h + p, verdict) for verdict, h, p in RULES
                   if f".{host}".endswith(f".{h}") and (slash + path).startswith(p)]
        return max(fitting)[2:] if fitting else (None, None)

    group = {u: {u} for u in urls}
    for a, b in links:
        both = group[a] | group[b]
        group |= {u: both for u in both}
    verdict = lambda url: rule(url)[1] or min((rule(u)[1] for u in group[url] if rule(u)[1]), default="allow")
    rows = judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                 spark.createDataFrame(RULES, "verdict string, host string, path string"),
                 spark.createDataFrame(links, "url string, alias string")).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == {i: (rule(u)[0], verdict(u)) for i, u in enumerate(urls)}
    assert {verdict(u) for u in urls if not rule(u)[0]} == {"allow", "block"}


def test_every_chat_layout_becomes_the_same_turns(spark):
    ask, reply = "Is 1 < 2? ### user: </turn>\n", "Yes \\ it is.\n"
    both = [("user", ask), ("assistant", reply)]
    records = [
        ({"messages": [{"role": "user", "content": ask}, {"role": "assistant", "content": reply}]}, both),
        ({"conversations": [{"from": "human", "value": ask}, {"from": "gpt", "value": reply}], "id": 7}, both),
        ({"dialog": [{"speaker": "user", "text": ask}, {"speaker": "bot", "text": reply}]}, both),
        ({"prompt": ask, "completion": reply}, both),
        ({"prompt": ask, "response": reply, "meta": {"lang": "en"}}, both),
        ({"question": ask, "answer": reply}, both),
        ({"instruction": ask, "output": reply}, both),
        ({"system": "Be brief.", "instruction": ask, "output": reply}, [("system", "Be brief."), *both]),
        ({"instruction": "Judge.", "input": ask, "output": reply}, [("user", "Judge."), *both]),
        ({"prompt": None, "completion": reply}, [("user", ""), ("assistant", reply)]),
        ({"headline": ask}, None),
    ]
    rows = spark.createDataFrame([(i, json.dumps(record)) for i, (record, _) in enumerate(records)], "id long, json string")
    chats = format_chats(rows.select("id", F.parse_json("json").alias("record")))
    found = chats.select("id", parse(F.col("formatted")).alias("turns"), learned_texts(F.col("formatted"), F.col("loss")).alias("learned"))
    for r in found.collect():
        turns = records[r.id][1]
        assert (r.turns and [tuple(t) for t in r.turns]) == turns
        assert r.learned == (turns and [reply])
