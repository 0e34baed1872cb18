"""The language model against a plain version, and corpora counted in several levels. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from orderflow.llm import language_model
from orderflow.llm.language_model import score_texts


@pytest.fixture(scope="module")
def rows():
    rnd, words = random.Random(3), [f"w{i}" for i in range(40)]
    texts = [None, "", " \n", "Unseen WORDS only"]
    for _ in range(116):
        at, text = rnd.randrange(40), []
        for _ in range(rnd.choice([1, 5, 40, 200])):
            at = (at * 7 + rnd.choice([1, 1, 1, 2, 9])) % 40 if rnd.random() < 0.9 else rnd.randrange(8)
            text.append(words[at])
        texts.append(" ".join(text))
    return [(i, text, i % 5 != 3) for i, text in enumerate(texts)]


def plain_scores(rows):
    """Deleted interpolation with plain counters: every training word in turn is left out of the counts."""
    texts = {i: ["<s>", *(text or "").lower().split(), "</s>"] for i, text, _ in rows}
    learned = [texts[i] for i, _, learn in rows if learn]
    words = Counter(w for text in learned for w in text)
    pairs = Counter(p for text in learned for p in zip(text, text[1:]))
    total, kinds = sum(words.values()) - words["<s>"], len(words) - 1
    level = lambda n: int(math.log2(n + 1))
    held_out = defaultdict(list)
    for text in learned:
        for a, b in zip(text, text[1:]):
            seen = words[a] - 1
            held_out[level(seen)].append(((pairs[a, b] - 1) / max(seen, 1), (words[b] - 1) / (total - 1), 1 / (kinds + 1)))
    weights = {}
    for key, estimates in held_out.items():
        mix = [1 / 3] * 3
        for _ in range(50):
            shares = [0.1] * 3
            for e in estimates:
                whole = sum(m * x for m, x in zip(mix, e))
                shares = [s + m * x / whole for s, m, x in zip(shares, mix, e)]
            mix = [s / sum(shares) for s in shares]
        weights[key] = mix

    def log10(a, b):
        known = [k for k in weights if k <= level(words[a])]
        mix = weights[max(known)] if known else (0, 0.9, 0.1)
        found = mix[0] * pairs[a, b] / max(words[a], 1) + mix[1] * words[b] / total + mix[2] / (kinds + 1)
        return math.log10(found / (1 if words[a] else 1 - mix[0]))

    return {i: sum(log10(a, b) for a, b in zip(text, text[1:])) for i, text in texts.items()}


def test_scores_match_a_plain_model(spark, rows):
    plain = plain_scores(rows)
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    # The weights are learned from ratios rounded to a quarter of a doubling.
    assert found == {i: pytest.approx(score, rel=0.02, abs=0.02) for i, score in plain.items()}


def test_a_corpus_counted_in_levels_scores_the_same(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(30, "doc_id")
    once = {r.doc_id: r for r in score_texts(docs).collect()}
    monkeypatch.setattr(language_model, "RANGE_TOKENS", 500)
    monkeypatch.setattr(language_model, "FAN", 3)
    counts = language_model.count(docs)
    # However many ranges the hashes have, a block is cut into three pieces at most.
    assert counts.tokens > 5 * 500 and counts.answers.groupBy("block").count().filter("count > 3").isEmpty()
    for r in score_texts(docs).collect():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (once[r.doc_id].n_tokens, once[r.doc_id].n_known, once[r.doc_id].train_tokens)
        assert (r.base_score, r.score) == pytest.approx((once[r.doc_id].base_score, once[r.doc_id].score))


def test_counts_are_stored_and_read_packed(spark):
    # One frequent pair and many rare ones: whole numbers of eight bytes each, nearly all of them small.
    rnd = random.Random(5)
    rows = [(i, " ".join(f"w{rnd.randrange(30_000)}" for _ in range(400)), True) for i in range(400)]
    counts = language_model.count(spark.createDataFrame(rows, "doc_id long, text string, learn boolean").coalesce(1))
    stored = counts.answers.selectExpr("sum(length(word_n) + length(pair_n))").first()[0]
    assert stored < 8 * 400 * 400 / 4
    # Blocks meet their counts one at a time, never as one list for a whole task.
    scored = counts.apply(lambda block, word, before, pair: pd.DataFrame({"n": [len(word)]}), "n long")
    assert "collect_list" not in scored._jdf.queryExecution().toString() and scored.groupBy().sum("n").first()[0] == 400 * 401
