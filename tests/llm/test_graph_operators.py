"""Similar vectors, the dataset manifest and spelling variants against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from orderflow.llm.dataset_manifest import Shape, manifest, record_digest
from orderflow.llm.similar_vectors import Closeness, near_vectors
from orderflow.llm.spelling import Spelling, near_words, spelling_variants


def reached(linked: np.ndarray) -> list[int]:
    """Per row the smallest row it reaches."""
    root, before = np.arange(len(linked)), None
    while before is None or (root != before).any():
        before, root = root, np.minimum(root, np.where(linked, root, len(linked)).min(axis=1))
    return root.tolist()


def test_similar_vectors_match_all_pairs(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(3, 8))
    # A tight group, a wide one whose members are not all linked with each other, a chain, copies and single vectors.
    chain = [[np.cos(x), np.sin(x)] + [0.0] * 6 for x in np.arange(0, 2, 0.2)]
    rows = [*(centres[0] + 0.02 * rnd.normal(size=(60, 8))), *(centres[1] + 0.25 * rnd.normal(size=(80, 8))), *chain, *[centres[2]] * 30,
            *rnd.normal(size=(40, 8))]
    vectors = [(i, [float(x) for x in row], 1) for i, row in enumerate(rows)]
    units = np.array([np.array(v) / np.linalg.norm(v) for _, v, _ in vectors])
    linked = units @ units.T >= 0.95
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0, None] + [0.0] * 6, 1), (903, [float("nan")] * 8, None), (904, [float("inf")] * 8, 1),
           (905, [], 1), (None, vectors[0][1], 1)]
    table = spark.createDataFrame(vectors + vectors[:3] + odd, "vec_id long, embedding array<double>, n_links int").repartition(5)
    found = {r.vec_id: r for r in near_vectors(table, Closeness(neighbours=5, block=32)).collect()}
    assert [found[i].component_id for i in range(len(rows))] == reached(linked)
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in (*range(900, 906), None))
    assert near_vectors(table).count() == table.count() and near_vectors(table.limit(0)).count() == 0


def test_manifest_matches_a_plain_tree(spark):
    digest = lambda *parts: sha256("".join(parts).encode()).hexdigest()
    rows = [(i, "ab"[i % 2] if i % 5 else None, f"tëxt {i}" if i % 11 else None) for i in range(95)] + [(7, "b", "tëxt 7"), (None, "ü", "x"), (500, "zh", "")]
    docs = spark.createDataFrame([(i, None, lang, i, text, "x") for i, lang, text in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, digest string")
    changed = F.when(F.col("doc_id") % 7 == 0, record_digest(text=F.lit("another")))
    records = docs.select("*", record_digest().alias("leaf"), changed.alias("found_leaf"))
    found = manifest(records.repartition(4), Shape(children=3, levels=2)).collect()

    def leaf(i, lang, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, None, lang, i, text)))

    def root_of(nodes, of=None, other=None):
        """The root of ``nodes``, and what stands beside the path of place ``of`` if its digest becomes ``other``."""
        beside = []
        while len(nodes) > 1:
            runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
            if of is not None:
                beside += [d for i, d in enumerate(runs[of // 3]) if i != of % 3]
                other = digest(*(other if i == of % 3 else d for i, d in enumerate(runs[of // 3])))
                of //= 3
            nodes = [digest(*run) for run in runs]
        return nodes[0], beside, other

    langs = sorted({lang for _, lang, _ in rows}, key=lambda x: (x is not None, x or ""))
    leaves = {lang: sorted(((i is not None, i, leaf(i, lang, text)) for i, found_lang, text in rows if found_lang == lang)) for lang in langs}
    subroots = [root_of([d for *_, d in leaves[lang]])[0] for lang in langs]
    root, want = root_of(subroots)[0], []
    for place, lang in enumerate(langs):
        for at, (_, i, d) in enumerate(leaves[lang]):
            now = leaf(i, lang, "another") if i is not None and i % 7 == 0 else d
            _, beside, folded = root_of([d for *_, d in leaves[lang]], at, now)
            _, above, folded = root_of(subroots, place, folded)
            want.append((i, d, subroots[place], root, digest(*beside, *above), folded, folded == root))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert Counter(r.verified for r in found)[False] == sum(i is not None and i % 7 == 0 for i, _, _ in rows)
    assert manifest(records.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_match_all_pairs(spark):
    rnd = random.Random(9)
    words = {"".join(rnd.choice("abç") for _ in range(rnd.choice([2, 3, 4, 5, 6]))) for _ in range(250)} | {"x" * 3000, "x" * 2999 + "y", "x" * 2999, "a"}
    found = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {(a, b) for a in words for b in words if a != b and one_edit(a, b)}


def test_spelling_variants_lead_to_the_frequent_word(spark):
    texts = ["Delivery " * 8 + "delivry delivry, delivry; DELIVRY dlivry", "Élan élans Élans élans Élans", None, "", "x1", "dlivry"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs, Spelling(letters=5, uses=2)).collect()}
    assert found == {"delivery": (None, "delivery", 8, 1, None), "delivry": ("delivery", "delivery", 4, 2, 8),
                     "dlivry": ("delivry", "delivery", 2, 1, 4), "Élans": (None, "Élans", 2, 1, None), "élans": (None, "élans", 2, 1, None)}
    assert spelling_variants(docs.limit(0)).count() == 0 and re.fullmatch("word.*form_n", " ".join(spelling_variants(docs.limit(0)).columns))
