"""Training texts that contain items of a test set.

The test items form an inverted index with BM25 weights. Every text is cut into
overlapping passages, each is a query, and all items above a score are retrieved,
without a limit on their number. Items are searched by length, one class per
doubling, with passages that fit the class, so words scattered over a long passage
never add up to a short item. Posting lists are cut into blocks of neighbouring
items with the largest weight of each; a passage opens a block only when these
maxima could add up to the score (block-max WAND). What is retrieved must also
share the word order of the item's question and the words of its answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tables import read, saved
from orderflow.llm.text import plain_words

FOUND = "array<struct<item_id:bigint,score:double,question:double,answer:double,start:bigint>>"
# The answer follows the last question mark, else it is the last sentence.
ANSWER = (re.compile(r"(?s)(.*\?)\s*(\w.*)"), re.compile(r"(?s)(.*[.!:])\s+(\w.*)"))


@dataclass(frozen=True)
class Match:
    """What counts as a leak: ``score`` as a share of the item's own, of the question's word triples and of the answer's words."""

    score: float = 0.6
    question: float = 0.5
    answer: float = 0.5
    saturation: float = 1.2
    length_share: float = 0.75
    block_items: int = 4
    passage_words: int = 32
    slice_words: int = 100_000
    slice_cells: int = 8_000_000


def _words(text: str | None) -> list[bytes]:
    return plain_words((text or "").lower())


def _runs(words: list[bytes], size: int) -> set:
    return set(zip(*(words[k:] for k in range(size))))


def _share(part: set, whole: set) -> float:
    return len(part & whole) / len(part) if part else 1.0


def _expand(counts: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each n of ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class LengthClass:
    """Items of up to ``half`` words with their weights, searched in passages of twice as many words."""

    def __init__(self, half: int, ids: np.ndarray, weights: list[dict[int, float]], parts: list[tuple[int, set, set]],
                 terms: dict[bytes, int], how: Match) -> None:
        self.half, self.ids, self.weights, self.parts, self.terms, self.how = half, ids, weights, parts, terms, how
        self.blocks = -(-len(ids) // how.block_items)
        maxima: dict[tuple[int, int], float] = {}
        for item, weight in enumerate(self.weights):
            for term, x in weight.items():
                key = term, item // how.block_items
                maxima[key] = max(x, maxima.get(key, 0))
        ordered = sorted(maxima)
        self.block = np.array([b for _, b in ordered], np.int64)
        self.most = np.array([maxima[key] for key in ordered])
        self.first = np.searchsorted([t for t, _ in ordered], np.arange(len(self.terms) + 1))

    def _open_blocks(self, terms: np.ndarray, halves: np.ndarray, count: int) -> np.ndarray:
        """Pairs of passage and block whose maxima reach the score; a passage is two neighbouring halves."""
        keys = np.sort(halves * len(self.terms) + terms)
        half, term = np.divmod(keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]], len(self.terms))
        sizes = self.first[term + 1] - self.first[term]
        at = np.repeat(self.first[term], sizes) + _expand(sizes)
        bounds = np.bincount(np.repeat(half, sizes) * self.blocks + self.block[at], self.most[at], count * self.blocks)
        bounds = bounds.reshape(count, self.blocks)
        bounds[:-1] += bounds[1:]
        return np.argwhere(bounds >= self.how.score - 1e-9)

    def search(self, texts: list[list[bytes]], terms: list[np.ndarray]) -> Iterator[tuple[int, dict]]:
        """Number of the text and match, for every passage and item above the bounds."""
        halves = [len(words) // self.half + 2 for words in texts]  # the last is empty and separates the texts
        starts = np.cumsum(halves) - halves
        places = np.concatenate([first + np.arange(len(t)) // self.half for first, t in zip(starts, terms)])
        terms = np.concatenate(terms)
        known = terms >= 0
        for passage, block in self._open_blocks(terms[known], places[known], sum(halves)):
            text = int(np.searchsorted(starts, passage, "right")) - 1
            start = int(passage - starts[text]) * self.half
            words = texts[text][start:start + 2 * self.half]
            present = {self.terms.get(w) for w in words}
            for item in range(block * self.how.block_items, min(len(self.ids), (block + 1) * self.how.block_items)):
                score = sum(x for term, x in self.weights[item].items() if term in present)
                if score >= self.how.score:
                    size, question, answer = self.parts[item]
                    shares = _share(question, _runs(words, size)), _share(answer, set(words))
                    if shares[0] >= self.how.question and shares[1] >= self.how.answer:
                        yield text, {"item_id": int(self.ids[item]), "score": score, "question": shares[0],
                                     "answer": shares[1], "start": start}


class WordRarity:
    """How rare words are among all items, and the items' mean length in words."""

    def __init__(self) -> None:
        self.spread: Counter[bytes] = Counter()
        self.items = self.words = 0

    def add(self, items: pd.DataFrame) -> None:
        for words in filter(None, map(_words, items["text"])):
            self.spread.update(set(words))
            self.items += 1
            self.words += len(words)

    @property
    def mean_length(self) -> float:
        return self.words / max(1, self.items)

    def of(self, word: bytes) -> float:
        return np.log(1 + (self.items - self.spread[word] + 0.5) / (self.spread[word] + 0.5))


class ItemIndex:
    """Inverted index over test items (``item_id``, ``text``). Items without a word are never found.

    Weights come from the ``rarity`` of words in the whole test set, of which ``items`` may be a part.
    """

    def __init__(self, items: pd.DataFrame, rarity: WordRarity, how: Match) -> None:
        self.how, texts = how, [_words(text) for text in items["text"]]
        use = [k for k, words in enumerate(texts) if words]
        ids, texts = items["item_id"].to_numpy()[use], [texts[k] for k in use]
        parts = [self._question_and_answer(items["text"].iloc[k]) for k in use]
        counts = [Counter(words) for words in texts]
        self.terms = {w: k for k, w in enumerate(dict.fromkeys(chain.from_iterable(counts)))}
        weights: list[dict[int, float]] = []
        for words, found in zip(texts, counts):
            slow = how.saturation * (1 - how.length_share + how.length_share * len(words) / rarity.mean_length)
            weight = {self.terms[w]: rarity.of(w) * n * (how.saturation + 1) / (n + slow) for w, n in found.items()}
            total = sum(weight.values())
            weights.append({w: x / total for w, x in weight.items()})
        classes: dict[int, list[int]] = {}
        for item, words in enumerate(texts):
            half = how.passage_words
            while half < len(words):
                half *= 2
            classes.setdefault(half, []).append(item)
        self.classes = [LengthClass(half, ids[use], [weights[k] for k in use], [parts[k] for k in use], self.terms, how)
                        for half, use in sorted(classes.items())]
        # A slice of the texts has a number for each of its passages and blocks of items.
        blocks = max((c.blocks for c in self.classes), default=1)
        self.slice_words = min(how.slice_words, how.slice_cells * how.passage_words // blocks)

    @staticmethod
    def _question_and_answer(text: str) -> tuple[int, set, set]:
        """Length of the question's word runs (three, if it has as many), these runs, and the answer's words."""
        found = next(filter(None, (pattern.fullmatch(text.strip()) for pattern in ANSWER)), None)
        question, answer = found.groups() if found else (text, text)
        question = _words(question)
        size = min(3, len(question))
        return size, _runs(question, size), set(_words(answer))

    def find(self, texts: pd.Series) -> list[list[dict]]:
        """The items in each text, each with its best passage."""
        found: list[dict[int, dict]] = [{} for _ in texts]
        part, size, first = [], 0, 0
        for number, text in enumerate(texts, 1):
            part.append(_words(text))
            size += len(part[-1])
            if size >= self.slice_words or number == len(texts):
                terms = [np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words)) for words in part]
                for k, match in chain.from_iterable(c.search(part, terms) for c in self.classes):
                    best = found[first + k].setdefault(match["item_id"], match)
                    if match["score"] > best["score"]:
                        found[first + k][match["item_id"]] = match
                part, size, first = [], 0, number
        return [list(matches.values()) for matches in found]


def leak_finders(items: DataFrame, how: Match = Match(), part_items: int = 50_000) -> list[Callable[[Column | str], Column]]:
    """Functions from a text column to its matches with ``items`` (``item_id``, ``text``).

    There is one per about ``part_items`` items, so the index sent to the executors is
    bounded for a test set of any size; each serves one pass over the texts. Scores
    don't depend on the number of parts.
    """
    parts = 1 + items.count() // part_items

    def own(part: int) -> pd.DataFrame:
        chosen = items.select("item_id", "text").filter(
            F.col("item_id").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(parts)) == part))
        return chosen.distinct().orderBy("item_id", "text").toPandas()

    rarity = WordRarity()
    for part in range(parts):
        rarity.add(own(part))

    def finder(part: int) -> Callable[[Column | str], Column]:
        index = items.sparkSession.sparkContext.broadcast(ItemIndex(own(part), rarity, how))
        return F.pandas_udf(lambda texts: pd.Series(index.value.find(texts), dtype=object), FOUND)

    return [finder(part) for part in range(parts)]


def find_leaks(docs: DataFrame, items: DataFrame, how: Match = Match()) -> DataFrame:
    """``doc_id`` and the matched item for each test item that a text of ``docs`` contains.

    ``score``, ``question`` and ``answer`` are shares from 0 to 1, and ``start`` is the
    word where the best passage begins. NULL and empty texts contain nothing.
    """
    passes = (docs.select("doc_id", F.explode(find("text")).alias("leak")) for find in leak_finders(items, how))
    return reduce(DataFrame.union, passes).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, items: DataFrame, how: Match = Match()) -> DataFrame:
    """The rows of ``docs`` (all columns) whose ``text`` contains no test item."""
    finders = leak_finders(items, how)
    for number, find in enumerate(finders, 1):
        docs = docs.filter(F.size(find("text")) == 0)
        if number < len(finders):
            docs = saved(docs, "without-leaks")  # a pass of its own, with one part of the index in memory
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the stored benchmark in the stored documents."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
