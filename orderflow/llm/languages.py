"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over the characters of its
words. All models share one sorted array of n-gram hashes per order, with one
column of log probabilities per language, so one binary search serves them all.
The language with the lowest cross-entropy per character wins. A separate part of
the labelled texts calibrates the confidence, and the cross-entropy above which a
text is too unlike its best language to be accepted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tables import read
from orderflow.llm.text import part_of

ORDER = 4
# Letters, and the few signs that Unicode counts as word characters without being letters.
WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` codes along the last axis."""
    count = codes.shape[-1] - size + 1
    value = np.full((*codes.shape[:-1], count), size, np.uint64)
    for k in range(size):
        value = (value ^ codes[..., k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(31)
    return value


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


@dataclass(frozen=True)
class Table:
    """Values per n-gram hash, one column per language; ``keys`` are sorted."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, grams: pd.DataFrame, size: int) -> Table:
        codes = _codes("".join(grams.index)).reshape(len(grams), size)
        keys = _hashes(codes, size)[:, 0] if size else np.zeros(len(grams), np.uint64)
        order = np.argsort(keys)
        return cls(keys[order], np.log(grams.to_numpy(float)[order]).astype(np.float32))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are present, and the values of those."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return found, self.values[at[found]]


@dataclass(frozen=True)
class LanguageModels:
    """``grams[k]`` and ``backoff[k]`` serve n-grams of ``k + 1`` characters.

    ``sharpness`` turns differences in cross-entropy into a probability, and ``limit``
    is the highest cross-entropy accepted per language.
    """

    languages: list[str]
    grams: list[Table]
    backoff: list[Table]
    unseen: float
    sharpness: float = 1.0
    limit: tuple[float, ...] = ()

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Natural-log probability of each word per language, then the number of its characters and end.

        Words without a letter score nothing.
        """
        pad = " " * (ORDER - 1)
        codes = _codes("".join(f"{pad}{w} " for w in words))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + ORDER
        starts = np.cumsum(sizes) - sizes
        scored = np.ones(len(codes), bool)
        for k in range(ORDER - 1):
            scored[starts + k] = False
        ends = np.flatnonzero(scored)
        total, left = np.zeros((len(ends), len(self.languages)), np.float32), np.arange(len(ends))
        for size in range(ORDER, 0, -1):
            last = ends[left]
            found, values = self.grams[size - 1].find(_hashes(codes, size)[last - size + 1])
            total[left[found]] += values
            left, last = left[~found], last[~found]
            context = _hashes(codes, size - 1)[last - size + 1] if size > 1 else np.zeros(len(last), np.uint64)
            known, values = self.backoff[size - 1].find(context)
            total[left[known]] += values
        total[left] += self.unseen
        scores = np.column_stack([np.add.reduceat(total, starts - np.arange(len(words)) * (ORDER - 1)), sizes - ORDER + 1])
        scores[[not any(map(str.isalpha, w)) for w in words]] = 0
        return scores

    def cross_entropies(self, texts: pd.Series) -> np.ndarray:
        """Per text and language, mean negative log probability per character; NaN without a letter."""
        ids: dict[str, int] = {}
        found = [np.fromiter((ids.setdefault(w, len(ids)) for w in WORD.findall((t or "").lower())), np.int32) for t in texts]
        if not ids:
            return np.full((len(texts), len(self.languages)), np.nan)
        scores = self.word_scores(list(ids))
        sums = np.array([scores[at].sum(axis=0, dtype=float) for at in found])
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(sums[:, -1:] > 0, -sums[:, :-1] / sums[:, -1:], np.nan)

    def confidence(self, entropies: np.ndarray) -> np.ndarray:
        """Probability of each text's best language."""
        return 1 / np.exp(-self.sharpness * (entropies - entropies.min(axis=1, keepdims=True))).sum(axis=1)


def _gram_counts(texts: DataFrame) -> pd.DataFrame:
    """Counts of character n-grams of the highest order, one column per language."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                grams: Counter[str] = Counter()
                for word, n in Counter(w for t in group["text"] for w in WORD.findall(t.lower())).items():
                    padded = " " * (ORDER - 1) + word + " "
                    for i in range(len(word) + 1):
                        grams[padded[i:i + ORDER]] += n
                yield pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())})

    counts = texts.mapInPandas(count, "lang string, gram string, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return counts.toPandas().pivot(index="gram", columns="lang", values="n").fillna(0)


def _smoothed(counts: pd.DataFrame) -> LanguageModels:
    """Interpolated Kneser-Ney models from n-gram counts of the highest order.

    Lower orders count in how many different contexts an n-gram occurs, not how often.
    """
    tables = [counts]
    while len(tables) < ORDER:
        seen = (tables[0] > 0).astype(float)
        tables.insert(0, seen.groupby(seen.index.str[1:]).sum())
    unseen = 1 / (len(tables[0]) + 1)
    grams, backoff, lower = [], [], None
    for size, table in enumerate(tables, 1):
        once, twice = (table == 1).sum(), (table == 2).sum()
        discount = ((once + 0.5) / (once + 2 * twice + 1)).clip(0.1, 0.9)
        history = table.index.str[:-1]
        totals, kinds = table.groupby(history).sum(), (table > 0).groupby(history).sum()
        weight = (discount * kinds / totals).fillna(1.0)  # a history new to a language leaves all to the lower order
        below = unseen if lower is None else lower.loc[table.index.str[1:]].to_numpy()
        seen = ((table - discount).clip(lower=0).to_numpy() / totals.loc[history].clip(lower=1).to_numpy())
        lower = pd.DataFrame(seen + weight.loc[history].to_numpy() * below, table.index, table.columns)
        grams.append(Table.of(lower, size))
        backoff.append(Table.of(weight, size - 1))
    return LanguageModels(list(counts.columns), grams, backoff, float(np.log(unseen)))


def _calibrated(models: LanguageModels, texts: DataFrame, accept: float) -> LanguageModels:
    """Set sharpness and limits from labelled texts the models have not seen."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "entropies": list(models.cross_entropies(batch["text"]))})

    measured = texts.mapInPandas(measure, "lang string, entropies array<double>").toPandas()
    found = np.array(measured["entropies"].tolist()).reshape(len(measured), len(models.languages))
    use = ~np.isnan(found).any(axis=1) & measured["lang"].isin(models.languages).to_numpy()
    found, truth = found[use], measured["lang"][use].map(models.languages.index).to_numpy(int)
    if not len(found):
        return LanguageModels(models.languages, models.grams, models.backoff, models.unseen, 10.0,
                              (float("inf"),) * len(models.languages))
    own = found[np.arange(len(found)), truth]
    loss = lambda sharp: np.log(np.exp(-sharp * (found - own[:, None])).sum(axis=1)).mean()
    limit = tuple(float(np.quantile(own[truth == k], accept)) * 1.05 if (truth == k).any() else float("inf")
                  for k in range(len(models.languages)))
    return LanguageModels(models.languages, models.grams, models.backoff, models.unseen,
                          min(np.geomspace(0.5, 50, 25), key=loss), limit)


def fit_languages(labelled: DataFrame, texts_per_language: int = 2000, accept: float = 0.995) -> LanguageModels | None:
    """Models of the languages in ``labelled`` (``text``, ``lang``); None when no labelled text has a letter.

    They are fitted on about ``texts_per_language`` whole texts of each language, chosen
    by a hash of the text, so the models' size does not grow with the data. One in five
    of these calibrates; there, a share ``accept`` of each language's texts is accepted.
    NULL texts and languages are ignored.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().collect()  # one row per language
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes for x in (lang, texts_per_language / n)))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.filter(place < share[F.col("lang")])
    calibrates = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0
    counts = _gram_counts(sample.filter(~calibrates))
    if counts.empty:
        counts = _gram_counts(sample)
    return None if counts.empty else _calibrated(_smoothed(counts), sample.filter(calibrates), accept)


def detect(docs: DataFrame, models: LanguageModels | None, *carried: str | Column) -> DataFrame:
    """The ``carried`` columns of each row of ``docs``, and the language of its whole ``text``.

    ``lang_pred`` is the likeliest language, ``score`` its probability, ``cross_entropy``
    is in nats per character, and ``accepted`` tells whether the text looks like that
    language at all. A text that is NULL or has no letter is ``und`` with score 0.
    """
    docs = docs.select(*carried, F.col("text").alias("text to detect"))
    kept = docs.drop("text to detect").schema
    if models is None:
        return docs.drop("text to detect").select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                                                  F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = shared.value
        names, limits = np.array([*models.languages, UNKNOWN], object), np.array([*models.limit, -1.0])
        for batch in batches:
            found = models.cross_entropies(batch.pop("text to detect"))
            known = ~np.isnan(found).any(axis=1)
            found[~known] = 0
            best = np.where(known, found.argmin(axis=1), len(models.languages))
            lowest = found.min(axis=1)
            yield batch.assign(lang_pred=names[best], score=np.where(known, models.confidence(found), 0.0),
                               cross_entropy=pd.Series(lowest, batch.index).where(known), accepted=lowest <= limits[best])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.mapInPandas(run, f"{schema}, lang_pred string, score double, cross_entropy double, accepted boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every stored document; one in five documents, chosen by id, is never learned from."""
    docs = read(spark, folder, "documents")
    held_out = part_of(F.col("doc_id")) == 0
    return detect(docs, fit_languages(docs.filter(~held_out)), "doc_id", held_out.alias("held_out"))
