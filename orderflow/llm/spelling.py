"""Spelling variants: words of a corpus that differ from a more frequent word by one letter.

1. The words are counted over all texts.
2. Each word is stored in a trie twice, forwards and backwards. Only nodes where words
   part or end are kept, so a table of edges with several letters each describes it,
   and its depth does not grow with the length of the words.
3. A single edit leaves one half of a word as it is. So each word's states climb from its
   end only to the middle of the word, forwards and backwards. At every node passed, one
   letter is deleted or replaced, and the states (word, position, node) with that one edit
   follow the edges level by level. Those that reach the end of the word on a node that
   is a word have found a neighbour. Inserted letters are found from the longer word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderflow.llm.tables import saved

# Latin letters without and with accents.
LETTERS = "A-Za-zÀ-ÿ"
# Marks of words stored forwards and backwards.
FORWARDS, BACKWARDS = ">", "<"
# Distinct words a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000


@dataclass(frozen=True)
class Spelling:
    """Words of at least ``letters`` letters and ``uses`` uses; a form is at least ``factor`` times as frequent."""

    letters: int = 5
    uses: int = 3
    factor: int = 2


def lowered(text: str | None) -> str:
    """``text`` with A-Z in lower case and all other characters as they are; empty for NULL."""
    return (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, how: Spelling = Spelling()) -> DataFrame:
    """``word`` and its number of uses ``n`` in all texts of ``docs``, for the words that ``how`` admits."""
    letters, runs = how.letters, re.compile(f"[{LETTERS}]{{{how.letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(runs.findall(lowered(text)))
            if len(found) > COUNTED_AT_ONCE:
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                found = Counter()
        yield pd.DataFrame({"word": list(found), "n": list(found.values())}).astype({"word": "str", "n": "int64"})

    return (docs.select("text").mapInPandas(count, "word string, n bigint").groupBy("word")
            .agg(F.sum("n").alias("n")).filter(F.col("n") >= how.uses))


@F.pandas_udf(StringType())
def _common_start(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([commonprefix([x or "", y or ""]) for x, y in zip(a, b)])


def _with_start_shared(rows: DataFrame, column: str) -> DataFrame:
    """Add ``shared``: what each of the distinct values of ``column`` has in common with the start of the value before
    it in sorted order. The order is kept over range partitions, of which only the last values are compared."""
    ordered = saved(rows.repartitionByRange(column).withColumn("part", F.spark_partition_id()), "ordered-words")
    last = ordered.groupBy("part").agg(F.max(column).alias("last"))
    last = last.select("part", F.lag("last").over(Window.orderBy("part")).alias("last"))
    before = F.coalesce(F.lag(column).over(Window.partitionBy("part").orderBy(column)), "last")
    return ordered.join(last, "part").select(*rows.columns, before.alias("before")).select(
        *rows.columns, _common_start(column, "before").alias("shared"))


def _edges(texts: DataFrame) -> DataFrame:
    """The trie of ``text``: ``parent``, ``node`` (both written out from the start), ``label`` between them and its ``first`` letter."""
    nodes = _with_start_shared(texts, "text").select(F.explode(F.array("text", "shared")).alias("node")).filter("node != ''").distinct()
    parts = _with_start_shared(nodes, "node").withColumnRenamed("shared", "parent")
    label = F.substring("node", F.length("parent") + 1, F.length("node"))
    return saved(parts.select("parent", "node", label.alias("label"), F.substring(label, 1, 1).alias("first")), "trie-edges")


def _letters(start: Column | int, length: Column | int = 1) -> Column:
    """Letters of the word from position ``at + start``, where ``at`` letters are read."""
    return F.substring("text", F.col("at") + start, F.lit(length) if isinstance(length, int) else length)


def _branching(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """States ``text, at, node`` without an edit: every node on a word's path from its middle to just before its end."""
    climbing = texts.select("text", "middle", F.col("text").alias("node"))
    levels = []
    while True:
        up = climbing.join(edges.select("node", "parent"), "node").filter(F.length("parent") >= F.col("middle"))
        climbing = saved(up.select("text", "middle", F.col("parent").alias("node")), "climbing-states")
        if climbing.isEmpty():
            break
        levels.append(climbing.select("text", F.length("node").alias("at"), "node"))
    return _all(levels, climbing.select("text", F.length("node").alias("at"), "node"))


def _all(levels: list[DataFrame], none: DataFrame) -> DataFrame:
    for level in levels:
        none = none.union(level)
    return none


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for every two distinct words of ``words`` that one inserted, deleted or replaced letter
    tells apart, in both directions."""
    size = F.length("word")
    texts = saved(words.select(F.explode(F.array(
        F.struct(F.concat(F.lit(FORWARDS), "word").alias("text"), (1 + F.floor(size / 2)).alias("middle")),
        F.struct(F.concat(F.lit(BACKWARDS), F.reverse("word")).alias("text"), (1 + F.ceil(size / 2)).alias("middle")),
    )).alias("x")).select("x.*"), "trie-words")
    edges = _edges(texts.select("text"))
    open_ = _branching(texts, edges)
    # The edit stands where the two words part, so the letter after a deleted one is another one.
    deleted = open_.filter(_letters(1) != _letters(2)).select("text", (F.col("at") + 1).alias("at"), "node")
    # A replacement is found from the word whose letter sorts first.
    length = F.length("label")
    replaced = (open_.withColumnRenamed("node", "parent").join(edges, "parent")
                .filter((F.col("first") > _letters(1)) & (F.substring("label", F.lit(2), length) == _letters(2, length - 1))
                        & (F.col("at") + length <= F.length("text")))
                .select("text", (F.col("at") + length).alias("at"), "node"))
    frontier, ends = saved(deleted.union(replaced), "edited-states"), []
    while not frontier.isEmpty():
        ends.append(frontier.filter(F.col("at") == F.length("text")).select("text", "node"))
        onward = frontier.filter(F.col("at") < F.length("text")).select("text", "at", F.col("node").alias("parent"), _letters(1).alias("first"))
        frontier = saved(onward.join(edges, ["parent", "first"]).filter(F.col("label") == _letters(1, length))
                         .select("text", (F.col("at") + length).alias("at"), "node"), "edited-states")

    def word(text: str) -> Column:
        rest = F.substring(text, F.lit(2), F.length(text))
        return F.when(F.startswith(F.col(text), F.lit(BACKWARDS)), F.reverse(rest)).otherwise(rest)

    found = _all(ends, frontier.select("text", "node")).select(word("text").alias("word"), word("node").alias("near"))
    found = found.join(words.select(F.col("word").alias("near")), "near", "left_semi").select("word", "near").distinct()
    return found.union(found.select("near", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it over ``form``. Each round doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if roots.filter("next is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def variants(words: DataFrame, how: Spelling = Spelling()) -> DataFrame:
    """Every row of ``words`` (distinct ``word``, uses ``n``) with the words near it.

    ``form`` is the near word with most uses (of equal ones the first in code-point
    order) if it has at least ``how.factor`` times as many, else NULL; ``root`` follows
    forms to the last one and is the word itself without any. ``n_near`` counts near
    words and ``form_n`` gives the form's uses.
    """
    words = saved(words.select("word", "n"), "counted-words")
    uses = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(words).join(uses, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.col1") >= how.factor * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.col1")).alias("n"))).alias("form")),
        "near-words")
    roots = _roots(found.filter("form is not null").select("word", "form.form"))
    return found.join(roots, "word", "left").select(
        "word", "form.form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n"))


def spelling_variants(docs: DataFrame, how: Spelling = Spelling()) -> DataFrame:
    """The frequent words of all texts of ``docs`` (column ``text``) with their more frequent variants, see ``variants``.

    Texts that are NULL or have no such word add nothing; repeated rows count as often as they stand there.
    """
    return variants(word_counts(docs, how), how)
