"""Quality filtering by weak supervision.

Simple rules look at measures of a text and each votes good, bad or abstains.
No labels are needed: expectation-maximisation over the counts of vote patterns
estimates how often each rule is right, and a text's posterior probability of
being good decides. One weak objection no longer rejects a text.

Everything runs as Spark expressions and aggregates; only the
accuracies (one number per rule) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tables import read, saved
from orderflow.llm.text import bound, words

GOOD, BAD, ABSTAIN = 1, -1, 0
SYMBOLS = r"[#*$%&|<>]"
PLACE_BITS = 28
# Letters with their accents, vowel signs and joiners only, but for one closing punctuation mark.
PLAIN_WORD = r"(?<![^ \t-\r])\p{L}[\p{L}\p{M}\x{200C}\x{200D}]*+[.,;:?!]?(?![^ \t-\r])"


def _repeated_words(ws: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    A window is one number: its hash above, its place in the low ``PLACE_BITS``. Sorted,
    equal windows become neighbours, and neighbours with one hash are compared word by
    word. The starts of repeated windows are p1 < p2 < ...; each adds the words up to
    the next start, three at most.
    """
    window = lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2))
    places = F.when(F.size(ws) >= 3, F.sequence(F.lit(0), F.size(ws) - 3)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(places, lambda i: window(i).bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(i.cast("long")))
    place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")

    def equal(x: Column, y: Column) -> Column:
        same = lambda k: F.get(ws, place(x) + k) == F.get(ws, place(y) + k)
        return (F.shiftright(x, PLACE_BITS) == F.shiftright(y, PLACE_BITS)) & same(0) & same(1) & same(2)

    def starts(ordered: Column) -> Column:
        beside = lambda x, j: F.coalesce(equal(x, F.get(ordered, j + 1)), F.lit(False)) | (
            (j > 0) & equal(x, F.get(ordered, F.greatest(j - 1, F.lit(0)))))
        return F.sort_array(F.transform(F.filter(ordered, beside), place))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return bound(bound(F.sort_array(windows), starts), covered)


def measures(text: Column) -> Column:
    """A struct of counts of one text; all 0 for NULL or empty texts.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_lines`` (lines with a word), ``n_repeat_words`` (words in three-word windows
    found at least twice), ``n_shouted`` (runs of capitals), ``n_plain`` (words of
    letters, perhaps closed by one punctuation mark), ``n_distinct`` words.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def counts(ws: Column) -> Column:
        return bound(lines, lambda ls: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            F.size(ls).cast("long").alias("n_lines"),
            _repeated_words(ws).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_shouted"),
            F.regexp_count(text, F.lit(PLAIN_WORD)).cast("long").alias("n_plain"),
            F.size(F.array_distinct(ws)).cast("long").alias("n_distinct")))

    return bound(words(text), counts)


def base_failed(m: Column) -> Column:
    """Texts under 50 words, or with more than half of their words in repeated windows, always go."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote. Rules for one defect abstain where it is absent, as that says little about the rest."""
    n = m["n_words"]
    bad_if = lambda defect: F.when(defect, BAD).otherwise(ABSTAIN)
    return {
        "plain_words": F.when(100 * m["n_plain"] >= 75 * n, GOOD).when(100 * m["n_plain"] < 50 * n, BAD).otherwise(ABSTAIN),
        "symbols": bad_if(100 * m["n_symbols"] >= 15 * n),
        "repetition": bad_if(100 * m["n_repeat_words"] >= 35 * n),
        "repeated_lines": bad_if((m["n_dup_lines"] >= 3) & (100 * m["n_dup_lines"] >= 30 * m["n_lines"])),
        "capitals": bad_if(100 * m["n_shouted"] >= 25 * n),
        "word_length": bad_if((m["word_chars"] < 2 * n) | (m["word_chars"] > 15 * n)),
        # The vocabulary of a text grows with about the square root of its length.
        "vocabulary": bad_if(100 * m["n_distinct"] <= F.least(15 * n, 670 * F.sqrt(n))),
    }


@dataclass(frozen=True)
class VoteModel:
    """How often each rule's votes are right; without votes a text is as likely good as bad."""

    accuracy: dict[str, float]

    def log_odds(self, vote_of: dict[str, Column]) -> Column:
        """Natural-log odds that a text with these votes is good."""
        return reduce(lambda a, b: a + b, (v * log(self.accuracy[r] / (1 - self.accuracy[r])) for r, v in vote_of.items()))

    def quality(self, m: Column) -> Column:
        """Posterior probability that a text with measures ``m`` is good."""
        return 1 / (1 + F.exp(-self.log_odds(votes(m))))


def fit_votes(measured: DataFrame, m: Column, max_rounds: int = 30, tolerance: float = 1e-3,
              first_guess: float = 0.8, guess_weight: float = 10.0) -> VoteModel:
    """Estimate each rule's accuracy from all rows by expectation-maximisation.

    Rows enter as counts per vote pattern, at most ``3 ** rules`` of them. The
    first guess counts as ``guess_weight`` votes, and accuracies stay within 0.55
    to 0.99, so no rule turns against its meaning. Without rows the guess stands.
    """
    vote_of = votes(m)
    rules = list(vote_of)
    patterns = saved(measured.select(*(v.alias(r) for r, v in vote_of.items())).groupBy(*rules)
                     .agg(F.count(F.lit(1)).alias("n")), "vote-patterns")
    model = VoteModel(dict.fromkeys(rules, first_guess))
    for _ in range(max_rounds):
        good = 1 / (1 + F.exp(-model.log_odds({r: F.col(r) for r in rules})))
        right = {r: F.when(F.col(r) == GOOD, good).when(F.col(r) == BAD, 1 - good).otherwise(0.0) for r in rules}
        sums = patterns.agg(*(F.sum(F.col("n") * right[r]).alias(f"{r} right") for r in rules),
                            *(F.sum(F.col("n") * F.abs(F.col(r))).alias(f"{r} votes") for r in rules)).first()
        share = {r: ((sums[f"{r} right"] or 0) + first_guess * guess_weight) / ((sums[f"{r} votes"] or 0) + guess_weight)
                 for r in rules}
        before, model = model, VoteModel({r: min(0.99, max(0.55, x)) for r, x in share.items()})
        if all(abs(before.accuracy[r] - model.accuracy[r]) < tolerance for r in rules):
            break
    return model


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (all columns) whose ``text`` is probably good.

    Texts that are NULL, empty or under 50 words go. Equal rows are judged alike.
    """
    model = fit_votes(docs.select(measures(F.col("text")).alias("m")), F.col("m"))
    return docs.filter(bound(measures(F.col("text")), lambda m: ~base_failed(m) & (model.quality(m) >= threshold)))


def assess(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Measures, ``quality`` (0 to 1) and the verdict ``kept`` per row of ``docs``, identified by ``doc_id``."""
    measured = saved(docs.select("doc_id", measures(F.col("text")).alias("m")), "quality")
    m = F.col("m")
    quality = fit_votes(measured, m).quality(m)
    return measured.select("doc_id", "m.*", base_failed(m).alias("base_failed"), quality.alias("quality"),
                           (~base_failed(m) & (quality >= threshold)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every stored document."""
    return assess(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
