"""Scoring of texts with a bigram language model learned from the same corpus.

A word's probability after the word before it mixes three maximum-likelihood
estimates: of the word pair, of the word alone, and of any word at all. How much
each counts depends on how often the preceding word was seen. These weights come
from deleted interpolation: each training word in turn is held out of the counts,
and expectation-maximisation finds the weights that predict the held-out words best.

The counts are as large as the corpus, so no machine ever holds them. Texts are
encoded into blocks of whole documents. A block sends each range of 64-bit word
and pair hashes the distinct ones it has, with their counts; the task of that
range adds them up and answers each block. Frequent words are thus counted within
blocks before anything is shuffled. In a large corpus, groups of blocks are added
up first.

Spark reads thousands of rows at once, and a row here holds a whole array. Arrays are
therefore packed when they are made and unpacked one block or range at a time, so the
memory of a task follows the stored size of its part and not the size of the arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderflow.llm.tables import read, saved
from orderflow.llm.text import byte_words, part_of

START, END = np.uint64(1), np.uint64(2)
BLOCK_TOKENS = 1 << 19
# Hashes of one range that a task adds up, about.
RANGE_TOKENS = 1 << 21
# Pieces that a block is cut into at most; a larger corpus is added up in more levels.
FAN = 256
STEPS = 4  # histogram cells per doubling of a probability


def _packed(values: np.ndarray, kind: type) -> bytes:
    """``values`` as compressed bytes, after their length."""
    plain = values.astype(kind).tobytes()
    return len(plain).to_bytes(8, "little") + pa.compress(plain, codec="zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True), kind)


def _joined(pieces: Iterable[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(_unpacked(piece, kind) for piece in pieces)])


def encode(docs: DataFrame) -> DataFrame:
    """Blocks of whole documents from rows ``doc_id, text, learn``.

    ``words`` holds the sorted hashes of a block's distinct words, and ``tokens`` the
    documents one after the other as places in ``words``, each between START and END.
    """
    def block(number: int, rows: list) -> pd.DataFrame:
        ids: dict[bytes, int] = {}
        texts = [np.fromiter((ids.setdefault(w, len(ids)) for w in text), np.int64, len(text)) + 2 for _, text, _ in rows]
        hashes = np.array([START, END, *map(xxh3_64_intdigest, ids)], np.uint64)
        words, place = np.unique(hashes, return_inverse=True)
        tokens = place[np.concatenate([part for text in texts for part in ([0], text, [1])])]
        return pd.DataFrame({"block": [number], "doc_id": [[i for i, _, _ in rows]], "learn": [[x for _, _, x in rows]],
                             "sizes": [[len(text) for text in texts]], "n_learned": [sum(len(t) + 1 for t, r in zip(texts, rows) if r[2])],
                             "n_tokens": [len(tokens)], "words": [words.tobytes()], "tokens": [_packed(tokens, np.int32)]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, rows, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc_id, text, learn in zip(batch["doc_id"].astype(object), batch["text"], batch["learn"]):
                rows.append((None if pd.isna(doc_id) else int(doc_id), byte_words(text), learn))
                size += len(rows[-1][1]) + 2
                if size >= BLOCK_TOKENS:
                    yield block(number, rows)
                    number, rows, size = number + 1, [], 0
        if rows:
            yield block(number, rows)

    return docs.select("doc_id", "text", "learn").mapInPandas(
        run, "block bigint, doc_id array<bigint>, learn array<boolean>, sizes array<bigint>, n_learned bigint, "
             "n_tokens bigint, words binary, tokens binary")


class _Block:
    """One encoded block with the hashes of its word pairs."""

    def __init__(self, row) -> None:
        self.words, tokens = np.frombuffer(row.words, np.uint64), _unpacked(row.tokens, np.int32)
        start = tokens == np.searchsorted(self.words, START)
        at = np.flatnonzero(~start)
        self.word, self.before = tokens[at], tokens[at - 1]
        sizes = np.array(row.sizes) + 1
        self.doc_id, self.ends = row.doc_id, np.cumsum(sizes)
        self.learn = np.repeat(np.array(row.learn, bool), sizes)
        self.starts = start, np.array(row.learn, bool)
        mixed = (self.words[self.before] ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
        self.pairs, self.pair = np.unique((mixed ^ (mixed >> np.uint64(29))) + self.words[self.word], return_inverse=True)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often the learned documents have each word (START: once each) and each pair."""
        words = np.bincount(self.word[self.learn], minlength=len(self.words))
        words[np.searchsorted(self.words, START)] = self.starts[1].sum()
        return words, np.bincount(self.pair[self.learn], minlength=len(self.pairs))

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.concatenate([[0], self.ends[:-1]]))


def _pieces(holder: int, ranges: int, part: range, counted: dict, kind: type) -> pd.DataFrame:
    """Sorted hashes of ``holder`` with their counts, one row for each range in ``part`` of all ``ranges`` of the hash."""
    edges = np.array([(k << 64) // ranges for k in part[1:]], np.uint64)
    columns = {"block": holder, "range": part}
    for name, (keys, counts) in counted.items():
        at = np.searchsorted(keys, edges)
        columns[name] = [piece.tobytes() for piece in np.split(keys, at)]
        columns[f"{name}_n"] = [_packed(piece, kind) for piece in np.split(counts, at)]
    return pd.DataFrame(columns)


REQUEST = "block bigint, range int, word binary, word_n binary, pair binary, pair_n binary"
ANSWER = "block bigint, range int, word_n binary, pair_n binary, distinct bigint"


def _requests(blocks: DataFrame, fan: int) -> DataFrame:
    """Each block's distinct hashes and their counts, cut into ``fan`` ranges of the hash."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = _Block(row)
                words, pairs = block.counts()
                yield _pieces(row.block, fan, range(fan), {"word": (block.words, words), "pair": (block.pairs, pairs)}, np.uint32)

    return blocks.select("block", "doc_id", "learn", "sizes", "words", "tokens").mapInPandas(run, REQUEST)


class _Sums:
    """The distinct hashes of many pieces, with their summed counts."""

    def __init__(self, keys: pd.Series, counts: pd.Series, kind: type) -> None:
        self.sizes = keys.map(len).to_numpy() // 8
        self.keys, self.place = np.unique(np.frombuffer(b"".join(keys), np.uint64), return_inverse=True)
        # Whole numbers below 2 ** 53 are exact as doubles.
        self.counts = np.bincount(self.place, _joined(counts, kind), len(self.keys)).astype(np.uint64)

    def per_piece(self, totals: np.ndarray) -> list[bytes]:
        """``totals`` of the distinct hashes, in the shape of the pieces."""
        return [_packed(piece, np.uint64) for piece in np.split(totals[self.place], np.cumsum(self.sizes)[:-1])]


def _answers(requests: DataFrame, holders: int, fan: int, level: int, levels: int) -> DataFrame:
    """The corpus-wide counts of the hashes in ``requests``, which come from ``holders`` blocks cut into fan ** level ranges.

    On the last level, one task adds up a range for all blocks. Before it, a task adds up a range for one
    group of blocks, cuts it into ``fan`` finer ranges and asks the next level as if the group were a block. Every
    block and group thus sends ``fan`` pieces, however many ranges there are, so the pieces grow with the
    corpus and not with its square.
    """
    kind = np.uint32 if level == 1 else np.uint64
    sums = lambda group: [_Sums(group[name], group[f"{name}_n"], kind) for name in ("word", "pair")]

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        words, pairs = sums(group)
        return pd.DataFrame({"block": group["block"], "range": group["range"], "word_n": words.per_piece(words.counts),
                             "pair_n": pairs.per_piece(pairs.counts), "distinct": int(((words.counts > 0) & (words.keys != START)).sum())})

    if level == levels:
        return saved(requests.groupBy("range").applyInPandas(answer, ANSWER), "corpus-counts")

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        finer = range(key[1] * fan, (key[1] + 1) * fan)
        return _pieces(key[0], fan ** (level + 1), finer, {
            name: (found.keys, found.counts) for name, found in zip(("word", "pair"), sums(group))}, np.uint64)

    def spread(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        above = above.sort_values("range")
        words, pairs = (found.per_piece(_joined(above[name], np.uint64))
                        for name, found in zip(("word_n", "pair_n"), sums(group)))
        return pd.DataFrame({"block": group["block"], "range": group["range"], "word_n": words, "pair_n": pairs,
                             "distinct": int(above["distinct"].sum())})

    groups = math.ceil(holders ** ((levels - level) / (levels - level + 1)))
    grouped = saved(requests, "block-counts").withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)))
    merged = grouped.groupBy("group", "range").applyInPandas(merge, REQUEST)
    above = _answers(merged, groups, fan, level + 1, levels).withColumn("coarse", F.floor(F.col("range") / fan).cast("int"))
    return saved(grouped.groupBy("group", "range").cogroup(above.groupBy("block", "coarse")).applyInPandas(spread, ANSWER), "corpus-counts")


@dataclass(frozen=True)
class Counts:
    """The encoded corpus with the corpus-wide counts of its words and pairs."""

    blocks: DataFrame
    answers: DataFrame
    tokens: int
    distinct: int

    def apply(self, use: Callable[[_Block, np.ndarray, np.ndarray, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
        """``use(block, word, before, pair)`` for each block, with three counts per token."""
        def run(blocks: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
            parts = parts.sort_values("range")
            words, pairs = (_joined(parts[name], np.uint64).astype(float) for name in ("word_n", "pair_n"))
            block = _Block(next(blocks.itertuples()))
            return use(block, words[block.word], words[block.before], pairs[block.pair])

        # One block at a time: with all of a task's blocks at once, memory would grow with the corpus.
        parts = self.answers.select("block", "range", "word_n", "pair_n")
        return self.blocks.groupBy("block").cogroup(parts.groupBy("block")).applyInPandas(run, schema)


def count(docs: DataFrame) -> Counts:
    """Encode ``docs`` (``doc_id, text, learn``) and count the words and pairs of those with ``learn``."""
    blocks = saved(encode(docs), "text-blocks")
    sums = blocks.agg(F.sum("n_learned").alias("learned"), F.sum("n_tokens").alias("all"), F.count(F.lit(1)).alias("blocks")).first()
    ranges = 1 + int(sums["all"] or 0) // RANGE_TOKENS
    levels = next(n for n in range(1, 65) if FAN ** n >= ranges)
    fan = next(n for n in range(1, FAN + 1) if n ** levels >= ranges)
    answers = _answers(_requests(blocks, fan), sums["blocks"], fan, 1, levels)
    distinct = answers.groupBy("range").agg(F.max("distinct").alias("n")).agg(F.sum("n")).first()[0]
    return Counts(blocks, answers, sums["learned"] or 0, distinct or 0)


def _level(before: np.ndarray) -> np.ndarray:
    """The bucket of a preceding word that was seen ``before`` times: one per doubling."""
    return np.log2(before + 1).astype(np.int64)


def _mixture(cells: pd.DataFrame, rounds: int = 50) -> np.ndarray:
    """Weights of pair, word and any word for words with one level of preceding word, by expectation-maximisation.

    ``cells`` counts words by how many times likelier the pair and the word estimates are than any word.
    """
    odds = np.column_stack([np.where(cells[c] < 0, 0, 2.0 ** (cells[c] / STEPS)) for c in ("pair", "word")] + [np.ones(len(cells))])
    weights = np.full(3, 1 / 3)
    for _ in range(rounds):
        parts = odds * weights
        weights = (parts / parts.sum(axis=1, keepdims=True) * cells["n"].to_numpy()[:, None]).sum(axis=0) + 0.1
        weights /= weights.sum()
    return weights


def mixture_weights(counts: Counts) -> np.ndarray:
    """One row of three weights per level of the preceding word's count."""
    total, unseen = max(1, counts.tokens - 1), 1 / (counts.distinct + 1)

    def cells(block: _Block, word: np.ndarray, before: np.ndarray, pair: np.ndarray) -> pd.DataFrame:
        word, before, pair = (n[block.learn] - 1 for n in (word, before, pair))
        scale = lambda p: np.where(p > 0, np.maximum(0, np.rint(STEPS * np.log2(np.maximum(p, 1e-300) / unseen))), -1)
        found = pd.DataFrame({"level": _level(before), "pair": scale(pair / np.maximum(before, 1)), "word": scale(word / total)}, dtype="int64")
        return found.value_counts().rename("n").reset_index()

    schema = "level bigint, pair bigint, word bigint, n bigint"
    histogram = counts.apply(cells, schema).groupBy("level", "pair", "word").agg(F.sum("n").alias("n"))
    histogram = saved(histogram, "token-histogram").toPandas()  # at most one row per level and pair of ratios
    weights = np.tile([0.0, 0.9, 0.1], (65, 1))
    for level, group in histogram.groupby("level"):
        weights[level:] = _mixture(group)  # levels that training lacks take those of the next lower one
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Base and model log10 probability of each whole ``text`` of ``docs`` (``doc_id, text, learn``).

    Only rows with ``learn`` teach the model. A text ends with an end token, so a NULL
    or empty text is that token alone. ``n_known`` counts tokens that training has. The
    base score is that of single words with half a count added to each.
    """
    counts = count(docs)
    weights = mixture_weights(counts)
    tokens, distinct = counts.tokens, counts.distinct

    def score(block: _Block, word: np.ndarray, before: np.ndarray, pair: np.ndarray) -> pd.DataFrame:
        base = np.log10((word + 0.5) / (tokens + 0.5 * (distinct + 1)))
        estimates = np.column_stack([pair / np.maximum(before, 1), word / max(tokens, 1), np.full(len(word), 1 / (distinct + 1))])
        mixed = weights[_level(before)]
        # A pair estimate needs a known preceding word; its weight goes to the others where there is none.
        likely = (mixed * estimates).sum(axis=1) / np.where(before > 0, 1, 1 - mixed[:, 0])
        return pd.DataFrame({
            "doc_id": pd.array(block.doc_id, "Int64"), "n_tokens": block.per_document(np.ones(len(word))).astype(int),
            "n_known": block.per_document(word > 0).astype(int), "train_tokens": tokens,
            "base_score": block.per_document(base), "score": block.per_document(np.log10(likely))})

    return counts.apply(score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every stored document; one in five documents, chosen by id, is never learned from."""
    held_out = part_of(F.col("doc_id")) == 1
    scores = score_texts(read(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
