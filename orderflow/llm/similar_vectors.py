"""Near-duplicate embeddings: a graph of nearest neighbours, refined until it holds the close pairs.

1. Each vector keeps a list of its most similar others. The first entries come from
   random orders that place similar vectors side by side, cut into blocks of neighbours.
2. Neighbours of neighbours are compared, since they are likely to be neighbours
   themselves: around every vector, those on its list and those that list it.
3. An audit compares a sample of vectors with all others. Further rounds follow until
   enough of the sample's links are found.
4. Entries at or above the threshold are links, and linked vectors form groups. A list
   full of links says nothing about those it has no room for, so it is enlarged to
   all such vectors of its group. Around the group's centre, those near enough to it are all
   linked with each other and only counted; the others are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.tables import read, saved

BITS = 62
# Rows of each side that one task compares when a group's vectors are too far apart to be only counted.
COMPARED_AT_ONCE = 2048
# Slack in the angles that decide whether pairs are counted without a comparison.
SLACK = 1e-6


@dataclass(frozen=True)
class Closeness:
    """Vectors are linked at this ``cosine`` or more.

    A round compares blocks of ``block`` vectors in ``orders`` random orders, then neighbours
    of neighbours. ``audited`` vectors are compared with all others, and ``recall`` is
    the share of their links that must be found before the search ends, or ``rounds``
    have passed.
    """

    cosine: float = 0.95
    neighbours: int = 10
    block: int = 512
    orders: int = 3
    audited: int = 1000
    recall: float = 0.99
    rounds: int = 8


def _units(vectors: pd.Series) -> np.ndarray:
    """One row of length 1 per vector."""
    rows = np.concatenate(vectors.to_list()).reshape(len(vectors), -1).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def comparable(embeddings: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared: all components are finite numbers, some not 0.

    Shorter vectors are filled up with zeros. Of rows with one ``vec_id`` the smallest vector counts.
    """
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    fit = embeddings.filter(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    size = fit.agg(F.max(F.size("embedding"))).first()[0] or 0
    filling = F.transform(F.sequence(F.lit(1), F.lit(size) - F.size("embedding")), lambda _: F.lit(0).cast("float"))
    vector = F.when(F.size("embedding") < size, F.concat("embedding", filling)).otherwise(F.col("embedding"))
    return fit.groupBy(F.col("vec_id").alias("id")).agg(F.min(vector).alias("vector"))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Batches that hold whole blocks only, with the bounds of the blocks."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        starts = np.flatnonzero(np.diff(rest["block"].to_numpy())) + 1
        if len(starts):
            yield rest.iloc[:starts[-1]], np.concatenate([[0], starts])
            rest = rest.iloc[starts[-1]:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def _smallest_reached(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Per row the smallest id it reaches over ``near`` rows."""
    found, before = ids, None
    while before is None or (found != before).any():
        before = found
        found = np.minimum(found, np.where(near, found, np.iinfo(np.int64).max).min(axis=1))
    return found


def _compared(members: DataFrame, how: Closeness) -> DataFrame:
    """Compare the rows ``block, id, vector, worst`` of each block, which stand together, with each other.

    Gives the best others of each ``id`` that are more similar than its ``worst`` known one:
    ``id``, ``other``, ``cosine``. Rows without a cosine name the smallest id that links lead to within the block.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, bounds in _blocks(batches):
            all_ids, units, worst = batch["id"].to_numpy(), _units(batch["vector"]), batch["worst"].to_numpy()
            found = []
            for start, end in zip(bounds, bounds[1:]):
                ids, rows = all_ids[start:end], units[start:end]
                cosine = rows @ rows.T
                cosine[ids[:, None] == ids] = -2
                near = cosine >= how.cosine
                if near.any():
                    root = _smallest_reached(near, ids)
                    linked = np.flatnonzero(root != ids)
                    found.append((ids[linked], root[linked], np.full(len(linked), np.nan)))
                if len(ids) > how.neighbours:
                    best = np.argpartition(-cosine, how.neighbours - 1, axis=1)[:, :how.neighbours]
                else:
                    best = np.broadcast_to(np.arange(len(ids)), cosine.shape)
                score = np.take_along_axis(cosine, best, axis=1)
                row, place = np.nonzero(score > np.maximum(worst[start:end, None], -2))
                found.append((ids[row], ids[best[row, place]], score[row, place]))
            ids, others, scores = map(np.concatenate, zip(*found))
            yield pd.DataFrame({"id": ids, "other": others, "cosine": scores})

    rows = members.select("block", "id", "vector", "worst").mapInPandas(compare, "id bigint, other bigint, cosine double")
    return saved(rows.withColumn("cosine", F.nanvl("cosine", F.lit(None))), "compared-vectors")


def _side_by_side(vectors: DataFrame, how: Closeness, turn: int) -> DataFrame:
    """``vectors`` in ``how.orders`` random orders, each cut into blocks.

    An order sorts by the sides of random planes on which a vector lies, so the nearer
    two vectors are, the longer they stay together.
    """
    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = _units(batch["vector"])
                planes = np.random.default_rng([turn, 7]).normal(size=(rows.shape[1], how.orders * BITS))
                bits = (rows @ planes > 0).reshape(len(batch), how.orders, BITS)
                yield batch.assign(codes=list(bits @ (1 << np.arange(BITS, dtype=np.int64)[::-1])))

    kind = vectors.schema["vector"].dataType.simpleString()
    coded = vectors.mapInPandas(sides, f"id bigint, vector {kind}, worst double, codes array<bigint>")
    ordered = (coded.select(F.posexplode("codes").alias("order", "code"), "id", "vector", "worst")
               .withColumn("tie", F.xxhash64("id", F.lit(turn), "order"))
               .repartitionByRange("order", "code", "tie").sortWithinPartitions("order", "code", "tie"))
    return ordered.withColumn("block", F.floor(F.monotonically_increasing_id() / how.block))


def _around(vectors: DataFrame, lists: DataFrame, how: Closeness) -> DataFrame:
    """Per vector, those on its list and those that list it, as blocks. One that is on very many lists gets several blocks."""
    pairs = lists.select(F.col("id").alias("centre"), F.col("other").alias("id")).union(lists.select("other", "id"))
    often = 4 * how.neighbours
    popular = lists.groupBy(F.col("other").alias("centre")).agg(F.ceil(F.count(F.lit(1)) / often).alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    block = F.xxhash64("centre", part).alias("block")
    return pairs.distinct().join(popular, "centre", "left").select("id", block).join(vectors, "id").repartition("block").sortWithinPartitions("block", "id")


def _best(found: DataFrame, how: Closeness) -> DataFrame:
    """The most similar others of each ``id``. Equal ones are taken by chance, so copies don't all list the same few."""
    order = Window.partitionBy("id").orderBy(F.desc("cosine"), F.xxhash64("id", "other"))
    pairs = found.filter("cosine is not null").groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
    return saved(pairs.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= how.neighbours).drop("place"), "neighbour-lists")


def _with_worst(vectors: DataFrame, lists: DataFrame, how: Closeness) -> DataFrame:
    """Add ``worst``, the cosine of the last entry of a full list, else -2."""
    last = lists.groupBy("id").agg(F.when(F.count(F.lit(1)) == how.neighbours, F.min("cosine")).alias("worst"))
    return vectors.join(last, "id", "left").select("id", "vector", F.coalesce("worst", F.lit(-2.0)).alias("worst"))


def _found_share(grouped: DataFrame, how: Closeness, turn: int) -> float:
    """Mean share of its links that a sampled vector finds in its own group, by comparison with every vector."""
    sample = grouped.orderBy(F.xxhash64("id", F.lit(turn))).limit(how.audited).toPandas()
    if sample.empty:
        return 1.0
    units, ids, groups = _units(sample["vector"]), sample["id"].to_numpy(), sample["component"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links = np.zeros((2, len(ids)), np.int64)
        for batch in batches:
            if len(batch):
                near = (units @ _units(batch["vector"]).T >= how.cosine) & (ids[:, None] != batch["id"].to_numpy())
                links += near.sum(axis=1), (near & (groups[:, None] == batch["component"].to_numpy())).sum(axis=1)
        yield pd.DataFrame({"id": ids, "links": links[0], "found": links[1]})

    counts = grouped.mapInPandas(compare, "id bigint, links bigint, found bigint").groupBy("id").agg(
        F.sum("links").alias("links"), F.sum("found").alias("found"))
    share = counts.filter("links > 0").agg(F.avg(F.col("found") / F.col("links"))).first()[0]
    return 1.0 if share is None else share


def neighbour_graph(vectors: DataFrame, how: Closeness = Closeness()) -> tuple[DataFrame, DataFrame]:
    """The neighbour lists (``id``, ``other``, ``cosine``) of ``vectors``, and ``vectors`` with their ``component``."""
    lists = vectors.select("id", F.col("id").alias("other"), F.lit(0.0).alias("cosine")).limit(0)
    reached = lists.select("id", "other")
    for turn in range(how.rounds):
        for gather in (lambda known: _side_by_side(known, how, turn), lambda known: _around(known, lists, how)):
            found = _compared(gather(_with_worst(vectors, lists, how)), how)
            reached = reached.union(found.filter("cosine is null").select("id", "other"))
            lists = _best(lists.union(found), how)
        groups = connected_components(reached)
        grouped = saved(vectors.join(groups, vectors["id"] == groups["node"], "left")
                        .select("id", "vector", F.coalesce("component", "id").alias("component")), "grouped-vectors")
        if _found_share(grouped, how, turn) >= how.recall:
            break
    return lists, grouped


def _enlarged(dense: DataFrame, how: Closeness) -> DataFrame:
    """``id`` and ``n``, its links, among the vectors of ``dense`` (``id, vector, component``) of the same component."""
    centre = dense.groupBy("component").agg(vector_to_array(Summarizer.mean(array_to_vector(F.col("vector").cast("array<double>")))).alias("centre"))

    def angles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cosine = (_units(batch["vector"]) * _units(batch["centre"])).sum(axis=1)
                yield batch.drop(columns="centre").assign(inner=np.arccos(np.clip(cosine, -1, 1)) <= acos(how.cosine) / 2 - SLACK)

    kind = dense.schema["vector"].dataType.simpleString()
    placed = saved(dense.join(centre, "component").select("id", "vector", "component", "centre").mapInPandas(
        angles, f"id bigint, vector {kind}, component bigint, inner boolean"), "dense-vectors")
    parts = lambda n: F.ceil(n / COMPARED_AT_ONCE).cast("int")
    groups = placed.groupBy("component").agg(F.count_if("inner").alias("n_inner"), parts(F.count(F.lit(1))).alias("parts"),
                                             parts(F.count_if(~F.col("inner"))).alias("outer_parts"))
    rows = placed.join(groups, "component")
    counted = rows.filter("inner").select("id", (F.col("n_inner") - 1).alias("n"))
    # The outer vectors meet all of their group, part by part.
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    outer = saved(rows.filter("not inner"), "outer-vectors").select("component", "id", "vector", own("outer_parts").alias("a"), each("parts").alias("b"))
    everyone = rows.filter("outer_parts > 0").select("component", "id", "vector", "inner", own("parts").alias("b"), each("outer_parts").alias("a"))

    def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame({"id": [], "n": []})
        near = (_units(some["vector"]) @ _units(others["vector"]).T >= how.cosine) & (some["id"].to_numpy()[:, None] != others["id"].to_numpy())
        inner = others["inner"].to_numpy(bool)
        return pd.DataFrame({"id": np.concatenate([some["id"], others["id"][inner]]), "n": np.concatenate([near.sum(axis=1), near.sum(axis=0)[inner]])})

    keys = ("component", "a", "b")
    return counted.union(outer.groupBy(*keys).cogroup(everyone.groupBy(*keys)).applyInPandas(compare, "id bigint, n bigint"))


def near_vectors(embeddings: DataFrame, how: Closeness = Closeness()) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings`` (``vec_id``, ``embedding``).

    ``component_id`` is the smallest id reached over links and ``kept`` marks that vector.
    Vectors that are NULL, zero or hold a NULL or non-finite component have no links. Ids
    identify vectors; a row without one is kept and linked with nothing.
    """
    vectors = saved(comparable(embeddings), "vectors")
    lists, grouped = neighbour_graph(vectors, how)
    links = lists.filter(F.col("cosine") >= how.cosine)
    full = saved(links.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == how.neighbours).select("id"), "full-lists")
    flag = lambda side: full.select(F.col("id").alias(side), F.lit(True).alias(f"full_{side}"))
    pairs = links.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    listed = (pairs.join(flag("a"), "a", "left").join(flag("b"), "b", "left").filter("full_a is null or full_b is null")
              .select(F.explode(F.array("a", "b")).alias("id"), F.lit(1).cast("bigint").alias("n")))
    dense = saved(grouped.join(full, "id", "left_semi"), "full-vectors")
    counts = listed.union(_enlarged(dense, how)).groupBy("id").agg(F.sum("n").alias("n"))
    found = grouped.join(counts, "id", "left").select(F.col("id").alias("vec_id"), "component", "n")
    return embeddings.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every stored embedding, whatever its label."""
    return near_vectors(read(spark, folder, "embeddings"))
