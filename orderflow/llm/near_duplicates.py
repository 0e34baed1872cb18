"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

1. Each text becomes its set of word shingles, from which come MinHash samples,
   band keys (hashes of a few samples each) and an odd sketch: a bitmap in which
   every sample flips one bit. Two sketches differ in about twice as many bits as
   the texts differ in samples, which tells high similarities apart precisely.
2. Documents with equal sets form one class, represented by its smallest id.
3. Classes that share a band key are candidates. In each group of candidates all
   members are first compared with the smallest and the largest one only. The
   documents of groups still spread over several components are then looked up by
   their rarest shingles, which every similar pair shares, so no link that could
   join two components is skipped and large groups never produce all their pairs.
4. A candidate pair close enough by its sketches is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from orderflow.llm.components import connected_components
from orderflow.llm.tables import read, saved
from orderflow.llm.text import byte_words

SKETCH_BITS = 512
CHUNK = 4096
COUNTERS = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Texts are near duplicates when their shingle sets share at least ``percent`` of their union.

    With 30 bands of 5 samples, two texts at 80 % miss every common band once in 150,000 pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 30
    rows: int = 5

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    def most_differing_bits(self) -> int:
        """Bits in which the sketches of a near-duplicate pair differ at most, five standard deviations out."""
        similar = self.percent / 100
        apart = 1 - similar + 5 * (similar * (1 - similar) / self.samples) ** 0.5
        return round(SKETCH_BITS / 2 * (1 - exp(-4 * self.samples * min(1.0, apart) / SKETCH_BITS)))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; a shorter text is one run, no words give none."""
    tokens = byte_words(text)
    size = min(size, len(tokens))
    if not size:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    count = len(tokens) - size + 1
    runs = np.full(count, size, np.uint64)
    for k in range(size):
        runs = _mixed(runs ^ hashes[k:k + count]) * np.uint64(2 * k + 3)
    return np.unique(runs)


def _sketcher(how: Similarity):
    constants = np.random.default_rng(11).integers(0, 1 << 64, (2, how.samples, 1), dtype=np.uint64)
    flips, factors = constants[0], constants[1] | np.uint64(1)
    number = np.arange(how.samples, dtype=np.uint64)

    def sketch(found: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        low = np.full(how.samples, ~np.uint64(0))
        for start in range(0, len(found), CHUNK):
            np.minimum(low, ((found[start:start + CHUNK] ^ flips) * factors).min(axis=1), out=low)
        low = _mixed(low + number)
        bands = reduce(lambda key, row: _mixed(key ^ row), low.reshape(how.bands, how.rows).T, number[:how.bands])
        odd = np.bincount((low % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
        return xxh3_128_digest(found.tobytes()), bands.view(np.int64), np.packbits(odd.astype(np.uint8)).view(np.int64)

    return sketch


def sketches(docs: DataFrame, how: Similarity) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``content`` (hash of the set), ``bands`` and ``sketch``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = _sketcher(how)
        for batch in batches:
            found = [shingles(text, how.shingle_words) for text in batch["text"]]
            content, bands, bits = zip(*map(sketch, found)) if found else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in found],
                                "content": content, "bands": bands, "sketch": bits})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>, sketch array<bigint>")


def _differing_bits(a: Column, b: Column) -> Column:
    return reduce(lambda x, y: x + y, (F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))))
                                       for i in range(SKETCH_BITS // 64)))


def _close(pairs: DataFrame, classes: DataFrame, how: Similarity) -> DataFrame:
    """The pairs ``a, b`` whose sketches differ in few enough bits."""
    of = lambda side: classes.select(F.col("id").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .filter(_differing_bits(F.col("sketch_a"), F.col("sketch_b")) <= how.most_differing_bits()).select("a", "b"))


def _sets(docs: DataFrame, ids: DataFrame, how: Similarity) -> DataFrame:
    """``id`` and ``found``, the full shingle set, of the documents whose ``doc_id`` is in ``ids``."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "found": [
                shingles(text, how.shingle_words).view(np.int64) for text in batch["text"]]})

    return (docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .mapInPandas(sets, "id bigint, found array<bigint>"))


def _confirmed(pairs: DataFrame, docs: DataFrame, how: Similarity) -> DataFrame:
    """The pairs ``a, b`` of document ids whose full shingle sets are similar enough."""
    needed = saved(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "candidate-ids")
    found = saved(_sets(docs, needed, how), "candidate-sets")
    of = lambda side: found.select(F.col("id").alias(side), F.col("found").alias(f"set_{side}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(of("a"), "a").join(of("b"), "b").withColumn("common", common)
            .filter(100 * F.col("common") >= how.percent * (F.size("set_a") + F.size("set_b") - F.col("common")))
            .select("a", "b"))


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each of ``COUNTERS`` hash classes occur in ``sets``: an array of fixed size."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(np.concatenate(batch["found"].to_list()) % COUNTERS, minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"counter": used, "n": total[used]})

    rows = sets.select("found").mapInPandas(count, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows["counter"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def _rarest(sets: DataFrame, how: Similarity) -> DataFrame:
    """The rarest shingles of each set, as many as two similar sets need to be sure to have one of them in common.

    ``place`` is the shingle's place from 0 when the set is sorted by rarity, ``size`` the size of the set.
    """
    counts = _shingle_counts(sets)

    def head(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for id_, component, found in zip(batch["id"], batch["component"], batch["found"]):
                length = len(found) - -(-how.percent * len(found) // 100) + 1
                rare = found[np.lexsort((found, counts[found % COUNTERS]))[:length]]
                yield pd.DataFrame({"shingle": rare, "place": np.arange(len(rare)), "id": id_, "component": component,
                                    "size": len(found)})

    return sets.mapInPandas(head, "shingle bigint, place int, id bigint, component bigint, size int")


def _fitting_places(rare: DataFrame, how: Similarity) -> DataFrame:
    """Per shingle, the sizes and places of two rows whose sets can be similar if it is the first that they share.

    Pages of one template agree in size and place, so those that differ too much have no
    fitting place, and drop out before any two of them are paired.
    """
    spots = rare.select("shingle", "size", "place").distinct()
    one, other = spots.alias("one"), spots.alias("other")
    common = F.least(F.col("one.size") - F.col("one.place"), F.col("other.size") - F.col("other.place"))
    return saved(one.join(other, (F.col("one.shingle") == F.col("other.shingle"))
                          & ((100 + how.percent) * common >= how.percent * (F.col("one.size") + F.col("other.size")))).select(
        "one.*", F.col("other.size").alias("other_size"), F.col("other.place").alias("other_place")), "fitting-places")


def _across_components(members: DataFrame, docs: DataFrame, links: DataFrame, how: Similarity) -> DataFrame:
    """Pairs ``a, b`` that may be similar, of documents in band groups that ``links`` leave in several components.

    Sets sorted by rarity can only be similar if their first common shingle stands
    early enough in both. Many different copies of one text, each changed too much
    to be linked, differ in their rarest shingles and so meet few others.
    """
    component = connected_components(links).withColumnsRenamed({"node": "id"})
    placed = members.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # Groups of up to three were compared in full with their first and last member.
    spread = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                        F.count(F.lit(1)).alias("n")).filter("x != y and n > 3")
    open_ = saved(placed.join(spread, "band", "left_semi").select("id", "component").distinct(), "open-documents")
    sets = saved(_sets(docs, open_.select(F.col("id").alias("doc_id")), how).join(open_, "id"), "open-sets")
    rare = saved(_rarest(sets, how), "rare-shingles")
    largest = (rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
               .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("components"))
               .filter("components > 1").select("shingle", "largest"))
    rare = saved(rare.join(largest, "shingle"), "shared-shingles")
    # Of two documents in different components, at least one is outside the largest.
    one, other = rare.filter("component != largest").join(_fitting_places(rare, how), ["shingle", "size", "place"]).alias("one"), rare.alias("other")
    return one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.other_size") == F.col("other.size"))
                    & (F.col("one.other_place") == F.col("other.place")) & (F.col("one.component") != F.col("other.component"))).select(
        F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id reachable over near-duplicate links, and
    ``kept`` marks that document. Texts that are NULL or have no word are linked with
    nothing. Ids identify documents; a row without one is kept and linked with nothing.
    """
    sketched = saved(sketches(docs, how), "sketches")
    filled = sketched.filter("n_shingles > 0 and doc_id is not null")
    classes = saved(filled.groupBy("content").agg(
        F.min("doc_id").alias("id"), F.max("doc_id").alias("last_id"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")), "classes")
    bands = classes.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first != last")
    members = saved(bands.join(shared, "band"), "band-members")
    ends = members.select("id", F.explode(F.array("first", "last")).alias("end")).filter("id != end")
    stars = saved(_close(ends.select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b")).distinct(),
                         classes, how), "star-pairs")
    links = saved(_confirmed(stars, docs, how), "star-links")
    rest = _across_components(members.select("id", "band"), docs, links, how).join(stars, ["a", "b"], "left_anti")
    rest = saved(_close(rest, classes, how), "open-pairs")
    links = links.union(_confirmed(rest, docs, how))
    component = saved(connected_components(links), "duplicate-components")
    # Classes of one document without links need no lookup: the document stands for itself.
    group = saved(classes.join(component, F.col("id") == F.col("node"), "left")
                  .filter("component is not null or id != last_id")
                  .select("content", F.coalesce("component", "id").alias("component")), "duplicate-groups")
    found = F.coalesce("component", "doc_id")
    return sketched.join(group, "content", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, found).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs`` without those that a kept near duplicate stands for.

    Of rows with the same ``doc_id`` and text one is kept, as of rows with the same text and no id.
    """
    gone = saved(near_duplicates(docs, how).filter("not kept").select("doc_id").distinct(), "dropped-duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every stored document, on shingles of four words."""
    return near_duplicates(read(spark, folder, "documents"), Similarity(shingle_words=4))
