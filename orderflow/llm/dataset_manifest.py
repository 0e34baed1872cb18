"""Dataset manifest: one tree of SHA-256 digests over all records, and the proof that a record belongs to it.

Leaves are the digests of single records, in order within their part (a language).
Runs of a few children become their common digest until one root is left per part, and
the parts' roots form one more tree. A task works on a block of some levels at a time,
so the tree's height, not its width, decides the number of steps.

Every parent keeps copies of its hash state, one from before each child. To check a
record, the state before its place is resumed with the record's present digest and the
siblings to its right only; what stands to the left is never hashed again.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.tables import saved

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "part string, position bigint, digest string, n bigint"
PATHS = "part string, position bigint, above array<struct<left:string,right:string>>, subroot string, root string"
PROOFS = ("doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


@dataclass(frozen=True)
class Shape:
    """Children per parent, and the levels of the tree that one task folds at once."""

    children: int = 2
    levels: int = 10

    @property
    def block(self) -> int:
        return self.children ** self.levels


class Parents:
    """The tree over a run of digests; every parent keeps its hash state from before each of its children."""

    def __init__(self, digests: list[bytes], children: int, levels: int | None) -> None:
        """Fold ``levels`` levels, or up to a single root if ``levels`` is None."""
        self.children, self.digests, self.states = children, [digests], []
        while len(digests) > 1 if levels is None else len(self.states) < levels:
            states, parents = [], []
            for start in range(0, len(digests), children):
                state = sha256()
                for child in digests[start:start + children]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.digests.append(digests := parents)

    @property
    def root(self) -> bytes:
        return self.digests[-1][0]

    def siblings(self, place: int) -> list[tuple[bytes, bytes]]:
        """Per level from the leaf up, the joined digests to the left and to the right of the leaf's ancestor."""
        found = []
        for digests in self.digests[:-1]:
            start = place - place % self.children
            found.append((b"".join(digests[start:place]), b"".join(digests[place + 1:start + self.children])))
            place //= self.children
        return found

    def root_with(self, place: int, digest: bytes) -> bytes:
        """The root if the leaf at ``place`` had this ``digest``."""
        for digests, states in zip(self.digests, self.states):
            state = states[place].copy()
            state.update(digest)
            state.update(b"".join(digests[place + 1:place - place % self.children + self.children]))
            digest, place = state.hexdigest().encode(), place // self.children
        return digest


def record_digest(**changed: Column) -> Column:
    """Digest of a record's fields: each as its length in bytes, a colon and its value, or ``-`` for NULL.

    ``changed`` gives other values for some fields.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, each row's place from 0 within its ``part``, and ``n``, the rows of the part.

    Rows are numbered within range partitions, and the partitions' counts shift the numbers.
    """
    ordered = saved(rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
                    .withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "ordered-records")
    runs = ordered.groupBy("part", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    part = Window.partitionBy("part")
    before = F.coalesce(F.sum("rows").over(part.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("part", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(part).alias("n"))
    return ordered.join(runs, ["part", "task"]).select(*rows.columns, (F.col("row") + F.col("shift")).alias("position"), "n")


def _tree(nodes: pd.DataFrame, shape: Shape) -> Parents:
    whole = nodes["n"].iloc[0] <= shape.block
    return Parents([d.encode() for d in nodes["digest"]], shape.children, None if whole else shape.levels)


def _in_blocks(nodes: DataFrame, shape: Shape):
    return nodes.groupBy("part", F.floor(F.col("position") / shape.block).alias("block"))


def _raised(nodes: DataFrame, shape: Shape) -> list[DataFrame]:
    """``nodes``, then the roots of their blocks, and so on up to one root per part."""
    def fold(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [key[0]], "position": [key[1]], "digest": [_tree(block.sort_values("position"), shape).root.decode()],
                             "n": [-(-block["n"].iloc[0] // shape.block)]})

    levels = [nodes]
    while not levels[-1].filter("n > 1").isEmpty():
        levels.append(saved(_in_blocks(levels[-1], shape).applyInPandas(fold, NODES), "tree-nodes"))
    return levels


def _lowered(levels: list[DataFrame], paths: DataFrame, shape: Shape) -> DataFrame:
    """From the ``paths`` of the top nodes to the root, those of the nodes at the lowest of ``levels``."""
    def lower(block: pd.DataFrame, path: pd.DataFrame) -> pd.DataFrame:
        block, path = block.sort_values("position"), path.iloc[0]
        tree = _tree(block, shape)
        above = [[{"left": a.decode(), "right": b.decode()} for a, b in tree.siblings(i)] + list(path["above"]) for i in range(len(block))]
        return pd.DataFrame({"part": block["part"], "position": block["position"], "above": above,
                             "subroot": path["subroot"], "root": path["root"]})

    for nodes in reversed(levels[:-1]):
        paths = saved(_in_blocks(nodes, shape).cogroup(paths.groupBy("part", "position")).applyInPandas(lower, PATHS), "tree-paths")
    return paths


def manifest(records: DataFrame, shape: Shape = Shape()) -> DataFrame:
    """Per record its ``leaf``, its part's ``subroot``, the ``root`` of all, and what a check of it gives.

    ``records`` has ``doc_id``, ``lang``, ``leaf`` (see ``record_digest``) and ``found_leaf``, the
    digest of the record as found now, NULL if it is unchanged. ``proof_sha256`` is the
    digest of all siblings from the leaf to the root, ``folded_root`` the root that
    follows from ``found_leaf`` and those siblings, and ``verified`` tells whether it is
    the root. Records without a language form the first part. Records with equal ids
    stand in the order of their digests, those without an id first.
    """
    part = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = saved(_placed(records.select("doc_id", part.alias("part"), F.col("leaf").alias("digest"), "found_leaf"),
                           ["doc_id", "digest"]), "manifest-leaves")
    levels = _raised(leaves.select("part", "position", "digest", "n"), shape)
    subroots = saved(_placed(levels[-1].select(F.lit("").alias("part"), F.col("part").alias("name"), "digest"), ["name"]), "part-roots")
    tops = _raised(subroots.select("part", "position", "digest", "n"), shape)
    root = tops[-1].select("part", "position", F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("above"),
                           F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = _lowered(tops, root, shape).join(subroots.select("position", "name", "digest"), "position")
    above = above.select(F.col("name").alias("part"), F.lit(0).cast("bigint").alias("position"), "above", F.col("digest").alias("subroot"), "root")
    paths = _lowered(levels[1:], above, shape) if len(levels) > 1 else above

    def prove(block: pd.DataFrame, path: pd.DataFrame) -> pd.DataFrame:
        block, path = block.sort_values("position"), path.iloc[0]
        tree = _tree(block, shape)
        rest = b"".join((step["left"] + step["right"]).encode() for step in path["above"])
        upper = [(sha256(step["left"].encode()), step["right"].encode()) for step in path["above"]]
        proofs, folded = [], []
        for place, (leaf, found) in enumerate(zip(block["digest"], block["found_leaf"])):
            proofs.append(sha256(b"".join(a + b for a, b in tree.siblings(place)) + rest).hexdigest())
            digest = tree.root_with(place, (found or leaf).encode())
            for before, right in upper:
                state = before.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            folded.append(digest.decode())
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": path["subroot"], "root": path["root"],
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == path["root"] for f in folded]})

    return _in_blocks(leaves, shape).cogroup(paths.groupBy("part", "position")).applyInPandas(prove, PROOFS)
