"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.tables import saved


def _edges(high, low) -> list:
    return [high.alias("high"), low.alias("low")]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``links``.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, and links with a NULL end are ignored. Each round
    hangs every node's larger neighbours, then its smaller ones, on the smallest
    neighbour. The number of links never grows and the graph becomes one star per
    component in a number of rounds that grows with the logarithm of its diameter.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(links.filter(a.isNotNull() & b.isNotNull())
                  .select(*_edges(F.greatest(a, b), F.least(a, b))).distinct(), "component-links")
    nodes = edges.select(F.col("high").alias("node")).union(edges.select("low")).distinct()
    edges = edges.filter("high != low")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = both.filter("other > node").join(smallest, "node").select(*_edges(F.col("other"), F.col("root"))).distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(smallest, "high")
        edges = saved(smaller.select(*_edges(F.col("low"), F.col("root"))).union(smallest.select("high", "root"))
                      .filter("high != low").distinct(), "component-links")
    return nodes.join(edges, nodes["node"] == edges["high"], "left").select(
        "node", F.coalesce("low", "node").alias("component"))
