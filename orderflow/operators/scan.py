"""Segments of an ordered sequence, found in blocks so one huge group (a single very
large file) is spread over many tasks.

A plain window partitioned by the group would sort and scan the whole group in
one task. Here rows are cut into fixed-size blocks of the order key; each block
is scanned in parallel for both states it may start in, and small per-block
summaries then settle in order which of the two applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _with_state_before(rows: DataFrame, order: WindowSpec, if_closed: str, if_open: str) -> tuple[DataFrame, Column, Column]:
    """``rows``, and the state (0 closed, 1 open) before each row when the sequence starts closed and when it starts open.

    A row keeps the state, flips it, or sets it whatever it was. So the state follows
    from the last row that set it and the number of flips since.
    """
    flips = F.sum((F.col(if_closed) > F.col(if_open)).cast("long"))
    upto, earlier = (order.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    rows = rows.withColumn("__set", F.when(F.col(if_closed) == F.col(if_open), (F.col(if_closed) + flips.over(upto)) % 2))
    rows = (rows.withColumn("__flips", F.coalesce(flips.over(earlier), F.lit(0)))
            .withColumn("__set", F.last("__set", ignorenulls=True).over(earlier)))
    before = lambda start: (F.coalesce("__set", F.lit(start)) + F.col("__flips")) % 2
    return rows, before(0), before(1)


def number_segments(df: DataFrame, groups: Sequence[str], order: str, if_closed: str, if_open: str, out: str,
                    block_size: int = 100_000) -> DataFrame:
    """Add ``out``: the number, from 1 within its group, of the segment each row belongs to.

    A row opens a new segment when the state before it is closed (0), as a line opens
    a new CSV record when no quoted field is left open before it. A group starts
    closed. ``if_closed`` and ``if_open`` give the state after a row for either state before it.
    ``order`` must be an integer column unique within a group, such as a line number.
    """
    block = "__block"
    rows = df.withColumn(block, F.floor(F.col(order) / F.lit(block_size)).cast("long"))
    w = Window.partitionBy(*groups, block).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows, closed_start, open_start = _with_state_before(rows, w, if_closed, if_open)
    rows = rows.withColumn("__a", closed_start).withColumn("__b", open_start)
    after = lambda before: F.when(F.col(before) == 0, F.col(if_closed)).otherwise(F.col(if_open))
    rows = (rows.withColumn("__opened_a", F.sum((F.col("__a") == 0).cast("long")).over(upto))
            .withColumn("__opened_b", F.sum((F.col("__b") == 0).cast("long")).over(upto)))
    blocks = rows.groupBy(*groups, block).agg(
        F.max_by(after("__a"), order).alias("__end_a"), F.max_by(after("__b"), order).alias("__end_b"),
        F.max("__opened_a").alias("__n_a"), F.max("__opened_b").alias("__n_b"))
    in_order = Window.partitionBy(*groups).orderBy(block)
    blocks, start, _ = _with_state_before(blocks, in_order, "__end_a", "__end_b")
    blocks = blocks.withColumn("__in", start)
    opened = F.when(F.col("__in") == 0, F.col("__n_a")).otherwise(F.col("__n_b"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("__offset", F.coalesce(F.sum(opened).over(earlier), F.lit(0))).select(*groups, block, "__in", "__offset")
    count = F.when(F.col("__in") == 0, F.col("__opened_a")).otherwise(F.col("__opened_b"))
    return (rows.join(offsets, [*groups, block], "inner").withColumn(out, (F.col("__offset") + count).cast("long"))
            .select(*df.columns, out))
