"""Mixing sources to target weights along a training run.

Each source has a schedule: its sampling rate moves linearly from the start of
training to its end. The integral of the schedule is the share of the source's
words consumed so far. A document lies at some word offset of its source's shuffled
stream, so inverting the integral gives the moment at which that offset is reached.
The words that all sources have given by then, as a share of the whole mix, are the
document's position: half of the mix lies before position 0.5. Sources that must give
more words than they have pass through their stream twice.

Documents are never ordered in one place. A source's stream is cut into cells by
a hash of the document id. A document's offset is the total of the cells before its own
plus the words before it in its cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.tables import read, saved
from orderflow.llm.text import words

MAX_PASSES = 2


@dataclass(frozen=True)
class Plan:
    """How sources share the mix.

    ``weights`` repeat over the sources in code-point order, NULL last. ``total`` is
    the size of the mix as a share of all words. ``ramps`` repeat likewise: the
    sampling rate at the end of training over that at its start (1: constant).
    ``cells`` per source are ordered apart, and bound what is gathered: one number each.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    total: float = 1.5
    ramps: tuple[float, ...] = (1.0, 2.0, 0.5)
    cells: int = 256
    seed: int = 17


def _stream_place(plan: Plan) -> Column:
    """A document's place in its source's shuffled stream, from 0 to below 1."""
    return F.pmod(F.xxhash64(F.lit(plan.seed), F.col("doc_id")), F.lit(1 << 40)) / float(1 << 40)


def _by_turn(values: tuple[float, ...], turn: Column) -> Column:
    return F.get(F.array(*(F.lit(float(v)) for v in values)), (turn % len(values)).cast("int"))


def source_targets(sizes: DataFrame, plan: Plan) -> DataFrame:
    """Add ``target`` and ``ramp`` to one row per source with ``source`` and ``source_size``.

    Words are shared by weight, but no source gives more than ``MAX_PASSES`` times
    its size; what it cannot give is shared again among the others. With sources
    sorted by size over weight, those that reach their limit come first, and all
    others get one common rate of words per weight.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * float(MAX_PASSES)
    sizes = (sizes.withColumn("turn", F.row_number().over(order) - 1)
             .withColumn("weight", _by_turn(plan.weights, F.col("turn")))
             .withColumn("wanted", F.sum("source_size").over(everything) * plan.total))
    by_limit = Window.orderBy(limit / F.col("weight"), "turn")
    full = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    rate = (F.col("wanted") - full) / open_weight
    sizes = sizes.withColumn("rate", rate).withColumn("open", F.col("rate") * F.col("weight") <= limit)
    common = F.min(F.when(F.col("open"), F.struct(F.col("source_size") / F.col("weight"), "turn", "rate"))).over(everything)
    return sizes.select("source", "source_size", _by_turn(plan.ramps, F.col("turn")).alias("ramp"),
                        F.when(common.isNull(), limit).otherwise(F.least(limit, common["rate"] * F.col("weight"))).alias("target"))


def _cell(plan: Plan) -> Column:
    return F.floor(_stream_place(plan) * plan.cells).cast("int")


def source_streams(sizes: DataFrame, plan: Plan) -> DataFrame:
    """One row per source and cell of its stream: the source's size, target and ramp, the words ``before`` the
    cell, and the pace of the whole mix. At most ``plan.cells`` rows per source, whatever the number of documents.

    The mix has given ``steady * m + rising * m * m`` of its words at moment ``m``.
    """
    cells = saved(sizes.groupBy("source", _cell(plan).alias("cell")).agg(F.sum("size").alias("cell_size")), "mixture-cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), plan)
    everything, slope = Window.partitionBy(), F.col("ramp") - 1
    started = F.col("target") / (1 + slope / 2)
    targets = targets.withColumns({"steady": F.try_divide(F.sum(started).over(everything), F.sum("target").over(everything)),
                                   "rising": F.try_divide(F.sum(started * slope / 2).over(everything), F.sum("target").over(everything))})
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("cell_size").over(before), F.lit(0)))
    return saved(cells.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
                 .select("c.*", "t.source_size", "t.target", "t.ramp", "t.steady", "t.rising"), "mixture-streams")


def word_count() -> Column:
    return F.size(words(F.col("text"))).cast("long")


def _moment(share: Column, ramp: Column) -> Column:
    """Progress at which a source has given ``share`` of its target, when its rate moves linearly from 1 to ``ramp``."""
    slope = ramp - 1
    area = share * (1 + slope / 2)
    return F.when(slope == 0, share).otherwise((F.sqrt(1 + 2 * slope * area) - 1) / slope)


def document_positions(sizes: DataFrame, plan: Plan) -> DataFrame:
    """One row per ``source`` and ``doc_id`` of ``sizes`` (these and ``size``, in words) with its ``mix``."""
    sizes = saved(sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size")), "mixture-sizes")
    streams = source_streams(sizes, plan).withColumnRenamed("source", "of")
    earlier = Window.partitionBy("source", "cell").orderBy(_stream_place(plan), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    in_cell = sizes.withColumn("cell", _cell(plan)).withColumn("in_cell", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    placed = in_cell.join(streams.withColumnRenamed("cell", "of_cell"), F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("of_cell")))
    offset = F.col("before") + F.col("in_cell")
    shares = F.array(*((offset + k * F.col("source_size")) / F.col("target") for k in range(MAX_PASSES)))

    def position(share: Column) -> Column:
        moment = _moment(share, F.col("ramp"))
        return moment * (F.col("steady") + F.col("rising") * moment)

    positions = F.when(F.col("target") > 0, F.transform(F.filter(shares, lambda x: x < 1), position))
    return placed.select("source", "doc_id", F.struct("source_size", "target", F.coalesce(
        positions, F.array().cast("array<double>")).alias("positions")).alias("mix"))


def with_positions(docs: DataFrame, plan: Plan = Plan(), size: Column | None = None) -> DataFrame:
    """Add ``mix``: the source's size and target in words, and the document's ``positions`` in training.

    There is one position, from 0 to below 1, per pass that takes the document: none
    to two. Every row of ``docs`` is returned; a column named ``mix`` is replaced.
    Rows alike in source and ``doc_id`` get the same positions. Texts that are NULL or
    empty count no words; ``size`` replaces the count of the words in ``text``. The choice
    depends on the data and ``plan.seed`` only, so reruns agree.
    """
    sizes = docs.select("source", "doc_id", (word_count() if size is None else size).alias("size"))
    placed = document_positions(sizes, plan).select(F.col("source").alias("_source"), F.col("doc_id").alias("_doc_id"), "mix")
    return docs.drop("mix").join(placed, F.col("source").eqNullSafe(F.col("_source"))
                                 & F.col("doc_id").eqNullSafe(F.col("_doc_id"))).drop("_source", "_doc_id")


def placed_documents(docs: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """The training stream: the rows of ``docs``, once per pass that takes them, range-sorted by ``position``.

    Documents that the mix does not take are left out. A column named ``position`` is replaced.
    """
    placed = with_positions(docs.drop("position"), plan)
    return placed.withColumn("position", F.explode("mix.positions")).drop("mix").orderBy("position", "doc_id")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document, its size in words and how many of them the mix takes, repeats counted.

    Rows are in training order, by their first position; documents that the mix leaves out come last.
    """
    sizes = saved(read(spark, folder, "documents").select("doc_id", "source", word_count().alias("size")), "document-sizes")
    placed = with_positions(sizes, size=F.col("size"))
    positions = F.col("mix.positions")
    return placed.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.size(positions)).alias("taken"),
                         positions.alias("positions")).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
