"""Pick one row per key.

A child table (payments, items, reviews) has 0..N rows per order. Joining
several children to orders multiplies rows, so each child is first reduced to
one row per order. ``row_number`` over a window partitioned by the key lets
Spark insert a partial per-key limit (``WindowGroupLimit``) before the shuffle,
so at most one row per key and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of several columns. Hashing skips NULLs, so each column also says whether it is one."""
    return F.xxhash64(F.lit(0), *(cell for c in columns for cell in (F.col(c), F.col(c).isNull())))


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the distinct rows of ``df``.

    Rows differ if any column does; those not asked for, such as long comments, are
    compared by their hash, so they are not shuffled.
    """
    return df.select(*columns, row_hash([c for c in df.columns if c not in columns]).alias("_others")).distinct().select(*columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per value of ``keys``, the first row by ``order``.

    ``order`` should be a total order over distinct rows so the pick is the same
    whatever the partitioning; identical rows are interchangeable.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__pick_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


# Orderings that define the "primary" child row of an order.
def payment_order() -> list[Column]:
    return [F.col("payment_value").desc_nulls_last(), F.col("payment_sequential").asc()]


def item_order() -> list[Column]:
    return [F.col("order_item_id").asc(), F.col("product_id").asc(), F.col("seller_id").asc()]


def review_order() -> list[Column]:
    return [F.col("review_answer_timestamp").desc_nulls_last(), F.col("review_id").asc()]


def largest_payment(payments: DataFrame) -> DataFrame:
    """One payment per order: largest value (NULL last), ties to the lowest sequence."""
    return first_per_key(payments, ["order_id"], payment_order())


def first_item(items: DataFrame) -> DataFrame:
    """One item per order: lowest ``order_item_id``, ties by product then seller."""
    return first_per_key(items, ["order_id"], item_order())


def latest_review(reviews: DataFrame) -> DataFrame:
    """One review per order: latest answer (NULL last), ties by ``review_id``."""
    return first_per_key(reviews, ["order_id"], review_order())


def one_row_per_order(orders: DataFrame) -> DataFrame:
    """Collapse repeated order rows; rows sharing an ``order_id`` are copies."""
    return orders.dropDuplicates(["order_id"])
