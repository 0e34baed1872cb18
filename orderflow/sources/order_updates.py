"""A standing orders table kept current by exports that deliver orders again.

An order is delivered again whenever it moves on, and each time carries the next update
number. The row with an order's highest number holds, with all its values: a NULL
replaces what an older update said. So neither the order nor the repetition of deliveries
matters.

A delivery is appended, which costs in proportion to the delivery and not to the table.
Readers pick each order's highest update. Once the appended rows make up a good part of
the table, it is folded to one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.model import ORDERS
from orderflow.sources.standing import StandingTable

NUMBER = "last_update"
ORDER_UPDATES = T.StructType([*ORDERS.fields, T.StructField(NUMBER, T.LongType())])


def newest_updates(updates: DataFrame) -> DataFrame:
    """One row per order: its update with the highest number."""
    others = [c for c in ORDER_UPDATES.fieldNames() if c not in ("order_id", NUMBER)]
    best = updates.groupBy("order_id").agg(F.max(F.struct(NUMBER, *others)).alias("_best"))
    return best.select("order_id", *(F.col(f"_best.{c}").alias(c) for c in others), F.col(f"_best.{NUMBER}").alias(NUMBER))


class OrdersTable:
    """The orders table under ``root``, folded when appended rows reach ``share`` of the folded ones."""

    def __init__(self, spark: SparkSession, root: str, share: float = 0.5) -> None:
        self.table, self.share = StandingTable(spark, root, ORDER_UPDATES), share

    def merge(self, updates: DataFrame, delivery: str) -> bool:
        """Merge one delivery of updates (the order columns and ``last_update``); False if it was merged before."""
        added = self.table.append(updates, delivery)
        folded, *appended = self.table.folders()
        if appended and self.table.read(appended).count() >= self.share * self.table.read([folded]).count():
            self.table.replace(self.orders())
        return added

    def orders(self) -> DataFrame:
        """The current orders, one row each, with the number of the update that each row comes from."""
        return newest_updates(self.table.rows())
