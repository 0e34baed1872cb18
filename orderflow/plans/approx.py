"""Approximate analyses: distinct customers per month, delivery-day quantiles, top sellers.

They trade exactness for bounded memory and a single pass: HyperLogLog++
for distinct counts, and Spark's sketches for quantiles and frequent items.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.model import Tables
from orderflow.operators import outcomes as o
from orderflow.operators.trends import month_of


def approx_monthly_customers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Orders and estimated distinct customers and persons per purchase month.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ estimate.
    """
    joined = (t.orders.filter(o.purchased().isNotNull())
              .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id", "left"))
    return (joined.groupBy(month_of(o.purchased()).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers"),
                 F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("est_persons"))
            .orderBy("month"))


def approx_delivery_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile delivery days per state, delivered orders.

    Rank error is at most 1 / ``accuracy`` of the group size.
    """
    d = (t.orders.filter(o.delivered_with_arrival())
         .join(t.customers.select("customer_id", "customer_state"), "customer_id", "inner")
         .select("customer_state", o.delivery_days().alias("d")))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("customer_state", "orders", *[F.col("_q")[i].cast("long").alias(name)
                                                  for i, name in enumerate(["p50_days", "p90_days", "p99_days"])])
            .orderBy(F.col("customer_state").asc_nulls_last()))


def approx_top_sellers(t: Tables, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Sellers holding at least about ``share`` of all sold items, found in one pass with bounded memory per task.

    Estimates are never below the true count and at most ``error`` of all rows above it.
    Spark's sketch of frequent items errs by at most 3.5 rows in as many as it has places.
    """
    most, places = ceil(1 / share), ceil(3.5 / min(error, share / 10))
    found = t.order_items.agg(F.count(F.lit(1)).alias("_rows"),
                              F.call_function("approx_top_k", F.col("seller_id"), F.lit(2 * most), F.lit(places)).alias("_top"))
    return (found.select("_rows", F.inline("_top"))
            .select(F.col("item").alias("seller_id"), F.col("count").cast("double").alias("est_item_rows"), (F.col("count") / F.col("_rows")).alias("est_share"))
            .filter(F.col("est_share") >= share).orderBy(F.col("est_item_rows").desc(), "seller_id"))
