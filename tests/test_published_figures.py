"""The funnel, growth and revenue formulas give the figures of the published result files.

Each test feeds the published counts (or rows built to have exactly those
counts) through the library's own operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderflow.model import TABLE_SCHEMAS, tables_from
from orderflow.operators.funnel import with_conversion
from orderflow.plans.funnel import revenue_impact


def test_funnel_conversion_from_published_stage_counts(spark):
    steps = spark.createDataFrame(
        [(1, "Created", 99441), (2, "Approved", 99281), (3, "Shipped", 97658), (4, "Delivered", 96476),
         (5, "Positive Review", 75701)], "step_num int, step_name string, users long")
    got = [r.step_conversion_pct for r in with_conversion(steps).collect()]
    assert got == [None, 99.84, 98.37, 98.79, 78.47]


def test_revenue_per_point_from_published_totals(spark):
    # Orders built so that C = 98666 have items, A = 98652 are approved, S = 97657
    # were handed to the carrier and D = 96476 arrived, with every delivered
    # order worth exactly 159.83 (V).
    c, a, s, d = 98666, 98652, 97657, 96476
    t0 = dt.datetime(2018, 1, 1, 9, 0, 0)
    ids = spark.range(c)
    ts = F.lit(t0).cast("timestamp_ntz")
    orders = ids.select(
        F.format_string("o%06d", "id").alias("order_id"), F.lit("c1").alias("customer_id"),
        F.when(F.col("id") < d, "delivered").otherwise("shipped").alias("order_status"),
        ts.alias("order_purchase_timestamp"),
        F.when(F.col("id") < a, ts).alias("order_approved_at"),
        F.when(F.col("id") < s, ts).alias("order_delivered_carrier_date"),
        F.when(F.col("id") < d, ts).alias("order_delivered_customer_date"),
        ts.alias("order_estimated_delivery_date"))
    items = ids.select(
        F.format_string("o%06d", "id").alias("order_id"), F.lit(1).cast("long").alias("order_item_id"),
        F.lit("p1").alias("product_id"), F.lit("s1").alias("seller_id"), ts.alias("shipping_limit_date"),
        F.lit(159.83).alias("price"), F.lit(0.0).alias("freight_value"))
    frames = {name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}
    frames["shop_orders"], frames["order_items"] = orders, items
    got = {r.funnel_step: r.additional_revenue_per_1pp_improvement for r in revenue_impact(tables_from(frames)).collect()}
    assert got == {"created_to_approved": 154219.53, "approved_to_shipped": 155768.72,
                   "shipped_to_delivered": 156085.18}
