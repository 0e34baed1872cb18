"""Seller and catalogue views: top sellers, seller performance, category coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import cents, cents_to_amount, days_between, pct, round_ratio
from orderflow.functions.sqltext import cents_sql, days_sql, pct_sql, round_ratio_sql
from orderflow.model import Tables
from orderflow.operators import outcomes as o
from orderflow.operators.picks import distinct_rows, one_row_per_order
from orderflow.operators.trends import month_of
from orderflow.plans.primary import items_with_category


def top_sellers(t: Tables, top: int = 20) -> DataFrame:
    """The ``top`` sellers by item revenue, with freight, item rows, orders, customer states and cancellations.

    Items are first summed per (seller, order): that key spreads even a seller
    holding a large share of all rows over many partitions, and it turns the
    per-seller order counts into plain counts instead of distinct counts. Only
    the customer-state count stays distinct.
    """
    per_order = t.order_items.groupBy("seller_id", "order_id").agg(
        F.sum(cents("price")).alias("_price"), F.sum(cents("freight_value")).alias("_freight"),
        F.count(F.lit(1)).alias("_items"))
    orders = one_row_per_order(t.orders).select("order_id", "customer_id", "order_status")
    joined = (per_order.join(orders, "order_id", "left")
              .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left"))
    return (joined.groupBy("seller_id")
            .agg(cents_to_amount(F.sum("_price")).alias("revenue"),
                 cents_to_amount(F.sum("_freight")).alias("freight"),
                 F.sum("_items").cast("long").alias("item_rows"),
                 F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("customer_state").alias("customer_states"),
                 F.count_if(o.is_canceled()).alias("canceled_orders"))
            .orderBy(F.col("revenue").desc_nulls_last(), "seller_id")
            .limit(top))


TOP_SELLERS_SQL = f"""
SELECT seller_id, CAST(sum({cents_sql('price')}) AS DOUBLE) / 100 AS revenue,
  CAST(sum({cents_sql('freight_value')}) AS DOUBLE) / 100 AS freight, count(*) AS item_rows,
  count(DISTINCT i.order_id) AS orders, count(DISTINCT c.customer_state) AS customer_states,
  count(DISTINCT CASE WHEN o.order_status = 'canceled' THEN i.order_id END) AS canceled_orders
FROM order_items i LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o ON i.order_id = o.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
GROUP BY seller_id ORDER BY revenue DESC NULLS LAST, seller_id LIMIT 20
"""


def seller_performance(t: Tables) -> DataFrame:
    """Per seller: items, orders, revenue, delivered and on-time orders, late hand-overs and mean review score.

    Items joined to their order are summed per (seller, order) first, so every
    per-seller order measure is a plain count over that grain.
    """
    orders = one_row_per_order(t.orders).select(
        "order_id", "order_status", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date", F.lit(True).alias("_known"))
    per_order = (t.order_items.join(orders, "order_id", "left")
                 .groupBy("seller_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("_items"), F.sum(cents("price")).alias("_price"),
                      F.count_if(o.shipped() > F.col("shipping_limit_date")).alias("_late"),
                      F.max("_known").alias("_known"),
                      F.max(o.is_delivered()).alias("_delivered"),
                      F.max(o.is_delivered() & o.on_time_ts()).alias("_on_time")))
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("_items").cast("long").alias("item_rows"),
        F.count_if(F.col("_known")).alias("orders"),
        cents_to_amount(F.sum("_price")).alias("revenue"),
        F.count_if(F.col("_delivered")).alias("delivered_orders"),
        F.count_if(F.col("_on_time")).alias("_on_time"),
        F.sum("_late").cast("long").alias("late_handover_items"),
    )
    reviews = distinct_rows(t.reviews, "order_id", "review_score")
    scores = (per_order.select("seller_id", "order_id").join(reviews, "order_id", "inner").groupBy("seller_id")
              .agg(round_ratio(F.sum("review_score"), F.count("review_score"), 2).alias("avg_review_score")))
    return (per_seller.join(scores, "seller_id", "left")
            .select("seller_id", "item_rows", "orders", "revenue", "delivered_orders",
                    pct("_on_time", "delivered_orders").alias("on_time_pct"),
                    "late_handover_items", "avg_review_score"))


SELLER_PERFORMANCE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
s AS (
  SELECT seller_id, count(*) AS item_rows, count(DISTINCT o.order_id) AS orders,
    CAST(sum({cents_sql('price')}) AS DOUBLE) / 100 AS revenue,
    count(DISTINCT CASE WHEN order_status = 'delivered' THEN o.order_id END) AS delivered_orders,
    count(DISTINCT CASE WHEN order_status = 'delivered' AND order_delivered_customer_date <= order_estimated_delivery_date
                        THEN o.order_id END) AS on_time,
    count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late_handover_items
  FROM order_items i LEFT JOIN o ON i.order_id = o.order_id GROUP BY seller_id),
r AS (
  SELECT so.seller_id, {round_ratio_sql('CAST(sum(review_score) AS BIGINT)', 'count(review_score)', 2)} AS avg_review_score
  FROM (SELECT DISTINCT seller_id, order_id FROM order_items) so JOIN (SELECT DISTINCT * FROM reviews) rv
    ON so.order_id = rv.order_id GROUP BY so.seller_id)
SELECT s.seller_id, item_rows, orders, revenue, delivered_orders, {pct_sql('on_time', 'delivered_orders')} AS on_time_pct,
  late_handover_items, avg_review_score
FROM s LEFT JOIN r ON s.seller_id = r.seller_id
"""


def category_translation_coverage(t: Tables) -> DataFrame:
    """Per local category of products: English name, products, item rows and orders covered."""
    products = t.products.select("product_id", F.col("product_category_name").alias("category_local"))
    per_product = products.groupBy("category_local").agg(F.count(F.lit(1)).alias("products"))
    items = (t.order_items.select("order_id", "product_id").join(products, "product_id", "inner")
             .groupBy("category_local")
             .agg(F.count(F.lit(1)).alias("item_rows"), F.count_distinct("order_id").alias("orders")))
    translation = t.category_translation.select(
        F.col("product_category_name").alias("category_local"),
        F.col("product_category_name_english").alias("category"))
    # A NULL category is its own group: join on null-safe equality.
    joined = (per_product.join(items, per_product["category_local"].eqNullSafe(items["category_local"]), "left")
              .select(per_product["category_local"], "products", "item_rows", "orders"))
    return (joined.join(translation, "category_local", "left")
            .select("category_local", "category", F.col("category").isNotNull().alias("translated"),
                    "products", F.coalesce("item_rows", F.lit(0)).cast("long").alias("item_rows"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
            .orderBy(F.col("item_rows").desc(), F.col("category_local").asc_nulls_last()))


CATEGORY_TRANSLATION_COVERAGE_SQL = """
WITH p AS (SELECT product_category_name AS category_local, count(*) AS products FROM products GROUP BY 1),
i AS (SELECT p.product_category_name AS category_local, count(*) AS item_rows, count(DISTINCT i.order_id) AS orders
      FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY 1)
SELECT p.category_local, tr.product_category_name_english AS category,
  tr.product_category_name_english IS NOT NULL AS translated, p.products,
  CAST(coalesce(i.item_rows, 0) AS BIGINT) AS item_rows, CAST(coalesce(i.orders, 0) AS BIGINT) AS orders
FROM p LEFT JOIN i ON p.category_local IS NOT DISTINCT FROM i.category_local
LEFT JOIN category_translation tr ON p.category_local = tr.product_category_name
ORDER BY item_rows DESC, category_local NULLS LAST
"""


def seller_handover_performance(t: Tables) -> DataFrame:
    """Per seller state and purchase month: item rows handed to the carrier late against the seller's deadline.

    An item is late when its order's carrier hand-over is after the item's
    ``shipping_limit_date``; ``avg_slack_days`` is the mean calendar days from
    the hand-over to the deadline (negative when late) over handed-over items.
    Items of unknown orders or sellers are left out.
    """
    orders = one_row_per_order(t.orders).select("order_id", "order_purchase_timestamp",
                                                "order_delivered_carrier_date")
    items = (t.order_items.join(orders, "order_id", "inner")
             .join(t.sellers.select("seller_id", "seller_state"), "seller_id", "inner"))
    slack = days_between(o.shipped(), F.col("shipping_limit_date"))
    handed = o.shipped().isNotNull()
    return (items.filter(o.purchased().isNotNull())
            .groupBy("seller_state", month_of(o.purchased()).alias("month"))
            .agg(F.count(F.lit(1)).alias("item_rows"),
                 F.count_if(handed).alias("handed_over"),
                 F.count_if(o.shipped() > F.col("shipping_limit_date")).alias("late_items"),
                 o.mean_where(slack, handed, 1).alias("avg_slack_days"))
            .withColumn("late_pct", pct("late_items", "handed_over"))
            .orderBy(F.col("seller_state").asc_nulls_last(), "month"))


SELLER_HANDOVER_PERFORMANCE_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp, order_delivered_carrier_date FROM shop_orders),
j AS (SELECT i.*, o.order_purchase_timestamp, o.order_delivered_carrier_date, s.seller_state
      FROM order_items i JOIN o ON i.order_id = o.order_id JOIN sellers s ON i.seller_id = s.seller_id
      WHERE o.order_purchase_timestamp IS NOT NULL)
SELECT seller_state, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS item_rows,
  count(order_delivered_carrier_date) AS handed_over,
  count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late_items,
  {round_ratio_sql(f"CAST(sum({days_sql('order_delivered_carrier_date', 'shipping_limit_date')}) AS BIGINT)",
                   f"count({days_sql('order_delivered_carrier_date', 'shipping_limit_date')})", 1)} AS avg_slack_days,
  {pct_sql("count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date)", "count(order_delivered_carrier_date)")} AS late_pct
FROM j GROUP BY 1, 2 ORDER BY seller_state NULLS LAST, month
"""


def freight_share_by_category(t: Tables) -> DataFrame:
    """Per English product category: item rows, goods and freight value, and freight's share of the total.

    Every item row with a known, translated product counts; amounts are summed
    in whole cents over items with both a price and a freight value, and the mean
    freight is over these items too.
    """
    items = items_with_category(t).filter(F.col("category").isNotNull())
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    price_c = F.sum(F.when(both, cents("price")))
    freight_c = F.sum(F.when(both, cents("freight_value")))
    return (items.groupBy("category")
            .agg(F.count(F.lit(1)).alias("item_rows"), F.count_if(both).alias("_n"), price_c.alias("_p"), freight_c.alias("_f"))
            .select("category", "item_rows", cents_to_amount("_p").alias("goods_value"),
                    cents_to_amount("_f").alias("freight_value"),
                    pct("_f", F.col("_p") + F.col("_f")).alias("freight_share_pct"),
                    (round_ratio("_f", "_n", 0) / F.lit(100.0)).alias("avg_freight_per_item"))
            .orderBy(F.col("freight_share_pct").desc_nulls_last(), "category"))


FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
WITH j AS (
  SELECT i.*, tr.product_category_name_english AS category,
    CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL THEN {cents_sql('price')} END AS p,
    CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL THEN {cents_sql('freight_value')} END AS f
  FROM order_items i JOIN products pr ON i.product_id = pr.product_id
  JOIN category_translation tr ON pr.product_category_name = tr.product_category_name),
g AS (SELECT category, count(*) AS item_rows, count(f) AS n, CAST(sum(p) AS BIGINT) AS p, CAST(sum(f) AS BIGINT) AS f FROM j GROUP BY category)
SELECT category, item_rows, CAST(p AS DOUBLE) / 100 AS goods_value, CAST(f AS DOUBLE) / 100 AS freight_value,
  {pct_sql('f', 'p + f')} AS freight_share_pct,
  {round_ratio_sql('f', 'n', 0)} / 100 AS avg_freight_per_item
FROM g ORDER BY freight_share_pct DESC NULLS LAST, category
"""
