"""Root causes: what canceled orders have in common and how lateness drives poor reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import hours_between, pct
from orderflow.functions.sqltext import days_sql, hours_sql, mean_sql, pct_sql
from orderflow.model import Tables
from orderflow.operators import outcomes as o
from orderflow.operators.picks import distinct_rows, first_item, latest_review, one_row_per_order
from orderflow.plans.primary import primary_item_per_order

N = "count(*)"


def _n() -> Column:
    return F.count(F.lit(1))


def cancellation_causes(t: Tables, top: int = 15) -> DataFrame:
    """The categories with most canceled orders, with approval delay and customer states touched.

    Each canceled order of a known customer is represented by its first item
    (items of unknown products included, so such an order drops rather than
    falling back to another item). Payments and sellers cannot change the
    answer and are not joined.
    """
    canceled = (one_row_per_order(t.orders.filter(o.is_canceled()))
                .join(t.customers.select("customer_id", "customer_state"), "customer_id", "inner"))
    products = t.products.select("product_id", F.col("product_category_name").alias("category_local"))
    translation = t.category_translation.select(
        F.col("product_category_name").alias("category_local"),
        F.col("product_category_name_english").alias("category"))
    item = (first_item(t.order_items.join(canceled.select("order_id"), "order_id", "left_semi"))
            .join(products, "product_id", "left").join(translation, "category_local", "left")
            .select("order_id", "category"))
    return (canceled.join(item, "order_id", "left").filter(F.col("category").isNotNull())
            .groupBy("category")
            .agg(_n().alias("canceled_orders"), o.avg_hours_to_approve().alias("avg_hours_to_approve"),
                 F.count_distinct("customer_state").alias("states_affected"))
            .orderBy(F.col("canceled_orders").desc(), "category")
            .limit(top))


CANCELLATION_CAUSES_SQL = f"""
WITH c AS (SELECT DISTINCT o.*, cu.customer_state FROM shop_orders o JOIN customers cu ON o.customer_id = cu.customer_id
           WHERE o.order_status = 'canceled'),
j AS (SELECT c.*, tr.product_category_name_english AS category,
        row_number() OVER (PARTITION BY c.order_id ORDER BY i.order_item_id, i.product_id, i.seller_id) AS rn
      FROM c LEFT JOIN order_items i ON c.order_id = i.order_id
      LEFT JOIN products p ON i.product_id = p.product_id
      LEFT JOIN category_translation tr ON p.product_category_name = tr.product_category_name)
SELECT category, count(*) AS canceled_orders,
  {mean_sql("(24 * " + days_sql('order_purchase_timestamp', 'order_approved_at') + " + hour(order_approved_at) - hour(order_purchase_timestamp))")} AS avg_hours_to_approve,
  count(DISTINCT customer_state) AS states_affected
FROM j WHERE rn = 1 AND category IS NOT NULL
GROUP BY category ORDER BY canceled_orders DESC, category LIMIT 15
"""

# Review score bands: (lowest score, label), checked from the top.
SENTIMENTS = [(4, "Positive (4-5 stars)"), (3, "Neutral (3 stars)")]
NEGATIVE = "Negative (1-2 stars)"


def sentiment(score: Column) -> Column:
    return (F.when(score >= 4, SENTIMENTS[0][1]).when(score == 3, SENTIMENTS[1][1])
            .when(score <= 2, NEGATIVE))


def review_diagnosis(t: Tables) -> DataFrame:
    """Lateness of delivered orders by the sentiment of the review that stands for each order.

    Customers are checked before repeated order rows are collapsed, so collapsing them and
    joining the reviews share one shuffle by order.
    """
    spans = t.orders.filter(o.delivered_with_arrival()).select(
        "order_id", "customer_id", o.days_late().alias("late"), o.delivery_days().alias("total"))
    delivered = one_row_per_order(spans.join(t.customers.select("customer_id"), "customer_id", "left_semi"))
    review = latest_review(t.reviews).select("order_id", "review_score")
    joined = delivered.join(review, "order_id", "inner").select(
        sentiment(F.col("review_score")).alias("sentiment"), "late", "total")
    return (joined.groupBy("sentiment")
            .agg(_n().alias("orders"),
                 o.mean_where(F.col("late"), None, 1).alias("avg_days_late"),
                 o.mean_where(F.col("total"), None, 1).alias("avg_total_delivery_days"),
                 F.round(F.median("late"), 1).alias("median_days_late"),
                 o.rate(F.col("late") > 0).alias("pct_arriving_late"))
            .orderBy(F.col("sentiment").asc_nulls_last()))


REVIEW_DIAGNOSIS_SQL = f"""
WITH d AS (SELECT DISTINCT o.* FROM shop_orders o
           WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
             AND customer_id IN (SELECT customer_id FROM customers)),
r AS (SELECT order_id, review_score FROM (SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY review_answer_timestamp DESC NULLS LAST, review_id) AS rn FROM reviews) WHERE rn = 1),
j AS (SELECT CASE WHEN review_score >= 4 THEN 'Positive (4-5 stars)' WHEN review_score = 3 THEN 'Neutral (3 stars)'
                  WHEN review_score <= 2 THEN 'Negative (1-2 stars)' END AS sentiment,
             {days_sql('order_estimated_delivery_date', 'order_delivered_customer_date')} AS late,
             {days_sql('order_purchase_timestamp', 'order_delivered_customer_date')} AS total
      FROM d JOIN r ON d.order_id = r.order_id)
SELECT sentiment, count(*) AS orders, {mean_sql('late')} AS avg_days_late, {mean_sql('total')} AS avg_total_delivery_days,
  round(quantile_cont(late, 0.5), 1) AS median_days_late,
  {pct_sql('count(*) FILTER (WHERE late > 0)', N)} AS pct_arriving_late
FROM j GROUP BY sentiment ORDER BY sentiment NULLS LAST
"""


def negative_reviews_by_category(t: Tables, min_orders: int = 1) -> DataFrame:
    """Share of reviewed orders with a poor review (score 2 or less) per first-item category, and their lateness."""
    scored = (t.reviews.filter(F.col("review_score").isNotNull()).groupBy("order_id")
              .agg(F.min("review_score").alias("_worst")))
    orders = one_row_per_order(t.orders).select("order_id", o.days_late().alias("_late"))
    item = primary_item_per_order(t).select("order_id", "category").filter(F.col("category").isNotNull())
    joined = orders.join(scored, "order_id", "inner").join(item, "order_id", "inner")
    negative = F.col("_worst") <= 2
    return (joined.groupBy("category")
            .agg(_n().alias("reviewed_orders"), F.count_if(negative).alias("negative_orders"),
                 F.count_if(negative & (F.col("_late") > 0)).alias("_late_negative"))
            .filter(F.col("reviewed_orders") >= min_orders)
            .select("category", "reviewed_orders", "negative_orders",
                    pct("negative_orders", "reviewed_orders").alias("negative_pct"),
                    pct("_late_negative", "negative_orders").alias("late_negative_pct"))
            .orderBy(F.col("negative_pct").desc_nulls_last(), "category"))


NEGATIVE_REVIEWS_BY_CATEGORY_SQL = f"""
WITH s AS (SELECT order_id, min(review_score) AS worst FROM reviews WHERE review_score IS NOT NULL GROUP BY order_id),
o AS (SELECT DISTINCT order_id, {days_sql('order_estimated_delivery_date', 'order_delivered_customer_date')} AS late FROM shop_orders),
i AS (SELECT order_id, category FROM (
        SELECT i.order_id, tr.product_category_name_english AS category,
          row_number() OVER (PARTITION BY i.order_id ORDER BY i.order_item_id, i.product_id, i.seller_id) AS rn
        FROM order_items i JOIN products p ON i.product_id = p.product_id
        LEFT JOIN category_translation tr ON p.product_category_name = tr.product_category_name)
      WHERE rn = 1 AND category IS NOT NULL),
g AS (SELECT category, count(*) AS reviewed_orders, count(*) FILTER (WHERE worst <= 2) AS negative_orders,
        count(*) FILTER (WHERE worst <= 2 AND late > 0) AS late_negative
      FROM o JOIN s ON o.order_id = s.order_id JOIN i ON o.order_id = i.order_id GROUP BY category)
SELECT category, reviewed_orders, negative_orders, {pct_sql('negative_orders', 'reviewed_orders')} AS negative_pct,
  {pct_sql('late_negative', 'negative_orders')} AS late_negative_pct
FROM g ORDER BY negative_pct DESC NULLS LAST, category
"""


def review_response_time(t: Tables) -> DataFrame:
    """How fast reviews are answered, per score: mean and median hours from creation to answer.

    Distinct review rows count once; reviews without an answer time are
    counted as unanswered and left out of the durations.
    """
    reviews = distinct_rows(t.reviews, "review_score", "review_creation_date", "review_answer_timestamp")
    hours = hours_between("review_creation_date", "review_answer_timestamp")
    return (reviews.groupBy("review_score")
            .agg(_n().alias("reviews"), F.count_if(F.col("review_answer_timestamp").isNull()).alias("unanswered"),
                 o.mean_where(hours, None, 1).alias("avg_hours_to_answer"),
                 F.round(F.median(hours), 1).alias("median_hours_to_answer"),
                 o.rate(hours <= 24).alias("answered_within_day_pct"))
            .orderBy(F.col("review_score").asc_nulls_last()))


REVIEW_RESPONSE_TIME_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM reviews),
h AS (SELECT review_score, review_answer_timestamp,
        {hours_sql('review_creation_date', 'review_answer_timestamp')} AS hours FROM r)
SELECT review_score, count(*) AS reviews, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS unanswered,
  {mean_sql('hours')} AS avg_hours_to_answer, round(quantile_cont(hours, 0.5), 1) AS median_hours_to_answer,
  {pct_sql('count(*) FILTER (WHERE hours <= 24)', N)} AS answered_within_day_pct
FROM h GROUP BY review_score ORDER BY review_score NULLS LAST
"""
