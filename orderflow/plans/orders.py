"""Order-grain views: the wide order fact, payment reconciliation and repeat customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import cents, cents_to_amount, pct, round_ratio
from orderflow.functions.sqltext import cents_sql, days_sql, pct_sql, round_ratio_sql
from orderflow.model import Tables
from orderflow.operators import outcomes as o
from orderflow.operators.picks import one_row_per_order
from orderflow.plans.funnel import order_totals
from orderflow.plans.primary import (
    PRIMARY_ITEM_PER_ORDER_SQL,
    PRIMARY_PAYMENT_PER_ORDER_SQL,
    PRIMARY_REVIEW_PER_ORDER_SQL,
    primary_item_per_order,
    primary_payment_per_order,
    primary_review_per_order,
)


def order_fact(t: Tables) -> DataFrame:
    """One wide row per order: customer, primary payment, item totals, primary category and seller, review.

    Every child is reduced to the order grain before joining, so all joins are
    one-to-one on ``order_id`` and Spark can keep one hash partitioning for the
    whole chain.
    """
    orders = one_row_per_order(t.orders).select(
        "order_id", "customer_id", "order_status", F.to_date(o.purchased()).alias("purchase_date"),
        o.delivery_days().alias("delivery_days"), o.days_late().alias("days_late"))
    pay = primary_payment_per_order(t).select("order_id", "payment_type", "total_paid")
    items = order_totals(t).select("order_id", "item_rows", "order_total")
    item = primary_item_per_order(t).select("order_id", "category", "seller_id")
    review = primary_review_per_order(t).select("order_id", "review_score")
    return (orders
            .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
            .join(pay, "order_id", "left")
            .join(items, "order_id", "left")
            .join(item, "order_id", "left")
            .join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .join(review, "order_id", "left")
            .select("order_id", "customer_id", "order_status", "purchase_date", "customer_state",
                    "payment_type", F.coalesce("total_paid", F.lit(0.0)).alias("total_paid"),
                    F.coalesce("item_rows", F.lit(0)).cast("long").alias("item_rows"),
                    F.coalesce("order_total", F.lit(0.0)).alias("order_total"),
                    "category", "seller_id", "seller_state", "review_score", "delivery_days", "days_late"))


ORDER_FACT_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_id, order_status, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
             {days_sql('order_purchase_timestamp', 'order_delivered_customer_date')} AS delivery_days,
             {days_sql('order_estimated_delivery_date', 'order_delivered_customer_date')} AS days_late FROM shop_orders),
p AS ({PRIMARY_PAYMENT_PER_ORDER_SQL}),
it AS (SELECT order_id, count(*) AS item_rows,
         CAST(coalesce(sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                    THEN {cents_sql('price')} + {cents_sql('freight_value')} END), 0) AS DOUBLE) / 100 AS order_total
       FROM order_items GROUP BY order_id),
pi AS ({PRIMARY_ITEM_PER_ORDER_SQL}),
r AS ({PRIMARY_REVIEW_PER_ORDER_SQL})
SELECT o.order_id, o.customer_id, o.order_status, o.purchase_date, c.customer_state, p.payment_type,
  coalesce(p.total_paid, 0.0) AS total_paid, CAST(coalesce(it.item_rows, 0) AS BIGINT) AS item_rows,
  coalesce(it.order_total, 0.0) AS order_total, pi.category, pi.seller_id, s.seller_state, r.review_score,
  CAST(o.delivery_days AS BIGINT) AS delivery_days, CAST(o.days_late AS BIGINT) AS days_late
FROM o LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN it ON o.order_id = it.order_id
LEFT JOIN pi ON o.order_id = pi.order_id LEFT JOIN sellers s ON pi.seller_id = s.seller_id
LEFT JOIN r ON o.order_id = r.order_id
"""


def payment_reconciliation(t: Tables, tolerance_cents: int = 1) -> DataFrame:
    """Orders whose payments do not add up to their items and freight, with the outcome.

    Both sides are aggregated to one row per order in whole cents and then
    full-outer-joined on ``order_id``; orders within ``tolerance_cents`` are
    left out.
    """
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    items = t.order_items.groupBy("order_id").agg(
        F.coalesce(F.sum(F.when(both, cents("price") + cents("freight_value"))), F.lit(0)).alias("_items"))
    paid = t.payments.groupBy("order_id").agg(
        F.coalesce(F.sum(cents("payment_value")), F.lit(0)).alias("_paid"))
    diff = F.col("_paid") - F.col("_items")
    outcome = (F.when(F.col("_items").isNull(), "no_items").when(F.col("_paid").isNull(), "no_payments")
               .when(diff < -tolerance_cents, "underpaid").when(diff > tolerance_cents, "overpaid")
               .otherwise("match"))
    return (items.join(paid, "order_id", "full_outer")
            .select("order_id", cents_to_amount("_items").alias("order_total"),
                    cents_to_amount("_paid").alias("total_paid"), cents_to_amount(diff).alias("difference"),
                    outcome.alias("outcome"))
            .filter(F.col("outcome") != "match"))


PAYMENT_RECONCILIATION_SQL = f"""
WITH i AS (SELECT order_id, coalesce(sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                  THEN {cents_sql('price')} + {cents_sql('freight_value')} END), 0) AS it FROM order_items GROUP BY order_id),
p AS (SELECT order_id, coalesce(sum({cents_sql('payment_value')}), 0) AS pa FROM payments GROUP BY order_id),
j AS (SELECT coalesce(i.order_id, p.order_id) AS order_id, i.it, p.pa, p.pa - i.it AS d FROM i FULL OUTER JOIN p ON i.order_id = p.order_id)
SELECT * FROM (
  SELECT order_id, CAST(it AS DOUBLE) / 100 AS order_total, CAST(pa AS DOUBLE) / 100 AS total_paid,
    CAST(d AS DOUBLE) / 100 AS difference,
    CASE WHEN it IS NULL THEN 'no_items' WHEN pa IS NULL THEN 'no_payments' WHEN d < -1 THEN 'underpaid'
         WHEN d > 1 THEN 'overpaid' ELSE 'match' END AS outcome FROM j)
WHERE outcome <> 'match'
"""


def repeat_customers(t: Tables) -> DataFrame:
    """Persons (``customer_unique_id``) with two or more orders across all their customer ids.

    Orders are reduced to one row per order, then counted per (person,
    customer id) and per person, so no distinct count over orders is needed.
    """
    joined = one_row_per_order(t.orders).join(
        t.customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    per_id = joined.groupBy("customer_unique_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.min(o.purchased()).alias("_first"),
        F.max(o.purchased()).alias("_last"), F.count_if(o.is_delivered()).alias("_delivered"))
    return (per_id.groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("customer_ids"), F.sum("_orders").cast("long").alias("orders"),
                 F.min("_first").alias("first_purchase"), F.max("_last").alias("last_purchase"),
                 F.sum("_delivered").cast("long").alias("delivered_orders"))
            .filter(F.col("orders") >= 2)
            .orderBy(F.col("orders").desc(), "customer_unique_id"))


REPEAT_CUSTOMERS_SQL = """
SELECT customer_unique_id, count(DISTINCT o.customer_id) AS customer_ids, count(DISTINCT order_id) AS orders,
  min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
  count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY customer_unique_id HAVING count(DISTINCT order_id) >= 2
ORDER BY orders DESC, customer_unique_id
"""


# Order value bands on the order's total paid, in cents: (upper bound exclusive, label).
VALUE_BANDS = [
    (5_000, "1. under 50"),
    (10_000, "2. 50 to 99.99"),
    (20_000, "3. 100 to 199.99"),
    (50_000, "4. 200 to 499.99"),
    (100_000, "5. 500 to 999.99"),
    (None, "6. 1000 and over"),
]
UNKNOWN_BAND = "7. unknown value"


def value_band(total_cents: Column) -> Column:
    """The band label of an order total in cents; orders with no known payment value are unknown."""
    band = F.when(total_cents.isNull(), F.lit(UNKNOWN_BAND))
    for bound, label in VALUE_BANDS:
        band = band.when(F.lit(True) if bound is None else total_cents < bound, F.lit(label))
    return band


def installment_mix_by_value_band(t: Tables) -> DataFrame:
    """How customers split payments into installments, per order value band and payment type.

    Per band of the order's total paid and per payment type: orders, payment
    rows, value paid, mean installments, the share of payments in more than one
    installment, and the most installments seen. Repeated payment rows count once.

    Payments are first summed per (order, payment type), which a hot order
    collapses to a handful of rows; the order total is then a window over those
    few rows per order, so no order's payments are gathered in one task.
    """
    pay = t.payments.dropDuplicates(["order_id", "payment_sequential"])
    per_type = pay.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("_payments"),
        F.sum(cents("payment_value")).alias("_cents"),
        F.sum(F.col("payment_installments").cast("long")).alias("_inst"),
        F.count_if(F.col("payment_installments") > 1).alias("_split"),
        F.max("payment_installments").alias("_max"))
    order_total = F.sum("_cents").over(Window.partitionBy("order_id"))
    banded = per_type.withColumn("value_band", value_band(order_total))
    return (banded.groupBy("value_band", "payment_type")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("_payments").alias("payments"),
                 F.coalesce(F.sum("_cents"), F.lit(0)).alias("_paid"), F.sum("_inst").alias("_inst"),
                 F.sum("_split").alias("_split"), F.max("_max").alias("max_installments"))
            .select("value_band", "payment_type", "orders", "payments",
                    cents_to_amount("_paid").alias("paid_value"),
                    round_ratio("_inst", "payments", 2).alias("avg_installments"),
                    pct("_split", "payments").alias("installment_pct"),
                    F.col("max_installments").cast("long").alias("max_installments"))
            .orderBy("value_band", "payment_type"))


def _band_sql(total: str) -> str:
    cases = " ".join(f"WHEN {total} < {bound} THEN '{label}'" for bound, label in VALUE_BANDS if bound is not None)
    return f"CASE WHEN {total} IS NULL THEN '{UNKNOWN_BAND}' {cases} ELSE '{VALUE_BANDS[-1][1]}' END"


INSTALLMENT_MIX_BY_VALUE_BAND_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
o AS (SELECT order_id, sum({cents_sql('payment_value')}) AS total_c FROM p GROUP BY order_id),
j AS (SELECT p.*, {_band_sql('o.total_c')} AS value_band FROM p JOIN o ON p.order_id = o.order_id)
SELECT value_band, payment_type, count(DISTINCT order_id) AS orders, count(*) AS payments,
  CAST(coalesce(sum({cents_sql('payment_value')}), 0) AS DOUBLE) / 100 AS paid_value,
  {round_ratio_sql('CAST(sum(payment_installments) AS BIGINT)', 'count(*)', 2)} AS avg_installments,
  {pct_sql('count(*) FILTER (WHERE payment_installments > 1)', 'count(*)')} AS installment_pct,
  CAST(max(payment_installments) AS BIGINT) AS max_installments
FROM j GROUP BY value_band, payment_type ORDER BY value_band, payment_type
"""
