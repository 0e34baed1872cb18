"""First look at the data: profile, status mix, daily volume, geography, payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import cents, cents_to_amount, mean_cents, mean_rounded, pct
from orderflow.functions.sqltext import cents_sql, pct_sql, round_ratio_sql
from orderflow.model import Tables
from orderflow.operators import outcomes as o
from orderflow.operators.trends import rolling_mean


def orders_profile(t: Tables) -> DataFrame:
    """One row over all order rows: counts, purchase date span and never-reached milestone shares.

    A single aggregation pass; the two distinct counts are planned together by Spark.
    """
    n = F.count(F.lit(1))
    first, last = F.min(F.to_date(o.purchased())), F.max(F.to_date(o.purchased()))
    return t.orders.agg(
        n.alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("order_id").alias("unique_orders"),
        first.alias("first_order"),
        last.alias("last_order"),
        F.datediff(last, first).cast("long").alias("days_span"),
        pct(F.count_if(o.approved().isNull()), n).alias("pct_never_approved"),
        pct(F.count_if(o.shipped().isNull()), n).alias("pct_never_shipped"),
        pct(F.count_if(o.arrived().isNull()), n).alias("pct_never_delivered"),
    )


ORDERS_PROFILE_SQL = f"""
SELECT count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
  count(DISTINCT order_id) AS unique_orders,
  min(CAST(order_purchase_timestamp AS DATE)) AS first_order,
  max(CAST(order_purchase_timestamp AS DATE)) AS last_order,
  CAST(date_diff('day', min(CAST(order_purchase_timestamp AS DATE)), max(CAST(order_purchase_timestamp AS DATE))) AS BIGINT) AS days_span,
  {pct_sql('count(*) FILTER (WHERE order_approved_at IS NULL)', 'count(*)')} AS pct_never_approved,
  {pct_sql('count(*) FILTER (WHERE order_delivered_carrier_date IS NULL)', 'count(*)')} AS pct_never_shipped,
  {pct_sql('count(*) FILTER (WHERE order_delivered_customer_date IS NULL)', 'count(*)')} AS pct_never_delivered
FROM shop_orders
"""


def share_of_total(count_col: str) -> Column:
    """A group's count as a percentage of all groups (window over aggregated rows)."""
    return pct(F.col(count_col), F.sum(count_col).over(Window.partitionBy()))


def status_distribution(t: Tables) -> DataFrame:
    """Order rows and their share per status; a NULL status is its own group."""
    return (t.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
            .withColumn("pct_of_total", share_of_total("order_count"))
            .orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_last()))


STATUS_DISTRIBUTION_SQL = f"""
SELECT order_status, count(*) AS order_count,
  {pct_sql('count(*)', 'CAST(sum(count(*)) OVER () AS BIGINT)')} AS pct_of_total
FROM shop_orders GROUP BY order_status ORDER BY order_count DESC, order_status NULLS LAST
"""


def daily_volume(t: Tables, window: int = 7) -> DataFrame:
    """Orders per purchase day with delivered and canceled counts and a rolling mean.

    The mean covers this day and the ``window - 1`` previous days that have
    orders. Aggregation is partial per task; only the daily rows (a few hundred
    per year) reach the single-task window.
    """
    daily = (t.orders.filter(o.purchased().isNotNull())
             .groupBy(F.to_date(o.purchased()).alias("order_date"))
             .agg(F.count(F.lit(1)).alias("daily_orders"),
                  F.count_if(o.is_delivered()).alias("daily_delivered"),
                  F.count_if(o.is_canceled()).alias("daily_canceled")))
    return (daily.withColumn("rolling_7d_avg", rolling_mean(daily, "daily_orders", "order_date", window, 1))
            .orderBy(F.col("order_date").desc()))


DAILY_VOLUME_SQL = f"""
WITH d AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, count(*) AS daily_orders,
    count(*) FILTER (WHERE order_status = 'delivered') AS daily_delivered,
    count(*) FILTER (WHERE order_status = 'canceled') AS daily_canceled
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT order_date, daily_orders, daily_delivered, daily_canceled,
  {round_ratio_sql('CAST(sum(daily_orders) OVER w AS BIGINT)', 'count(daily_orders) OVER w', 1)} AS rolling_7d_avg
FROM d WINDOW w AS (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY order_date DESC
"""


def customer_geography(t: Tables, top: int = 10) -> DataFrame:
    """The ``top`` states by customer rows, with each one's share of all rows.

    The share is taken over all states before the limit; the limit is a
    top-k (``TakeOrderedAndProject``), so no global sort of all groups.
    """
    return (t.customers.groupBy("customer_state").agg(F.count(F.lit(1)).alias("customers"))
            .withColumn("pct_of_total", share_of_total("customers"))
            .orderBy(F.col("customers").desc(), F.col("customer_state").asc_nulls_last())
            .limit(top))


CUSTOMER_GEOGRAPHY_SQL = f"""
SELECT customer_state, count(*) AS customers,
  {pct_sql('count(*)', 'CAST(sum(count(*)) OVER () AS BIGINT)')} AS pct_of_total
FROM customers GROUP BY customer_state ORDER BY customers DESC, customer_state NULLS LAST LIMIT 10
"""


def payment_mix(t: Tables) -> DataFrame:
    """Records, orders, mean value and installments, and total value per payment type.

    Money is summed as whole cents, so results do not depend on row order.
    """
    value = cents("payment_value")
    return (t.payments.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payment_records"),
                 F.count_distinct("order_id").alias("unique_orders"),
                 mean_cents(F.sum(value), F.count(value)).alias("avg_payment"),
                 mean_rounded(F.sum("payment_installments"), F.count("payment_installments"), 2)
                 .alias("avg_installments"),
                 cents_to_amount(F.sum(value)).alias("total_value"))
            .orderBy(F.col("total_value").desc_nulls_last(), F.col("payment_type").asc_nulls_last()))


PAYMENT_MIX_SQL = f"""
SELECT payment_type, count(*) AS payment_records, count(DISTINCT order_id) AS unique_orders,
  {round_ratio_sql(f"CAST(sum({cents_sql('payment_value')}) AS BIGINT)", 'count(payment_value)', 0)} / 100 AS avg_payment,
  {round_ratio_sql('CAST(sum(payment_installments) AS BIGINT)', 'count(payment_installments)', 2)} AS avg_installments,
  CAST(sum({cents_sql('payment_value')}) AS DOUBLE) / 100 AS total_value
FROM payments GROUP BY payment_type ORDER BY total_value DESC NULLS LAST, payment_type
"""
