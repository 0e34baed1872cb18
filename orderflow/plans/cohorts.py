"""Persons who first bought in the same month, followed over later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import cents, cents_to_amount, pct
from orderflow.functions.sqltext import cents_sql, pct_sql
from orderflow.model import Tables
from orderflow.operators import outcomes as o
from orderflow.operators.picks import one_row_per_order
from orderflow.operators.trends import month_of


def customer_cohorts(t: Tables) -> DataFrame:
    """Per month of first purchase and months since: persons who bought again, their orders and the value of these.

    A person is all customer ids of one ``customer_unique_id``. Orders are brought together
    by person once; that gives each its cohort, and lets the persons be counted without
    counting distinct values.
    """
    value = t.order_items.groupBy("order_id").agg(F.sum(cents("price") + cents("freight_value")).alias("value"))
    persons = t.customers.select("customer_id", "customer_unique_id")
    orders = (one_row_per_order(t.orders.select("order_id", "customer_id", month_of(o.purchased()).alias("month")))
              .join(persons, "customer_id").join(value, "order_id", "left"))
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id"))
    months = lambda day: F.year(day) * 12 + F.month(day)
    active = (orders.withColumn("cohort", cohort)
              .groupBy("customer_unique_id", "cohort", (months(F.col("month")) - months(F.col("cohort"))).cast("int").alias("months_after"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value")))
    rows = active.groupBy("cohort", "months_after").agg(
        F.count(F.lit(1)).alias("active_persons"), F.sum("orders").alias("orders"), F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    everyone = F.max(F.when(F.col("months_after") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort"))
    return (rows.withColumn("cohort_persons", everyone)
            .select("cohort", "months_after", "cohort_persons", "active_persons", pct("active_persons", "cohort_persons").alias("active_pct"),
                    "orders", cents_to_amount(F.col("value")).alias("order_value"))
            .orderBy("cohort", "months_after"))


CUSTOMER_COHORTS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_unique_id AS person, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
           FROM shop_orders JOIN customers USING (customer_id)),
f AS (SELECT *, min(month) OVER (PARTITION BY person) AS cohort FROM o),
v AS (SELECT order_id, sum({cents_sql('price')} + {cents_sql('freight_value')}) AS value FROM order_items GROUP BY order_id),
c AS (SELECT cohort, count(DISTINCT person) AS cohort_persons FROM f GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, cohort_persons, count(DISTINCT person) AS active_persons,
  {pct_sql('count(DISTINCT person)', 'cohort_persons')} AS active_pct, count(*) AS orders,
  CAST(coalesce(sum(value), 0) AS DOUBLE) / 100 AS order_value
FROM f JOIN c USING (cohort) LEFT JOIN v USING (order_id) GROUP BY 1, 2, 3 ORDER BY 1, 2
"""
