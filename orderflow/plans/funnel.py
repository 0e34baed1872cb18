"""Fulfillment funnel analyses: stage counts, stage durations and revenue impact."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import (
    cents,
    cents_to_amount,
    days_between,
    mean_rounded,
    pct,
    round_ratio,
)
from orderflow.functions.sqltext import cents_sql, days_sql, hours_sql, mean_sql, pct_sql, round_ratio_sql
from orderflow.model import Tables
from orderflow.operators import outcomes as o
from orderflow.operators.funnel import stages_to_rows, with_conversion
from orderflow.operators.trends import month_of

FUNNEL_STAGES = [
    (1, "Created", "created"),
    (2, "Approved", "approved"),
    (3, "Shipped", "shipped"),
    (4, "Delivered", "delivered"),
    (5, "Positive Review", "positive_reviewed"),
]


def positive_review_ids(reviews: DataFrame, positive_score: int = 4) -> DataFrame:
    """Distinct order ids with at least one review scoring ``positive_score`` or more."""
    return reviews.filter(F.col("review_score") >= positive_score).select("order_id").distinct()


def funnel_counts(t: Tables, positive_score: int = 4) -> DataFrame:
    """One row of stage counts over all order rows.

    Each timestamp stage is counted on its own, whatever the status or the
    earlier stages. The positive-review stage counts distinct orders that
    arrived and have a qualifying review; the review side is reduced to
    distinct order ids before the join so the order rows never fan out.
    """
    flagged = t.orders.join(
        positive_review_ids(t.reviews, positive_score).withColumn("_positive", F.lit(True)),
        "order_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("created"),
        F.count(o.approved()).alias("approved"),
        F.count(o.shipped()).alias("shipped"),
        F.count(o.arrived()).alias("delivered"),
        F.count_distinct(F.when(o.arrived().isNotNull() & F.col("_positive"), F.col("order_id")))
        .alias("positive_reviewed"),
    )


def fulfillment_funnel(t: Tables, positive_score: int = 4) -> DataFrame:
    """Five-stage funnel, Created to Positive Review, with conversion and drop-off.

    ``users`` counts order rows (orders, not people). A stage need not follow
    the one before, so ``users_lost`` may be negative.
    """
    return with_conversion(stages_to_rows(funnel_counts(t, positive_score), FUNNEL_STAGES))


FULFILLMENT_FUNNEL_SQL = f"""
WITH pos AS (SELECT DISTINCT order_id FROM reviews WHERE review_score >= 4),
c AS (
  SELECT count(*) AS c1, count(order_approved_at) AS c2, count(order_delivered_carrier_date) AS c3,
         count(order_delivered_customer_date) AS c4,
         count(DISTINCT CASE WHEN o.order_delivered_customer_date IS NOT NULL AND pos.order_id IS NOT NULL
                             THEN o.order_id END) AS c5
  FROM shop_orders o LEFT JOIN pos ON o.order_id = pos.order_id),
s AS (
  SELECT 1 AS step_num, 'Created' AS step_name, c1 AS users FROM c UNION ALL
  SELECT 2, 'Approved', c2 FROM c UNION ALL
  SELECT 3, 'Shipped', c3 FROM c UNION ALL
  SELECT 4, 'Delivered', c4 FROM c UNION ALL
  SELECT 5, 'Positive Review', c5 FROM c),
r AS (
  SELECT step_num, step_name, users,
         first_value(users) OVER (ORDER BY step_num) AS first_users,
         lag(users) OVER (ORDER BY step_num) AS prev FROM s)
SELECT CAST(step_num AS INTEGER) AS step_num, step_name, CAST(users AS BIGINT) AS users,
  {pct_sql('users', 'first_users')} AS pct_of_total,
  {pct_sql('users', 'prev')} AS step_conversion_pct,
  CAST(prev - users AS BIGINT) AS users_lost,
  {pct_sql('prev - users', 'prev')} AS drop_off_pct
FROM r ORDER BY step_num
"""


def stage_durations(t: Tables) -> DataFrame:
    """Mean and median time between milestones for delivered orders, and the on-time rate.

    Negative spans (a milestone recorded before the previous one) stay in the
    means; a NULL milestone drops out of the spans that use it.
    """
    d = t.orders.filter(o.delivered_with_arrival())
    hours = o.hours_to_approve()
    to_ship = days_between(o.approved(), o.shipped())
    transit = days_between(o.shipped(), o.arrived())
    total = o.delivery_days()
    return d.agg(
        mean_rounded(F.sum(hours), F.count(hours), 1).alias("avg_hours_to_approval"),
        F.round(F.median(hours), 1).alias("median_hours_to_approval"),
        mean_rounded(F.sum(to_ship), F.count(to_ship), 1).alias("avg_days_to_ship"),
        mean_rounded(F.sum(transit), F.count(transit), 1).alias("avg_days_in_transit"),
        mean_rounded(F.sum(total), F.count(total), 1).alias("avg_days_total"),
        pct(F.count_if(o.on_time_ts()), F.count(F.lit(1))).alias("on_time_delivery_pct"),
    )


STAGE_DURATIONS_SQL = f"""
SELECT {mean_sql(hours_sql('order_purchase_timestamp', 'order_approved_at'))} AS avg_hours_to_approval,
  round(quantile_cont({hours_sql('order_purchase_timestamp', 'order_approved_at')}, 0.5), 1) AS median_hours_to_approval,
  {mean_sql(days_sql('order_approved_at', 'order_delivered_carrier_date'))} AS avg_days_to_ship,
  {mean_sql(days_sql('order_delivered_carrier_date', 'order_delivered_customer_date'))} AS avg_days_in_transit,
  {mean_sql(days_sql('order_purchase_timestamp', 'order_delivered_customer_date'))} AS avg_days_total,
  {pct_sql("count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date)", "count(*)")}
    AS on_time_delivery_pct
FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
"""


def item_totals(items: DataFrame) -> DataFrame:
    """Per order: the sum in cents of price + freight over items where both are known.

    NULL for an order none of whose items has both amounts. Aggregating items
    to the order grain before joining keeps the join one-to-one.
    """
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    return items.groupBy("order_id").agg(
        F.sum(F.when(both, cents("price") + cents("freight_value"))).alias("total_cents"))


def _decimal_fraction(x: float) -> tuple[int, int]:
    """A parameter such as 0.01 as the exact fraction of its decimal text (1, 100)."""
    return Decimal(str(x)).as_integer_ratio()


def revenue_impact(t: Tables, uplift: float = 0.01) -> DataFrame:
    """Revenue from one percentage point (``uplift``) better conversion at each transition.

    Over orders that have items: C orders, A approved, S handed to the carrier,
    D arrived; V is the mean order total of delivered-status orders, rounded to
    cents before use; the inner ratios D/A and D/S are rounded to six decimals.
    Values are computed in exact integer arithmetic and rounded half away from zero.
    """
    up_num, up_den = _decimal_fraction(uplift)
    joined = t.orders.join(item_totals(t.order_items), "order_id", "inner")
    delivered_total = F.when(o.is_delivered(), F.col("total_cents"))
    agg = joined.agg(
        F.count(F.lit(1)).alias("c"), F.count(o.approved()).alias("a"),
        F.count(o.shipped()).alias("s"), F.count(o.arrived()).alias("d"),
        round_ratio(F.sum(delivered_total), F.count(delivered_total), 0).cast("long").alias("v_cents"),
    )
    micro = 10 ** 6

    def value(users: str, ratio_num: str | None, ratio_den: str | None):
        # cents = uplift * users * r6(D/X) * V, r6 carried as an integer of millionths.
        if ratio_num is None:
            num = F.col(users).cast("decimal(38,0)") * F.col("v_cents") * up_num
            den = F.lit(up_den)
        else:
            r6 = F.call_function("div", F.col(ratio_num) * (2 * micro) + F.col(ratio_den), F.col(ratio_den) * 2)
            r6 = F.when(F.col(ratio_den) != 0, r6)
            num = F.col(users).cast("decimal(38,0)") * r6 * F.col("v_cents") * up_num
            den = F.lit(up_den * micro)
        return round_ratio(num, den, 0, wide=True) / F.lit(100.0)

    rows = [
        ("created_to_approved", "c", pct("a", "c"), value("c", "d", "a")),
        ("approved_to_shipped", "a", pct("s", "a"), value("a", "d", "s")),
        ("shipped_to_delivered", "s", pct("d", "s"), value("s", None, None)),
    ]
    structs = [F.struct(F.lit(name).alias("funnel_step"), F.col(u).cast("long").alias("users_at_step"),
                        r.alias("current_rate_pct"), v.alias("additional_revenue_per_1pp_improvement"))
               for name, u, r, v in rows]
    return (agg.select(F.inline(F.array(*structs)))
            .orderBy(F.col("additional_revenue_per_1pp_improvement").desc_nulls_last(), "funnel_step"))


def _value_sql(users: str, num: str | None, den: str | None) -> str:
    """Revenue per point in dollars: cents rounded half away from zero, then divided by 100."""
    if num is None:
        cents_value = round_ratio_sql(f"CAST({users} AS HUGEINT) * v_cents", "100", 0)
    else:
        r6 = f"(CASE WHEN {den} <> 0 THEN (2 * CAST({num} AS HUGEINT) * 1000000 + {den}) // (2 * {den}) END)"
        cents_value = round_ratio_sql(f"(CAST({users} AS HUGEINT) * {r6} * v_cents)", "100000000", 0)
    return f"({cents_value} / 100)"


REVENUE_IMPACT_SQL = f"""
WITH it AS (
  SELECT order_id, CAST(sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                          THEN {cents_sql('price')} + {cents_sql('freight_value')} END) AS BIGINT) AS total_cents
  FROM order_items GROUP BY order_id),
j AS (SELECT o.*, it.total_cents FROM shop_orders o JOIN it ON o.order_id = it.order_id),
a AS (
  SELECT count(*) AS c, count(order_approved_at) AS a, count(order_delivered_carrier_date) AS s,
         count(order_delivered_customer_date) AS d,
         CAST({round_ratio_sql("CAST(sum(CASE WHEN order_status = 'delivered' THEN total_cents END) AS BIGINT)",
                               "count(CASE WHEN order_status = 'delivered' THEN total_cents END)", 0)} AS BIGINT) AS v_cents
  FROM j),
r AS (
  SELECT 'created_to_approved' AS funnel_step, c AS users_at_step, {pct_sql('a', 'c')} AS current_rate_pct,
         {_value_sql('c', 'd', 'a')} AS additional_revenue_per_1pp_improvement FROM a
  UNION ALL
  SELECT 'approved_to_shipped', a, {pct_sql('s', 'a')}, {_value_sql('a', 'd', 's')} FROM a
  UNION ALL
  SELECT 'shipped_to_delivered', s, {pct_sql('d', 's')}, {_value_sql('s', None, None)} FROM a)
SELECT funnel_step, CAST(users_at_step AS BIGINT) AS users_at_step, current_rate_pct,
       CAST(additional_revenue_per_1pp_improvement AS DOUBLE) AS additional_revenue_per_1pp_improvement
FROM r ORDER BY additional_revenue_per_1pp_improvement DESC NULLS LAST, funnel_step
"""


def positively_reviewed_orders(t: Tables, positive_score: int = 4) -> DataFrame:
    """Orders that arrived and have at least one review scoring ``positive_score`` or more.

    One row per order with its best score and review row count; the row count
    equals the funnel's last stage.
    """
    arrived_ids = t.orders.filter(o.arrived().isNotNull()).select("order_id").distinct()
    per_order = t.reviews.groupBy("order_id").agg(
        F.max("review_score").alias("best_score"),
        F.count(F.lit(1)).alias("review_rows"),
    ).filter(F.col("best_score") >= positive_score)
    return per_order.join(arrived_ids, "order_id", "left_semi").select("order_id", "best_score", "review_rows")


POSITIVELY_REVIEWED_ORDERS_SQL = """
SELECT r.order_id, max(review_score) AS best_score, count(*) AS review_rows
FROM reviews r
WHERE r.order_id IN (SELECT order_id FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL)
GROUP BY r.order_id
HAVING max(review_score) >= 4
"""


def order_totals(t: Tables) -> DataFrame:
    """Per order: item rows, distinct products and goods, freight and combined totals.

    Sums are taken in whole cents; rows missing a price or freight are counted
    as incomplete and left out of ``order_total``.
    """
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    return t.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("product_id").alias("distinct_products"),
        cents_to_amount(F.coalesce(F.sum(cents("price")), F.lit(0))).alias("price_total"),
        cents_to_amount(F.coalesce(F.sum(cents("freight_value")), F.lit(0))).alias("freight_total"),
        cents_to_amount(F.coalesce(F.sum(F.when(both, cents("price") + cents("freight_value"))), F.lit(0)))
        .alias("order_total"),
        F.count_if(~both).alias("incomplete_rows"),
    )


ORDER_TOTALS_SQL = f"""
SELECT order_id, count(*) AS item_rows, count(DISTINCT product_id) AS distinct_products,
  CAST(coalesce(sum({cents_sql('price')}), 0) AS DOUBLE) / 100 AS price_total,
  CAST(coalesce(sum({cents_sql('freight_value')}), 0) AS DOUBLE) / 100 AS freight_total,
  CAST(coalesce(sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                     THEN {cents_sql('price')} + {cents_sql('freight_value')} END), 0) AS DOUBLE) / 100 AS order_total,
  count(*) FILTER (WHERE price IS NULL OR freight_value IS NULL) AS incomplete_rows
FROM order_items GROUP BY order_id
"""


def daily_funnel(t: Tables, positive_score: int = 4) -> DataFrame:
    """Funnel stage counts per purchase date, to follow fulfillment over time."""
    flagged = t.orders.filter(o.purchased().isNotNull()).join(
        positive_review_ids(t.reviews, positive_score).withColumn("_positive", F.lit(True)),
        "order_id", "left")
    return (flagged.groupBy(F.to_date(o.purchased()).alias("order_date"))
            .agg(F.count(F.lit(1)).alias("created"),
                 F.count(o.approved()).alias("approved"),
                 F.count(o.shipped()).alias("shipped"),
                 F.count(o.arrived()).alias("delivered"),
                 F.count_distinct(F.when(o.arrived().isNotNull() & F.col("_positive"), F.col("order_id")))
                 .alias("positive_reviewed"))
            .withColumn("delivered_pct", pct("delivered", "created"))
            .orderBy("order_date"))


DAILY_FUNNEL_SQL = f"""
WITH pos AS (SELECT DISTINCT order_id FROM reviews WHERE review_score >= 4)
SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, count(*) AS created,
  count(order_approved_at) AS approved, count(order_delivered_carrier_date) AS shipped,
  count(order_delivered_customer_date) AS delivered,
  count(DISTINCT CASE WHEN order_delivered_customer_date IS NOT NULL AND pos.order_id IS NOT NULL
                      THEN o.order_id END) AS positive_reviewed,
  {pct_sql('count(order_delivered_customer_date)', 'count(*)')} AS delivered_pct
FROM shop_orders o LEFT JOIN pos ON o.order_id = pos.order_id
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def _span_columns():
    return [
        ("to_approval", o.hours_to_approve()),
        ("to_carrier", days_between(o.approved(), o.shipped())),
        ("in_transit", days_between(o.shipped(), o.arrived())),
        ("total", o.delivery_days()),
        ("late", o.days_late()),
    ]


def stage_duration_histogram(t: Tables) -> DataFrame:
    """Counts of delivered orders per whole hour or day of each fulfillment span.

    Spans are generated per row with ``inline`` (no union of rescans) and
    counted with one partially aggregated group-by; the share window runs over
    the few aggregated rows per span.
    """
    d = t.orders.filter(o.delivered_with_arrival())
    spans = F.array(*[F.struct(F.lit(name).alias("span"), c.cast("long").alias("value"))
                      for name, c in _span_columns()])
    counts = (d.select(F.inline(spans)).filter(F.col("value").isNotNull())
              .groupBy("span", "value").agg(F.count(F.lit(1)).alias("orders")))
    total = F.sum("orders").over(Window.partitionBy("span"))
    return counts.withColumn("share_pct", pct(F.col("orders"), total))


STAGE_DURATION_HISTOGRAM_SQL = f"""
WITH d AS (SELECT * FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
s AS (
  SELECT 'to_approval' AS span, {hours_sql('order_purchase_timestamp', 'order_approved_at')} AS value FROM d
  UNION ALL SELECT 'to_carrier', {days_sql('order_approved_at', 'order_delivered_carrier_date')} FROM d
  UNION ALL SELECT 'in_transit', {days_sql('order_delivered_carrier_date', 'order_delivered_customer_date')} FROM d
  UNION ALL SELECT 'total', {days_sql('order_purchase_timestamp', 'order_delivered_customer_date')} FROM d
  UNION ALL SELECT 'late', {days_sql('order_estimated_delivery_date', 'order_delivered_customer_date')} FROM d),
c AS (SELECT span, CAST(value AS BIGINT) AS value, count(*) AS orders FROM s WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT span, value, orders, {pct_sql('orders', 'CAST(sum(orders) OVER (PARTITION BY span) AS BIGINT)')} AS share_pct
FROM c
"""


def monthly_stage_durations(t: Tables) -> DataFrame:
    """The stage-duration measures per purchase month."""
    d = t.orders.filter(o.delivered_with_arrival() & o.purchased().isNotNull())
    hours = o.hours_to_approve()
    to_ship = days_between(o.approved(), o.shipped())
    transit = days_between(o.shipped(), o.arrived())
    total = o.delivery_days()
    return (d.groupBy(month_of(o.purchased()).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 mean_rounded(F.sum(hours), F.count(hours), 1).alias("avg_hours_to_approval"),
                 F.round(F.median(hours), 1).alias("median_hours_to_approval"),
                 mean_rounded(F.sum(to_ship), F.count(to_ship), 1).alias("avg_days_to_ship"),
                 mean_rounded(F.sum(transit), F.count(transit), 1).alias("avg_days_in_transit"),
                 mean_rounded(F.sum(total), F.count(total), 1).alias("avg_days_total"),
                 pct(F.count_if(o.on_time_ts()), F.count(F.lit(1))).alias("on_time_delivery_pct"))
            .orderBy("month"))


MONTHLY_STAGE_DURATIONS_SQL = f"""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS orders,
  {mean_sql(hours_sql('order_purchase_timestamp', 'order_approved_at'))} AS avg_hours_to_approval,
  round(quantile_cont({hours_sql('order_purchase_timestamp', 'order_approved_at')}, 0.5), 1) AS median_hours_to_approval,
  {mean_sql(days_sql('order_approved_at', 'order_delivered_carrier_date'))} AS avg_days_to_ship,
  {mean_sql(days_sql('order_delivered_carrier_date', 'order_delivered_customer_date'))} AS avg_days_in_transit,
  {mean_sql(days_sql('order_purchase_timestamp', 'order_delivered_customer_date'))} AS avg_days_total,
  {pct_sql("count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date)", "count(*)")}
    AS on_time_delivery_pct
FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY 1 ORDER BY 1
"""
