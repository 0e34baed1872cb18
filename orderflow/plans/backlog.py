"""Open orders: how many wait in which stage on each day, and which have waited too long.

Orders whose end is unknown are left out: those canceled, and those marked delivered
without an arrival. All times count as calendar dates.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import days_between
from orderflow.functions.sqltext import days_sql
from orderflow.model import Tables
from orderflow.operators import outcomes as o

STAGES = ["awaiting_approval", "awaiting_handover", "in_transit"]
COUNTED = [*STAGES, "overdue"]


def _known(orders: DataFrame) -> DataFrame:
    """Distinct orders whose end is known or still to come."""
    canceled = F.coalesce(o.is_canceled(), F.lit(False))
    lost = F.coalesce(o.is_delivered(), F.lit(False)) & o.arrived().isNull()
    return orders.distinct().filter(~canceled & ~lost)


def _periods() -> dict[str, tuple[Column, Column]]:
    """Per count, the first day that an order belongs to it and the first day that it no longer does."""
    purchased, approved, shipped, arrived, estimate = (F.to_date(c()) for c in (o.purchased, o.approved, o.shipped, o.arrived, o.estimate))
    never = F.lit(dt.date(9999, 12, 31))
    end = F.coalesce(arrived, never)
    # LEAST and GREATEST skip NULLs.
    return {"awaiting_approval": (purchased, F.least(approved, shipped, end)),
            "awaiting_handover": (F.when(approved.isNotNull(), F.greatest(purchased, approved)), F.least(shipped, end)),
            "in_transit": (F.when(shipped.isNotNull(), F.greatest(purchased, shipped)), end),
            "overdue": (F.when(estimate.isNotNull(), F.greatest(purchased, F.date_add(estimate, 1))), end)}


def daily_backlog(t: Tables) -> DataFrame:
    """Open orders at the end of each day, by the stage they wait in, and how many of them are overdue.

    An order adds one where a stage begins and takes one away where it ends, so it costs a few
    rows however long it is open. The running sums go over the days only.
    """
    orders = _known(t.orders)
    changes = F.array(*(F.struct(day.alias("day"), *(F.lit(sign if c == name else 0).alias(c) for c in COUNTED))
                        for name, (start, end) in _periods().items() for day, sign in ((F.when(start < end, start), 1), (F.when(start < end, end), -1))))
    daily = orders.select(F.inline(changes)).filter("day is not null").groupBy("day").agg(*(F.sum(c).alias(c) for c in COUNTED))
    bought = F.to_date(o.purchased())
    days = orders.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).filter("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = days.join(daily, "day", "left").select("day", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in COUNTED))
    return counts.select("day", sum((F.col(c) for c in STAGES[1:]), F.col(STAGES[0])).alias("open_orders"), *COUNTED).orderBy("day")


KNOWN_ORDERS_SQL = """
SELECT DISTINCT order_id, order_status, CAST(order_purchase_timestamp AS DATE) AS p, CAST(order_approved_at AS DATE) AS a,
  CAST(order_delivered_carrier_date AS DATE) AS s, CAST(order_delivered_customer_date AS DATE) AS r,
  CAST(order_estimated_delivery_date AS DATE) AS e
FROM shop_orders WHERE order_status IS DISTINCT FROM 'canceled'
  AND (order_status IS DISTINCT FROM 'delivered' OR order_delivered_customer_date IS NOT NULL)
"""
STAGE_SQL = "CASE WHEN s <= day THEN 'in_transit' WHEN a <= day THEN 'awaiting_handover' ELSE 'awaiting_approval' END"

DAILY_BACKLOG_SQL = f"""
WITH k AS ({KNOWN_ORDERS_SQL}),
d AS (SELECT CAST(unnest(generate_series((SELECT min(p) FROM k), (SELECT max(p) FROM k), INTERVAL 1 DAY)) AS DATE) AS day),
x AS (SELECT day, e, {STAGE_SQL} AS stage FROM d JOIN k ON p <= day AND (r IS NULL OR r > day))
SELECT day, count(x.stage) AS open_orders, count(*) FILTER (WHERE stage = 'awaiting_approval') AS awaiting_approval,
  count(*) FILTER (WHERE stage = 'awaiting_handover') AS awaiting_handover, count(*) FILTER (WHERE stage = 'in_transit') AS in_transit,
  count(*) FILTER (WHERE e < day) AS overdue
FROM d LEFT JOIN x USING (day) GROUP BY day ORDER BY day
"""


def usual_days(delivered: DataFrame, share: float) -> DataFrame:
    """Per ``stage``, the days within which at least ``share`` of the ``delivered`` orders left it.

    Durations take few distinct values, so the exact quantile is read from their counts.
    """
    spans = ((o.purchased(), o.approved()), (o.approved(), o.shipped()), (o.shipped(), o.arrived()))
    durations = delivered.select(F.inline(F.array(*(F.struct(F.lit(stage).alias("stage"), days_between(a, b).alias("usual_days"))
                                                    for stage, (a, b) in zip(STAGES, spans)))))
    counts = durations.filter("usual_days is not null").groupBy("stage", "usual_days").agg(F.count(F.lit(1)).alias("n"))
    stage = Window.partitionBy("stage")
    within = F.sum("n").over(stage.orderBy("usual_days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (counts.withColumn("enough", within >= F.lit(Decimal(str(share))) * F.sum("n").over(stage)).filter("enough")
            .groupBy("stage").agg(F.min("usual_days").alias("usual_days")))


def stuck_orders(t: Tables, day: dt.date | None = None, share: float = 0.9) -> DataFrame:
    """Orders open on ``day`` that have waited in their stage longer than ``share`` of the delivered orders did.

    ``day`` is the latest purchase date in the table if not given. Only what had happened
    by then counts, so a report for a past day can be repeated.
    """
    today = F.lit(day) if day else F.col("_day")
    orders = _known(t.orders)
    if not day:
        orders = orders.join(t.orders.agg(F.max(F.to_date(o.purchased())).alias("_day")))
    by_day = lambda c: F.coalesce(F.to_date(c) <= today, F.lit(False))
    usual = usual_days(orders.filter(o.is_delivered() & by_day(o.arrived())), share)
    since = F.when(by_day(o.shipped()), o.shipped()).when(by_day(o.approved()), o.approved()).otherwise(o.purchased())
    stage = F.when(by_day(o.shipped()), STAGES[2]).when(by_day(o.approved()), STAGES[1]).otherwise(STAGES[0])
    return (orders.filter(by_day(o.purchased()) & ~by_day(o.arrived()))
            .select("order_id", "order_status", stage.alias("stage"), days_between(since, today).alias("waiting_days"),
                    days_between(o.estimate(), today).alias("overdue_days"))
            .join(usual, "stage").filter("waiting_days > usual_days")
            .select("order_id", "order_status", "stage", "waiting_days", "usual_days", "overdue_days"))


def stuck_orders_sql(day: str = "(SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM shop_orders)", tenths: int = 9) -> str:
    return f"""
WITH k AS (SELECT *, {day} AS day FROM ({KNOWN_ORDERS_SQL})),
v AS (SELECT 'awaiting_approval' AS stage, a - p AS v FROM k WHERE order_status = 'delivered' AND r <= day
  UNION ALL SELECT 'awaiting_handover', s - a FROM k WHERE order_status = 'delivered' AND r <= day
  UNION ALL SELECT 'in_transit', r - s FROM k WHERE order_status = 'delivered' AND r <= day),
c AS (SELECT stage, v, count(*) OVER (PARTITION BY stage ORDER BY v) AS le, count(*) OVER (PARTITION BY stage) AS n FROM v WHERE v IS NOT NULL),
u AS (SELECT stage, min(v) AS usual_days FROM c WHERE 10 * le >= {tenths} * n GROUP BY stage),
w AS (SELECT order_id, order_status, {STAGE_SQL} AS stage,
    day - CASE WHEN s <= day THEN s WHEN a <= day THEN a ELSE p END AS waiting_days, {days_sql('e', 'day')} AS overdue_days
  FROM k WHERE p <= day AND (r IS NULL OR r > day))
SELECT order_id, order_status, stage, waiting_days, usual_days, overdue_days FROM w JOIN u USING (stage) WHERE waiting_days > usual_days
"""


STUCK_ORDERS_SQL = stuck_orders_sql()
