"""Order outcome predicates and the aggregate measures built on them.

Two meanings of "delivered" and "on time" coexist in the analyses and are kept
apart on purpose: the funnel counts arrival timestamps whatever the status,
while segment reports count the ``delivered`` status; lateness is judged on
timestamps in some reports and on calendar days in others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions import days_between, hours_between, mean_rounded, pct


def purchased() -> Column:
    return F.col("order_purchase_timestamp")


def approved() -> Column:
    return F.col("order_approved_at")


def shipped() -> Column:
    """Handed to the carrier."""
    return F.col("order_delivered_carrier_date")


def arrived() -> Column:
    """Arrived at the customer."""
    return F.col("order_delivered_customer_date")


def estimate() -> Column:
    return F.col("order_estimated_delivery_date")


def is_delivered() -> Column:
    return F.col("order_status") == "delivered"


def is_canceled() -> Column:
    return F.col("order_status") == "canceled"


def is_stuck() -> Column:
    """Any other known status: still in the pipeline. A NULL status is neither."""
    return ~F.col("order_status").isin("delivered", "canceled")


def delivered_with_arrival() -> Column:
    return is_delivered() & arrived().isNotNull()


def on_time_ts() -> Column:
    """Timestamp comparison: noon on the day of a midnight estimate is late."""
    return arrived() <= estimate()


def days_late() -> Column:
    """Calendar days from the estimate to arrival; arriving on the day is 0."""
    return days_between(estimate(), arrived())


def delivery_days() -> Column:
    return days_between(purchased(), arrived())


def hours_to_approve() -> Column:
    return hours_between(purchased(), approved())


def rate(cond: Column, decimals: int = 2) -> Column:
    """Percentage of the group's rows where ``cond`` holds."""
    return pct(F.count_if(cond), F.count(F.lit(1)), decimals)


def mean_where(value: Column, cond: Column | None = None, decimals: int = 1) -> Column:
    """Exact rounded mean of an integer ``value`` over rows meeting ``cond``."""
    v = value if cond is None else F.when(cond, value)
    return mean_rounded(F.sum(v), F.count(v), decimals)


def delivery_rate() -> Column:
    return rate(is_delivered())


def cancellation_rate() -> Column:
    return rate(is_canceled())


def on_time_pct() -> Column:
    """Rows of any status that arrived by the estimate, per delivered-status row.

    The numerator is not restricted to delivered orders, so this can exceed 100;
    NULL when nothing in the group is delivered.
    """
    return pct(F.count_if(on_time_ts()), F.count_if(is_delivered()))


def avg_delivery_days() -> Column:
    """Mean calendar days from purchase to arrival over delivered-status rows."""
    return mean_where(delivery_days(), delivered_with_arrival(), 1)


def avg_hours_to_approve() -> Column:
    """Mean hours from purchase to approval; unapproved rows are skipped."""
    return mean_where(hours_to_approve(), None, 1)
