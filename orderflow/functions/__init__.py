"""Column expressions shared by the analyses."""

from orderflow.functions.measures import (
    cents,
    cents_to_amount,
    days_between,
    hours_between,
    mean_cents,
    mean_rounded,
    pct,
    round_ratio,
    round_to_int,
    sum_cents,
)

__all__ = [
    "cents", "cents_to_amount", "days_between", "hours_between",
    "mean_cents", "mean_rounded", "pct", "round_ratio", "round_to_int", "sum_cents",
]
