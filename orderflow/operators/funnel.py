"""Funnel reshaping: stage counts to one row per stage with conversion rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import pct


def stages_to_rows(counts: DataFrame, stages: Sequence[tuple[int, str, str]]) -> DataFrame:
    """Unpivot a one-row frame of stage counts into (step_num, step_name, users).

    ``stages`` lists (step number, label, count column). Uses a generator over
    the single aggregated row, so the counts are computed once and never rescanned.
    """
    structs = [
        F.struct(F.lit(num).cast("int").alias("step_num"), F.lit(name).alias("step_name"),
                 F.col(col).cast("long").alias("users"))
        for num, name, col in stages
    ]
    return counts.select(F.inline(F.array(*structs)))


def with_conversion(steps: DataFrame) -> DataFrame:
    """Add share of the first stage, conversion from, loss to and drop-off from the previous stage.

    The window has no partition key and therefore runs in one task; it only
    ever sees the handful of stage rows.
    """
    w = Window.orderBy("step_num")
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.lag("users").over(w)
    lost = prev - F.col("users")
    return steps.select(
        "step_num", "step_name", "users",
        pct(F.col("users"), first).alias("pct_of_total"),
        pct(F.col("users"), prev).alias("step_conversion_pct"),
        lost.cast("long").alias("users_lost"),
        pct(lost, prev).alias("drop_off_pct"),
    ).orderBy("step_num")
