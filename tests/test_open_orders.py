"""Stuck orders on past days, review words regardless of spelling, and the error of the review risk."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderflow.functions.text import without_accents
from orderflow.plans.backlog import stuck_orders, stuck_orders_sql
from orderflow.plans.review_risk import negative_review_risk
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("day,share", [(dt.date(2017, 11, 24), 0.9), (dt.date(2018, 3, 1), 0.5), (dt.date(2016, 1, 1), 0.9)])
def test_stuck_orders_of_a_past_day(odd, duck_odd, day, share):
    assert_matches_sql(stuck_orders(odd, day, share), duck_odd, stuck_orders_sql(f"DATE '{day}'", round(10 * share)))


def test_case_and_accents_of_any_script_are_dropped(spark):
    texts = {"São PAULO": "sao paulo", "São": "sao", "ΆΛΦΑ": "αλφα", "Ёлка": "елка", "Ǻ ệ": "a e", "한국": "한국", None: None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", without_accents(F.col("t"))).collect()
    assert dict(map(tuple, found)) == texts


def area_under_curve(positive: pd.Series, value: pd.Series) -> float:
    ranks, n = value.rank(), positive.sum()
    return (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(value) - n))


def test_review_risk_keeps_its_error_bounds(spark, medium):
    target = tempfile.mkdtemp(prefix="review-risk-")
    scored = negative_review_risk(medium, target).toPandas()
    assert len(scored) > 500 and scored.risk.between(0, 1).all()
    assert area_under_curve(scored.is_negative, scored.risk) >= area_under_curve(scored.is_negative, scored.days_late) - 0.05
    assert abs(scored.risk.mean() - scored.is_negative.mean()) <= 0.05
    strengths = spark.read.parquet(f"{target}/strengths").orderBy(F.desc("strength")).collect()
    assert strengths[0].predictor == "days_late" and len(strengths) == 4
