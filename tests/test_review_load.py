"""Loading landed review files: exactly once, restart-safe, audited."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderflow.model import read_table
from orderflow.sources import review_load
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_resent_file_in_a_later_load_adds_nothing(spark):
    lines = read_table(spark, data_dir("sf0.01"), "landing_lines")
    target = tempfile.mkdtemp(prefix="review-load-")
    originals = lines.filter(~F.col("file_name").contains("_resend"))
    review_load.load_landed_reviews(spark, originals, target)
    n = review_load.loaded_reviews(spark, target).count()
    review_load.load_landed_reviews(spark, lines, target)
    assert review_load.loaded_reviews(spark, target).count() == n
    statuses = {r.file_name: r.status for r in review_load.load_history(spark, target).collect()}
    assert [s for f, s in statuses.items() if "_resend" in f] == ["SKIPPED"]
