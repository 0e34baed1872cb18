"""Landed review files: the distributed parser against a single-process csv reading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("block_size", [1, 3, 7, 1000])
def test_segments_match_a_sequential_count(spark, block_size):
    import random

    from orderflow.operators.scan import number_segments

    rnd = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        # Gaps in the order key, and rows that keep, flip or set the state.
        n = 0
        for _ in range(rnd.randint(1, 60)):
            n += rnd.choice([1, 1, 2, 5])
            rows.append((g, n, *rnd.choice([(0, 1), (0, 1), (1, 0), (0, 0), (1, 1)])))
    expected, state = {}, {}
    for g, n, if_closed, if_open in sorted(rows):
        is_open, segments = state.get(g, (0, 0))
        segments += not is_open
        expected[(g, n)] = segments
        state[g] = (if_open if is_open else if_closed, segments)
    df = spark.createDataFrame(rows, "g string, n long, a int, b int").repartition(5)
    got = {(r.g, r.n): r.seg for r in number_segments(df, ["g"], "n", "a", "b", "seg", block_size=block_size).collect()}
    assert got == expected
