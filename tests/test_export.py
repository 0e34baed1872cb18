"""CSV export in the published result format, written as one file or as ordered parts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from orderflow.sources.export import export_csv, read_lines


def _lines(spark, folder):
    rows = read_lines(spark, folder).orderBy("line_number").collect()
    assert [r.line_number for r in rows] == list(range(1, len(rows) + 1))
    return [r.line for r in rows]


def _parts(folder):
    return sorted(p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p) > 0)


def test_report_is_one_file_in_the_published_format(spark):
    df = spark.createDataFrame(
        [(2, "b, with comma", 12.5, dt.date(2018, 1, 2)), (1, 'say "hi"', -0.1, None), (3, None, None, dt.date(2017, 12, 31))],
        "step_num int, label string, pct double, day date")
    folder = export_csv(df, tempfile.mkdtemp(prefix="export-"), order=["step_num"], decimals={"pct": 2}, one_file=True)
    assert len(_parts(folder)) == 1
    assert _lines(spark, folder) == [
        "STEP_NUM,LABEL,PCT,DAY",
        '1,"say ""hi""",-0.10,',
        '2,"b, with comma",12.50,2018-01-02',
        "3,,,2017-12-31",
    ]


def test_large_result_is_written_as_ordered_parts(spark):
    n = 5000
    # Rows arrive shuffled over many partitions; the export must follow the key.
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("k"), F.lit("x").alias("v")).repartition(8)
    # Small ranges would be merged by adaptive execution; keep them apart to get several parts.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        folder = export_csv(df, tempfile.mkdtemp(prefix="export-"), order=["k"])
        single = export_csv(df, tempfile.mkdtemp(prefix="export-"), order=["k"], one_file=True)
    finally:
        spark.conf.set(key, before)
    assert len(_parts(folder)) > 1
    lines = _lines(spark, folder)
    assert lines[0] == "K,V"
    assert lines[1:] == [f"{k},x" for k in range(n)]
    # For a single file, the sorted ranges are joined into one file in range order.
    assert len(_parts(single)) == 1
    assert _lines(spark, single) == lines


def test_without_order_the_result_order_is_kept(spark):
    df = spark.range(300).select((300 - F.col("id")).alias("k")).orderBy("k")
    folder = export_csv(df, tempfile.mkdtemp(prefix="export-"))
    assert _lines(spark, folder) == ["K"] + [str(k) for k in range(1, 301)]
