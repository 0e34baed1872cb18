"""CSV exports to typed tables: dirty rows, NULL tokens, rejects, gzip and reloads."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.model import CUSTOMERS, ORDERS, REVIEWS
from orderflow.sources.csv_load import (
    CORRUPT, CSV_OPTIONS, coerce, create_tables, file_lines, load_history, load_table, loaded_rows, read_csv_records, rejected_rows, same_rows,
)

# Made-up customer export rows for the test.
CUSTOMERS_CSV = (
    "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
    'c1,u1,01037,"sao paulo, centro",SP\n'
    "c2,u2,NA,  rio de janeiro ,RJ\n"
    'c3,u3,123,"quote ""here""",NULL\n'
    "c4,u4,12x,city,SP\n"
    "c5,u5,1,city,SPX\n"
    "c6,u6,1,city\n"
    "c7,u7,1,back\\slash,null\n"
)
# Made-up review export rows with a comment spanning two lines.
REVIEWS_CSV = (
    "review_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp\n"
    'r1,o1,5,,"line one\nline two",2018-01-02,2018-01-03 04:05:06\n'
    "r2,o2,five,,,2018-01-02,2018-01-03 04:05:06\n"
    "r3,o3,4,,,2018-02-30,\n"
)


def _write(folder, name, text, gz=False):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    if gz:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def test_dirty_customers(spark):
    root = tempfile.mkdtemp(prefix="csv-load-")
    _write(f"{root}/in/customers", "customers_1.csv", CUSTOMERS_CSV)
    stats = load_table(spark, f"{root}/in/customers", "customers", CUSTOMERS, f"{root}/out").collect()
    assert [(s.rows_parsed, s.rows_loaded, s.rows_rejected) for s in stats] == [(7, 5, 2)]
    rows = {r.customer_id: r for r in loaded_rows(spark, f"{root}/out", "customers", CUSTOMERS).collect()}
    assert rows["c1"].customer_zip_code_prefix == 1037 and rows["c1"].customer_city == "sao paulo, centro"
    assert rows["c2"].customer_zip_code_prefix is None and rows["c2"].customer_city == "  rio de janeiro "
    assert rows["c3"].customer_city == 'quote "here"' and rows["c3"].customer_state is None
    assert rows["c7"].customer_city == "back\\slash"
    rejects = {r.reason: r.raw_record for r in rejected_rows(spark, f"{root}/out", "customers").collect()}
    assert rejects == {"bad_customer_zip_code_prefix": "c4,u4,12x,city,SP", "field_count": "c6,u6,1,city"}
    # Loading the same folder again adds nothing.
    load_table(spark, f"{root}/in/customers", "customers", CUSTOMERS, f"{root}/out")
    assert loaded_rows(spark, f"{root}/out", "customers", CUSTOMERS).count() == 5
    assert load_history(spark, f"{root}/out", table="customers").count() == 1


def test_multiline_reviews_and_gzip(spark):
    root = tempfile.mkdtemp(prefix="csv-load-")
    _write(f"{root}/plain/reviews", "reviews.csv", REVIEWS_CSV)
    _write(f"{root}/gz/reviews", "reviews.csv.gz", REVIEWS_CSV, gz=True)
    load_table(spark, f"{root}/plain/reviews", "reviews", REVIEWS, f"{root}/a")
    load_table(spark, f"{root}/gz/reviews", "reviews", REVIEWS, f"{root}/b")
    a = loaded_rows(spark, f"{root}/a", "reviews", REVIEWS)
    b = loaded_rows(spark, f"{root}/b", "reviews", REVIEWS)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    (r1,) = a.collect()
    assert r1.review_comment_message == "line one\nline two"
    assert str(r1.review_creation_date) == "2018-01-02 00:00:00"
    reasons = sorted(r.reason for r in rejected_rows(spark, f"{root}/a", "reviews").collect())
    assert reasons == ["bad_review_creation_date", "bad_review_score"]


def test_large_file_with_quoted_line_breaks_is_split_over_tasks(spark):
    root = tempfile.mkdtemp(prefix="csv-split-")
    rnd = random.Random(4)
    # Made-up comments with every character that means something in CSV.
    def comment():
        text = "".join(rnd.choice(['a', 'é', ' ', ',', '"', "\n", "\r\n", "\\", "x" * 40]) for _ in range(rnd.randrange(12)))
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\n') else text

    rows = [f"r{i},o{i},{rnd.randrange(1, 6)},{comment()},{comment()},2018-01-02," + "2018-01-03 04:05:06" * (i % 3 > 0) for i in range(1500)]
    rows[77] = "too,few"
    for name, end in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(end.join([",".join(REVIEWS.fieldNames()), *rows, ""]))
    whole = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
             .schema(f"{REVIEWS.simpleString()[7:-1].replace('bigint', 'string').replace('timestamp_ntz', 'string').replace(':', ' ')}, {CORRUPT} string")
             .csv(root).withColumn("source_file", F.col("_metadata.file_path")))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        lines = file_lines(spark, root)
        assert spark.read.text(root).select("_metadata.file_name", "_metadata.file_block_start").distinct().count() > 4
        split = read_csv_records(lines, REVIEWS, block_size=700)
        columns = [*REVIEWS.fieldNames(), "source_file"]
        assert sorted(map(str, split.select(columns).collect())) == sorted(map(str, whole.select(columns).collect()))
        assert split.filter(F.col(CORRUPT).isNotNull()).select("review_id").distinct().collect() == [("too",)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stopped_load_leaves_no_rows_and_is_repeated(spark):
    root = tempfile.mkdtemp(prefix="csv-load-")
    _write(f"{root}/in/customers", "customers_1.csv", CUSTOMERS_CSV)
    _write(f"{root}/in/customers", "header_only.csv", CUSTOMERS_CSV.split("\n")[0] + "\n")
    load_table(spark, f"{root}/in/customers", "customers", CUSTOMERS, f"{root}/out")
    # A load that stopped before its audit was written.
    os.rename(f"{root}/out/load_audit", f"{root}/lost_audit")
    stats = load_table(spark, f"{root}/in/customers", "customers", CUSTOMERS, f"{root}/out").collect()
    assert sorted((os.path.basename(s.source_file), s.rows_parsed) for s in stats) == [("customers_1.csv", 7), ("header_only.csv", 0)]
    assert loaded_rows(spark, f"{root}/out", "customers", CUSTOMERS).count() == 5
    assert rejected_rows(spark, f"{root}/out", "customers").count() == 2


def test_create_tables(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    create_tables(spark, "raw_test", {"shop_orders": ORDERS, "customers": CUSTOMERS}, f"{root}/raw")
    assert spark.table("raw_test.shop_orders").count() == 0
    assert spark.table("raw_test.customers").schema == CUSTOMERS
    assert spark.table("raw_test.shop_orders").select(F.col("order_id")).columns == ["order_id"]


def test_refresh_publishes_tables_and_csv(spark, small, monkeypatch):
    import glob

    from orderflow.plans import refresh
    from orderflow.plans.funnel import fulfillment_funnel
    from orderflow.plans.refresh import ANALYSES, analytics_refresh, published

    root = tempfile.mkdtemp(prefix="refresh-")
    assert len(ANALYSES) == 18
    chosen = {name: ANALYSES[name] for name in ("fulfillment_funnel", "status_distribution", "review_diagnosis")}
    monkeypatch.setattr(refresh, "ANALYSES", chosen)
    counts = {r.analysis: r.result_rows for r in analytics_refresh(spark, small, root, "analytics_t").collect()}
    assert list(counts) == list(chosen) and counts["fulfillment_funnel"] == 5
    first = published(spark, root)

    # A run that stops at its last analysis leaves the earlier results as they were.
    def stop(t):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setitem(chosen, "review_diagnosis", stop)
        analytics_refresh(spark, small, root, "analytics_t")
    assert published(spark, root) == first and first in spark.table("analytics_t.fulfillment_funnel").inputFiles()[0]
    analytics_refresh(spark, small, root, "analytics_t")
    assert published(spark, root) != first and spark.table("analytics_t.fulfillment_funnel").count() == 5
    assert sorted(map(tuple, spark.table("analytics_t.fulfillment_funnel").collect())) == sorted(
        map(tuple, fulfillment_funnel(small).collect()))
    files = glob.glob(f"{published(spark, root)}/csv/fulfillment_funnel/part-*")
    assert len(files) == 1
    lines = open(files[0]).read().split("\n")
    assert lines[0] == "STEP_NUM,STEP_NAME,USERS,PCT_OF_TOTAL,STEP_CONVERSION_PCT,USERS_LOST,DROP_OFF_PCT"
    assert lines[1].startswith("1,Created,") and lines[1].endswith(",100.00,,,")


def test_each_value_is_parsed_once(spark):
    # A made-up row; the reason of a reject asks for the value of every column.
    raw = spark.createDataFrame([("r1", "2018-01-02 03:04:05", "2018-01-02", "2018-02-30", None, "f")],
                                f"id string, a string, b string, c string, {CORRUPT} string, source_file string")
    schema = T.StructType([T.StructField("id", T.StringType()), *(T.StructField(c, T.TimestampNTZType()) for c in "abc")])
    rows = coerce(raw, schema)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("make_timestamp") <= 3
    assert rows.first()[:5] == ("r1", dt.datetime(2018, 1, 2, 3, 4, 5), dt.datetime(2018, 1, 2), None, "bad_c")


def test_rows_are_compared_in_one_shuffle(spark):
    rows = [("a", 1), ("a", 1), (None, 2), ("", None)]
    a, again, less, other = (spark.createDataFrame(r, "x string, n long") for r in (rows, rows[::-1], rows[1:], [*rows[1:], ("", None)]))
    assert [same_rows(a, b).first()[0] for b in (again, less, other)] == [True, False, False] and not same_rows(less, a).first()[0]
    assert same_rows(a, again)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
