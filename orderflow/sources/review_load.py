"""Load landed review files into a reviews table, exactly once per file.

Under ``target``, each load has a folder in ``reviews/`` (accepted rows), ``rejects/``
(rejected records with file, first line and reason) and ``history/`` (one audit row per
file seen, with its status, counts and text fingerprint). ``versions/`` names the loads that
count (see :mod:`orderflow.sources.versions`). A load is named there last, so one stopped
part-way leaves nothing visible, and a rerun loads those files again. Files in the history
are not read again, and a file whose text matches a file already loaded is recorded as skipped.

A load that runs every few minutes leaves many small files. So the newest ``MERGED_LOADS``
loads are merged into one, that many merged ones again, and so on: readers open few
folders however many loads there were, and a row is rewritten once per step.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.model import REVIEWS
from orderflow.session import shared_folder
from orderflow.sources import landing, versions

MERGED_LOADS = 20
ROWS_PER_FILE = 1_000_000
HISTORY = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_parsed", T.LongType()),
    T.StructField("records_loaded", T.LongType()),
    T.StructField("records_rejected", T.LongType()),
    T.StructField("first_error", T.StringType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("_pos_sum", T.LongType()),
    T.StructField("_h1", T.LongType()),
    T.StructField("_h2", T.LongType()),
    T.StructField("_h3", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("load_id", T.StringType()),
])
REJECTS = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("first_line", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("raw_record", T.StringType()),
    T.StructField("load_id", T.StringType()),
])


FOLDERS = {"reviews": REVIEWS, "rejects": REJECTS, "history": HISTORY}


def _loads(spark: SparkSession, target: str) -> tuple[int, list[list]]:
    """Number of the newest version, and its loads as name and how often they were merged."""
    number, current = versions.newest(spark, target)
    return number, current.get("loads", [])


def _read(spark: SparkSession, target: str, folder: str, loads: list[list]) -> DataFrame:
    """The rows of ``loads``. Later loads don't touch this DataFrame."""
    if not loads:
        return spark.createDataFrame([], FOLDERS[folder])
    return spark.read.schema(FOLDERS[folder]).parquet(*(f"{target}/{folder}/{name}" for name, _ in loads))


def history(spark: SparkSession, target: str) -> DataFrame:
    """All committed audit rows."""
    return _read(spark, target, "history", _loads(spark, target)[1])


def loaded_reviews(spark: SparkSession, target: str) -> DataFrame:
    """Accepted rows of committed loads, with the reviews columns."""
    return _read(spark, target, "reviews", _loads(spark, target)[1])


def merge_loads(spark: SparkSession, target: str, many: int) -> None:
    """Merge the newest ``many`` loads while they were merged equally often; no row changes."""
    number, loads = _loads(spark, target)
    while len(loads) >= many and len({times for _, times in loads[-many:]}) == 1:
        name, small = uuid.uuid4().hex, loads[-many:]
        for folder in FOLDERS:
            rows = _read(spark, target, folder, small)
            rows.repartition(1 + rows.count() // ROWS_PER_FILE).write.parquet(f"{target}/{folder}/{name}")
        number, loads = number + 1, loads[:-many] + [[name, small[0][1] + 1]]
        versions.publish(spark, target, number, {"loads": loads})


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Rejected records of committed loads.

    Of files with the same text, whichever arrived first was read; the records name the
    file that sorts first, so the result does not depend on the order of arrival.
    """
    loads = _loads(spark, target)[1]
    rows, past = (_read(spark, target, folder, loads) for folder in ("rejects", "history"))
    first = past.groupBy(*landing.FINGERPRINT).agg(F.min("file_name").alias("_first"))
    names = past.join(first, landing.FINGERPRINT).select("load_id", "file_name", "_first").distinct()
    return rows.join(names, ["load_id", "file_name"]).select(
        F.col("_first").alias("file_name"), *[c for c in REJECTS.fieldNames() if c not in ("file_name", "load_id")])


def load_landed_reviews(spark: SparkSession, lines: DataFrame, target: str,
                        table: str = landing.DEFAULT_TABLE, now: dt.datetime | None = None,
                        block_size: int = 100_000, merged_loads: int = MERGED_LOADS) -> str:
    """Load the files of ``lines`` not loaded before; return the new load id.

    There is one load at a time; of two at once, the second to finish fails and leaves nothing.
    """
    load_id = uuid.uuid4().hex
    number, loads = _loads(spark, target)
    recorded_at = now or dt.datetime.now()
    text = landing.normalized_lines(landing.select_files(lines, table))
    fp = landing.file_fingerprints(text).join(landing.resends(text), "file_name")
    past = _read(spark, target, "history", loads)
    new = fp.join(past.select("file_name"), "file_name", "left_anti")
    loaded_fp = past.filter(F.col("status") != "SKIPPED").select(*landing.FINGERPRINT).distinct()
    seen = loaded_fp.withColumn("_seen", F.lit(True))
    files = new.join(seen, landing.FINGERPRINT, "left").withColumn(
        "_skip", F.col("resend_of").isNotNull() | F.col("_seen").isNotNull())
    # The fingerprints read every line, and several steps below need them.
    shared_folder(spark)
    files = files.checkpoint(eager=True)
    to_read = files.filter(~F.col("_skip")).select("file_name")
    parsed = landing.parse_text_lines(text.join(to_read, "file_name", "left_semi"), block_size).cache()
    landing.accepted_reviews(parsed).write.parquet(f"{target}/reviews/{load_id}")
    landing.rejected_records(parsed).withColumn("load_id", F.lit(load_id)).write.parquet(f"{target}/rejects/{load_id}")
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records_parsed"),
        F.count_if(F.col("reason").isNull()).alias("records_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("records_rejected"),
        F.min(F.when(F.col("reason").isNotNull(), F.struct("first_line", "reason"))).alias("_first"))
    zero = F.lit(0).cast("long")
    j = files.join(per_file, "file_name", "left")
    skipped = F.col("_skip")
    n_parsed = F.when(skipped, zero).otherwise(F.coalesce("records_parsed", zero))
    n_loaded = F.when(skipped, zero).otherwise(F.coalesce("records_loaded", zero))
    n_rejected = F.when(skipped, zero).otherwise(F.coalesce("records_rejected", zero))
    status = (F.when(skipped, "SKIPPED").when(n_rejected == 0, "LOADED")
              .when(n_loaded == 0, "LOAD_FAILED").otherwise("PARTIALLY_LOADED"))
    audit = j.select(
        "file_name", status.alias("status"), n_parsed.alias("records_parsed"), n_loaded.alias("records_loaded"),
        n_rejected.alias("records_rejected"), F.when(~skipped, F.col("_first.reason")).alias("first_error"),
        *[F.col(c).cast("long").alias(c) for c in landing.FINGERPRINT],
        F.lit(recorded_at).cast("timestamp_ntz").alias("recorded_at"), F.lit(load_id).alias("load_id"))
    audit.coalesce(1).write.parquet(f"{target}/history/{load_id}")
    parsed.unpersist()
    versions.publish(spark, target, number + 1, {"loads": loads + [[load_id, 0]]})
    merge_loads(spark, target, merged_loads)
    return load_id


def load_history(spark: SparkSession, target: str, since: dt.datetime | None = None) -> DataFrame:
    """Per recorded file: status and record counts; only loads recorded at or after ``since``."""
    h = history(spark, target)
    if since is not None:
        h = h.filter(F.col("recorded_at") >= F.lit(since).cast("timestamp_ntz"))
    return h.select("file_name", "status", "records_parsed", "records_loaded", "records_rejected", "first_error")


def reviews_after_load(base_reviews: DataFrame, spark: SparkSession, target: str) -> DataFrame:
    """The reviews table as stored, followed by every accepted landed record."""
    return base_reviews.unionByName(loaded_reviews(spark, target))
