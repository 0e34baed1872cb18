"""Load CSV exports into typed tables, setting bad rows aside with a reason.

Format: one header line, comma-separated, optional double quotes with ``""``
for a quote inside, no escape character in unquoted text. ``NULL``, ``null``,
``NA`` and empty fields read as NULL. Text keeps case, blanks and Unicode.

Files are read with Spark's CSV source using an all-text schema, so a value
that does not fit its declared type is caught by our own checks and reported
instead of silently becoming NULL. Large files are split across tasks, also those
whose quoted text holds line breaks: each task works out for its part of the file
which lines continue a quoted field, whether or not one is open where the part begins.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.session import shared_folder
from orderflow.sources.landing import INTEGER_PATTERN, NULL_TOKENS, parse_timestamp, records

CORRUPT = "_corrupt_record"
# Tables with free text that may contain quoted line breaks.
MULTILINE_TABLES = {"reviews"}

CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT, "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": "",
    "enforceSchema": "true",
}
# A parsed record as CSV text again.
RECORD_OPTIONS = {k: CSV_OPTIONS[k] for k in ("sep", "quote", "escape", "nullValue", "emptyValue",
                                              "ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace")}


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in (*schema.fieldNames(), CORRUPT)])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Raw text columns of the CSV files under ``path``, plus the source file and the raw corrupt record.

    For files without line breaks inside quotes.
    """
    return (spark.read.options(**CSV_OPTIONS).schema(_text_schema(schema)).csv(path)
            .withColumn("source_file", F.col("_metadata.file_path")))


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files under ``path`` (``file_name``, ``line_number`` from 1, ``text``), without gathering a file.

    Lines are numbered within each part of a file that a task reads; the parts' counts shift the numbers.
    In a file whose first line ends with CR and LF, the CR belongs to the line break everywhere.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("text"))
    with_cr = F.endswith("text", F.lit("\r"))
    parts = lines.groupBy("file_name", "_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.min_by(with_cr, "_row").alias("_cr"))
    in_order = Window.partitionBy("file_name").orderBy("_start")
    before = F.coalesce(F.sum("_lines").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("file_name", "_start", (before - F.col("_first") + 1).alias("_shift"), F.first("_cr").over(in_order).alias("_cr"))
    text = F.when(F.col("_cr"), F.regexp_replace("text", r"\r\z", "")).otherwise(F.col("text"))
    return lines.join(parts, ["file_name", "_start"]).select("file_name", (F.col("_row") + F.col("_shift")).alias("line_number"), text.alias("text"))


def read_csv_records(lines: DataFrame, schema: T.StructType, block_size: int = 100_000) -> DataFrame:
    """The same columns as ``read_csv`` for files, given as ``file_lines``, whose quoted text may hold line breaks.

    Lines are joined into records in blocks of ``block_size``, so one large file is parsed by many tasks.
    """
    text = records(lines, block_size).filter("record_no > 1 and record != ''").select("record", F.col("file_name").alias("source_file"))
    options = {**CSV_OPTIONS, "header": "false", "multiLine": "true"}
    return text.select(F.from_csv("record", F.lit(_text_schema(schema).toDDL()), options).alias("_fields"), "source_file").select("_fields.*", "source_file")


def normalize_nulls(c: Column) -> Column:
    """NULL tokens and empty fields become NULL."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def coerce(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns of ``schema`` plus ``reason`` (NULL for a good row).

    Reasons, first failing rule wins: ``field_count`` (the parser flagged the
    row), ``bad_<column>`` for a value that is not of the declared type.
    """
    typed = []
    for f in schema.fields:
        text = normalize_nulls(F.col(f.name))
        if isinstance(f.dataType, T.LongType):
            value = F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("long"))
        elif isinstance(f.dataType, T.DoubleType):
            value = F.trim(text).try_cast("double")
        elif isinstance(f.dataType, T.TimestampNTZType):
            value, _ = parse_timestamp(text)
        else:
            value = text
        typed.append(value.cast(f.dataType).alias(f.name))
    # The reasons look at finished values, so that each value is parsed once.
    rows = raw.select(*typed, F.struct(*schema.fieldNames()).alias("_texts"), CORRUPT, "source_file")
    reason = F.when(F.col(CORRUPT).isNotNull(), "field_count")
    for name in schema.fieldNames():
        reason = reason.when(normalize_nulls(F.col("_texts")[name]).isNotNull() & F.col(name).isNull(), f"bad_{name}")
    record = F.coalesce(CORRUPT, F.to_csv("_texts", RECORD_OPTIONS))
    return rows.withColumn("reason", reason).select(
        *schema.fieldNames(), "reason", "source_file", F.when(F.col("reason").isNotNull(), record).alias("raw_record"))


def load_table(spark: SparkSession, source: str, name: str, schema: T.StructType, target: str,
               now: dt.datetime | None = None) -> DataFrame:
    """Load the CSV files under ``source`` into ``{target}/tables/{name}``; return per-file counts.

    Good rows go to the typed table, bad rows to ``{target}/rejects/{name}`` with
    their reason and text, and one audit row per file to ``{target}/load_audit``.
    Rows carry the id of their load, and count only once the audit names it: what a
    stopped load left behind is never read (see ``loaded_rows``), and its files are
    loaded again. Files in the audit are skipped. The parse is materialized once (a
    checkpoint under the session's checkpoint folder) so every output sees the same
    rows and the corrupt-record column is evaluated with all columns present.
    """
    load_id = uuid.uuid4().hex
    done = _audit(spark, target).filter(F.col("table_name") == name).select("source_file")
    shared_folder(spark)
    # One listing decides which files this load covers, also those without rows.
    files = (spark.read.format("binaryFile").load(source).select(F.col("_metadata.file_path").alias("source_file"))
             .join(done, "source_file", "left_anti").checkpoint(eager=True))
    if name in MULTILINE_TABLES:
        raw = read_csv_records(file_lines(spark, source).join(files, F.col("file_name") == F.col("source_file"), "left_semi"), schema)
    else:
        raw = read_csv(spark, source, schema).join(files, "source_file", "left_semi")
    parsed = coerce(raw, schema).checkpoint(eager=True)

    def append(rows: DataFrame, folder: str) -> None:
        rows.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id").parquet(f"{target}/{folder}/{name}")

    append(parsed.filter(F.col("reason").isNull()).select(*schema.fieldNames()), "tables")
    append(parsed.filter(F.col("reason").isNotNull())
           .select(F.lit(name).alias("table_name"), "source_file", "reason", "raw_record"), "rejects")
    counts = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_parsed"), F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"), F.min("reason").alias("sample_error"))
    audit = (files.join(counts, "source_file", "left").na.fill(0, ["rows_parsed", "rows_loaded", "rows_rejected"])
             .select(F.lit(name).alias("table_name"), "source_file", "rows_parsed", "rows_loaded",
                     "rows_rejected", "sample_error",
                     F.lit(now or dt.datetime.now()).cast("timestamp_ntz").alias("loaded_at"),
                     F.lit(load_id).alias("load_id")))
    # The audit commits the load, so it is a single file: one short row per source file.
    audit.coalesce(1).write.mode("append").parquet(f"{target}/load_audit")
    return _audit(spark, target).filter(F.col("load_id") == load_id)


def _committed(spark: SparkSession, target: str, folder: str, name: str, schema: T.StructType) -> DataFrame:
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("load_id", T.StringType())])).parquet(
        f"{target}/{folder}/{name}")
    loads = _audit(spark, target).filter(F.col("table_name") == name).select("load_id").distinct()
    return rows.join(loads, "load_id", "left_semi").select(*schema.fieldNames())


def loaded_rows(spark: SparkSession, target: str, name: str, schema: T.StructType) -> DataFrame:
    """The typed rows of all completed loads of one table."""
    return _committed(spark, target, "tables", name, schema)


def rejected_rows(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Rejected records of all completed loads of one table: file, reason and text."""
    return _committed(spark, target, "rejects", name, REJECTS)


REJECTS = T.StructType([T.StructField(c, T.StringType()) for c in ("table_name", "source_file", "reason", "raw_record")])
AUDIT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("rows_parsed", T.LongType()), T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()), T.StructField("sample_error", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("load_id", T.StringType()),
])


def _audit(spark: SparkSession, target: str) -> DataFrame:
    """Recorded file loads; empty before the first load."""
    try:
        return spark.read.schema(AUDIT).parquet(f"{target}/load_audit")
    except Exception as err:  # no load recorded yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], AUDIT)


def load_history(spark: SparkSession, target: str, table: str | None = None,
                 since: dt.datetime | None = None, now: dt.datetime | None = None,
                 hours: int = 1) -> DataFrame:
    """Load outcomes per file, by default for the last ``hours`` before ``now``.

    ``since`` overrides the window; ``table`` keeps one table's loads.
    """
    start = since or ((now or dt.datetime.now()) - dt.timedelta(hours=hours))
    h = _audit(spark, target).filter(F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz"))
    return h.filter(F.col("table_name") == table) if table else h


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row, one boolean: whether ``a`` and ``b`` hold the same rows as multisets.

    Every row is shuffled once: those of ``a`` count up, those of ``b`` down.
    """
    both = a.withColumn("_times", F.lit(1)).unionByName(b.withColumn("_times", F.lit(-1)))
    different = both.groupBy(*a.columns).agg(F.sum("_times").alias("_times")).filter(F.col("_times") != 0)
    return different.agg((F.count(F.lit(1)) == 0).alias("same_content"))


def create_tables(spark: SparkSession, namespace: str, schemas: dict[str, T.StructType], location: str) -> None:
    """Create the namespace if absent and (re)create each table empty with its declared schema."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for name, schema in schemas.items():
        path = f"{location}/{name}"
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet", schema=schema)


def bulk_load(spark: SparkSession, landing_root: str, target: str,
              schemas: dict[str, T.StructType]) -> DataFrame:
    """Load every table from ``{landing_root}/{name}/``; one row of counts per table."""
    out = None
    for name, schema in schemas.items():
        stats = load_table(spark, f"{landing_root}/{name}", name, schema, target).agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("rows_parsed", "rows_loaded", "rows_rejected")]
        ).select(F.lit(name).alias("table_name"), "*")
        out = stats if out is None else out.unionByName(stats)
    return out
