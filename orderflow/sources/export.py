"""Export a result as one CSV file in the published result format.

Header: column names upper-cased, unquoted. Integers written plainly, the
listed decimal columns with a fixed number of decimals (``100.00``,
``-0.10``), dates as ``yyyy-MM-dd``, NULL as an empty field; text quoted only
when it holds a comma, quote or line break, with quotes doubled.

A report-sized result is written as one file; the rows are range-sorted
across tasks first, and only the sorted lines are gathered for the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field(c: Column, dtype: T.DataType, decimals: int | None) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        text = c.cast(f"decimal(38,{decimals if decimals is not None else 2})").cast("string")
    elif isinstance(dtype, T.StringType):
        needs = c.rlike('[,"\r\n]')
        text = F.when(needs, F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))).otherwise(c)
    elif isinstance(dtype, T.DateType):
        text = c.cast("string")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.left(c.cast("string"), F.lit(19))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_lines(df: DataFrame, order: list[str] | None = None,
              decimals: dict[str, int] | None = None) -> DataFrame:
    """The header then one formatted line per row, as one sorted column ``line``.

    Rows follow ``order`` (column names, ascending) when given, else the order
    the result already has. The sort is a range sort spread over many tasks;
    the header carries the lowest sort key, so it lands first.
    """
    decimals = decimals or {}
    header = ",".join(c.upper() for c in df.columns)
    line = F.concat_ws(",", *[_field(F.col(f.name), f.dataType, decimals.get(f.name)) for f in df.schema.fields])
    keys = [f"_key{i}" for i in range(len(order))] if order else ["_key0"]
    # Without an explicit order, the id keeps partition order and row order within each partition.
    key_cols = ([F.col(c).alias(k) for c, k in zip(order, keys)] if order
                else [F.monotonically_increasing_id().alias("_key0")])
    body = df.select(F.lit(1).alias("_section"), *key_cols, line.alias("line"))
    head = df.sparkSession.createDataFrame([(0, header)], "_section int, line string")
    return head.unionByName(body, allowMissingColumns=True).orderBy("_section", *keys).select("line")


def export_csv(df: DataFrame, path: str, order: list[str] | None = None,
               decimals: dict[str, int] | None = None, one_file: bool = False) -> str:
    """Write ``df`` as CSV under the folder ``path``; return the folder.

    The rows go to ordered part files, one per sorted range, with the header only in
    the first, so no task holds the whole result. ``one_file`` writes a single file
    instead, for reports whose size does not grow with the data.
    """
    lines = csv_lines(df, order, decimals)
    if one_file:
        lines = lines.coalesce(1)
    lines.write.mode("overwrite").text(path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_number, line) of the exported files, in file-name order and then file order.

    Lines are numbered within each file split; the splits' line counts give
    each split's offset, so numbering never gathers the files in one task.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    within = Window.partitionBy("_file", "_block").orderBy("_pos")
    numbered = text.withColumn("_i", F.row_number().over(within))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (text.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
               .select("_file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return numbered.join(offsets, ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_i")).cast("long").alias("line_number"), "line")
