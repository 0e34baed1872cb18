"""Results of streams, as of their last whole micro-batch.

A batch's result becomes visible through one small file that also names the batch (see
:mod:`orderflow.sources.versions`). Readers open the newest result only, however many
batches there were. A sink belongs to one stream and its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderflow.sources import versions


def write_snapshot(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Let ``rows`` be the stream's result; a replayed batch writes the same again."""
    name = uuid.uuid4().hex
    rows.write.parquet(f"{folder}/data/{name}")
    number, _ = versions.newest(rows.sparkSession, folder)
    versions.publish(rows.sparkSession, folder, number + 1, {"batch": batch_id, "folder": name})


def latest_snapshot(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot; empty before the first batch."""
    current = versions.newest(spark, folder)[1]
    return spark.read.schema(schema).parquet(f"{folder}/data/{current['folder']}") if current else spark.createDataFrame([], schema)


def add_to_totals(counts: DataFrame, folder: str, batch_id: int) -> None:
    """Add the one row of whole numbers in ``counts`` to the stream's totals; a replayed batch adds nothing."""
    number, current = versions.newest(counts.sparkSession, folder)
    if current and current["batch"] >= batch_id:
        return
    before = current.get("totals", {})
    totals = {name: (n or 0) + before.get(name, 0) for name, n in counts.first().asDict().items()}
    versions.publish(counts.sparkSession, folder, number + 1, {"batch": batch_id, "totals": totals})


def totals(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """One row with the totals of all batches; zeros before the first."""
    found = versions.newest(spark, folder)[1].get("totals", {})
    return spark.createDataFrame([tuple(found.get(name, 0) for name in schema.fieldNames())], schema)
