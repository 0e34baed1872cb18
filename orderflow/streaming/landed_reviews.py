"""Landed review files ingested continuously, and running review-score counts.

Each micro-batch holds whole files (one Parquet file of lines per landed
export). The batch is handed to the same exactly-once loader as the batch
load, whose history records every file; a replayed batch finds its files
already recorded and adds nothing, and a file repeating an earlier file's
text is recorded as skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.model import LANDING_LINES
from orderflow.sources import review_load

def start(spark: SparkSession, source: str, target: str, checkpoint: str,
          files_per_batch: int | None = 1) -> StreamingQuery:
    """Start loading landed files arriving in ``source`` into the review load folder ``target``."""
    reader = spark.readStream.schema(LANDING_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        review_load.load_landed_reviews(spark, batch, target)

    return (reader.parquet(source).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def reviews(spark: SparkSession, target: str) -> DataFrame:
    return review_load.loaded_reviews(spark, target)


def rejects(spark: SparkSession, target: str) -> DataFrame:
    return review_load.quarantined(spark, target)


def score_counts(spark: SparkSession, target: str) -> DataFrame:
    """Review counts per creation date and score over every committed load so far.

    Counted from the committed rows rather than kept as per-batch deltas, so a
    batch replayed after a restart (whose files are already recorded) can
    neither drop nor double a count.
    """
    return (reviews(spark, target).filter(F.col("review_creation_date").isNotNull())
            .groupBy(F.to_date("review_creation_date").alias("review_date"), "review_score")
            .agg(F.count(F.lit(1)).alias("reviews")))
