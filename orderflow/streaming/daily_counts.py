"""Daily order and outcome counts maintained as order rows stream in.

No watermark is set: a row arriving long after rows of nearby purchase times
still updates its day, so the result always equals the batch count. The state
is one row per purchase date, which stays small however many rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.model import ORDERS
from orderflow.operators import outcomes as o
from orderflow.streaming.sinks import latest_snapshot, write_snapshot

DAILY_COUNTS = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("orders", T.LongType()),
    T.StructField("delivered", T.LongType()), T.StructField("canceled", T.LongType()),
    T.StructField("approved", T.LongType()),
])


def daily_counts(orders: DataFrame) -> DataFrame:
    """Counts per purchase date; works on a batch or a streaming frame."""
    return (orders.filter(o.purchased().isNotNull())
            .groupBy(F.to_date(o.purchased()).alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(o.is_delivered()).alias("delivered"),
                 F.count_if(o.is_canceled()).alias("canceled"), F.count(o.approved()).alias("approved")))


def start(spark: SparkSession, source: str, sink: str, checkpoint: str,
          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet order files arriving in ``source``."""
    reader = spark.readStream.schema(ORDERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = daily_counts(reader.parquet(source))
    writer = (stream.writeStream.outputMode("complete")
              .foreachBatch(lambda df, batch_id: write_snapshot(df, sink, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def result(spark: SparkSession, sink: str) -> DataFrame:
    """The counts as of the last completed batch."""
    return latest_snapshot(spark, sink, DAILY_COUNTS)
