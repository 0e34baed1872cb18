"""Funnel stage counts kept current while order and review rows stream in.

The first four stages are counted row by row. The positive-review stage needs both an
order's arrival and a positive review, whichever comes first and however late. Of each
order, only its first arrival and its first positive review pass a stateful
deduplication, and a second state counts them. That count reaches two exactly once per
order, in the micro-batch that brings the later of the two. Each micro-batch emits count
deltas, which are added to the totals.

The state is up to three short entries per order and has no timeout, since a review may
come at any time. It is kept in the RocksDB state store, so it is bounded by disk rather
than executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.model import ORDERS, REVIEWS
from orderflow.operators import outcomes as o
from orderflow.plans.funnel import FUNNEL_STAGES
from orderflow.session import DEFAULT_CONF
from orderflow.streaming.sinks import add_to_totals, totals

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DELTAS = T.StructType([
    T.StructField("created", T.LongType()), T.StructField("approved", T.LongType()),
    T.StructField("shipped", T.LongType()), T.StructField("delivered", T.LongType()),
    T.StructField("positive_reviewed", T.LongType()),
])


def order_deltas(orders: DataFrame) -> DataFrame:
    """What each order row adds to the first four stages."""
    reached = {"approved": o.approved(), "shipped": o.shipped(), "delivered": o.arrived()}
    return orders.select(F.lit(1).cast("long").alias("created"), *(c.isNotNull().cast("long").alias(name) for name, c in reached.items()),
                         F.lit(0).cast("long").alias("positive_reviewed"))


def review_deltas(orders: DataFrame, reviews: DataFrame, positive_score: int = 4) -> DataFrame:
    """One row for each order that has both arrived and been reviewed well, in the micro-batch that completes it."""
    arrived = orders.filter(o.arrived().isNotNull()).select("order_id", F.lit("arrived").alias("event"))
    positive = reviews.filter(F.col("review_score") >= positive_score).select("order_id", F.lit("positive").alias("event"))
    firsts = arrived.unionByName(positive).filter(F.col("order_id").isNotNull()).dropDuplicates(["order_id", "event"])
    complete = firsts.groupBy("order_id").agg(F.count(F.lit(1)).alias("events")).filter(F.col("events") == 2)
    return complete.select(*(F.lit(int(name == "positive_reviewed")).cast("long").alias(name) for name in DELTAS.fieldNames()))


def start(spark: SparkSession, orders_source: str, reviews_source: str, sink: str, checkpoint: str,
          files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream over Parquet order and review files arriving in the two folders."""
    def read(schema, folder):
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder)

    orders, reviews = read(ORDERS, orders_source), read(REVIEWS, reviews_source)
    deltas = order_deltas(orders).unionByName(review_deltas(orders, reviews))

    def write(df: DataFrame, batch_id: int) -> None:
        add_to_totals(df.agg(*[F.sum(c).alias(c) for c in DELTAS.fieldNames()]), sink, batch_id)

    # A stream keeps the settings that the session has when it starts.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        return (deltas.writeStream.outputMode("update").foreachBatch(write)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)


def result(spark: SparkSession, sink: str) -> DataFrame:
    """step_num, step_name, users summed over every batch written so far."""
    structs = [F.struct(F.lit(n).cast("int").alias("step_num"), F.lit(name).alias("step_name"),
                        F.col(col).alias("users")) for n, name, col in FUNNEL_STAGES]
    return totals(spark, sink, DELTAS).select(F.inline(F.array(*structs)))
