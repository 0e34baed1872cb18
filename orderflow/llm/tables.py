"""Intermediate tables kept in the folder that driver and executors share.

Writing a result and reading it back cuts its lineage, so a lost executor costs
no recomputation of earlier steps, and tells the planner its true size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.session import workspace


# Shuffle files of a query go as soon as it ends, instead of when the driver collects its garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared workspace and read it back."""
    path = workspace(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES)
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
