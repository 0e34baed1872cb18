"""Refresh the published analyses: run all eighteen, save each as a table and a CSV file.

Each run writes every result to a new folder and then publishes them all with one
file, so readers see either the previous results or the new ones, never a mixture;
a rerun after a stop simply publishes a new run.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.model import Tables
from orderflow.plans import audit, explore, funnel, root_cause, segments, trends
from orderflow.sources import versions
from orderflow.sources.export import export_csv
from orderflow.sources.versions import point_table

ANALYSES = {
    "orders_profile": explore.orders_profile,
    "status_distribution": explore.status_distribution,
    "daily_volume": explore.daily_volume,
    "customer_geography": explore.customer_geography,
    "payment_mix": explore.payment_mix,
    "quality_audit": audit.quality_audit,
    "fulfillment_funnel": funnel.fulfillment_funnel,
    "stage_durations": funnel.stage_durations,
    "funnel_by_state": segments.funnel_by_state,
    "funnel_by_payment_type": segments.funnel_by_payment_type,
    "funnel_by_category": segments.funnel_by_category,
    "reviews_by_delivery_delay": segments.reviews_by_delivery_delay,
    "weekday_performance": segments.weekday_performance,
    "monthly_trends": trends.monthly_trends,
    "revenue_impact": funnel.revenue_impact,
    "cancellation_causes": root_cause.cancellation_causes,
    "cross_state_shipping": segments.cross_state_shipping,
    "review_diagnosis": root_cause.review_diagnosis,
}

# Measures published with one decimal; other decimal measures have two.
ONE_DECIMAL = {
    "rolling_7d_avg", "avg_hours_to_approval", "median_hours_to_approval", "avg_days_to_ship",
    "avg_days_in_transit", "avg_days_total", "avg_delivery_days", "avg_hours_to_approve",
    "avg_days_late", "avg_total_delivery_days", "median_days_late",
}


# Per table that several analyses join or group by the same key: that key and the columns they read.
KEYED_COLUMNS = {
    "orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
               "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"),
    "customers": ("customer_id", "customer_state"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
    "payments": ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    "reviews": ("order_id", "review_id", "review_score", "review_answer_timestamp"),
}


def keyed_tables(spark: SparkSession, t: Tables) -> tuple[Tables, list[DataFrame]]:
    """``t`` with its large tables dealt out by key once, and the frames to unpersist afterwards.

    The rows of a key then lie in the same partition of every table, so analyses that join,
    group or pick by it do not shuffle the tables again. They are kept on disk, which leaves
    the memory to the analyses.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = {field: getattr(t, field).select(*columns).repartition(partitions, columns[0]).persist(StorageLevel.DISK_ONLY)
            for field, columns in KEYED_COLUMNS.items()}
    return Tables(*[kept.get(field, lambda field=field: getattr(t, field)) for field in Tables.FIELDS]), list(kept.values())


def published(spark: SparkSession, root: str) -> str | None:
    """The folder of the results that are current: ``tables/{analysis}`` and ``csv/{analysis}`` of one run."""
    run = versions.newest(spark, root)[1].get("run")
    return run and f"{root}/runs/{run}"


def attach(spark: SparkSession, root: str, namespace: str = "analytics") -> None:
    """Point the catalog tables of ``namespace`` at the current results, creating what is missing.

    A refresh ends with this step. After a stop, or in a new session, it can be repeated.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{root}/{namespace}.db'")
    for name in ANALYSES:
        folder = f"{published(spark, root)}/tables/{name}"
        point_table(spark, namespace, name, spark.read.parquet(folder).schema, folder)


def analytics_refresh(spark: SparkSession, t: Tables, root: str, namespace: str = "analytics") -> DataFrame:
    """Run the eighteen analyses and publish each as a table and a CSV file; one row per analysis.

    All results of a run go to a folder of their own, which one small file then makes
    current. Until then, and after a stop, the earlier results stay as they were.
    """
    number, run = versions.newest(spark, root)[0], uuid.uuid4().hex[:12]
    keyed, kept = keyed_tables(spark, t)
    try:
        for name, analysis in ANALYSES.items():
            # Computed once; the table and the CSV file are both written from it, in its order.
            result = analysis(keyed).cache()
            result.write.parquet(f"{root}/runs/{run}/tables/{name}")
            decimals = {f.name: (1 if f.name in ONE_DECIMAL else 2) for f in result.schema.fields}
            export_csv(result, f"{root}/runs/{run}/csv/{name}", decimals=decimals, one_file=True)
            result.unpersist()
    finally:
        for frame in kept:
            frame.unpersist()
    versions.publish(spark, root, number + 1, {"run": run})
    attach(spark, root, namespace)
    counts = [spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("result_rows")).select(
        F.lit(name).alias("analysis"), "result_rows") for name in ANALYSES]
    return reduce(DataFrame.union, counts)
