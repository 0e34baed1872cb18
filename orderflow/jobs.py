"""Runnable entry points.

Each job takes a SparkSession and the folder holding the tables as Parquet
(``{path}/shop_orders.parquet`` and so on), and returns its analysis as a lazy
DataFrame computed with default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.model import load_tables, read_table
from orderflow.plans import (
    approx, audit, backlog, cohorts, explore, funnel, orders, primary, refresh, review_risk, review_words, root_cause, segments, sellers, trends,
)
from orderflow.session import workspace
from orderflow.sources import landing, review_load
from orderflow.sources.export import export_csv, read_lines
from orderflow.sources.standing import StandingTable
from orderflow.sources.warehouse import Warehouse


def _run(analysis):
    def job(spark: SparkSession, path: str) -> DataFrame:
        return analysis(load_tables(spark, path))

    job.__name__ = analysis.__name__
    job.__qualname__ = analysis.__name__
    job.__doc__ = analysis.__doc__
    return job


# Exploration
orders_profile = _run(explore.orders_profile)
status_distribution = _run(explore.status_distribution)
daily_volume = _run(explore.daily_volume)
customer_geography = _run(explore.customer_geography)
payment_mix = _run(explore.payment_mix)

# Data quality
quality_audit = _run(audit.quality_audit)
duplicate_rows_report = _run(audit.duplicate_rows_report)
referential_integrity = _run(audit.referential_integrity)
column_null_profile = _run(audit.column_null_profile)

# Funnel
fulfillment_funnel = _run(funnel.fulfillment_funnel)
stage_durations = _run(funnel.stage_durations)
revenue_impact = _run(funnel.revenue_impact)
positively_reviewed_orders = _run(funnel.positively_reviewed_orders)
order_totals = _run(funnel.order_totals)
daily_funnel = _run(funnel.daily_funnel)
stage_duration_histogram = _run(funnel.stage_duration_histogram)
monthly_stage_durations = _run(funnel.monthly_stage_durations)

# Segments
funnel_by_state = _run(segments.funnel_by_state)
funnel_by_payment_type = _run(segments.funnel_by_payment_type)
funnel_by_category = _run(segments.funnel_by_category)
reviews_by_delivery_delay = _run(segments.reviews_by_delivery_delay)
weekday_performance = _run(segments.weekday_performance)
cross_state_shipping = _run(segments.cross_state_shipping)
shipping_routes = _run(segments.shipping_routes)
city_delivery_performance = _run(segments.city_delivery_performance)
delivery_time_by_state = _run(segments.delivery_time_by_state)

# Trends
monthly_trends = _run(trends.monthly_trends)
status_by_month = _run(trends.status_by_month)
category_monthly_trend = _run(trends.category_monthly_trend)
state_monthly_trends = _run(trends.state_monthly_trends)
hourly_purchase_profile = _run(trends.hourly_purchase_profile)

# Root causes
cancellation_causes = _run(root_cause.cancellation_causes)
review_diagnosis = _run(root_cause.review_diagnosis)
negative_reviews_by_category = _run(root_cause.negative_reviews_by_category)

# Order grain
primary_payment_per_order = _run(primary.primary_payment_per_order)
primary_item_per_order = _run(primary.primary_item_per_order)
primary_review_per_order = _run(primary.primary_review_per_order)
order_fact = _run(orders.order_fact)
payment_reconciliation = _run(orders.payment_reconciliation)
repeat_customers = _run(orders.repeat_customers)
installment_mix_by_value_band = _run(orders.installment_mix_by_value_band)

# Sellers and catalogue
top_sellers = _run(sellers.top_sellers)
seller_performance = _run(sellers.seller_performance)
category_translation_coverage = _run(sellers.category_translation_coverage)
seller_handover_performance = _run(sellers.seller_handover_performance)
freight_share_by_category = _run(sellers.freight_share_by_category)
review_response_time = _run(root_cause.review_response_time)


# Open orders, cohorts and words of reviews
daily_backlog = _run(backlog.daily_backlog)
stuck_orders = _run(backlog.stuck_orders)
customer_cohorts = _run(cohorts.customer_cohorts)
review_terms = _run(review_words.review_terms)


# Jobs that write. ``target`` is the lasting folder that they keep up to date, where repeated
# runs find what earlier ones loaded; without it, each run gets a folder of its own.
def quality_violations(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the records behind each quality rule to the quarantine table; return the table."""
    found = audit.quality_violations(load_tables(spark, path))
    table = StandingTable(spark, target or workspace(spark, "quality-violations"), found.schema)
    table.replace(found)
    return table.rows()


def build_warehouse(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Fill the raw and analytics tables and the quarantine; return the row counts of each table."""
    return Warehouse(spark, target or workspace(spark, "warehouse")).build(load_tables(spark, path))


def negative_review_risk(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Learn what predicts a negative review, keep the model, and return the risk of the later orders."""
    return review_risk.negative_review_risk(load_tables(spark, path), target or workspace(spark, "review-risk"))


def _load_reviews(spark: SparkSession, path: str, target: str | None) -> str:
    target = target or workspace(spark, "review-load")
    review_load.load_landed_reviews(spark, read_table(spark, path, "landing_lines"), target)
    return target


def landing_scan(spark: SparkSession, path: str) -> DataFrame:
    """Review export files in the landing area with landing date, line count and the file each repeats."""
    return landing.landing_scan(read_table(spark, path, "landing_lines"))


def ingest_landing_reviews(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load the landed review files; return the rows that were appended to the reviews table."""
    return review_load.loaded_reviews(spark, _load_reviews(spark, path, target))


def landing_rejects(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load the landed review files; return the quarantined records."""
    return review_load.quarantined(spark, _load_reviews(spark, path, target))


def load_history(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load the landed review files; return the per-file load audit."""
    return review_load.load_history(spark, _load_reviews(spark, path, target))


def reviews_after_load(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """The reviews table after the landed review files were loaded into it."""
    target = _load_reviews(spark, path, target)
    return review_load.reviews_after_load(read_table(spark, path, "reviews"), spark, target)


def analytics_refresh(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Run and publish the eighteen analyses; one row per analysis with its result row count."""
    return refresh.analytics_refresh(spark, load_tables(spark, path), target or workspace(spark, "analytics"))


def export_funnel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Write the fulfillment funnel as a CSV file in the published format; return the file's lines."""
    folder = export_csv(funnel.fulfillment_funnel(load_tables(spark, path)),
                        workspace(spark, "funnel-csv"), order=["step_num"], one_file=True)
    return read_lines(spark, folder)


# Approximate
approx_monthly_customers = _run(approx.approx_monthly_customers)
approx_delivery_quantiles = _run(approx.approx_delivery_quantiles)
approx_top_sellers = _run(approx.approx_top_sellers)
