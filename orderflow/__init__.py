"""orderflow: order-fulfillment analytics on Apache Spark.

The package turns a marketplace's order exports (orders, customers, items,
payments, reviews, products, sellers and a category translation) into the
analyses a fulfillment team runs: conversion funnels, time between stages,
segment comparisons, daily and monthly trends, revenue impact, root causes of
cancellations and poor reviews, data-quality audits and CSV ingestion with
bad-row quarantine.

Every analysis is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans it and the same code runs on a laptop or a
cluster.
"""

from orderflow.model import TABLE_SCHEMAS, Tables, load_tables

__all__ = ["TABLE_SCHEMAS", "Tables", "load_tables"]
