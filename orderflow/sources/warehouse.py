"""The lasting warehouse: source rows as delivered, cleaned copies for analysis, and a quarantine.

Every build writes all tables to a new folder and makes it current with one file, so a
stopped build changes nothing and a repeated one leaves the same tables. Catalog tables
in three namespaces then point at the current build; ``attach`` does the same in a new session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.model import TABLE_SCHEMAS, Tables, load_tables
from orderflow.plans.audit import order_rules
from orderflow.sources import versions

RULES = "broken_rules"
QUARANTINE_SCHEMAS = {name: T.StructType([*TABLE_SCHEMAS[name].fields, T.StructField(RULES, T.ArrayType(T.StringType()))])
                      for name in ("shop_orders", "reviews")}


def judged(t: Tables) -> dict[str, DataFrame]:
    """The distinct rows of the tables that have rules, with the names of all rules that each row breaks.

    An order breaks a rule if it is delivered without an arrival, or was handed over before its
    approval or arrived before its hand-over. A review breaks one if its order is unknown.
    """
    broken = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in order_rules())))
    known = t.orders.select("order_id", F.lit(True).alias("_known")).distinct()
    reviews = t.reviews.distinct().join(known, "order_id", "left")
    return {"shop_orders": t.orders.distinct().withColumn(RULES, broken),
            "reviews": reviews.select(*t.reviews.columns, F.when(F.col("_known"), F.array().cast("array<string>")).otherwise(
                F.array(F.lit("orphan_review"))).alias(RULES))}


class Warehouse:
    """The warehouse under ``root``, with the namespaces ``raw``, ``analytics`` and ``quarantine`` or others given."""

    def __init__(self, spark: SparkSession, root: str, raw: str = "raw", analytics: str = "analytics", quarantine: str = "quarantine") -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.namespaces = {"raw": raw, "analytics": analytics, "quarantine": quarantine}

    def folder(self) -> str | None:
        """The folder of the current build."""
        build = versions.newest(self.spark, self.root)[1].get("build")
        return build and f"{self.root}/builds/{build}"

    def tables(self, area: str = "analytics") -> Tables:
        """The tables of the current build, ``raw`` or ``analytics``."""
        return load_tables(self.spark, f"{self.folder()}/{area}")

    def quarantined(self, name: str) -> DataFrame:
        """Rows of table ``name`` that the current build set aside, with every rule they break."""
        return self.spark.read.schema(QUARANTINE_SCHEMAS[name]).parquet(f"{self.folder()}/quarantine/{name}.parquet")

    def attach(self) -> None:
        """Create the namespaces if absent and point their tables at the current build."""
        for area, namespace in self.namespaces.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{self.root}/{area}.db'")
            for name, schema in (QUARANTINE_SCHEMAS if area == "quarantine" else TABLE_SCHEMAS).items():
                versions.point_table(self.spark, namespace, name, schema, f"{self.folder()}/{area}/{name}.parquet")

    def build(self, t: Tables) -> DataFrame:
        """Fill all tables from ``t``; one row of counts per table.

        ``raw`` keeps every row. ``analytics`` keeps each distinct row once, without those set aside.
        """
        number, _ = versions.newest(self.spark, self.root)
        build = uuid.uuid4().hex
        folder = f"{self.root}/builds/{build}"
        for name, rows in t.by_name().items():
            rows.write.parquet(f"{folder}/raw/{name}.parquet")
        raw = load_tables(self.spark, f"{folder}/raw")
        checked = judged(raw)
        for name, rows in raw.by_name().items():
            if name in checked:
                rows = checked[name].persist()
                rows.filter(F.size(RULES) > 0).write.parquet(f"{folder}/quarantine/{name}.parquet")
                rows.filter(F.size(RULES) == 0).drop(RULES).write.parquet(f"{folder}/analytics/{name}.parquet")
                rows.unpersist()
            else:
                rows.distinct().write.parquet(f"{folder}/analytics/{name}.parquet")
        versions.publish(self.spark, self.root, number + 1, {"build": build})
        self.attach()
        return self.counts()

    def counts(self) -> DataFrame:
        """Per table its rows as delivered, repeated rows, rows set aside and clean rows."""
        count = lambda rows, label: rows.agg(F.count(F.lit(1)).alias(label))
        raw, clean, found = self.tables("raw").by_name(), self.tables().by_name(), None
        for name in TABLE_SCHEMAS:
            aside = count(self.quarantined(name), "aside") if name in QUARANTINE_SCHEMAS else self.spark.range(1).select(F.lit(0).cast("bigint").alias("aside"))
            row = count(raw[name], "raw").join(count(clean[name], "clean")).join(aside).select(
                F.lit(name).alias("table_name"), F.col("raw").alias("raw_rows"), (F.col("raw") - F.col("aside") - F.col("clean")).alias("repeated_rows"),
                F.col("aside").alias("quarantined_rows"), F.col("clean").alias("clean_rows"))
            found = row if found is None else found.union(row)
        return found
