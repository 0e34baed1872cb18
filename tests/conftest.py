"""Shared fixtures: one local Spark session and the test-table folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from orderflow.model import TABLE_SCHEMAS, load_tables


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderflow-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orderflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="orderflow-scratch-")


@pytest.fixture(scope="session")
def small(spark):
    """Tables at the smallest scale."""
    return load_tables(spark, data_dir("sf0.001"))


@pytest.fixture(scope="session")
def medium(spark):
    return load_tables(spark, data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd(spark):
    """Small tables with NULLs, repeated rows and repeated keys."""
    return load_tables(spark, data_dir("odd"))


def duck_over(scale: str):
    """DuckDB with one view per stored table of ``scale``."""
    con = duckdb.connect()
    for name in [*TABLE_SCHEMAS, "landing_lines"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir(scale)}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_over("sf0.01")


@pytest.fixture(scope="session")
def duck_odd():
    return duck_over("odd")
