"""Numbered versions of a folder, each made valid by one small file.

Data is written first, under names that nobody reads yet. A version's file then names
that data, and Hadoop's file systems move the file into place in one step. So readers see the
version before or the one after, and a stop in between leaves only unread data.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def _path(spark: SparkSession, path: str):
    """The Hadoop path and the file system that holds it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def newest(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and content of the newest version under ``root``; 0 and nothing before the first."""
    folder, files = _path(spark, f"{root}/versions")
    if not files.exists(folder):
        return 0, {}
    names = (status.getPath().getName() for status in files.listStatus(folder))
    number = max((int(name.removesuffix(".json")) for name in names if name.endswith(".json")), default=0)
    if not number:
        return 0, {}
    stream = files.open(_path(spark, f"{root}/versions/{number}.json")[0])
    try:
        return number, json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, number: int, content: dict) -> None:
    """Make ``content`` version ``number``. Fails if another writer has made that version meanwhile."""
    draft, files = _path(spark, f"{root}/versions/{number}.draft")
    stream = files.create(draft, True)
    stream.write(json.dumps(content).encode())
    stream.close()
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri() if draft.toUri().getScheme() else files.getUri(),
                                                                 spark.sparkContext._jsc.hadoopConfiguration())
    kind = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.NONE
    context.rename(draft, _path(spark, f"{root}/versions/{number}.json")[0], options)


def remove(spark: SparkSession, folder: str) -> None:
    """Delete ``folder``. Callers pass only folders that they made in the same run."""
    path, files = _path(spark, folder)
    files.delete(path, True)


def point_table(spark: SparkSession, namespace: str, name: str, schema: T.StructType, folder: str) -> None:
    """Create table ``namespace.name`` over ``folder``, or move the existing one there."""
    table = f"{namespace}.{name}"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=folder, source="parquet", schema=schema)
