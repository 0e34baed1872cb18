"""A table that stays and changes with every delivery, as Parquet files under one folder.

``data/`` holds the files of each change, which are never altered, and ``versions/`` names
the folders that make up the table (see :mod:`orderflow.sources.versions`). A delivery is
known by its name, so a rerun after a stop loads what is missing and repeats nothing.
There is one writer at a time; a second one fails instead of losing the other's change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.sources import versions

ROWS_PER_FILE = 1_000_000


class StandingTable:
    """The table stored under ``root`` with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._made: set[str] = set()

    def folders(self) -> list[str]:
        """The folders that hold the current rows, oldest first."""
        return [f"{self.root}/data/{name}" for name in versions.newest(self.spark, self.root)[1].get("folders", [])]

    def read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def rows(self) -> DataFrame:
        """The current rows; later changes to the table don't touch this DataFrame."""
        return self.read(self.folders())

    def _change(self, rows: DataFrame, delivery: str | None, keep: bool) -> bool:
        number, current = versions.newest(self.spark, self.root)
        deliveries = current.get("deliveries", [])
        if delivery in deliveries:
            return False
        name = uuid.uuid4().hex
        rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema)).write.parquet(f"{self.root}/data/{name}")
        self._made.add(name)
        versions.publish(self.spark, self.root, number + 1, {
            "folders": (current.get("folders", []) if keep else []) + [name],
            "deliveries": deliveries + ([delivery] if delivery is not None else [])})
        return True

    def append(self, rows: DataFrame, delivery: str) -> bool:
        """Add the rows of ``delivery``, unless a delivery of that name is loaded already."""
        return self._change(rows, delivery, keep=True)

    def replace(self, rows: DataFrame) -> None:
        """Let ``rows``, which may be computed from the current ones, take their place."""
        self._change(rows, None, keep=False)

    def data_files(self) -> int:
        """Number of files that hold current rows."""
        return self.rows().select("_metadata.file_path").distinct().count() if self.folders() else 0

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> bool:
        """Merge the files of many small deliveries without changing a row; False if there is nothing to merge.

        A merged file holds ``rows_per_file`` rows or more: each is written by the task that reads its
        parts, so no row is shuffled.
        """
        rows = self.rows()
        wanted = max(1, rows.count() // rows_per_file)
        if self.data_files() <= wanted:
            return False
        self.replace(rows.coalesce(wanted))
        return True

    def remove_replaced(self) -> list[str]:
        """Delete the folders made through this object that the table no longer uses; returns their names.

        Call it once nobody reads an older version. Folders left by earlier runs are not
        touched: they are those under ``data/`` that no version in use names.
        """
        used = set(versions.newest(self.spark, self.root)[1].get("folders", []))
        gone = sorted(self._made - used)
        for name in gone:
            versions.remove(self.spark, f"{self.root}/data/{name}")
        self._made &= used
        return gone
