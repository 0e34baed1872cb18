"""Compare a Spark result with an independent DuckDB evaluation of reference SQL."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame

DUCK_TO_SPARK = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double",
    "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df: DataFrame, con, sql: str, ordered: bool = False) -> None:
    rel = con.sql(sql)
    duck_types = [DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (df.columns, rel.columns)
    assert spark_types == duck_types, (spark_types, duck_types)
    got = rows_of(df)
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
