"""SQL text for the exact measures, used by the reference SQL written next to
each analysis (standard SQL run by an independent engine such as DuckDB)."""

from __future__ import annotations


def round_ratio_sql(n: str, d: str, decimals: int) -> str:
    """``n / d`` rounded half away from zero in integer arithmetic; NULL if d = 0."""
    m = 10 ** decimals
    return (f"(CASE WHEN ({d}) <> 0 THEN CAST(sign({n}) * ((2 * abs({n}) * {m} + ({d})) "
            f"// (2 * ({d}))) AS DOUBLE) / {m} END)")


def pct_sql(part: str, whole: str, decimals: int = 2) -> str:
    """``100 * part / whole`` rounded half away from zero."""
    return round_ratio_sql(f"(100 * ({part}))", whole, decimals)


def mean_sql(value: str, decimals: int = 1) -> str:
    """Exact rounded mean of an integer expression (an aggregate)."""
    return round_ratio_sql(f"CAST(sum({value}) AS BIGINT)", f"count({value})", decimals)


def days_sql(a: str, b: str) -> str:
    """Signed calendar days from a to b."""
    return f"date_diff('day', CAST({a} AS DATE), CAST({b} AS DATE))"


def hours_sql(a: str, b: str) -> str:
    """Signed hour boundaries from a to b."""
    return f"(24 * {days_sql(a, b)} + hour({b}) - hour({a}))"


def cents_sql(x: str) -> str:
    return f"CAST(round({x} * 100) AS BIGINT)"
