"""Exact measures built from Spark expressions.

Rates and means are ratios of integers, so they are rounded exactly, half away
from zero, in integer arithmetic: rounding a double would make results depend on
the engine and on binary representation (1.005 is stored below 1.005). Money is
summed as whole cents for the same reason, and so sums do not depend on the order
in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed calendar days from ``start`` to ``end``: date of end minus date of start.

    Counts day boundaries crossed, so 23:59 to 00:01 is one day. NULL if either is NULL.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed hour boundaries crossed from ``start`` to ``end``.

    ``24 * days + hour(end) - hour(start)`` on the written wall-clock values, which
    needs no time zone and so cannot be shifted by a daylight-saving change.
    """
    s, e = _col(start), _col(end)
    return days_between(s, e) * 24 + F.hour(e).cast("long") - F.hour(s).cast("long")


def round_ratio(numerator: ColumnOrName, denominator: ColumnOrName, decimals: int,
                wide: bool = False) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Both inputs are integers. Computes ``sign(n) * ((2|n|m + d) div 2d) / m`` with
    ``m = 10^decimals`` in exact integer arithmetic. NULL when the denominator is
    0 or NULL, or the numerator is NULL. ``wide`` carries the intermediate
    products as 38-digit decimals for numerators that may exceed a long.
    """
    kind = "decimal(38,0)" if wide else "long"
    n = _col(numerator).cast(kind)
    d = _col(denominator).cast(kind)
    m = 10 ** decimals
    q = F.call_function("div", F.abs(n) * F.lit(2 * m).cast(kind) + d, d * F.lit(2).cast(kind))
    value = F.when(n < 0, -q).otherwise(q).cast("double") / F.lit(float(m))
    return F.when(d != 0, value)


def round_to_int(numerator: ColumnOrName, denominator: ColumnOrName, wide: bool = False) -> Column:
    """``numerator / denominator`` rounded half away from zero to a whole number (long)."""
    kind = "decimal(38,0)" if wide else "long"
    n = _col(numerator).cast(kind)
    d = _col(denominator).cast(kind)
    q = F.call_function("div", F.abs(n) * F.lit(2).cast(kind) + d, d * F.lit(2).cast(kind))
    return F.when(d != 0, F.when(n < 0, -q).otherwise(q))


def pct(part: ColumnOrName, whole: ColumnOrName, decimals: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL if whole is 0."""
    return round_ratio(_col(part).cast("long") * 100, whole, decimals)


def mean_rounded(total: ColumnOrName, count: ColumnOrName, decimals: int = 1) -> Column:
    """Mean from an integer sum and count, rounded exactly; NULL over no values."""
    return round_ratio(total, count, decimals)


def cents(amount: ColumnOrName) -> Column:
    """A money amount (double) as a whole number of cents."""
    return F.round(_col(amount) * 100).cast("long")


def sum_cents(amount: ColumnOrName) -> Column:
    """Aggregate: the sum of non-null amounts in whole cents (NULL over no values)."""
    return F.sum(cents(amount))


def mean_cents(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Mean money amount from a sum in cents and a count, rounded to whole cents."""
    return round_ratio(total_cents, count, 0) / F.lit(100.0)


def cents_to_amount(total_cents: ColumnOrName) -> Column:
    """Whole cents back to a money amount with two decimals."""
    return _col(total_cents).cast("double") / F.lit(100.0)
