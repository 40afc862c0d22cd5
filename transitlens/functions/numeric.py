"""Exact rounding of ratios of integers.

Rates and means are reported to one decimal. Computing them as floating point
and rounding afterwards can flip a result that sits exactly on a half, so the
helpers here round the exact rational value with integer arithmetic and only
then divide by ten.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio_half_up(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded to the nearest integer, halves away from zero.

    Both arguments are integer columns and ``num`` must be non-negative.
    NULL when ``den`` is 0 or NULL.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    twice = num * 2 + den
    q = F.when(den > 0, (twice - F.pmod(twice, den * 2)) / (den * 2))
    return q.cast("long")


def round_ratio_half_even(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded to the nearest integer, halves to even (``num`` >= 0)."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    r = F.pmod(num, den)
    q = ((num - r) / den).cast("long")
    return (F.when(den <= 0, F.lit(None).cast("long"))
            .when(r * 2 > den, q + 1)
            .when((r * 2 == den) & (F.pmod(q, 2) == 1), q + 1)
            .otherwise(q))


def percent_tenths(part: Column | str, total: Column | str) -> Column:
    """``100 * part / total`` rounded to one decimal, halves away from zero.

    Decided on the exact value: ``1000 * part / total`` rounded as an integer.
    """
    return round_ratio_half_up(_col(part).cast("long") * 1000, total) / F.lit(10.0)


def mean_tenths(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded to one decimal, halves away from zero, exactly."""
    return round_ratio_half_up(_col(total).cast("long") * 10, count) / F.lit(10.0)


def round1(x: Column | str) -> Column:
    """A double that is within rounding noise of a multiple of 0.1, snapped to it."""
    return F.round(_col(x) * 10) / F.lit(10.0)


def tenths(x: Column | str) -> Column:
    """A one-decimal double as an integer count of tenths (11.7 gives 117)."""
    return F.round(_col(x) * 10).cast("long")
