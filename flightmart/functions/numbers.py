"""Null handling and percentage helpers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark otherwise sorts NaN above every number and propagates it through sums."""
    return F.nanvl(value, F.lit(None))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this filter supports predicate pushdown."""
    return reduce(and_, map(F.isnotnull, columns))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero.

    Multiplying first avoids rounding error, so a ratio such as 1/5 compares exactly with a threshold such as 20.
    """
    return F.try_divide(numerator * 100.0, denominator)


def coverage_pct(value: Column | str) -> Column:
    """Aggregate function: return the percentage of rows where the value is not null."""
    return percent(F.count(value), F.count("*"))


def total(count: Column | str) -> Column:
    """Aggregate function: sum partial counts, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))
