"""Measure arithmetic: family sums, clipped imports, rounding, safe ratios."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def measure_or_null(df: DataFrame, name: str) -> Column:
    """``df[name]``, or a NULL double when the table has no such column.

    Zones report different sources, and a table may lack a family member
    altogether; such a column reads as all NULL.
    """
    if name in df.columns:
        return F.col(f"`{name}`")
    return F.lit(None).cast("double")


def family_sum(df: DataFrame, names: Iterable[str]) -> Column:
    """Row-wise sum of the named columns, NULL counted as 0 (never NULL)."""
    terms = [F.coalesce(measure_or_null(df, n), F.lit(0.0)) for n in names]
    return reduce(add, terms, F.lit(0.0))


def gross_import(balance: Column) -> Column:
    """The cross-border balance with exports and NULL set to 0."""
    return F.greatest(F.coalesce(balance, F.lit(0.0)), F.lit(0.0))


def round_half_up(x: Column, decimals: int = 0) -> Column:
    """Round halves away from zero.

    At 0 decimals Spark's ``round`` already rounds halves away from zero; at
    more decimals the value is scaled first (``round(x * 10) / 10``), which
    rounds the scaled double rather than its decimal expansion.
    """
    if decimals == 0:
        return F.round(x, 0)
    scale = float(10**decimals)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0.0)))
