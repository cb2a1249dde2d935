"""Numeric helpers: NaN handling and weighted means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_number(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    value = _col(c)
    return value.isNotNull() & ~F.isnan(value)


def finite(c: str | Column) -> Column:
    """True when the value is a finite number (not null, NaN or infinite)."""
    value = _col(c)
    return is_valid_number(value) & ~value.isin(float("inf"), float("-inf"))


def null_if_nan(c: str | Column) -> Column:
    value = _col(c)
    return F.when(~F.isnan(value), value)


def weighted_mean(value: str | Column, weight: str | Column, skip_nan: bool = True) -> Column:
    """Aggregate: sum(value * weight) / sum(weight) over rows with a usable value.

    Rows with a null value are skipped; NaN values are skipped too unless
    ``skip_nan`` is false, in which case they make the mean NaN.  Null when
    the weight sum is zero or there is no row.
    """
    v, w = _col(value), _col(weight)
    ok = is_valid_number(v) if skip_nan else v.isNotNull()
    den = F.sum(F.when(ok, w))
    return F.when(den != 0, F.sum(F.when(ok, v * w)) / den)
