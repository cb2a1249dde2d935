"""Exact lower quantiles per group, without sorting whole groups in one task.

Values are first counted per (group, value) with a partial aggregate, so a
hot group shrinks to one row per distinct value before any shuffle.  The
running count then needs only a window over that histogram.  Totals that a
job needs next to its quantiles are carried through the same histogram, so
the input is computed once.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram_summary(
    df: DataFrame,
    keys: list[str],
    value: str,
    quantiles: dict[str, float | Fraction],
    totals: dict[str, Column] | None = None,
) -> DataFrame:
    """Per group: ``_rows`` (all rows), ``_values`` (rows with a non-null value), each named
    total (a sum of the given per-row expression), and for each named ``q`` the smallest
    non-null value with at least ``q`` of the group's non-null values at or below it.
    """
    totals = totals or {}
    hist = df.groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_c"), *[F.sum(expr).alias(name) for name, expr in totals.items()]
    )
    valid = F.when(F.col(value).isNotNull(), F.col("_c")).otherwise(F.lit(0))
    by_key = Window.partitionBy(*keys)
    running = by_key.orderBy(F.asc_nulls_first(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum(valid).over(running)).withColumn("_n", F.sum(valid).over(by_key))
    aggs: list[Column] = [
        F.sum("_c").alias("_rows"),
        F.max("_n").alias("_values"),
        *[F.sum(name).alias(name) for name in totals],
    ]
    for name, q in quantiles.items():
        frac = Fraction(q).limit_denominator(1_000_000)
        reached = F.col("_cum") * F.lit(frac.denominator) >= F.col("_n") * F.lit(frac.numerator)
        aggs.append(F.min(F.when(reached & F.col(value).isNotNull(), F.col(value))).alias(name))
    return hist.groupBy(*keys).agg(*aggs)


def lower_quantiles(
    df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float | Fraction]
) -> DataFrame:
    """For each group with a non-null value and each named ``q``: the smallest value with at
    least ``q`` of the group's non-null values at or below it.  Exact rational comparison.
    """
    out = histogram_summary(df.where(F.col(value).isNotNull()), keys, value, quantiles)
    return out.select(*keys, *quantiles)
