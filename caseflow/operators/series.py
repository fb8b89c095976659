"""Calendars, gap filling and trailing windows for time series.

A series is a long table ``(keys..., period, value)``. Gaps are filled by
generating the full calendar for each key with ``explode(sequence(...))`` on
the small set of keys, then joining the aggregated counts onto it; nothing is
expanded per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.timeutil import date_lit


def step(unit: str) -> Column:
    if unit == "day":
        return F.expr("INTERVAL 1 DAY")
    if unit == "week":
        return F.expr("INTERVAL 7 DAYS")
    if unit == "month":
        return F.expr("INTERVAL 1 MONTH")
    raise ValueError(f"unknown calendar unit {unit!r}")


def period_sequence(lo: Column, hi: Column, unit: str) -> Column:
    """All period starts from ``lo`` to ``hi``, both included; empty when ``lo > hi``
    or either bound is null."""
    return F.when(lo.isNotNull() & hi.isNotNull() & (lo <= hi), F.sequence(lo, hi, step(unit))).otherwise(
        F.array().cast("array<date>")
    )


def one_row(spark: SparkSession) -> DataFrame:
    return spark.range(1).drop("id")


def calendar_grid(
    keys: DataFrame | None,
    lo: Column,
    hi: Column,
    unit: str,
    period_col: str = "period",
    spark: SparkSession | None = None,
) -> DataFrame:
    """Every period between ``lo`` and ``hi`` for every row of ``keys``.

    ``lo`` and ``hi`` may be literals or scalar subqueries
    (``DataFrame.scalar()``), so the grid needs no join. ``keys`` is a small
    distinct set (scopes, statuses, services); None gives the calendar alone.
    """
    base = keys if keys is not None else one_row(spark)
    return base.withColumn(period_col, F.explode(period_sequence(lo, hi, unit)))


def with_values(grid: DataFrame, values: DataFrame, on: Sequence[str], fill_cols: Sequence[str]) -> DataFrame:
    """Left-join aggregated values onto a grid and fill missing values with 0."""
    out = grid.join(values, list(on), "left")
    for c in fill_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def trailing_periods(df: DataFrame, period_col: str, last_period, unit: str = "month", n: int = 12) -> DataFrame:
    """Keep the last ``n`` periods up to ``last_period`` (all if fewer exist)."""
    last = date_lit(last_period) if not isinstance(last_period, Column) else last_period
    if unit == "month":
        first = F.add_months(last, -(n - 1))
    elif unit == "week":
        first = F.date_sub(last, 7 * (n - 1))
    else:
        first = F.date_sub(last, n - 1)
    return df.where((F.col(period_col) >= first) & (F.col(period_col) <= last))


def order_by_vocabulary(c: Column, vocabulary: Sequence[str]) -> Column:
    """1-based position of the value in ``vocabulary``; 0 when absent."""
    return F.array_position(F.array(*[F.lit(v) for v in vocabulary]), c).cast("int")
