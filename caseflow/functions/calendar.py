"""Calendar keys and period bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(ts: Column) -> Column:
    """``yyyy-MM`` text of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def month_start(ts: Column) -> Column:
    """First day of the month as a date."""
    return F.trunc(F.to_date(ts), "month")


def week_end_monday(ts: Column) -> Column:
    """The first Monday on or after the date: weeks run Tuesday through Monday."""
    return F.next_day(F.date_sub(F.to_date(ts), 1), "Mon")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d)


def iso_year(d: Column) -> Column:
    """ISO week-based year."""
    return F.extract(F.lit("YEAROFWEEK"), d)


def period_start(ts: Column, unit: str) -> Column:
    """Start of the Monday-to-Sunday week or the calendar month around ``ts``."""
    if unit == "week":
        return F.to_date(F.date_trunc("week", ts))
    if unit == "month":
        return month_start(ts)
    raise ValueError(f"unknown period unit {unit!r}; use 'week' or 'month'")


def next_period_start(start: Column, unit: str, n: int = 1) -> Column:
    """Start of the period ``n`` periods after the one starting at ``start``."""
    if unit == "week":
        return F.date_add(start, 7 * n)
    if unit == "month":
        return F.add_months(start, n)
    raise ValueError(f"unknown period unit {unit!r}; use 'week' or 'month'")


def add_calendar_keys(df, ts_col: str):
    """Month key, date, closing Monday, its ISO week and year, and a week label."""
    ts = F.col(ts_col)
    week_end = week_end_monday(ts)
    return (
        df.withColumn("month", month_key(ts))
        .withColumn("date", F.to_date(ts))
        .withColumn("week_end", week_end)
        .withColumn("iso_week", iso_week(week_end))
        .withColumn("iso_year", iso_year(week_end))
        .withColumn(
            "week_label",
            F.concat(F.col("iso_year").cast("string"), F.lit("-W"), F.lpad(F.col("iso_week").cast("string"), 2, "0")),
        )
    )


def add_period_bounds(df, ts_col: str, unit: str = "month"):
    """Start and end (the next period's start) of the week or month around each row's time."""
    start = period_start(F.col(ts_col), unit)
    return df.withColumns({"period_start": start, "period_end": next_period_start(start, unit)})
