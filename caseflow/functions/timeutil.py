"""Timestamp literals and exact differences between naive UTC timestamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _text(value) -> str:
    if isinstance(value, _dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, _dt.date):
        return value.isoformat() + " 00:00:00"
    return str(value)


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from text, a ``date`` or a naive ``datetime``.

    Going through text avoids the local-time conversion that Python datetime
    literals get on the way into Spark.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(_text(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``date`` literal from text, a ``date`` or a ``datetime``."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole microseconds (exact for ``timestamp_ntz``)."""
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def seconds_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))


def hours_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def days_between(start, end) -> Column:
    """Fractional days."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def floor_days_between(start, end) -> Column:
    """Whole days, rounded toward minus infinity."""
    return F.floor(days_between(start, end)).cast("bigint")


def utc_time(instant: Column) -> Column:
    """The naive UTC time of a zoned timestamp, independent of the session's time zone."""
    seconds = F.unix_micros(instant).cast("decimal(18,0)") / F.lit(1_000_000)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def normalize_timestamps(df, date_columns=(), date_format: str = "yyyy-MM-dd"):
    """Make every timestamp column a naive UTC ``timestamp_ntz`` and parse text date columns.

    Zoned timestamps become their time in UTC, whatever the session's time zone;
    unparseable dates become null.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(utc_time(F.col(f.name)).alias(f.name))
        elif f.name in date_columns:
            cols.append(F.to_date(F.try_to_timestamp(F.col(f.name), F.lit(date_format))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
