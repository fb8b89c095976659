"""Durations between two timestamps as numbers and as readable text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.timeutil import MICROS_PER_SECOND, micros_between


def readable_duration(micros: Column) -> Column:
    """Signed text like ``2d 3h 0m 5s``.

    Units before the first non-zero unit are left out, later ones stay even at
    zero; fractions of a second are dropped; zero gives ``0s``.
    """
    total = F.floor(F.abs(micros) / F.lit(MICROS_PER_SECOND)).cast("bigint")
    d = F.floor(total / 86_400).cast("bigint")
    h = F.floor(F.pmod(total, F.lit(86_400)) / 3_600).cast("bigint")
    m = F.floor(F.pmod(total, F.lit(3_600)) / 60).cast("bigint")
    s = F.pmod(total, F.lit(60)).cast("bigint")

    def part(v: Column, unit: str) -> Column:
        return F.concat(v.cast("string"), F.lit(unit))

    body = (
        F.when(d > 0, F.concat_ws(" ", part(d, "d"), part(h, "h"), part(m, "m"), part(s, "s")))
        .when(h > 0, F.concat_ws(" ", part(h, "h"), part(m, "m"), part(s, "s")))
        .when(m > 0, F.concat_ws(" ", part(m, "m"), part(s, "s")))
        .otherwise(part(s, "s"))
    )
    return F.when(micros.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(micros < 0, F.lit("-")).otherwise(F.lit("")), body)
    )


def add_durations(df, start_col: str, end_col: str, prefix: str = ""):
    """Floored days, fractional days, fractional hours and readable text."""
    micros = micros_between(start_col, end_col)
    return (
        df.withColumn(f"{prefix}days_floor", F.floor(micros / F.lit(86_400.0 * MICROS_PER_SECOND)).cast("bigint"))
        .withColumn(f"{prefix}days", micros / F.lit(86_400.0 * MICROS_PER_SECOND))
        .withColumn(f"{prefix}hours", micros / F.lit(3_600.0 * MICROS_PER_SECOND))
        .withColumn(f"{prefix}text", readable_duration(micros))
    )
