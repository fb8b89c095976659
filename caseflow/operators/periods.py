"""Period health checks: counts in a week or month and their recent history.

Periods are half-open, ``[start, next start)``; the event-count check keeps
both bounds strict, as its callers expect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.calendar import next_period_start, period_start
from caseflow.functions.timeutil import date_lit, micros_between, ts_lit
from caseflow.operators.series import calendar_grid, with_values


def filter_time_range(df: DataFrame, start, end, column: str = "changed_at", closed: str = "neither") -> DataFrame:
    """Rows with ``start < t < end``; ``closed`` may be ``left``, ``right`` or ``both``."""
    t = F.col(column)
    lo = t >= ts_lit(start) if closed in ("left", "both") else t > ts_lit(start)
    hi = t <= ts_lit(end) if closed in ("right", "both") else t < ts_lit(end)
    return df.where(lo & hi)


def period_event_count(history: DataFrame, start, end, column: str = "changed_at") -> DataFrame:
    """History rows strictly inside ``(start, end)``: one ``ALL`` row and one per status.

    Counts rows, not cases, in one pass; the total is added up from the statuses.
    """
    rows = filter_time_range(history, start, end, column)
    counted = F.struct("status", "events")
    per_status = rows.groupBy("status").agg(F.count(F.lit(1)).alias("events")).agg(F.collect_list(counted).alias("counts"))
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda n, c: n + c["events"])
    all_rows = F.concat(F.array(F.struct(F.lit(vocab.ALL_SCOPE).alias("status"), total.alias("events"))), "counts")
    return per_status.select(F.inline(all_rows))


def active_status_event_count(history: DataFrame, status: str = vocab.ASSISTING) -> DataFrame:
    """Rows in ``status`` among cases that are still active (rows, not cases)."""
    return history.agg(
        F.count_if((F.col("status") == F.lit(status)) & F.col("is_active")).alias("events")
    ).select(F.lit(status).alias("status"), "events")


def backfilled_deliveries(deliveries: DataFrame, max_hours: float | None = 24, delivered: str = vocab.DELIVERED) -> DataFrame:
    """Delivered rows completed less than ``max_hours`` after creation.

    Negative durations are kept. ``max_hours=None`` keeps every delivered row
    with a completion time.
    """
    rows = deliveries.where((F.col("status") == F.lit(delivered)) & F.col("completed_at").isNotNull())
    if max_hours is None:
        return rows
    limit = int(round(max_hours * 3_600_000_000))
    return rows.where(micros_between("created_at", "completed_at") < F.lit(limit))


def period_service_counts(
    deliveries: DataFrame,
    start,
    end,
    max_hours: float | None = 24,
    delivered: str = vocab.DELIVERED,
) -> DataFrame:
    """Per service present in the input: delivered, created and backfilled rows in ``[start, end)``.

    One grouped aggregate with conditional counts, so services with no row in
    the period still appear with zeros.
    """
    lo, hi = ts_lit(start), ts_lit(end)

    def in_period(c: str):
        return (F.col(c) >= lo) & (F.col(c) < hi)

    is_delivered = (F.col("status") == F.lit(delivered)) & F.col("completed_at").isNotNull()
    fast = micros_between("created_at", "completed_at") < F.lit(int(round((max_hours or 0) * 3_600_000_000)))
    backfilled = is_delivered & (fast if max_hours is not None else F.lit(True))
    return deliveries.groupBy("service_name").agg(
        F.count_if((F.col("status") == F.lit(delivered)) & in_period("completed_at")).alias("delivered"),
        F.count_if(in_period("created_at")).alias("created"),
        F.count_if(in_period("created_at") & F.coalesce(backfilled, F.lit(False))).alias("backfilled"),
    )


def period_bounds(date, unit: str = "month"):
    """(start, next start) columns of the week or month containing ``date``."""
    start = period_start(date_lit(date), unit)
    return start, next_period_start(start, unit)


def period_scorecard(
    history: DataFrame,
    deliveries: DataFrame,
    date,
    unit: str = "month",
    max_hours: float | None = 24,
) -> DataFrame:
    """Metric rows for the period around ``date``: entries into ASSISTING and
    COMPLETED, then delivered, created and backfilled rows per service."""
    start, end = period_bounds(date, unit)
    t_lo, t_hi = start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
    in_period = (F.col("changed_at") >= t_lo) & (F.col("changed_at") < t_hi)
    entries = history.agg(
        F.count_if(in_period & (F.col("status") == F.lit(vocab.ASSISTING))).alias("assisting_entries"),
        F.count_if(in_period & (F.col("status") == F.lit(vocab.COMPLETED))).alias("completed_entries"),
    )
    entry_rows = entries.select(
        F.expr("stack(2, 'assisting_entries', assisting_entries, 'completed_entries', completed_entries)").alias(
            "metric", "value"
        )
    ).select("metric", F.lit(None).cast("string").alias("service_name"), F.col("value").cast("bigint"))
    services = period_service_counts(deliveries, t_lo, t_hi, max_hours)
    service_rows = services.select(
        "service_name",
        F.expr("stack(3, 'delivered', delivered, 'created', created, 'backfilled', backfilled)").alias("metric", "value"),
    ).select("metric", "service_name", F.col("value").cast("bigint"))
    return entry_rows.unionByName(service_rows).select(
        "metric", "service_name", start.alias("period_start"), end.alias("period_end"), "value"
    )


def period_history(
    history: DataFrame,
    date,
    unit: str = "month",
    periods: int = 12,
    statuses: Sequence[str] = (vocab.ASSISTING, vocab.COMPLETED),
) -> DataFrame:
    """Entries into each of ``statuses`` for the last ``periods`` periods, the one
    containing ``date`` included; zero-filled."""
    last = period_start(date_lit(date), unit)
    first = next_period_start(last, unit, -(periods - 1))
    end = next_period_start(last, unit)
    rows = history.where(
        (F.col("changed_at") >= first.cast("timestamp_ntz")) & (F.col("changed_at") < end.cast("timestamp_ntz"))
    ).withColumn("period_start", period_start(F.col("changed_at"), unit))
    names = [f"{s.lower()}_entries" for s in statuses]
    counts = rows.groupBy("period_start").agg(
        *[F.count_if(F.col("status") == F.lit(s)).alias(n) for s, n in zip(statuses, names)]
    )
    grid = calendar_grid(None, first, last, unit, "period_start", spark=history.sparkSession)
    return with_values(grid, counts, ["period_start"], names).select("period_start", *names)
