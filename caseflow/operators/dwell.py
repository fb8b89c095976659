"""Time between status changes: buckets, distributions, monthly statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.bins import left_closed_bucket
from caseflow.functions.calendar import month_key
from caseflow.functions.durations import add_durations
from caseflow.functions.timeutil import seconds_between
from caseflow.operators.stats import mean_median_count


def dwell_time_buckets(history: DataFrame, edges: Sequence[int] = vocab.DWELL_EDGES_SECONDS) -> DataFrame:
    """Seconds since the case's previous status change and its left-closed bucket."""
    secs = seconds_between("previous_changed_at", "changed_at")
    return history.withColumn("dwell_seconds", secs).withColumn(
        "bucket", left_closed_bucket(F.col("dwell_seconds"), edges)
    )


def dwell_time_distribution(
    buckets: DataFrame, edges: Sequence[int] = vocab.DWELL_EDGES_SECONDS, by: Sequence[str] = ()
) -> DataFrame:
    """Distinct cases with at least one change in each bucket, with its lower edge."""
    lower = F.array(*[F.lit(int(e)) for e in edges])
    return (
        buckets.where(F.col("bucket").isNotNull())
        .groupBy(*by, "bucket")
        .agg(F.count_distinct("case_id").alias("cases"))
        .withColumn("lower_seconds", F.element_at(lower, F.col("bucket") + 1).cast("bigint"))
        .select(*by, "bucket", "lower_seconds", "cases")
    )


def _dwell_days(buckets: DataFrame) -> DataFrame:
    return (
        buckets.where(F.col("dwell_seconds").isNotNull())
        .withColumn("month", month_key(F.col("changed_at")))
        .withColumn("dwell_days", F.col("dwell_seconds") / F.lit(86_400.0))
    )


def dwell_time_stats_monthly(buckets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean and exact median of dwell time in days by month of the later change."""
    stats = mean_median_count(_dwell_days(buckets), "dwell_days", list(by) + ["month"])
    return stats.select(
        *by, "month", F.col("n").cast("bigint"), F.col("mean").alias("mean_days"), F.col("median").alias("median_days")
    )


def dwell_time_quantiles_approx(
    buckets: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate quantiles of dwell days per month; rank error at most n / accuracy.

    ``percentile_approx`` merges fixed-size sketches, so no group is gathered
    in one place.
    """
    q = F.array(*[F.lit(float(x)) for x in quantiles])
    out = _dwell_days(buckets).groupBy(*by, "month").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("dwell_days", q, accuracy).alias("_q")
    )
    names = [f"p{int(round(x * 100))}_days" for x in quantiles]
    return out.select(*by, "month", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def status_change_durations(history: DataFrame) -> DataFrame:
    """Floored days, fractional days, fractional hours and readable text since the previous change."""
    rows = history.where(F.col("previous_changed_at").isNotNull())
    return add_durations(rows, "previous_changed_at", "changed_at").select(
        "event_id", "days_floor", "days", "hours", "text"
    )


def dwell_time_by_status(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean and exact median of days spent in a status before the case left it.

    Each history row with a previous status closes a stay in that status; the
    stay lasts from the previous change to this one.
    """
    stays = history.where(F.col("previous_changed_at").isNotNull()).select(
        *by,
        F.col("previous_status").alias("status"),
        (seconds_between("previous_changed_at", "changed_at") / F.lit(86_400.0)).alias("days"),
    )
    stats = mean_median_count(stays, "days", list(by) + ["status"])
    return stats.select(
        *by, "status", F.col("n").cast("bigint"), F.col("mean").alias("mean_days"), F.col("median").alias("median_days")
    )


def case_cycle_time(
    history: DataFrame,
    assisting: str = vocab.ASSISTING,
    closing_statuses: Sequence[str] = (vocab.COMPLETED, vocab.REJECTED),
) -> DataFrame:
    """Days from a case's creation to its first assistance and to its closure,
    with count, mean and exact median per region and cohort month.

    Per case (one partial aggregate over the history): the region, creation
    time and status of its latest row, the time of its first ASSISTING row,
    and, when the latest status closes the case, the time of that row. The
    cohort month is the month of creation. Cases that never reached
    assistance or are still open count in ``cases`` only.
    """
    last = F.struct("changed_at", "event_id")
    per_case = history.groupBy("case_id").agg(
        F.max_by("region", last).alias("region"),
        F.max_by("created_at", last).alias("created_at"),
        F.max_by("status", last).alias("_last_status"),
        F.max_by("changed_at", last).alias("_last_at"),
        F.min(F.when(F.col("status") == F.lit(assisting), F.col("changed_at"))).alias("_first_assisting_at"),
    )
    durations = per_case.select(
        "region",
        month_key(F.col("created_at")).alias("cohort_month"),
        (seconds_between("created_at", "_first_assisting_at") / F.lit(86_400.0)).alias("days_to_assist"),
        F.when(
            F.col("_last_status").isin(*closing_statuses),
            seconds_between("created_at", "_last_at") / F.lit(86_400.0),
        ).alias("days_to_close"),
    )
    keys = ["region", "cohort_month"]
    cases = durations.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("cases"))
    # Both measures as one long table, so one median pass serves both.
    measures = durations.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("assist").alias("measure"), F.col("days_to_assist").alias("days")),
                F.struct(F.lit("close").alias("measure"), F.col("days_to_close").alias("days")),
            )
        ).alias("_m"),
    ).select(*keys, "_m.measure", "_m.days")
    stats = mean_median_count(measures, "days", keys + ["measure"])

    def pick(measure: str, col: str):
        return F.max(F.when(F.col("measure") == F.lit(measure), F.col(col)))

    wide = stats.groupBy(*keys).agg(
        pick("assist", "n").alias("assisted"),
        pick("assist", "mean").alias("mean_days_to_assist"),
        pick("assist", "median").alias("median_days_to_assist"),
        pick("close", "n").alias("closed"),
        pick("close", "mean").alias("mean_days_to_close"),
        pick("close", "median").alias("median_days_to_close"),
    )
    on = [cases[k].eqNullSafe(wide[k]) for k in keys]
    out = cases.join(wide, on, "left").select(cases["*"], *[wide[c] for c in wide.columns if c not in keys])
    return out.select(
        *keys,
        "cases",
        F.coalesce("assisted", F.lit(0)).cast("bigint").alias("assisted"),
        "mean_days_to_assist",
        "median_days_to_assist",
        F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
        "mean_days_to_close",
        "median_days_to_close",
    )
