"""Who records events: distinct users per region, unit and month, and role shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.calendar import month_key, month_start


def users_per_region(events: DataFrame, region_col: str = "region", by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null actors per region."""
    return (
        events.where(F.col("actor_id").isNotNull())
        .groupBy(*by, region_col)
        .agg(F.count_distinct("actor_id").alias("users"))
    )


def users_per_region_unit(events: DataFrame, region_col: str = "region", by: Sequence[str] = ()) -> DataFrame:
    """Distinct actors per region and office unit, since units were first recorded.

    Every row with a unit counts, an ``Unknown`` unit included.
    """
    rows = events.where(F.col("unit_name").isNotNull() & F.col("actor_id").isNotNull())
    return rows.groupBy(*by, region_col, "unit_name").agg(F.count_distinct("actor_id").alias("users"))


def monthly_active_users(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null actors per month; months without any are absent."""
    return (
        events.where(F.col("actor_id").isNotNull())
        .groupBy(*by, "month")
        .agg(F.count_distinct("actor_id").alias("users"))
    )


def monthly_active_users_approx(events: DataFrame, rsd: float = 0.01, by: Sequence[str] = ()) -> DataFrame:
    """HyperLogLog estimate of distinct actors per month (relative standard deviation ``rsd``).

    Each task keeps a fixed-size sketch per month, so the cost does not grow
    with the number of distinct users.
    """
    return (
        events.where(F.col("actor_id").isNotNull())
        .groupBy(*by, "month")
        .agg(F.approx_count_distinct("actor_id", rsd).cast("double").alias("users_estimate"))
    )


def role_event_share_monthly(events: DataFrame, role: str = vocab.SUPERUSER, by: Sequence[str] = ()) -> DataFrame:
    """Percentage of each month's events recorded in ``role``; months without any are omitted."""
    out = events.groupBy(*by, "month").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("actor_role") == F.lit(role)).alias("role_events"),
    )
    return out.where(F.col("role_events") > 0).withColumn(
        "share_pct", F.lit(100.0) * F.col("role_events") / F.col("events")
    )


def role_user_share_monthly(events: DataFrame, role: str = vocab.SUPERUSER, by: Sequence[str] = ()) -> DataFrame:
    """Percentage of each month's distinct actors who acted at least once in ``role``."""
    rows = events.where(F.col("actor_id").isNotNull())
    out = rows.groupBy(*by, "month").agg(
        F.count_distinct("actor_id").alias("users"),
        F.count_distinct(F.when(F.col("actor_role") == F.lit(role), F.col("actor_id"))).alias("role_users"),
    )
    return out.where(F.col("role_users") > 0).withColumn(
        "share_pct", F.lit(100.0) * F.col("role_users") / F.col("users")
    )


#: Size of the user summaries: 2 to this many hashes at most, for an error of about half a percent.
SUMMARY_BITS = 15


def user_summaries(enriched: DataFrame) -> DataFrame:
    """A theta sketch of the active users per region and month; small, and repeated rows change nothing."""
    rows = enriched.where(F.col("actor_id").isNotNull())
    return rows.groupBy("region", month_start(F.col("changed_at")).alias("month")).agg(F.theta_sketch_agg("actor_id", SUMMARY_BITS).alias("users"))


def user_turnover(summaries: DataFrame) -> DataFrame:
    """New, returning and lost users per region and month, from the monthly summaries alone.

    Returning users were away in the month before. A month without users has a row if
    there were some in the month before, up to the last month of all.
    """
    last = summaries.select(F.max("month")).scalar()
    now = summaries.select("region", "month", F.col("users").alias("now"), F.lit(None).cast("binary").alias("before"))
    before = summaries.select("region", F.add_months("month", 1).alias("month"), F.lit(None).cast("binary").alias("now"), F.col("users").alias("before"))
    months = now.union(before).groupBy("region", "month").agg(F.max("now").alias("now"), F.max("before").alias("before")).where(F.col("month") <= last)
    earlier = Window.partitionBy("region").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("earlier", F.theta_union_agg("now", SUMMARY_BITS).over(earlier))

    def without(users: Column, others: Column) -> Column:
        return F.when(others.isNull(), users).otherwise(F.theta_difference(users, others))

    def size(users: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(users), F.lit(0)).cast("bigint")

    now, before, seen = F.col("now"), F.col("before"), F.col("earlier")
    return months.select(
        "region", month_key(F.col("month")).alias("month"), size(without(now, seen)).alias("new_users"),
        size(F.theta_intersection(without(now, before), seen)).alias("returning_users"), size(without(before, now)).alias("lost_users"),
    )
