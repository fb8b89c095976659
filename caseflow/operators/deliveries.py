"""Service deliveries on cases: cleaning, monthly series, deadlines and latest states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.calendar import month_key, month_start
from caseflow.functions.timeutil import date_lit, micros_between
from caseflow.operators.series import calendar_grid, trailing_periods, with_values
from caseflow.operators.stats import mean_median_count
from caseflow.sources.changelog import latest_per_key

DELIVERY_COLUMNS: tuple[str, ...] = (
    "delivery_id",
    "case_id",
    "service_id",
    "service_name",
    "module_id",
    "status",
    "deadline",
    "created_at",
    "completed_at",
    "changed_at",
    "actor_id",
    "actor_role",
)


def parse_iso_date(c) -> F.Column:
    """A date when the text is a valid calendar date ``yyyy-MM-dd``, else null."""
    shaped = c.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(shaped, F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))))


def deliveries_clean(
    deliveries: DataFrame,
    system_actor: str = vocab.SYSTEM_ACTOR,
    deleted: str = vocab.DELETED,
) -> DataFrame:
    """Drop system rows, then every row of a delivery that a user deleted.

    System rows go first, so a deletion written by the system deletes
    nothing. The deleted ids are a distinct list (pre-aggregated on the map
    side) removed with an anti join: when deletions are few, adaptive
    execution broadcasts the list and the log is never shuffled, and a
    delivery with very many versions is streamed rather than held in one
    window group.
    """
    users = deliveries.where(~F.coalesce(F.col("actor_id") == F.lit(system_actor), F.lit(False)))
    deleted_ids = users.where(F.col("status") == F.lit(deleted)).select("delivery_id").distinct()
    kept = users.join(deleted_ids, "delivery_id", "left_anti")
    return kept.withColumn("deadline", parse_iso_date(F.col("deadline"))).select(*DELIVERY_COLUMNS)


def _delivered(clean: DataFrame, delivered: str) -> DataFrame:
    return clean.where(F.col("status") == F.lit(delivered))


def deliveries_monthly(
    clean: DataFrame,
    as_of,
    months: int = 12,
    by: Sequence[str] = (),
    delivered: str = vocab.DELIVERED,
) -> DataFrame:
    """Delivered rows per completion month, zero-filled from the month of the
    earliest change, over the last ``months`` months up to ``as_of``."""
    keys = list(by)
    counts = (
        _delivered(clean, delivered)
        .where(F.col("completed_at").isNotNull())
        .groupBy(*keys, month_start(F.col("completed_at")).alias("period"))
        .agg(F.count(F.lit(1)).alias("delivered"))
    )
    lo = clean.select(F.min(month_start(F.col("changed_at")))).scalar()
    hi = F.trunc(date_lit(as_of), "month")
    if keys:
        base = _delivered(clean, delivered).select(*keys).distinct()
    else:
        base = None
    grid = calendar_grid(base, lo, hi, "month", spark=clean.sparkSession)
    out = trailing_periods(with_values(grid, counts, keys + ["period"], ["delivered"]), "period", hi, "month", months)
    return out.select(*keys, month_key(F.col("period")).alias("month"), "delivered")


def deliveries_by_service_monthly(clean: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Delivered rows per service and completion month on one shared calendar;
    services with at least one delivered row."""
    return deliveries_monthly(clean, as_of, months, by=["service_name"])


def deadline_slip_histogram(clean: DataFrame, delivered: str = vocab.DELIVERED) -> DataFrame:
    """Delivered rows per signed day count from deadline to completion date."""
    rows = _delivered(clean, delivered).where(F.col("deadline").isNotNull() & F.col("completed_at").isNotNull())
    return rows.groupBy(F.datediff(F.to_date("completed_at"), F.col("deadline")).cast("int").alias("slip_days")).agg(
        F.count(F.lit(1)).alias("deliveries")
    )


def role_delivery_share_monthly(clean: DataFrame, role: str = vocab.SUPERUSER, delivered: str = vocab.DELIVERED) -> DataFrame:
    """Percentage of delivered rows last changed in ``role``, by month of last change."""
    out = _delivered(clean, delivered).groupBy(month_key(F.col("changed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("actor_role") == F.lit(role)).alias("role_rows"),
    )
    return out.where(F.col("role_rows") > 0).withColumn("share_pct", F.lit(100.0) * F.col("role_rows") / F.col("rows"))


def latest_delivery_state(clean: DataFrame, keys: Sequence[str] = ("case_id", "service_id", "module_id")) -> DataFrame:
    """The latest row per key by ``changed_at``, ties by the greater ``delivery_id``."""
    return latest_per_key(clean, list(keys), [F.col("changed_at").desc(), F.col("delivery_id").desc()])


def cases_per_service_status(clean: DataFrame) -> DataFrame:
    """Distinct cases per service name and the status of the case's latest row for that service."""
    last = latest_delivery_state(clean, ("case_id", "service_id"))
    return last.groupBy("service_name", "status").agg(F.count_distinct("case_id").alias("cases"))


def rank_service_status(clean: DataFrame) -> DataFrame:
    """(Service, status) pairs by ascending count of latest rows per (case, service)."""
    last = latest_delivery_state(clean, ("case_id", "service_id"))
    counts = last.groupBy("service_name", "status").agg(F.count(F.lit(1)).alias("rows"))
    # Small aggregate: one row per service and status.
    w = Window.orderBy(F.col("rows").asc(), F.col("service_name").asc(), F.col("status").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def delivery_lead_time_by_service(
    clean: DataFrame, backfill_hours: float = 24, delivered: str = vocab.DELIVERED
) -> DataFrame:
    """Per service: delivered rows with a completion time, the mean and exact median
    days from creation to completion, and how many were completed within
    ``backfill_hours`` (registered after the fact rather than worked on)."""
    rows = _delivered(clean, delivered).where(F.col("completed_at").isNotNull()).select(
        "service_name",
        (micros_between("created_at", "completed_at") / F.lit(86_400_000_000.0)).alias("days"),
        (micros_between("created_at", "completed_at") < F.lit(int(backfill_hours * 3_600_000_000))).alias("_fast"),
    )
    stats = mean_median_count(rows, "days", ["service_name"])
    fast = rows.groupBy("service_name").agg(F.count_if("_fast").alias("backfilled"))
    return stats.join(fast, "service_name", "inner").select(
        "service_name",
        F.col("n").cast("bigint").alias("delivered"),
        F.col("mean").alias("mean_days"),
        F.col("median").alias("median_days"),
        "backfilled",
    )
