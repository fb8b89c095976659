"""Jobs over the service delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow import vocab
from caseflow.operators import deliveries as deliv
from caseflow.operators import periods
from caseflow.plans import settings
from caseflow.plans.common import tables


def _clean(spark: SparkSession, path: str) -> DataFrame:
    return deliv.deliveries_clean(tables(spark, path).deliveries)


def deliveries_clean(spark: SparkSession, path: str) -> DataFrame:
    return _clean(spark, path)


def deliveries_monthly(spark: SparkSession, path: str) -> DataFrame:
    return deliv.deliveries_monthly(_clean(spark, path), settings.AS_OF)


def deliveries_by_service_monthly(spark: SparkSession, path: str) -> DataFrame:
    return deliv.deliveries_by_service_monthly(_clean(spark, path), settings.AS_OF)


def deadline_slip_histogram(spark: SparkSession, path: str) -> DataFrame:
    return deliv.deadline_slip_histogram(_clean(spark, path))


def role_delivery_share_monthly(spark: SparkSession, path: str) -> DataFrame:
    return deliv.role_delivery_share_monthly(_clean(spark, path), vocab.SUPERUSER)


def latest_delivery_state(spark: SparkSession, path: str) -> DataFrame:
    return deliv.latest_delivery_state(_clean(spark, path)).select(
        "case_id", "service_id", "module_id", "delivery_id", "service_name", "status", "deadline",
        "completed_at", "changed_at",
    )


def cases_per_service_status(spark: SparkSession, path: str) -> DataFrame:
    return deliv.cases_per_service_status(_clean(spark, path))


def rank_service_status(spark: SparkSession, path: str) -> DataFrame:
    return deliv.rank_service_status(_clean(spark, path))


def backfilled_deliveries(spark: SparkSession, path: str) -> DataFrame:
    rows = periods.backfilled_deliveries(_clean(spark, path), max_hours=24)
    return rows.select("delivery_id", "case_id", "service_name", "created_at", "completed_at", "changed_at")


def period_service_counts(spark: SparkSession, path: str) -> DataFrame:
    return periods.period_service_counts(
        _clean(spark, path), settings.SERVICE_PERIOD_START, settings.SERVICE_PERIOD_END, max_hours=24
    )


def delivery_lead_time_by_service(spark: SparkSession, path: str) -> DataFrame:
    """Days from creation to delivery per service, and how many were back-filled."""
    return deliv.delivery_lead_time_by_service(_clean(spark, path), backfill_hours=24)
