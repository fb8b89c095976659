"""Jobs over the event change log and the status history.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.operators import activity, changepoints, dwell, flow, geography, handovers, organisations, outcomes, periods, profiles, reasons, users
from caseflow.operators import deliveries as deliv
from caseflow.operators import events as ev
from caseflow.operators import history as hist
from caseflow.operators.series import one_row
from caseflow.plans import settings
from caseflow.plans.common import enriched_events, history, split_rows, tables, timeline_split_rows
from caseflow.session import stored


def case_events_latest(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ev.case_events_latest(t.case_events, settings.INGEST_CUTOFF)


def case_events_enriched(spark: SparkSession, path: str) -> DataFrame:
    return enriched_events(tables(spark, path))


def event_log_split(spark: SparkSession, path: str) -> DataFrame:
    enriched = enriched_events(tables(spark, path))
    return ev.split_event_log(enriched).select("event_id", "case_id", "event_kind", "changed_at", "event_class")


def assign_region(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return geography.assign_region(t.case_events, t.counties, t.region_overrides, t.municipalities)


def status_history(spark: SparkSession, path: str) -> DataFrame:
    return history(tables(spark, path)).select(*hist.HISTORY_COLUMNS)


def undo_anomaly_check(spark: SparkSession, path: str) -> DataFrame:
    """No-op undos per scope: the country and each region, judged within the region's rows."""
    t = tables(spark, path)
    status = ev.status_events(enriched_events(t))
    scoped = ev.fan_out_scopes(status)
    found = hist.undo_anomaly_check(scoped, by=["scope"], threshold=10, hot_case_rows=split_rows(t))
    # without any event there is no scope, yet the country is reported
    country = one_row(spark).select(F.lit(vocab.ALL_SCOPE).alias("scope")).join(found, "scope", "full")
    return country.select(
        "scope", F.coalesce("noop_undos", F.lit(0).cast("bigint")).alias("noop_undos"),
        F.coalesce("threshold", F.lit(10).cast("bigint")).alias("threshold"), F.coalesce("passed", F.lit(True)).alias("passed"),
    )


def status_transitions(spark: SparkSession, path: str) -> DataFrame:
    return flow.status_transitions(history(tables(spark, path)))


def status_node_totals(spark: SparkSession, path: str) -> DataFrame:
    return flow.status_node_totals(flow.status_transitions(history(tables(spark, path))))


def cases_per_status(spark: SparkSession, path: str) -> DataFrame:
    return flow.cases_per_status(history(tables(spark, path)))


def active_cases_by_region(spark: SparkSession, path: str) -> DataFrame:
    return flow.active_cases_by_dimension(history(tables(spark, path)), "region")


def drop_long_closed_cases(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    h = hist.drop_long_closed_cases(
        history(t), settings.AS_OF, settings.LONG_CLOSED_DAYS, whole_cases=split_rows(t) is None
    )
    return h.select("event_id", "case_id", "status", "changed_at", "closed_at", "previous_status", "current_status")


def recent_case_cohort(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    h = hist.recent_case_cohort(
        history(t), settings.AS_OF, settings.RECENT_COHORT_DAYS, whole_cases=split_rows(t) is None
    )
    return h.select("event_id", "case_id", "status", "changed_at", "created_at", "previous_status", "current_status")


def status_stock_monthly(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    h = hist.drop_long_closed_cases(
        history(t), settings.AS_OF, settings.LONG_CLOSED_DAYS, whole_cases=split_rows(t) is None
    )
    return flow.status_stock_monthly(h, settings.AS_OF)


def status_stock_daily(spark: SparkSession, path: str) -> DataFrame:
    """Stocks for the country and each region, regions filtered from the finished history."""
    scoped = ev.fan_out_scopes(history(tables(spark, path)))
    return flow.status_stock_daily(scoped, settings.AS_OF, by=["scope"])


def status_throughput_monthly(spark: SparkSession, path: str) -> DataFrame:
    return flow.status_throughput_monthly(history(tables(spark, path)), settings.AS_OF, vocab.ASSISTING)


def completions_monthly(spark: SparkSession, path: str) -> DataFrame:
    return flow.completions_monthly(history(tables(spark, path)))


def period_event_count(spark: SparkSession, path: str) -> DataFrame:
    """History rows strictly inside the period: all of them, and per status."""
    return periods.period_event_count(history(tables(spark, path)), settings.PERIOD_START, settings.PERIOD_END)


def active_status_event_count(spark: SparkSession, path: str) -> DataFrame:
    return periods.active_status_event_count(history(tables(spark, path)), vocab.ASSISTING)


def dwell_time_buckets(spark: SparkSession, path: str) -> DataFrame:
    b = dwell.dwell_time_buckets(history(tables(spark, path)))
    return b.select("event_id", "case_id", "status", "previous_status", "dwell_seconds", "bucket")


def dwell_time_distribution(spark: SparkSession, path: str) -> DataFrame:
    return dwell.dwell_time_distribution(dwell.dwell_time_buckets(history(tables(spark, path))))


def dwell_time_stats_monthly(spark: SparkSession, path: str) -> DataFrame:
    return dwell.dwell_time_stats_monthly(dwell.dwell_time_buckets(history(tables(spark, path))))


def dwell_time_by_status(spark: SparkSession, path: str) -> DataFrame:
    """Where cases wait longest: time spent in each status before the next change."""
    return dwell.dwell_time_by_status(history(tables(spark, path)))


def case_cycle_time(spark: SparkSession, path: str) -> DataFrame:
    """How long cases take to reach assistance and closure, per region and cohort month."""
    return dwell.case_cycle_time(history(tables(spark, path)))


def dwell_time_quantiles_approx(spark: SparkSession, path: str) -> DataFrame:
    return dwell.dwell_time_quantiles_approx(dwell.dwell_time_buckets(history(tables(spark, path))))


def status_change_durations(spark: SparkSession, path: str) -> DataFrame:
    return dwell.status_change_durations(history(tables(spark, path)))


def owner_caseload(spark: SparkSession, path: str) -> DataFrame:
    return activity.owner_caseload(history(tables(spark, path)), vocab.ASSISTING)


def _activity_inputs(spark: SparkSession, path: str):
    t = tables(spark, path)
    enriched = enriched_events(t)
    h = hist.status_history(ev.status_events(enriched), hot_case_rows=split_rows(t))
    return h, ev.ownership_events(enriched), deliv.deliveries_clean(t.deliveries), timeline_split_rows(t)


def activity_timeline(spark: SparkSession, path: str) -> DataFrame:
    h, own, dl, split = _activity_inputs(spark, path)
    return activity.activity_timeline(h, own, dl, settings.AS_OF, hot_case_rows=split)


def last_activity_as_of(spark: SparkSession, path: str) -> DataFrame:
    h, own, dl, _ = _activity_inputs(spark, path)
    return activity.last_activity_as_of(h, own, dl, settings.AS_OF)


def idle_days_histogram(spark: SparkSession, path: str) -> DataFrame:
    h, own, dl, _ = _activity_inputs(spark, path)
    return activity.idle_days_histogram(activity.last_activity_as_of(h, own, dl, settings.AS_OF))


def stale_cases_per_day(spark: SparkSession, path: str) -> DataFrame:
    h, own, dl, split = _activity_inputs(spark, path)
    timeline = activity.activity_timeline(h, own, dl, settings.AS_OF, hot_case_rows=split)
    first_day = h.select(F.min(F.to_date("changed_at"))).scalar()
    return activity.stale_cases_per_day(timeline, first_day, settings.AS_OF, settings.STALE_AFTER_DAYS)


def profile_size_bands(spark: SparkSession, path: str) -> DataFrame:
    return profiles.profile_size_bands(profiles.latest_case_rows(history(tables(spark, path))))


def profile_absence_rate(spark: SparkSession, path: str) -> DataFrame:
    return profiles.profile_absence_rate(profiles.latest_case_rows(history(tables(spark, path))))


def profile_sectors(spark: SparkSession, path: str) -> DataFrame:
    return profiles.profile_sectors(profiles.latest_case_rows(history(tables(spark, path))))


def top_industries(spark: SparkSession, path: str) -> DataFrame:
    return profiles.top_industries(profiles.latest_case_rows(history(tables(spark, path))), k=10)


def rejection_reasons_exploded(spark: SparkSession, path: str) -> DataFrame:
    return reasons.rejection_reasons_exploded(history(tables(spark, path)))


def rejection_main_causes(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return reasons.rejection_main_causes(reasons.rejection_reasons_exploded(history(t)), t.reason_causes)


def rejection_reason_shares(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return reasons.rejection_reason_shares(reasons.rejection_reasons_exploded(history(t)), t.reason_causes)


def rank_rejection_reasons(spark: SparkSession, path: str) -> DataFrame:
    return reasons.rank_rejection_reasons(reasons.rejection_reasons_exploded(history(tables(spark, path))))


def users_per_region(spark: SparkSession, path: str) -> DataFrame:
    return users.users_per_region(enriched_events(tables(spark, path)))


def users_per_region_unit(spark: SparkSession, path: str) -> DataFrame:
    return users.users_per_region_unit(enriched_events(tables(spark, path)))


def monthly_active_users(spark: SparkSession, path: str) -> DataFrame:
    return users.monthly_active_users(enriched_events(tables(spark, path)))


def monthly_active_users_approx(spark: SparkSession, path: str) -> DataFrame:
    return users.monthly_active_users_approx(enriched_events(tables(spark, path)))


def role_event_share_monthly(spark: SparkSession, path: str) -> DataFrame:
    return users.role_event_share_monthly(enriched_events(tables(spark, path)), vocab.SUPERUSER)


def role_user_share_monthly(spark: SparkSession, path: str) -> DataFrame:
    return users.role_user_share_monthly(enriched_events(tables(spark, path)), vocab.SUPERUSER)


def period_scorecard(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return periods.period_scorecard(
        history(t), deliv.deliveries_clean(t.deliveries), settings.HEALTH_CHECK_DATE, settings.HEALTH_CHECK_UNIT
    )


def period_history(spark: SparkSession, path: str) -> DataFrame:
    return periods.period_history(
        history(tables(spark, path)),
        settings.HEALTH_CHECK_DATE,
        settings.HEALTH_CHECK_UNIT,
        settings.HEALTH_CHECK_PERIODS,
    )


def reopened_cases(spark: SparkSession, path: str) -> DataFrame:
    """How often closures do not hold: cases closed and reopened per month and region."""
    t = tables(spark, path)
    return outcomes.reopened_cases(history(t), split_rows(t))


def organisation_case_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Whether organisations keep to one active case at a time."""
    t = tables(spark, path)
    return outcomes.organisation_case_overlap(history(t), split_rows(t))


def absence_change_by_outcome(spark: SparkSession, path: str) -> DataFrame:
    """Whether sick leave fell over closed cases, with and without assistance."""
    return outcomes.absence_change_by_outcome(history(tables(spark, path)))


def published_figure_revisions(spark: SparkSession, path: str) -> DataFrame:
    """How late and corrected events changed each month's figures after publication."""
    t = tables(spark, path)
    return outcomes.published_figure_revisions(t.case_events, settings.AS_OF, hot_case_rows=split_rows(t))


def stock_change_points(spark: SparkSession, path: str) -> DataFrame:
    """When the stock of a status began to grow or shrink at another pace, per region."""
    return changepoints.stock_change_points(status_stock_daily(spark, path))


def organisation_history(spark: SparkSession, path: str) -> DataFrame:
    """What was known about each organisation in each period."""
    return organisations.organisation_history(enriched_events(tables(spark, path)))


def owner_handover_rank(spark: SparkSession, path: str) -> DataFrame:
    """Who ends up with the cases that change hands."""
    t = tables(spark, path)
    return handovers.owner_handover_rank(handovers.handovers(ev.ownership_events(enriched_events(t)), split_rows(t)))


def user_turnover_monthly(spark: SparkSession, path: str) -> DataFrame:
    """New, returning and lost users per region and month, estimated from stored summaries."""
    return users.user_turnover(stored(users.user_summaries(enriched_events(tables(spark, path))), "user_summaries"))
