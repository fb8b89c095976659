"""Jobs over collaborations, surveys and plan items.

Case attributes are taken from the event log without an ingest cutoff, as the
collaboration pages use the log as it stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.timeutil import ts_lit
from caseflow.operators import collaborations as co
from caseflow.operators import geography
from caseflow.plans import settings
from caseflow.plans.common import enriched_events, history, tables
from caseflow.session import scratch_path, stored
from caseflow.sources.schemas import COLLABORATIONS
from caseflow.sources.tables import Tables


def current_collaborations(t: Tables) -> DataFrame:
    return co.collaborations_current(t.collaborations, enriched_events(t, cutoff=None))


def collaborations_current(spark: SparkSession, path: str) -> DataFrame:
    return current_collaborations(tables(spark, path))


def surveys_current(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return co.surveys_current(t.surveys, current_collaborations(t))


def plan_items_current(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return co.plan_items_current(t.plan_items, current_collaborations(t))


def first_completed_survey(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    collab = current_collaborations(t)
    return co.first_completed_survey(collab, co.surveys_current(t.surveys, collab))


def collaborations_weekly(spark: SparkSession, path: str) -> DataFrame:
    return co.collaborations_weekly(current_collaborations(tables(spark, path)))


def surveys_completed_weekly(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return co.surveys_completed_weekly(co.surveys_current(t.surveys, current_collaborations(t)))


def _durations(t: Tables) -> DataFrame:
    collab = current_collaborations(t)
    firsts = co.first_completed_survey(collab, co.surveys_current(t.surveys, collab))
    return co.milestone_durations(firsts, collab)


def time_to_event_histogram(spark: SparkSession, path: str) -> DataFrame:
    return co.time_to_event_histogram(_durations(tables(spark, path)))


def time_to_event_summary(spark: SparkSession, path: str) -> DataFrame:
    return co.time_to_event_summary(_durations(tables(spark, path)))


def collaborations_per_case(spark: SparkSession, path: str) -> DataFrame:
    return co.collaborations_per_case(current_collaborations(tables(spark, path)))


def collaboration_funnel(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    collab = current_collaborations(t)
    return co.collaboration_funnel(
        collab, co.surveys_current(t.surveys, collab), co.plan_items_current(t.plan_items, collab)
    )


def plan_topic_status_matrix(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    items = co.plan_items_current(t.plan_items, current_collaborations(t))
    return co.plan_topic_status_matrix(items, t.plan_topics).select("topic", "status", "items")


def headline_counts(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    collab = current_collaborations(t)
    return co.headline_counts(collab, co.surveys_current(t.surveys, collab), co.plan_items_current(t.plan_items, collab))


def geo_rollup(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return geography.geo_rollup(current_collaborations(t), t.municipalities)


def complete_leftovers(t: Tables, out: str, run_at=settings.AS_OF) -> DataFrame:
    """Write a new collaborations log to ``out`` in which no completed case has active collaborations.

    All old rows are kept as they are; each leftover gets one more version. Returns the
    leftovers, none if the log was already completed.
    """
    leftovers = stored(co.leftover_collaborations(current_collaborations(t), history(t)), "leftovers")
    versions = co.completing_versions(t.collaborations, leftovers, run_at).select(*COLLABORATIONS.names)
    t.collaborations.select(*COLLABORATIONS.names).union(versions).write.parquet(out)
    return leftovers.withColumn("completed_at", ts_lit(run_at))


def complete_leftover_collaborations(spark: SparkSession, path: str) -> DataFrame:
    """Complete collaborations left active in completed cases; the new log goes under the checkpoint folder."""
    return complete_leftovers(tables(spark, path), scratch_path(spark, "collaborations"))
