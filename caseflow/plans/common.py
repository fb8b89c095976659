"""Shared building blocks of the jobs: one place that turns a folder of tables
into the enriched event log and the status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.events import case_events_enriched, case_events_latest, status_events, with_completeness
from caseflow.operators.filters import filter_segment
from caseflow.operators.history import HOT_CASE_ROWS, status_history
from caseflow.plans import settings
from caseflow.sources.tables import Tables


def tables(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


def enriched_events(t: Tables, cutoff=settings.INGEST_CUTOFF, region: str | None = None) -> DataFrame:
    """The cleaned, enriched event log; ``region`` (a slug) keeps one region's events."""
    latest = case_events_latest(with_completeness(t.case_events), cutoff)
    enriched = case_events_enriched(latest, t.counties, t.region_overrides, t.municipalities)
    return filter_segment(enriched, "region", region)


def history(t: Tables, cutoff=settings.INGEST_CUTOFF) -> DataFrame:
    """The status history with every enriched column of each surviving event."""
    return status_history(status_events(enriched_events(t, cutoff)), hot_case_rows=split_rows(t))


def beside_case(events: DataFrame, hot_case_rows: int | None) -> DataFrame:
    """Lay events out by case before they are copied into scopes, so that each moves once.

    Where cases are large enough to be split, the events stay where they are.
    """
    return events.repartition("case_id") if hot_case_rows is None else events


def split_rows(t: Tables) -> int | None:
    """The hot-case threshold of the status history, or None when no case in
    the event table is large enough to need splitting."""
    return t.case_split_rows(HOT_CASE_ROWS)


def timeline_split_rows(t: Tables) -> int | None:
    """The hot-case threshold of the activity timeline, or None when no case
    can reach it: a case's timeline rows are bounded by its raw event rows
    plus its raw delivery rows, each checked against half the threshold."""
    half = HOT_CASE_ROWS // 2
    if t.case_split_rows(half) is None and t.delivery_split_rows(half) is None:
        return None
    return HOT_CASE_ROWS
