"""Refresh of stored report figures from newly arrived rows.

A figure is a sum over cases. When a load arrives, only the cases it concerns are
rebuilt, once as known before the load and once with it; the difference is added to the
stored figures. Every load stores a complete new version of the figures, named after the
load. A load that is already stored is skipped, and one that stopped halfway left no
complete version, so it is simply run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import events as ev
from caseflow.operators import flow, profiles, reasons
from caseflow.operators.history import status_history
from caseflow.plans.common import beside_case, split_rows, tables
from caseflow.plans.reports import VERSIONS_LOG, write_report_tables
from caseflow.session import scratch_path, stored
from caseflow.sources.changelog import owners_concerned, snapshot_at_cutoff, versions_behind
from caseflow.sources.tables import Tables

FIGURES = "figures"
FIGURE = ["scope", "section", "key"]
#: Times of the loads that the shipped job replays.
LOADS = ("2026-03-29 00:00:00", "2026-03-31 00:00:00", "2026-04-01 00:00:00")
HISTORY_INPUT = ("event_id", "case_id", "status", "event_kind", "changed_at", "rejection_reasons", "sector", "region")


def case_figures(history: DataFrame, by: list[str]) -> DataFrame:
    """Figures that are sums over cases, as rows (by, section, key, value)."""
    parts = {
        "transitions": (flow.status_transitions(history, by), F.concat("previous_status", F.lit(">"), "status"), "transitions"),
        "active": (flow.cases_per_status(history, by), F.col("current_status"), "cases"),
        "completions": (flow.completions_monthly(history, by), F.col("month"), "completions"),
        "sectors": (profiles.profile_sectors(profiles.latest_case_rows(history, by), by), F.col("sector"), "cases"),
        "reasons": (reasons.rank_rejection_reasons(reasons.rejection_reasons_exploded(history, by), by), F.col("reason"), "cases"),
    }
    rows = [figures.select(*by, F.lit(section).alias("section"), key.alias("key"), F.col(value).alias("value")) for section, (figures, key, value) in parts.items()]
    out = rows[0]
    for part in rows[1:]:
        out = out.unionByName(part)
    return out


def figure_changes(t: Tables, since: str | None, until: str) -> DataFrame:
    """What the rows ingested from ``since`` up to ``until`` change, as rows (scope, section, key, value)."""
    log = snapshot_at_cutoff(t.case_events, until)
    cases = None
    if since:
        arrived = log.where(F.col("ingested_at") >= F.lit(since).cast("timestamp_ntz"))
        cases = stored(owners_concerned(log, arrived, "event_id", "case_id"), "touched_cases")
        log = stored(versions_behind(log, cases, "event_id", "case_id"), "touched_rows")

    def as_known(cutoff: str, sign: int) -> DataFrame:
        latest = ev.case_events_latest(ev.with_completeness(log), cutoff)
        if cases is not None:
            latest = latest.join(cases, "case_id", "left_semi")
        enriched = ev.case_events_enriched(latest, t.counties, t.region_overrides, t.municipalities)
        return ev.status_events(enriched).select(*HISTORY_INPUT).withColumn("sign", F.lit(sign))

    states = as_known(until, 1)
    if since:
        states = states.unionByName(as_known(since, -1))
    hot_case_rows = split_rows(t)
    scoped = ev.fan_out_scopes(beside_case(states, hot_case_rows))
    history = status_history(scoped, by=["scope", "sign"], hot_case_rows=hot_case_rows)
    history = stored(history.drop("event_kind", "region", "previous_changed_at"), "touched_histories")
    changes = case_figures(history, ["scope", "sign"])
    return changes.groupBy(*FIGURE).agg(F.sum(F.col("value") * F.col("sign")).alias("value")).where("value <> 0")


def load_name(load_at: str) -> str:
    return f"{dt.datetime.fromisoformat(load_at):%Y%m%dT%H%M%S%f}"


def newest_version(spark: SparkSession, out: str, load: str = "") -> str | None:
    """The newest complete version of the stored figures, of one load or of all."""
    try:
        log = spark.read.parquet(f"{out}/{VERSIONS_LOG}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.where((F.col("report") == FIGURES) & F.col("version").startswith(load)).agg(F.max("version")).first()[0]


def figures_of(spark: SparkSession, out: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{out}/{FIGURES}").where(F.col("version") == version).select(*FIGURE, "value")


def refresh_figures(t: Tables, load_at: str, out: str) -> bool:
    """Bring the stored figures up to a load; False if they already hold it."""
    newest = newest_version(t.spark, out)
    if newest and newest.split("-")[0] >= load_name(load_at):
        return False
    since = newest and dt.datetime.strptime(newest.split("-")[0], "%Y%m%dT%H%M%S%f").isoformat(sep=" ")
    figures = figure_changes(t, since, load_at)
    if newest:
        figures = figures_of(t.spark, out, newest).unionByName(figures).groupBy(*FIGURE).agg(F.sum("value").alias("value")).where("value <> 0")
    write_report_tables({FIGURES: figures}, out, f"{load_name(load_at)}-{uuid.uuid4().hex[:8]}")
    return True


def incremental_report_refresh(spark: SparkSession, path: str, out: str | None = None, loads: tuple[str, ...] = LOADS) -> DataFrame:
    """Bring stored figures through several loads and show each one after the first and the last.

    Without ``out`` they go to a new folder under the session's checkpoint folder.
    """
    out = out or scratch_path(spark, "report_figures")
    for load_at in loads:
        refresh_figures(tables(spark, path), load_at, out)
    seen = [figures_of(spark, out, newest_version(spark, out, load_name(load_at))) for load_at in (loads[0], loads[-1])]
    before, after = (figures.select(*FIGURE, F.col("value").alias(name)) for figures, name in ((seen[0], "value_before"), (seen[1], "value_after")))
    return before.join(after, FIGURE, "full").select(*FIGURE, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("value_before", "value_after")))
