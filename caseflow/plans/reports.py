"""The three daily reports, computed for the country and every region in one plan.

Scopes are fanned out once, right after the event log is enriched: every
event is copied into scope ``ALL`` and into its region's scope. From there on
``scope`` is one more key of every window, join and grouping, so the country
and the twelve regions are computed by the same stages instead of thirteen
separate runs. Like the per-region pages, a region only sees the events
recorded in it, so a case that moved has a partial history in each region.

Each report is a dict of named sections. ``report_rows`` flattens the
sections into one long table ``(scope, section, segment, key, metric,
value)`` for storage; ``write_report_tables`` stores a new version of each
table and ``read_report_table`` reads the newest one.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.operators import collaborations as co
from caseflow.operators import events as ev
from caseflow.operators import flow, profiles, reasons
from caseflow.operators import history as hist
from caseflow.plans import settings
from caseflow.plans.common import beside_case, enriched_events, split_rows, tables
from caseflow.session import scratch_path, stored
from caseflow.sources.tables import Tables

SCOPE = ["scope"]

# Profile cohorts by current status. The last two keep only cases not closed
# long ago, judged on the case's last row.
PROFILE_COHORTS: dict[str, tuple[tuple[str, ...], bool]] = {
    "before_assistance": (("ASSESSING", "CONTACTING", "MAPPING"), False),
    "in_assistance": (("ASSISTING",), False),
    "rejected": (("REJECTED",), True),
    "completed": (("COMPLETED",), True),
}

REPORT_COLUMNS = ("scope", "section", "segment", "key", "metric", "value")


def flatten(
    section: str,
    df: DataFrame,
    dims: Sequence[str],
    metrics: Sequence[str],
    segment: str | None = None,
) -> DataFrame:
    """One long row per metric of each row of a section."""
    key = (
        F.concat_ws("|", *[F.coalesce(F.col(d).cast("string"), F.lit("")) for d in dims])
        if dims
        else F.lit(None).cast("string")
    )
    seg: Column = F.col(segment).cast("string") if segment else F.lit(None).cast("string")
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    return df.select(
        "scope",
        F.lit(section).alias("section"),
        seg.alias("segment"),
        key.alias("key"),
        F.expr(f"stack({len(metrics)}, {pairs})").alias("metric", "value"),
    )


def report_rows(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


#: Columns of the events that the case-flow report needs.
CASE_FLOW_INPUT = (
    "scope", "event_id", "case_id", "status", "event_kind", "changed_at", "created_at", "closed_at", "region",
    "rejection_reasons", "headcount", "size_band", "absence_pct", "sector", "primary_industry",
)


def scoped_history(t: Tables, cutoff=settings.INGEST_CUTOFF) -> DataFrame:
    """Status histories of every scope, stored for all sections of the case-flow report."""
    hot_case_rows = split_rows(t)
    status = ev.fan_out_scopes(beside_case(ev.status_events(enriched_events(t, cutoff)), hot_case_rows)).select(*CASE_FLOW_INPUT)
    return stored(hist.status_history(status, by=SCOPE, hot_case_rows=hot_case_rows), "scoped_history")


def scoped_collaborations(t: Tables) -> DataFrame:
    """Current collaborations of every scope, stored for the collaboration and plan reports."""
    scoped_events = ev.fan_out_scopes(enriched_events(t, cutoff=None))
    return stored(co.collaborations_current(t.collaborations, scoped_events, by=SCOPE), "scoped_collaborations")


def case_flow_sections(t: Tables, as_of=settings.AS_OF, cutoff=settings.INGEST_CUTOFF) -> dict[str, DataFrame]:
    """Every table of the case-flow report, each with a ``scope`` column."""
    h = scoped_history(t, cutoff)
    out: dict[str, DataFrame] = {}
    cohort = hist.recent_case_cohort(h, as_of, settings.RECENT_COHORT_DAYS, by=SCOPE)
    out["status_transitions"] = flow.status_transitions(cohort, by=SCOPE)
    out["status_node_totals"] = flow.status_node_totals(out["status_transitions"], by=SCOPE)
    out["cases_per_status"] = flow.cases_per_status(h, by=SCOPE)
    not_long_closed = hist.drop_long_closed_cases(h, as_of, settings.LONG_CLOSED_DAYS, by=SCOPE)
    out["status_stock_monthly"] = flow.status_stock_monthly(not_long_closed, as_of, by=SCOPE)
    out["status_throughput_monthly"] = flow.status_throughput_monthly(h, as_of, vocab.ASSISTING, by=SCOPE)

    latest = profiles.latest_case_rows(h, by=SCOPE)
    limit = F.lit(str(as_of)).cast("timestamp_ntz") - F.expr(f"INTERVAL {settings.LONG_CLOSED_DAYS} DAYS")
    cohort_of = None
    for name, (statuses, recent_only) in PROFILE_COHORTS.items():
        cond = F.col("current_status").isin(*statuses)
        if recent_only:
            cond = cond & ~F.coalesce(F.col("closed_at") < limit, F.lit(False))
        cohort_of = F.when(cond, F.lit(name)) if cohort_of is None else cohort_of.when(cond, F.lit(name))
    members = latest.withColumn("cohort", cohort_of).where(F.col("cohort").isNotNull())
    by_cohort = SCOPE + ["cohort"]
    out["profile_size_bands"] = profiles.profile_size_bands(members, by=by_cohort)
    out["profile_absence_rate"] = profiles.profile_absence_rate(members, by=by_cohort)
    out["profile_sectors"] = profiles.profile_sectors(members, by=by_cohort)
    out["top_industries"] = profiles.top_industries(members, 10, by=by_cohort)

    exploded = reasons.rejection_reasons_exploded(h, by=SCOPE, keep=("previous_status", "closed_at"))
    out["rank_rejection_reasons"] = reasons.rank_rejection_reasons(exploded, by=SCOPE)
    current = exploded.join(t.reason_causes.select("reason"), "reason", "left_semi").where(
        ~F.coalesce(F.col("closed_at") < limit, F.lit(False))
    )
    segments = F.when(
        F.col("previous_status").isin(*vocab.ACTIVE_STATUSES),
        F.array(F.lit(vocab.ALL_SCOPE), F.col("previous_status")),
    ).otherwise(F.array(F.lit(vocab.ALL_SCOPE)))
    segmented = current.withColumn("segment", F.explode(segments))
    by_segment = SCOPE + ["segment"]
    out["rejection_main_causes"] = reasons.rejection_main_causes(segmented, t.reason_causes, by=by_segment)
    out["rejection_reason_shares"] = reasons.rejection_reason_shares(segmented, t.reason_causes, by=by_segment)

    out["active_cases_by_region"] = flow.active_cases_by_dimension(
        h.where(F.col("scope") == F.lit(vocab.ALL_SCOPE)), "region", by=SCOPE
    )
    return out


CASE_FLOW_LAYOUT: dict[str, tuple[list[str], list[str], str | None]] = {
    "status_transitions": (["previous_status", "status"], ["transitions"], None),
    "status_node_totals": (["status", "position"], ["inflow", "outflow", "label_total"], None),
    "cases_per_status": (["current_status", "position"], ["cases"], None),
    "status_stock_monthly": (["month", "status"], ["opening", "closing"], None),
    "status_throughput_monthly": (["month"], ["entries", "exits"], None),
    "profile_size_bands": (["size_band", "position"], ["cases"], "cohort"),
    "profile_absence_rate": (["bin"], ["cases", "mean_pct"], "cohort"),
    "profile_sectors": (["sector"], ["cases", "share"], "cohort"),
    "top_industries": (["rank", "primary_industry", "industry_short"], ["cases"], "cohort"),
    "rank_rejection_reasons": (["reason", "rank"], ["cases"], None),
    "rejection_main_causes": (["cause"], ["mentions", "share_pct"], "segment"),
    "rejection_reason_shares": (["reason", "label"], ["cases", "share_pct"], "segment"),
    "active_cases_by_region": (["region", "current_status", "region_rank"], ["cases", "region_total"], None),
}


def collaboration_sections(t: Tables, collab: DataFrame) -> dict[str, DataFrame]:
    """Every table of the collaboration report, each with a ``scope`` column."""
    surveys = co.surveys_current(t.surveys, collab, by=SCOPE)
    items = co.plan_items_current(t.plan_items, collab, by=SCOPE)
    firsts = co.first_completed_survey(collab, surveys, by=SCOPE)
    durations = co.milestone_durations(firsts, collab, by=SCOPE)
    return {
        "collaboration_funnel": co.collaboration_funnel(collab, surveys, items, by=SCOPE),
        "collaborations_per_case": co.collaborations_per_case(collab, by=SCOPE),
        "headline_counts": co.headline_counts(collab, surveys, items, by=SCOPE),
        "collaborations_weekly": co.collaborations_weekly(collab, by=SCOPE),
        "surveys_completed_weekly": co.surveys_completed_weekly(surveys, by=SCOPE),
        "time_to_event_histogram": co.time_to_event_histogram(durations, by=SCOPE),
        "time_to_event_summary": co.time_to_event_summary(durations, by=SCOPE),
    }


COLLABORATION_LAYOUT: dict[str, tuple[list[str], list[str], str | None]] = {
    "collaboration_funnel": (["status", "stage"], ["value", "share"], None),
    "collaborations_per_case": (["size_class", "k"], ["cases", "share"], None),
    "headline_counts": (["metric"], ["value"], None),
    "collaborations_weekly": (["week_end", "iso_year", "iso_week"], ["created"], None),
    "surveys_completed_weekly": (["survey_type", "week_end", "iso_year", "iso_week"], ["completed"], None),
    "time_to_event_histogram": (["milestone", "bin", "lower_hours", "upper_hours"], ["n"], "segment"),
    "time_to_event_summary": (["milestone"], ["n", "mean_days", "median_days", "mean_bin", "median_bin"], "segment"),
}


def plan_report_table(
    items: DataFrame,
    plan_topics: DataFrame,
    by: Sequence[str] = (),
    statuses: Sequence[str] = ("ACTIVE", "COMPLETED"),
) -> DataFrame:
    """Distinct plans and the topic-by-status grid within collaborations in ``statuses``."""
    keys = list(by)
    kept = items.where(F.col("collaboration_status").isin(*statuses))
    plans = kept.groupBy(*keys).agg(F.count_distinct("plan_id").cast("bigint").alias("value"))
    plans = plans.select(
        *keys,
        F.lit("plans").alias("section"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("bigint").alias("position"),
        "value",
    )
    grid = co.plan_topic_status_matrix(kept, plan_topics, by=keys)
    cells = grid.select(
        *keys,
        F.lit("items").alias("section"),
        "topic",
        "status",
        F.col("position").cast("bigint"),
        F.col("items").cast("bigint").alias("value"),
    )
    return plans.unionByName(cells)


def plan_sections(t: Tables, collab: DataFrame) -> dict[str, DataFrame]:
    items = co.plan_items_current(t.plan_items, collab, by=SCOPE)
    return {"plan_report": plan_report_table(items, t.plan_topics, by=SCOPE)}


PLAN_LAYOUT: dict[str, tuple[list[str], list[str], str | None]] = {
    "plan_report": (["section", "topic", "status", "position"], ["value"], None),
}


def _rows(sections: dict[str, DataFrame], layout: dict) -> DataFrame:
    parts = []
    for name, df in sections.items():
        dims, metrics, segment = layout[name]
        parts.append(flatten(name, df, dims, metrics, segment))
    return report_rows(parts)


def case_flow_report(spark: SparkSession, path: str) -> DataFrame:
    """The case-flow report for the country and every region, as long rows."""
    return _rows(case_flow_sections(tables(spark, path)), CASE_FLOW_LAYOUT)


def collaboration_report(spark: SparkSession, path: str) -> DataFrame:
    """The collaboration report for the country and every region, as long rows."""
    t = tables(spark, path)
    return _rows(collaboration_sections(t, scoped_collaborations(t)), COLLABORATION_LAYOUT)


def plan_report(spark: SparkSession, path: str) -> DataFrame:
    """Distinct plans and the 11-by-4 topic and status grid for the whole country."""
    t = tables(spark, path)
    collab = co.collaborations_current(t.collaborations, enriched_events(t, cutoff=None))
    items = co.plan_items_current(t.plan_items, collab)
    return plan_report_table(items, t.plan_topics)


VERSIONS_LOG = "_versions"


def new_version() -> str:
    """A version name that sorts after every earlier one: UTC time, then a unique suffix."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def write_report_tables(reports: dict[str, DataFrame], out: str, version: str | None = None) -> dict[str, str]:
    """Store a new version of each report table, partitioned by version, section and scope.

    After all writes have committed, one file with a row per table is appended to
    the small versions log ``<out>/_versions``. Readers take the newest logged
    version (``read_report_table``), so a refresh replaces the tables together, a
    refresh that failed halfway is never read, and nothing written earlier is deleted.
    """
    version = version or new_version()
    root = out.rstrip("/")
    paths = {name: f"{root}/{name}" for name in reports}
    for name, rows in reports.items():
        rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy(
            "version", "section", "scope"
        ).parquet(paths[name])
    spark = next(iter(reports.values())).sparkSession
    spark.range(1).select(
        F.explode(F.array(*map(F.lit, reports))).alias("report"), F.lit(version).alias("version"), F.current_timestamp().alias("written_at")
    ).coalesce(1).write.mode("append").parquet(f"{root}/{VERSIONS_LOG}")
    return paths


def read_report_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The newest completed version of a stored report table."""
    root = out.rstrip("/")
    log = spark.read.parquet(f"{root}/{VERSIONS_LOG}").where(F.col("report") == F.lit(name))
    latest = log.select(F.max("version")).scalar()
    return spark.read.parquet(f"{root}/{name}").where(F.col("version") == latest).drop("version")


def refresh_reports(spark: SparkSession, path: str, out: str) -> dict[str, str]:
    """Recompute all three reports for every scope and replace the stored tables."""
    t = tables(spark, path)
    collab = scoped_collaborations(t)
    reports = {
        "case_flow": _rows(case_flow_sections(t), CASE_FLOW_LAYOUT),
        "collaboration": _rows(collaboration_sections(t, collab), COLLABORATION_LAYOUT),
        "plan": _rows(plan_sections(t, collab), PLAN_LAYOUT),
    }
    return write_report_tables(reports, out)


def scoped_report_refresh(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Run the daily refresh and return, per stored table, section and scope, its row count.

    Without ``out`` the tables go to a new folder under the session's
    checkpoint folder.
    """
    target = out or scratch_path(spark, "reports")
    written = refresh_reports(spark, path, target)
    parts = [
        read_report_table(spark, target, name)
        .groupBy("section", "scope")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "section", "scope", "rows")
        for name in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
