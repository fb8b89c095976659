"""Scoped reports: each region's scope equals running the same job on that
region's events alone, and the refresh replaces the stored tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from caseflow.operators import events as ev
from caseflow.operators import flow
from caseflow.operators import history as hist
from caseflow.plans import reports, settings
from caseflow.plans.common import enriched_events, tables


def test_fan_out_equals_one_region_at_a_time(spark, data_dir):
    t = tables(spark, os.path.join(data_dir, "sf0.001"))
    sections = reports.case_flow_sections(t)
    enriched = enriched_events(t)
    regions = [r.region for r in enriched.select("region").distinct().where(F.col("region") != "unknown").limit(3).collect()]
    assert regions
    for region in regions:
        own = hist.status_history(ev.status_events(enriched.where(F.col("region") == region)))
        cohort = hist.recent_case_cohort(own, settings.AS_OF, settings.RECENT_COHORT_DAYS)
        alone = flow.status_transitions(cohort)
        scoped = sections["status_transitions"].where(F.col("scope") == region).drop("scope")
        assert sorted(alone.collect()) == sorted(scoped.select(*alone.columns).collect())
        stock_alone = flow.status_stock_monthly(
            hist.drop_long_closed_cases(own, settings.AS_OF, settings.LONG_CLOSED_DAYS), settings.AS_OF)
        stock_scoped = sections["status_stock_monthly"].where(F.col("scope") == region).drop("scope")
        # the calendar starts at each scope's own first event; compare the months both have
        common = stock_alone.join(stock_scoped, ["month", "status"])
        assert common.where((stock_alone.closing != stock_scoped.closing)).count() == 0


def test_country_scope_equals_unscoped_job(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    t = tables(spark, path)
    sections = reports.case_flow_sections(t)
    h = hist.status_history(ev.status_events(enriched_events(t)))
    assert sorted(flow.cases_per_status(h).collect()) == sorted(
        sections["cases_per_status"].where(F.col("scope") == "ALL").drop("scope").collect()
    )


def test_refresh_writes_every_scope(spark, data_dir):
    out = tempfile.mkdtemp(prefix="caseflow-reports-")
    summary = reports.scoped_report_refresh(spark, os.path.join(data_dir, "sf0.001"), out)
    rows = summary.collect()
    assert {r.report for r in rows} == {"case_flow", "collaboration", "plan"}
    scopes = {r.scope for r in rows if r.report == "case_flow"}
    assert "ALL" in scopes and len(scopes) > 1
    stored = reports.read_report_table(spark, out, "plan")
    assert stored.where((F.col("scope") == "ALL") & (F.col("section") == "plan_report")).count() == 45
    # a second refresh adds a newer version; readers see only the newest
    reports.scoped_report_refresh(spark, os.path.join(data_dir, "sf0.001"), out)
    versions = [p for p in os.listdir(os.path.join(out, "plan")) if p.startswith("version=")]
    assert len(versions) == 2
    assert spark.read.parquet(os.path.join(out, "_versions")).where(F.col("report") == "plan").count() == 2
    assert reports.read_report_table(spark, out, "plan").count() == stored.count()
