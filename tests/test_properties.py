"""Properties: partitioning does not change results, empty inputs give empty
results with the usual schema, and the CSV dimension reader keeps codes as text."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from caseflow.functions.calendar import add_calendar_keys
from caseflow.operators import activity, flow, history
from caseflow.operators.events import ownership_events, status_events
from caseflow.plans.common import enriched_events, tables
from caseflow.sources.tables import scan_csv_dimension


def test_repartitioned_input_gives_same_transitions(spark, data_dir):
    enriched = enriched_events(tables(spark, os.path.join(data_dir, "sf0.001")))
    base = flow.status_transitions(history.status_history(status_events(enriched)))
    shuffled = enriched.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(5))
    again = flow.status_transitions(history.status_history(status_events(shuffled)))
    assert sorted(base.collect()) == sorted(again.collect())


def test_empty_input_keeps_schema(spark, data_dir):
    enriched = enriched_events(tables(spark, os.path.join(data_dir, "sf0.001"))).limit(0)
    h = history.status_history(status_events(enriched))
    outputs = {
        "transitions": flow.status_transitions(h),
        "stock": flow.status_stock_monthly(h, "2026-04-01 00:00:00"),
        "throughput": flow.status_throughput_monthly(h, "2026-04-01 00:00:00"),
        "idle": activity.idle_days_histogram(
            activity.last_activity_as_of(h, ownership_events(enriched), h.select("case_id", "changed_at")
                                         .withColumn("delivery_id", F.lit("x")), "2026-04-01 00:00:00")
        ),
    }
    for name, df in outputs.items():
        assert df.count() == 0, name
        assert df.columns, name
    nodes = flow.status_node_totals(flow.status_transitions(h)).collect()
    assert len(nodes) == 7 and all(r.inflow == 0 and r.label_total == 0 for r in nodes)


def test_csv_dimension_keeps_leading_zeros(spark):
    folder = tempfile.mkdtemp(prefix="caseflow-csv-")
    path = os.path.join(folder, "counties.csv")
    # made-up lookup rows for the test
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("county_code,county_name,region\n03,Østby county,Capital\n11,Vestby county,\n")
    df = scan_csv_dimension(spark, path, ["county_code", "county_name", "region"])
    assert [(r.county_code, r.county_name) for r in df.orderBy("county_code").collect()] == [
        ("03", "Østby county"), ("11", "Vestby county")]


def test_calendar_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 10),)], "t timestamp_ntz")
    row = add_calendar_keys(df, "t").collect()[0]
    assert (row.month, row.week_end, row.iso_week, row.iso_year, row.week_label) == (
        "2024-12", dt.date(2025, 1, 6), 2, 2025, "2025-W02")


def test_stock_closes_as_it_opens_and_counts_current_statuses(spark, data_dir):
    from caseflow.plans.common import history as build_history

    as_of = "2026-04-01 00:00:00"
    h = build_history(tables(spark, os.path.join(data_dir, "sf0.001")))
    stock = flow.status_stock_monthly(h, as_of, months=12).collect()
    rows = h.select("case_id", "status", "changed_at", "event_id").collect()
    by_status: dict[str, list] = {}
    for r in stock:
        by_status.setdefault(r.status, []).append(r)
    for status, series in by_status.items():
        series.sort(key=lambda r: r.month)
        for before, after in zip(series, series[1:]):
            assert after.opening == before.closing, (status, after.month)
    # brute force: a case counts in a month's closing stock when its last row
    # before the next month starts has that status
    for r in stock:
        year, month = map(int, r.month.split("-"))
        end = dt.datetime(year + month // 12, month % 12 + 1, 1)
        last: dict[str, tuple] = {}
        for e in rows:
            if e.changed_at < end and (e.case_id not in last or (e.changed_at, e.event_id) > last[e.case_id][:2]):
                last[e.case_id] = (e.changed_at, e.event_id, e.status)
        expected = sum(1 for v in last.values() if v[2] == r.status)
        assert r.closing == expected, (r.status, r.month)


def test_stale_counts_equal_a_brute_force_interval_count(spark):
    import random

    rnd = random.Random(17)
    start = dt.datetime(2024, 1, 1)
    as_of = dt.datetime(2024, 3, 1)
    n = 5
    rows = []
    for i in range(400):
        # made-up timeline rows: random times, gaps from minutes to weeks, a few exactly on midnight
        time = start + dt.timedelta(minutes=rnd.randint(0, 55 * 24 * 60))
        if i % 7 == 0:
            time = time.replace(hour=0, minute=0)
        next_at = min(time + dt.timedelta(minutes=rnd.choice([30, 3 * 1440, 6 * 1440, rnd.randint(0, 40 * 1440)])), as_of)
        if i % 11 == 0:
            next_at = (time + dt.timedelta(days=n + 1)).replace(hour=0, minute=0)
        gap = (next_at - time) // dt.timedelta(days=1)
        rows.append((f"c{i % 50}", rnd.choice(["ASSESSING", "MAPPING", "NEW"]), time, next_at, gap))
    timeline = spark.createDataFrame(rows, "case_id string, status string, time timestamp_ntz, next_at timestamp_ntz, gap_days bigint")
    out = activity.stale_cases_per_day(timeline, "2024-01-01", as_of, stale_after_days=n, statuses=("ASSESSING", "MAPPING"))
    got = {(r.day, r.status): r.stale for r in out.collect()}
    assert sum(got.values()) > 0
    day = start.date()
    while day <= as_of.date():
        midnight = dt.datetime.combine(day, dt.time())
        for status in ("ASSESSING", "MAPPING"):
            expected = sum(
                1
                for _, s, t, nx, g in rows
                if s == status and g > n and t + dt.timedelta(days=n) < midnight < nx
            )
            assert got.get((day, status), 0) == expected, (day, status)
        day += dt.timedelta(days=1)
