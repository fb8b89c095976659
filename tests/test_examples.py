"""Boundary cases worked out by hand, on small rows built by each test.

All identifiers, codes and timestamps below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caseflow.functions.durations import add_durations
from caseflow.functions.timeutil import floor_days_between
from caseflow.operators import activity, collaborations, deliveries, dwell, flow, geography, history, periods, reasons
from caseflow.operators.events import size_band
from caseflow.sources.changelog import latest_before, latest_version
from caseflow.sources.schemas import CASE_EVENTS, DELIVERIES

T0 = dt.datetime(2024, 1, 1)


def events(spark, rows):
    """Case events from (case_id, status, kind, changed_at) tuples; other columns null."""
    full = []
    for i, (case_id, status, kind, changed_at) in enumerate(rows):
        full.append(
            Row(
                **{f.name: None for f in CASE_EVENTS.fields}
                | {
                    "event_id": f"e{i:04d}",
                    "case_id": case_id,
                    "org_id": "900000001",
                    "status": status,
                    "event_kind": kind,
                    "changed_at": changed_at,
                    "created_at": T0,
                    "ingested_at": changed_at,
                    "region": "r",
                }
            )
        )
    schema = StructType(CASE_EVENTS.fields + [StructField("region", StringType(), True)])
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in full], schema)


def sequence(case_id, steps, start=T0, step=dt.timedelta(hours=1)):
    """(case, status, kind, time) rows; a step 'UNDO>X' is an undo leaving status X."""
    rows = []
    for i, s in enumerate(steps):
        kind, status = ("UNDO", s.split(">")[1]) if s.startswith("UNDO>") else ("STATUS_CHANGE", s)
        rows.append((case_id, status, kind, start + i * step))
    return rows


def statuses(df, case_id):
    return [r.status for r in df.where(F.col("case_id") == case_id).orderBy("changed_at", "event_id").collect()]


def test_undo_cancels_like_a_stack(spark):
    ev = events(spark, sequence("c1", ["NEW", "ASSESSING", "CONTACTING", "MAPPING", "UNDO>CONTACTING",
                                       "UNDO>ASSESSING", "REJECTED"]))
    h = history.status_history(ev)
    assert statuses(h, "c1") == ["NEW", "ASSESSING", "REJECTED"]
    assert flow.status_transitions(h).count() == 2


def test_noop_undo_dropped_and_counted(spark):
    ev = events(spark, sequence("c1", ["NEW", "ASSESSING", "UNDO>ASSESSING"]))
    assert statuses(history.status_history(ev), "c1") == ["NEW", "ASSESSING"]
    check = history.undo_anomaly_check(ev).collect()[0]
    assert (check.noop_undos, check.passed) == (1, True)


def test_surplus_undo_stays_inside_its_case(spark):
    rows = sequence("a", ["NEW", "ASSESSING"]) + sequence("b", ["UNDO>NEW", "ASSESSING"], start=T0 + dt.timedelta(days=1))
    h = history.status_history(events(spark, rows))
    assert statuses(h, "a") == ["NEW", "ASSESSING"]
    assert statuses(h, "b") == ["ASSESSING"]


def stack(steps):
    """Plain stack over the steps left after dropping no-op undos; returns surviving indexes."""
    kept, prev = [], None
    for i, s in enumerate(steps):
        status = s.split(">")[1] if s.startswith("UNDO>") else s
        if not (s.startswith("UNDO>") and status == prev):
            kept.append(i)
        prev = status
    st = []
    for i in kept:
        if steps[i].startswith("UNDO>"):
            if st:
                st.pop()
        else:
            st.append(i)
    return st


def test_undo_cancellation_equals_brute_force_stack(spark):
    import random

    rnd = random.Random(7)
    alphabet = ["NEW", "ASSESSING", "CONTACTING", "UNDO>NEW", "UNDO>ASSESSING", "UNDO>CONTACTING"]
    cases = {f"k{n:03d}": [rnd.choice(alphabet) for _ in range(rnd.randint(1, 12))] for n in range(300)}
    rows = []
    for case_id, steps in cases.items():
        rows += sequence(case_id, steps)
    h = history.status_history(events(spark, rows)).select("case_id", "changed_at").collect()
    got: dict[str, list[int]] = {}
    for r in h:
        got.setdefault(r.case_id, []).append(int((r.changed_at - T0).total_seconds() // 3600))
    for case_id, steps in cases.items():
        assert sorted(got.get(case_id, [])) == stack(steps), (case_id, steps)


def test_stock_opening_and_closing(spark):
    rows = [("c1", "ASSESSING", "STATUS_CHANGE", dt.datetime(2024, 1, 10)),
            ("c1", "CONTACTING", "STATUS_CHANGE", dt.datetime(2024, 3, 5))]
    h = history.status_history(events(spark, rows))
    out = flow.status_stock_monthly(h, "2024-04-15 00:00:00").where(F.col("status") == "ASSESSING").orderBy("month")
    got = [(r.month, r.opening, r.closing) for r in out.collect()]
    assert got == [("2024-01", 0, 1), ("2024-02", 1, 1), ("2024-03", 1, 0), ("2024-04", 0, 0)]


def test_dwell_buckets(spark):
    gaps = [59, 60, 600, 86_400, 864_000, 31_536_000]
    rows = []
    for i, g in enumerate(gaps):
        rows += [(f"c{i}", "NEW", "CREATE", T0), (f"c{i}", "ASSESSING", "STATUS_CHANGE", T0 + dt.timedelta(seconds=g))]
    b = dwell.dwell_time_buckets(history.status_history(events(spark, rows)))
    got = [r.bucket for r in b.where(F.col("bucket").isNotNull()).orderBy("dwell_seconds").collect()]
    assert got == [0, 1, 2, 5, 6, 9]


@pytest.mark.parametrize(
    "next_at, expected",
    [(dt.datetime(2024, 1, 6), [dt.date(2024, 1, 4), dt.date(2024, 1, 5)]), (dt.datetime(2024, 1, 4, 6), [])],
)
def test_stale_days(spark, next_at, expected):
    timeline = spark.createDataFrame(
        [("c1", "ASSESSING", dt.datetime(2024, 1, 1, 12), next_at)], "case_id string, status string, time timestamp_ntz, next_at timestamp_ntz"
    ).withColumn("gap_days", floor_days_between("time", "next_at"))
    out = activity.stale_cases_per_day(timeline, "2023-12-30", "2024-01-10 00:00:00", stale_after_days=2)
    days = [r.day for r in out.where((F.col("status") == "ASSESSING") & (F.col("stale") > 0)).orderBy("day").collect()]
    assert days == expected


def test_weeks_end_on_monday(spark):
    collab = spark.createDataFrame(
        [(1, dt.datetime(2024, 12, 24)), (2, dt.datetime(2024, 12, 30, 23)), (3, dt.datetime(2025, 1, 7))],
        "collaboration_id long, created_at timestamp_ntz",
    )
    got = [(r.week_end, r.iso_year, r.iso_week, r.created)
           for r in collaborations.collaborations_weekly(collab).orderBy("week_end").collect()]
    assert got == [(dt.date(2024, 12, 30), 2025, 1, 2), (dt.date(2025, 1, 6), 2025, 2, 0), (dt.date(2025, 1, 13), 2025, 3, 1)]


def test_milestone_bins_and_summary(spark):
    d = spark.createDataFrame(
        [("completion", "ALL", float(h)) for h in (0, 24, 25, 20_000)], "milestone string, segment string, hours double"
    )
    hist_rows = collaborations.time_to_event_histogram(d, segments=("ALL",)).where(F.col("milestone") == "completion")
    counts = {r.bin: r.n for r in hist_rows.collect() if r.n}
    assert counts == {0: 1, 1: 1}
    s = collaborations.time_to_event_summary(d).collect()[0]
    assert s.n == 4
    assert s.mean_days * 24 == pytest.approx(5012.25)
    assert s.median_days * 24 == pytest.approx(24.5)
    assert (s.mean_bin, s.median_bin) == (14, 1)


def test_first_survey_must_follow_creation(spark):
    collab = spark.createDataFrame(
        [(1, dt.datetime(2024, 2, 1), "STATE"), (2, dt.datetime(2024, 2, 1), "STATE")],
        "collaboration_id long, created_at timestamp_ntz, sector string",
    )
    surveys = spark.createDataFrame(
        [
            (1, "EVALUATION", "CLOSED", dt.datetime(2024, 1, 20), dt.datetime(2024, 1, 20)),
            (1, "EVALUATION", "CLOSED", dt.datetime(2024, 2, 10), dt.datetime(2024, 2, 10)),
            (2, "EVALUATION", "CLOSED", None, dt.datetime(2024, 2, 5)),
        ],
        "collaboration_id long, survey_type string, status string, completed_at timestamp_ntz, changed_at timestamp_ntz",
    )
    got = [(r.collaboration_id, r.first_at) for r in collaborations.first_completed_survey(collab, surveys).collect()]
    assert got == [(2, dt.datetime(2024, 2, 5))]


def test_rejection_causes_and_shares(spark):
    rows = [("a", "REJECTED", "STATUS_CHANGE", T0), ("b", "REJECTED", "STATUS_CHANGE", T0)]
    h = history.status_history(events(spark, rows)).withColumn(
        "rejection_reasons", F.when(F.col("case_id") == "a", "[NO_DIALOGUE, DECLINED]").otherwise("[DECLINED]")
    )
    causes = spark.createDataFrame(
        [("NO_DIALOGUE", "AGENCY"), ("TOO_FEW_LOST_DAYS", "AGENCY"), ("DECLINED", "ORGANISATION"),
         ("NO_RESPONSE", "ORGANISATION")], "reason string, cause string")
    ex = reasons.rejection_reasons_exploded(h)
    mentions = {r.cause: r.mentions for r in reasons.rejection_main_causes(ex, causes).collect()}
    assert mentions == {"AGENCY": 1, "ORGANISATION": 2}
    shares = {r.reason: r.share_pct for r in reasons.rejection_reason_shares(ex, causes).collect()}
    assert shares == {"DECLINED": 100.0, "NO_DIALOGUE": 50.0}


def test_reason_lists_with_odd_text(spark):
    rows = [(c, "REJECTED", "STATUS_CHANGE", T0) for c in ("n", "e", "t")]
    h = history.status_history(events(spark, rows)).withColumn(
        "rejection_reasons",
        F.when(F.col("case_id") == "n", F.lit(None)).when(F.col("case_id") == "e", "[]").otherwise("[ DECLINED\t,NO_NEED_NOW]"),
    )
    got = sorted((r.case_id, r.item, r.reason, r.label) for r in reasons.rejection_reasons_exploded(h).collect())
    assert got == [("e", 1, "", ""), ("n", 1, None, None), ("t", 1, "DECLINED", "Declined"), ("t", 2, "NO_NEED_NOW", "No need now")]


def test_region_of_split_county_has_no_fallback(spark):
    counties = spark.createDataFrame([("11", "County Eleven", None)], "county_code string, county_name string, region string")
    overrides = spark.createDataFrame(
        [("1112", "11", "A"), ("1103", "11", "R")], "municipality_code string, county_code string, region string"
    )
    rows = spark.createDataFrame([("11", m) for m in ("1112", "1103", "1199")], "county_code string, municipality_code string")
    got = {r.municipality_code: r.region for r in geography.with_region(rows, counties, overrides).collect()}
    assert got == {"1112": "a", "1103": "r", "1199": "unknown"}


def test_old_municipality_codes_are_translated(spark):
    munis = spark.createDataFrame(
        [("3101", "31", "C", "R", "Town", "3001")],
        "municipality_code string, county_code string, county_name string, region string, municipality_name string, previous_code string",
    )
    rows = spark.createDataFrame([(c,) for c in ("3001", "3101", "9999")], "municipality_code string")
    got = sorted(r.municipality_code for r in geography.remap_municipality_codes(rows, munis).collect())
    assert got == ["3101", "3101", "9999"]


def test_size_bands_and_classes(spark):
    df = spark.createDataFrame([(20,), (100,), (None,), (-1,), (0,)], "headcount long")
    got = [(r.headcount, r.band, r.cls) for r in df.select(
        "headcount", size_band().alias("band"), collaborations.size_class().alias("cls")).collect()]
    assert got == [(20, "20-49", "small"), (100, "100+", "medium"), (None, "unknown", None), (-1, None, "small"), (0, "0", "small")]


def test_funnel_always_has_every_cell(spark):
    collab = spark.createDataFrame([(1, "ACTIVE")], "collaboration_id long, status string")
    surveys = spark.createDataFrame(
        [(1, "EVALUATION", "CLOSED", "ACTIVE")], "collaboration_id long, survey_type string, status string, collaboration_status string"
    )
    items = spark.createDataFrame([], "collaboration_id long, collaboration_status string")
    out = {(r.status, r.stage): (r.value, r.share) for r in collaborations.collaboration_funnel(collab, surveys, items).collect()}
    assert len(out) == 12
    assert [out[("ACTIVE", s)] for s in ("total", "assessment", "plan", "evaluation")] == [(1, 1.0), (0, 0.0), (0, 0.0), (1, 1.0)]
    assert out[("COMPLETED", "total")] == (0, None)


def delivery_rows(spark, rows):
    base = {f.name: None for f in DELIVERIES.fields}
    data = [tuple((base | r)[f.name] for f in DELIVERIES.fields) for r in rows]
    return spark.createDataFrame(data, DELIVERIES)


def test_system_deletions_delete_nothing(spark):
    t = dt.datetime(2024, 5, 1)
    common = {"case_id": "c1", "service_id": 1, "service_name": "S", "module_id": 1, "created_at": t, "actor_role": "ADVISER"}
    rows = [
        common | {"delivery_id": "d1", "status": "DELIVERED", "changed_at": t, "actor_id": "u1"},
        common | {"delivery_id": "d1", "status": "DELETED", "changed_at": t + dt.timedelta(days=1), "actor_id": "u1"},
        common | {"delivery_id": "d2", "status": "DELIVERED", "changed_at": t, "actor_id": "u1"},
        common | {"delivery_id": "d2", "status": "DELETED", "changed_at": t + dt.timedelta(days=1), "actor_id": "SYSTEM"},
    ]
    got = [(r.delivery_id, r.status) for r in deliveries.deliveries_clean(delivery_rows(spark, rows)).collect()]
    assert got == [("d2", "DELIVERED")]


def test_deadlines_parse_only_valid_iso_dates(spark):
    rows = [{"delivery_id": str(i), "deadline": d, "actor_id": "u", "status": "IN_PROGRESS"}
            for i, d in enumerate(["2025-02-28", "2025-02-30", "", "2025.11.30", None, "2025-2-3"])]
    got = [r.deadline for r in deliveries.deliveries_clean(delivery_rows(spark, rows)).orderBy("delivery_id").collect()]
    assert got == [dt.date(2025, 2, 28), None, None, None, None, None]


@pytest.mark.parametrize("max_hours, expected", [(24, 1), (None, 3)])
def test_backfilled_within_a_day(spark, max_hours, expected):
    t = dt.datetime(2024, 5, 1)
    rows = [{"delivery_id": str(h), "status": "DELIVERED", "created_at": t, "completed_at": t + dt.timedelta(hours=h)}
            for h in (23, 24, 48)]
    assert periods.backfilled_deliveries(delivery_rows(spark, rows), max_hours=max_hours).count() == expected


def test_month_periods_are_half_open(spark):
    rows = [("c1", "COMPLETED", "STATUS_CHANGE", t) for t in
            (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 31, 10))]
    h = history.status_history(events(spark, rows))
    got = {r.period_start: r.completed_entries for r in periods.period_history(h, "2024-01-20", "month", 2).collect()}
    assert got == {dt.date(2023, 12, 1): 0, dt.date(2024, 1, 1): 3}


def test_readable_durations(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(t, t + dt.timedelta(days=2, hours=3, seconds=5)), (t, t), (t, t + dt.timedelta(minutes=1, microseconds=5)),
         (t + dt.timedelta(hours=1), t)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [(r.text, r.days_floor) for r in add_durations(df, "a", "b").collect()]
    assert got == [("2d 3h 0m 5s", 2), ("0s", 0), ("1m 0s", 0), ("-1h 0m 0s", -1)]


def test_cutoff_runs_before_version_choice(spark):
    rows = [("k", "A", dt.datetime(2024, 1, 1)), ("k", "B", dt.datetime(2024, 1, 3))]
    df = spark.createDataFrame(rows, "event_id string, status string, ingested_at timestamp_ntz")
    assert [r.status for r in latest_version(df, ["event_id"]).collect()] == ["B"]
    assert [r.status for r in latest_before(df, ["event_id"], "2024-01-03 00:00:00").collect()] == ["A"]


def test_idle_histogram_bins(spark):
    df = spark.createDataFrame([(d,) for d in (0, 5, 19, 40)], "idle_days long")
    got = [(r.bin, r.bin_start, r.bin_end, r.cases) for r in activity.idle_days_histogram(df).orderBy("bin").collect()]
    # width = ceil(41 / 20) = 3; bins 0..13
    assert got[0] == (0, 0, 2, 1) and got[-1] == (13, 39, 41, 1)
    assert len(got) == 14 and sum(g[3] for g in got) == 4


def test_live_rows_after_latest_version(spark):
    rows = [("k", "ACTIVE", dt.datetime(2024, 1, 1)), ("k", "DELETED", dt.datetime(2024, 1, 2)),
            ("j", None, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "collaboration_id string, status string, ingested_at timestamp_ntz")
    from caseflow.operators.filters import filter_live_rows, filter_segment

    live = filter_live_rows(latest_version(df, ["collaboration_id"]))
    assert [r.collaboration_id for r in live.collect()] == ["j"]
    assert filter_segment(df, "status", None).count() == 3
    assert filter_segment(df, "status", "ACTIVE").count() == 1


def test_normalized_timestamps_and_period_bounds(spark):
    from caseflow.functions.calendar import add_period_bounds
    from caseflow.functions.timeutil import normalize_timestamps

    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 0), "2024-02-30")], "t timestamp, d string")
    out = normalize_timestamps(df, date_columns=("d",))
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["timestamp_ntz", "date"]
    row = add_period_bounds(out, "t", "month").collect()[0]
    assert (row.d, row.period_start, row.period_end) == (None, dt.date(2024, 2, 1), dt.date(2024, 3, 1))
    week = add_period_bounds(out, "t", "week").collect()[0]
    assert (week.period_start, week.period_end) == (dt.date(2024, 2, 26), dt.date(2024, 3, 4))
