"""Cases split into ordered chunks give the same history as whole cases.

A tiny hot-case threshold forces every case through the chunked path, so
chunk borders fall between undos and the events they cancel. All identifiers
and timestamps are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from caseflow.operators import history
from test_examples import T0, events, stack

ALPHABET = ["NEW", "ASSESSING", "CONTACTING", "UNDO>NEW", "UNDO>ASSESSING", "UNDO>CONTACTING"]


def random_rows(seed: int, cases: int, max_steps: int):
    """Random step sequences with uneven gaps, including events at the same time."""
    rnd = random.Random(seed)
    rows, steps_of = [], {}
    for n in range(cases):
        steps = [rnd.choice(ALPHABET) for _ in range(rnd.randint(1, max_steps))]
        steps_of[f"k{n:03d}"] = steps
        t = T0
        for s in steps:
            kind, status = ("UNDO", s.split(">")[1]) if s.startswith("UNDO>") else ("STATUS_CHANGE", s)
            rows.append((f"k{n:03d}", status, kind, t))
            t = t + dt.timedelta(minutes=rnd.choice([0, 1, 5, 60, 600]))
    return rows, steps_of


def as_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_chunked_history_equals_whole_cases(spark):
    rows, _ = random_rows(11, 80, 40)
    ev = events(spark, rows)
    whole = history.status_history(ev, hot_case_rows=None)
    split = history.status_history(ev, hot_case_rows=3, chunk_rows=2)
    assert split.columns == whole.columns
    assert as_sorted(split) == as_sorted(whole)


def test_chunks_are_formed_and_ordered(spark):
    rows, _ = random_rows(5, 10, 30)
    ordinary, hot = history.split_hot_cases(events(spark, rows), (), 3, 2)
    assert ordinary.count() + hot.count() == len(rows)
    per_case = hot.groupBy("case_id").agg(F.countDistinct("_chunk").alias("chunks"))
    assert per_case.agg(F.max("chunks")).first()[0] > 3
    # chunk numbers grow with time inside a case
    spans = hot.groupBy("case_id", "_chunk").agg(F.min("changed_at").alias("lo"), F.max("changed_at").alias("hi"))
    w = Window.partitionBy("case_id").orderBy("_chunk")
    overlaps = spans.withColumn("prev_hi", F.lag("hi").over(w)).where(F.col("prev_hi") >= F.col("lo"))
    assert overlaps.count() == 0


def test_chunked_history_matches_a_plain_stack(spark):
    rows, steps_of = random_rows(23, 120, 25)
    # one step per hour keeps the brute-force stack's order unambiguous
    rows = []
    for case_id, steps in steps_of.items():
        for i, s in enumerate(steps):
            kind, status = ("UNDO", s.split(">")[1]) if s.startswith("UNDO>") else ("STATUS_CHANGE", s)
            rows.append((case_id, status, kind, T0 + dt.timedelta(hours=i)))
    h = history.status_history(events(spark, rows), hot_case_rows=2, chunk_rows=3)
    got: dict[str, list[int]] = {}
    for r in h.select("case_id", "changed_at").collect():
        got.setdefault(r.case_id, []).append(int((r.changed_at - T0).total_seconds() // 3600))
    for case_id, steps in steps_of.items():
        assert sorted(got.get(case_id, [])) == stack(steps), (case_id, steps)


def test_noop_undo_counts_agree(spark):
    rows, _ = random_rows(2, 40, 30)
    ev = events(spark, rows)
    whole = history.undo_anomaly_check(ev, hot_case_rows=None).first()
    split = history.undo_anomaly_check(ev, hot_case_rows=3, chunk_rows=2).first()
    assert whole.noop_undos == split.noop_undos > 0


def test_drop_cases_where_keeps_column_order(spark):
    rows, _ = random_rows(4, 20, 10)
    h = history.status_history(events(spark, rows))
    dropped = history.drop_cases_where(h, F.col("status") == "CONTACTING")
    assert dropped.columns == h.columns
    hit = {r.case_id for r in h.where(F.col("status") == "CONTACTING").select("case_id").distinct().collect()}
    kept = {r.case_id for r in dropped.select("case_id").distinct().collect()}
    assert not (hit & kept)
    assert kept | hit == {r.case_id for r in h.select("case_id").distinct().collect()}


def test_chunked_timeline_equals_whole_cases(spark):
    from caseflow.operators import activity

    rows, _ = random_rows(8, 30, 30)
    h = history.status_history(events(spark, rows), hot_case_rows=None)
    own = events(spark, [(c, s, "TAKE_OWNERSHIP", t) for c, s, _, t in rows[::3]])
    dl = spark.createDataFrame(
        [(c, f"d{i:04d}", t) for i, (c, _, _, t) in enumerate(rows[::4])],
        "case_id string, delivery_id string, changed_at timestamp_ntz",
    )
    as_of = "2024-03-01 00:00:00"
    whole = activity.activity_timeline(h, own, dl, as_of, hot_case_rows=None)
    split = activity.activity_timeline(h, own, dl, as_of, hot_case_rows=4, chunk_rows=3)
    assert split.columns == whole.columns
    assert as_sorted(split) == as_sorted(whole)


def test_chunk_width_of_a_decades_long_case(spark):
    # made-up case whose events span thirty years
    rows = [("old", s, "STATUS_CHANGE", T0 - dt.timedelta(days=365 * 30) + i * dt.timedelta(days=900))
            for i, s in enumerate(["NEW", "ASSESSING", "CONTACTING", "MAPPING", "ASSISTING"] * 3)]
    ev = events(spark, rows)
    whole = history.status_history(ev, hot_case_rows=None)
    split = history.status_history(ev, hot_case_rows=3, chunk_rows=500_000)
    assert as_sorted(split) == as_sorted(whole)
    _, hot = history.split_hot_cases(ev, (), 3, 2)
    assert hot.select("_chunk").distinct().count() > 1


def test_chunked_history_on_odd_tables(spark, data_dir):
    import os

    from caseflow.operators.events import fan_out_scopes, status_events
    from caseflow.plans.common import enriched_events, tables

    status = status_events(enriched_events(tables(spark, os.path.join(data_dir, "odd"))))
    for by, frame in (((), status), (("scope",), fan_out_scopes(status))):
        whole = history.status_history(frame, by=list(by), hot_case_rows=None)
        split = history.status_history(frame, by=list(by), hot_case_rows=2, chunk_rows=2)
        assert split.count() > 0
        assert as_sorted(split) == as_sorted(whole), by
