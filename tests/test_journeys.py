"""Whole-case operators on small histories worked out by hand or by brute force; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from test_examples import T0, events, sequence

from caseflow.operators import handovers, journeys, users
from caseflow.operators.asof import with_values_as_of
from caseflow.operators.changepoints import best_division
from caseflow.operators.history import status_history
from caseflow.plans import collaboration
from caseflow.sources.tables import Tables

DAY = dt.timedelta(days=1)


def test_open_cases_count_until_the_report_date(spark):
    rows = sequence("a", ["NEW", "ASSESSING", "REJECTED", "COMPLETED"], step=DAY)  # closed on day 2, by its first closed row
    rows += sequence("b", ["NEW", "COMPLETED", "ASSESSING"], step=DAY)  # opened again, so still open
    rows += sequence("c", ["NEW", "ASSESSING", "ASSESSING", "ASSESSING", "COMPLETED"], step=DAY)
    rows += sequence("d", ["NEW"], start=T0 + DAY) + sequence("e", ["NEW", "DELETED"])
    curve = journeys.case_closure_curve(status_history(events(spark, rows)), "2024-01-04 00:00:00")
    found = {r.days: (r.at_risk, r.closed, round(r.open_share, 6)) for r in curve.where("segment = 'ALL'").collect()}
    assert found == {2: (4, 1, 0.75), 4: (1, 1, 0.0)}


def test_forecast_of_a_chain_that_can_go_back(spark):
    # from ASSESSING half the steps go on to ASSISTING, half end rejected; ASSISTING goes back once in two
    rows = sequence("a", ["ASSESSING", "ASSISTING", "ASSESSING", "REJECTED"], step=DAY) + sequence("b", ["ASSESSING", "ASSISTING", "COMPLETED"], step=DAY)
    rows += sequence("c", ["ASSESSING", "REJECTED"], step=DAY) + sequence("d", ["MAPPING", "NEW"], step=DAY) + sequence("e", ["CONTACTING"])
    found = {r.status: r for r in journeys.case_outcome_forecast(status_history(events(spark, rows))).collect()}
    assert len(found) == 5 and found["NEW"].open_cases == found["CONTACTING"].open_cases == 1
    assert abs(found["ASSESSING"].p_completed - 1 / 3) < 1e-9 and abs(found["ASSESSING"].p_rejected - 2 / 3) < 1e-9
    assert abs(found["ASSESSING"].expected_days - 2) < 1e-9 and abs(found["ASSISTING"].expected_days - 2) < 1e-9
    assert [tuple(found[s])[2:] for s in ("NEW", "CONTACTING", "MAPPING")] == [(0.0, 0.0, None)] * 3


def best_kept(path: list[str]) -> tuple[int, ...]:
    """Of all choices of steps in the expected order, the longest, and of those the first."""
    order = {s: i for i, s in enumerate(journeys.EXPECTED_ORDER)}
    usable = [i for i, s in enumerate(path) if s in order]
    choices = [c for n in range(len(order) + 1) for c in itertools.combinations(usable, n) if all(order[path[a]] < order[path[b]] for a, b in itertools.pairwise(c))]
    return min(choices, key=lambda c: (-len(c), c))


def test_deviations_equal_trying_every_choice(spark):
    draw = random.Random(4)
    rows, paths = [], {"worked": ["NEW", "MAPPING", "ASSESSING", "MAPPING", "ASSISTING", "COMPLETED"]}
    for n in range(60):
        steps = [*draw.choices([*journeys.EXPECTED_ORDER, "REJECTED"], k=draw.randint(0, 8)), "COMPLETED"]
        paths[f"c{n}"] = [s for s, _ in itertools.groupby(steps)]
        rows += sequence(f"c{n}", steps)
    rows += sequence("worked", paths["worked"])
    found = {r.case_id: tuple(r)[1:] for r in journeys.case_order_deviations(status_history(events(spark, rows))).collect()}
    assert found["worked"] == ("CONTACTING", "MAPPING", 2)
    for case, path in paths.items():
        kept = best_kept(path)
        skipped = [s for s in journeys.EXPECTED_ORDER if s not in {path[i] for i in kept}]
        extra = [s for i, s in enumerate(path) if i not in kept]
        assert found[case] == (", ".join(skipped), ", ".join(extra), len(skipped) + len(extra))


def test_values_as_of_equal_looking_up_each_row(spark):
    draw = random.Random(6)
    log = [(draw.choice("ab"), T0 + draw.randint(0, 100) * DAY, n, draw.choice(["x", None])) for n in range(60)]
    asked = [(draw.choice("abc"), T0 + draw.randint(-5, 110) * DAY, n) for n in range(80)] + [("a", None, 99), (None, T0, 98)]
    rows = spark.createDataFrame(asked, "k string, t timestamp_ntz, n int")
    found = with_values_as_of(rows, F.col("t"), spark.createDataFrame(log, "k string, t timestamp_ntz, id int, v string"), "k", [F.col("id"), F.col("v")], ["t", "id"])
    expected = []
    for k, t, n in asked:
        earlier = sorted((at, id, v or "") for key, at, id, v in log if key == k and t is not None and at <= t)
        expected.append((n, earlier[-1][1] if earlier else None, earlier[-1][2] or None if earlier else None))
    assert sorted(((r.n, r.id, r.v) for r in found.collect())) == sorted(expected)


def all_divisions(n: int, shortest: int):
    """Starts of every way to cut n days into stretches of at least ``shortest`` days."""
    yield [0]
    for cut in range(shortest, n - shortest + 1):
        yield from ([0, *(cut + s for s in rest)] for rest in all_divisions(n - cut, shortest))


def test_division_of_a_series_equals_trying_every_one():
    draw = np.random.default_rng(2)
    series = [draw.integers(-2, 3, 14), np.repeat([0, 4, 0], 5), np.repeat([3], 12), np.array([1, 0] * 7), np.array([5]), np.repeat([1, 9], 3)]
    for change in (s.astype(float) for s in series):
        v = np.mean(np.diff(change) ** 2) / 2 if len(change) > 1 else 0

        def total(starts, change=change, v=v):
            parts = np.split(change, starts[1:])
            return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + len(starts) * 0.5 * np.log(len(change)) * v, 9)

        assert best_division(change, 3, 0.5) == min(all_divisions(len(change), 3), key=lambda s: (total(s), len(s), s))
    assert best_division(np.repeat([0.0, 6.0, 1.0], 40), 28, 3.0) == [0, 40, 80]


def test_handover_scores_equal_a_dense_solution(spark):
    draw = random.Random(9)
    graphs = {"mixed": [(draw.choice("abcdefg"), draw.choice("abcdefgxy"), draw.randint(1, 5)) for _ in range(25)], "pair": [("a", "b", 1), ("b", "a", 1), ("a", "c", 1)], "one way": [("a", "b", 2)]}
    for name, edges in graphs.items():
        weights = defaultdict(int)
        for a, b, n in edges:
            if a != b:
                weights[a, b] += n
        found = {r.user_id: r for r in handovers.owner_handover_rank(spark.createDataFrame([(*k, n) for k, n in weights.items()], "giver string, taker string, handovers long")).collect()}
        names = sorted({u for edge in weights for u in edge})
        moves = np.array([[weights.get((a, b), 0) for a in names] for b in names], float)
        given = moves.sum(axis=0)
        chances = np.where(given > 0, moves / np.maximum(given, 1), 1 / len(names))
        expected = np.linalg.solve(np.eye(len(names)) - 0.85 * chances, np.full(len(names), 0.15 / len(names)))
        assert np.allclose([found[u].score for u in names], expected, rtol=1e-8), name
        assert [found[u].given for u in names] == given.tolist() and [found[u].taken for u in names] == moves.sum(axis=1).tolist()
    assert handovers.owner_handover_rank(spark.createDataFrame([], "giver string, taker string, handovers long")).count() == 0


def test_handovers_follow_each_case(spark):
    rows = [("c", u, T0 + i * DAY) for i, u in enumerate(["a", "a", "b", None, "a", "b"])] + [("d", "a", T0), ("d", "b", T0)]
    taken = spark.createDataFrame([(f"e{i}", *r) for i, r in enumerate(rows)], "event_id string, case_id string, actor_id string, changed_at timestamp_ntz")
    for split in (None, 1):
        assert {tuple(r) for r in handovers.handovers(taken, split).collect()} == {("a", "b", 3), ("b", "a", 1)}


def test_turnover_is_close_to_exact_for_many_users(spark):
    months = ["2024-01-05", "2024-02-05", "2024-03-05", "2024-05-05"]
    active = [range(0, 90_000), range(50_000, 120_000), range(0, 20_000), range(100_000, 150_000)]
    rows = spark.range(0).select(F.lit("").alias("region"), F.lit("").alias("actor_id"), F.lit(None).cast("timestamp_ntz").alias("changed_at"))
    for day, ids in zip(months, active, strict=True):
        part = spark.range(ids.start, ids.stop).select(F.lit("r").alias("region"), F.concat(F.lit("u"), "id").alias("actor_id"), F.lit(day).cast("timestamp_ntz").alias("changed_at"))
        rows = rows.union(part).union(part.limit(100))
    found = {r.month: tuple(r)[2:] for r in users.user_turnover(users.user_summaries(rows)).collect()}
    exact = {
        "2024-01": (90_000, 0, 0), "2024-02": (30_000, 0, 50_000), "2024-03": (0, 20_000, 70_000), "2024-04": (0, 0, 20_000), "2024-05": (30_000, 20_000, 0),
    }
    assert set(found) == set(exact)
    for month, figures in exact.items():
        allowed = 0.03 * (90_000 if month == "2024-01" else 120_000)
        assert all(f >= 0 and abs(f - e) <= allowed for f, e in zip(found[month], figures, strict=True)), month


def test_completing_leftovers_changes_nothing_else(spark, data_dir, tmp_path):
    path, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "collaborations.parquet")
    before = Tables(spark, path)
    leftovers = {r.collaboration_id: r.completed_at for r in collaboration.complete_leftovers(before, out).collect()}
    after = Tables(spark, path, locations={"collaborations": out})
    old = before.collaborations.drop("_source_file", "_source_row")
    new = after.collaborations.drop("_source_file", "_source_row")
    assert leftovers and old.exceptAll(new).count() == 0 and new.count() == old.count() + len(leftovers)
    current = [{r.collaboration_id: r for r in collaboration.current_collaborations(t).collect()} for t in (before, after)]
    for id, row in current[0].items():
        expected = {**row.asDict(), "status": "COMPLETED", "completed_at": leftovers[id]} if id in leftovers else row.asDict()
        assert current[1][id].asDict() == expected
    assert collaboration.complete_leftovers(after, str(tmp_path / "again.parquet")).count() == 0
