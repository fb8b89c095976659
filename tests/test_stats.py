"""Exact medians without gathering groups, and the approximate queries' error bounds."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.operators import stats
from caseflow.plans import cases


def test_exact_median_matches_numpy(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(6):
        n = [1, 2, 7, 10, 501, 2000][g]
        rows += [(g, rnd.choice([rnd.random() * 100, float(rnd.randint(0, 5))])) for _ in range(n)]
    rows += [(9, None), (6, None), (6, 4.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r.median for r in stats.exact_median(df, "x", ["g"]).collect()}
    for g in set(r[0] for r in rows):
        vals = [x for k, x in rows if k == g and x is not None]
        if not vals:
            assert g not in got
        else:
            assert math.isclose(got[g], float(np.median(vals)), rel_tol=1e-12, abs_tol=1e-12)


def test_exact_median_with_heavy_ties(spark):
    rnd = random.Random(5)
    rows = []
    for g, n in enumerate([2, 4, 999, 4000, 4001]):
        # mostly a handful of whole numbers, so the middle sits inside long runs of equal values
        rows += [(g, float(rnd.choice([1, 2, 2, 3, 3, 3, 7]))) for _ in range(n)]
    rows += [(5, 1.0), (5, 2.0), (5, 2.0), (5, 9.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: (r.n, r.median) for r in stats.mean_median_count(df, "x", ["g"]).collect()}
    for g in set(r[0] for r in rows):
        vals = [x for k, x in rows if k == g]
        assert got[g] == (len(vals), float(np.median(vals)))


@pytest.mark.parametrize("accuracy", [4, 10, 50])
def test_exact_median_with_wide_candidate_sets(spark, accuracy):
    rnd = random.Random(accuracy)
    rows = []
    for g, n in enumerate([1, 2, 3, 10, 999, 3000]):
        rows += [(g, rnd.choice([rnd.gauss(10, 5), float(rnd.randint(0, 20)), rnd.expovariate(0.1)])) for _ in range(n)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: (r.n, r.median) for r in stats.mean_median_count(df, "x", ["g"], accuracy=accuracy).collect()}
    for g in set(r[0] for r in rows):
        vals = [x for k, x in rows if k == g]
        assert got[g][0] == len(vals)
        assert math.isclose(got[g][1], float(np.median(vals)), rel_tol=1e-12, abs_tol=1e-12), g


def test_exact_median_without_groups(spark):
    df = spark.createDataFrame([(float(x),) for x in (5, 1, 3, 2)], "x double")
    assert stats.exact_median(df, "x", []).collect()[0].median == 2.5


def test_approximate_distinct_users_within_five_percent(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    exact = {r.month: r.users for r in cases.monthly_active_users(spark, path).collect()}
    approx = {r.month: r.users_estimate for r in cases.monthly_active_users_approx(spark, path).collect()}
    assert set(exact) == set(approx)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_approximate_quantiles_rank_error(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    approx = {r.month: r for r in cases.dwell_time_quantiles_approx(spark, path).collect()}
    values = (
        cases.dwell_time_buckets(spark, path)
        .join(cases.status_history(spark, path).select("event_id", "changed_at"), "event_id")
        .where(F.col("dwell_seconds").isNotNull())
        .select(F.date_format("changed_at", "yyyy-MM").alias("month"), (F.col("dwell_seconds") / 86400.0).alias("d"))
        .collect()
    )
    by_month: dict[str, list[float]] = {}
    for r in values:
        by_month.setdefault(r.month, []).append(r.d)
    assert set(by_month) == set(approx)
    for m, vals in by_month.items():
        vals.sort()
        n = len(vals)
        tol = max(1, math.ceil(0.01 * n))
        for q, name in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            target = math.ceil(q * n)
            v = getattr(approx[m], name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol, (m, name)
