"""The way of whole cases through the statuses: how long they take to close, how they
are likely to end, which paths are common, and where they leave the expected order."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.timeutil import days_between, floor_days_between, ts_lit
from caseflow.operators.events import fan_out_scopes
from caseflow.operators.outcomes import CLOSED_STATUSES
from caseflow.operators.stats import exact_median
from caseflow.session import stored

#: The order in which a case is meant to go through the statuses.
EXPECTED_ORDER = vocab.CASE_STATUSES[:6]


def _position() -> Column:
    return F.struct("changed_at", "event_id")


def case_closure_curve(history: DataFrame, as_of, closed: Sequence[str] = CLOSED_STATUSES, deleted: str = vocab.DELETED) -> DataFrame:
    """How long cases stay open, as a survival curve for all cases and per region.

    A case closes with the first row of its last unbroken run of closed rows. Cases
    still open count as at risk for as long as they have been open at ``as_of``, so
    slow cases are not left out. One row per segment and number of whole days at
    which cases closed.
    """
    closes = F.col("status").isin(*closed) & ~F.coalesce(F.col("previous_status").isin(*closed), F.lit(False))
    cases = (
        history.where(F.col("current_status") != deleted)
        .groupBy("case_id")
        .agg(
            F.max_by("region", _position()).alias("region"),
            F.max_by("created_at", _position()).alias("created_at"),
            F.max(F.when(F.col("current_status").isin(*closed) & closes, F.col("changed_at"))).alias("closed_at"),
        )
    )
    days = F.greatest(F.lit(0), floor_days_between(F.col("created_at"), F.coalesce("closed_at", ts_lit(as_of)))).cast("bigint")
    counts = (
        fan_out_scopes(cases)
        .groupBy(F.col("scope").alias("segment"), days.alias("days"))
        .agg(F.count("*").alias("cases"), F.count("closed_at").alias("closed"))
    )
    # one row per segment and day from here on
    from_here = Window.partitionBy("segment").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to_here = Window.partitionBy("segment").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = counts.withColumn("at_risk", F.sum("cases").over(from_here)).where("closed > 0")
    return curve.select("segment", "days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(up_to_here).alias("open_share"))


def _outcomes(shares: dict[str, dict[str, float]], stays: dict[str, float], ends: Sequence[str]) -> dict[str, tuple]:
    """Chance of each end and expected days, per status, from the chances of its next status."""
    reached = {s: {s} for s in {*shares, *ends, *(t for row in shares.values() for t in row)}}
    for _ in reached:
        for status, found in reached.items():
            found.update(*(reached[t] for t in shares.get(status, ())))
    ending = [s for s in shares if s not in ends and reached[s] & set(ends)]
    place = {s: i for i, s in enumerate(ending)}
    inner = np.array([[shares[s].get(t, 0) for t in ending] for s in ending]).reshape(len(ending), len(ending))
    outer = np.array([[shares[s].get(t, 0) for t in ends] for s in ending]).reshape(len(ending), len(ends))
    chances = np.linalg.solve(np.eye(len(ending)) - inner, outer)
    # days are finite where every status ahead leads to an end
    sure = [s for s in ending if all(t in ends or t in place for t in reached[s])]
    at = [place[s] for s in sure]
    days = dict(zip(sure, np.linalg.solve(np.eye(len(sure)) - inner[np.ix_(at, at)], np.array([stays[s] for s in sure])), strict=True))
    return {s: (*(chances[place[s]] if s in place else np.zeros(len(ends))), days.get(s)) for s in reached}


def case_outcome_forecast(
    history: DataFrame, statuses: Sequence[str] = vocab.CASE_STATUSES[:5], ends: Sequence[str] = CLOSED_STATUSES, deleted: str = vocab.DELETED
) -> DataFrame:
    """How cases in each open status are likely to end, and the days that takes.

    Steps between statuses are counted over the whole log and read as an absorbing
    Markov chain: each next status has its share of all steps from the present one, and
    a stay lasts the mean of their times. Spark counts the steps; what is left is one
    equation per status. Days are null if a case might never end.
    """
    kept = history.where(F.col("current_status") != deleted)
    steps = (
        kept.where(F.col("previous_status").isNotNull() & ~F.col("previous_status").isin(*ends))
        .groupBy("previous_status", "status")
        .agg(F.count("*").alias("steps"), F.avg(days_between("previous_changed_at", "changed_at")).alias("days"))
        .collect()
    )
    total = {row.previous_status: 0 for row in steps}
    for row in steps:
        total[row.previous_status] += row.steps
    shares: dict[str, dict[str, float]] = {s: {} for s in total}
    stays = dict.fromkeys(total, 0.0)
    for row in steps:
        shares[row.previous_status][row.status] = row.steps / total[row.previous_status]
        stays[row.previous_status] += row.days * row.steps / total[row.previous_status]
    found = _outcomes(shares, stays, ends)
    rows = [(i, s, *(None if x is None else float(x) for x in found.get(s, (*[0.0] * len(ends), None)))) for i, s in enumerate(statuses)]
    chances = [f"p_{end.lower()}" for end in ends]
    forecast = history.sparkSession.createDataFrame(rows, ", ".join(["place int", "status string", *(f"{c} double" for c in chances), "expected_days double"]))
    open_cases = kept.where(F.col("current_status").isin(*statuses)).groupBy(F.col("current_status").alias("status")).agg(F.count_distinct("case_id").alias("open_cases"))
    return forecast.join(open_cases, "status", "left").select("status", F.coalesce("open_cases", F.lit(0)).alias("open_cases"), *chances, "expected_days")


def case_paths(history: DataFrame) -> DataFrame:
    """Per case: ``path``, its statuses in order with direct repeats written once, and its first and last step's time."""
    steps = history.where(~F.col("status").eqNullSafe(F.col("previous_status")))
    rows = steps.groupBy("case_id").agg(
        F.array_sort(F.collect_list(F.struct("changed_at", "event_id", "status"))).alias("steps"),
        F.min("changed_at").alias("started_at"), F.max("changed_at").alias("last_step_at"),
    )
    return rows.select("case_id", F.col("steps.status").alias("path"), "started_at", "last_step_at")


def common_case_paths(history: DataFrame, k: int = 20, closed: Sequence[str] = CLOSED_STATUSES) -> DataFrame:
    """The ``k`` most common whole paths of closed cases, with their share and median duration.

    Counts are exact: paths are counted in part before they are shuffled. Ties go to the
    path first in code point order.
    """
    paths = case_paths(history.where(F.col("current_status").isin(*closed)))
    paths = stored(paths.select(F.array_join("path", " > ").alias("path"), days_between("started_at", "last_step_at").alias("days")), "case_paths")
    top = paths.groupBy("path").agg(F.count("*").alias("cases")).orderBy(F.desc("cases"), "path").limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("cases"), "path")).cast("bigint"))
    medians = exact_median(paths.join(top.select("path"), "path", "left_semi"), "days", ["path"])
    share = F.col("cases") / paths.select(F.count("*")).scalar()
    return top.join(medians, "path").select("rank", "path", "cases", share.alias("share"), F.col("median").alias("median_days"))


def case_order_deviations(history: DataFrame, expected: Sequence[str] = EXPECTED_ORDER, status: str = vocab.COMPLETED) -> DataFrame:
    """Steps that completed cases skipped, repeated or took out of order.

    As many steps as possible are kept that stand in the expected order, each status at
    most once; of equal choices the one whose kept steps come first. While going along
    the path, the best choice that ends in each expected status is all that is needed.
    """
    paths = case_paths(history.where(F.col("current_status") == status))
    order = F.array(*map(F.lit, expected))
    nothing = F.struct(F.lit(0).alias("missing"), F.array().cast("array<int>").alias("kept"))

    def go_on(best: Column, step: Column) -> Column:
        before = F.array_min(F.concat(F.array(nothing), F.slice(best, 1, F.greatest(step["place"] - 1, F.lit(0)))))
        longer = F.struct((before["missing"] - 1).alias("missing"), F.concat(before["kept"], F.array(step["at"])).alias("kept"))
        return F.transform(best, lambda b, i: F.when(i + 1 == step["place"], F.least(b, longer)).otherwise(b))

    steps = F.transform("path", lambda s, i: F.struct(i.alias("at"), F.array_position(order, s).cast("int").alias("place")))
    kept = F.aggregate(steps, F.array_repeat(nothing, len(expected)), go_on, lambda best: F.array_min(best)["kept"])
    found = paths.select("case_id", "path", kept.alias("kept"))
    in_order = F.transform("kept", lambda i: F.get("path", i))
    found = found.select("case_id", F.array_except(order, in_order).alias("skipped"), F.filter("path", lambda s, i: ~F.array_contains("kept", i)).alias("extra"))
    return found.select(
        "case_id", F.array_join("skipped", ", ").alias("skipped"), F.array_join("extra", ", ").alias("extra"),
        (F.size("skipped") + F.size("extra")).cast("bigint").alias("deviations"),
    )
