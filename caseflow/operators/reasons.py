"""Rejection reasons: the reasons on each case's last rejection, their causes and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.labels import readable, strip_whitespace
from caseflow.operators.history import latest_row_per_case


def reason_list_items(text_col: str = "rejection_reasons"):
    """The pieces of a bracketed, comma-separated list like ``[A, B]`` (not JSON)."""
    inner = F.regexp_replace(F.regexp_replace(F.col(text_col), r"^\[", ""), r"\]$", "")
    return F.split(inner, ",")


def rejection_reasons_exploded(
    history: DataFrame,
    by: Sequence[str] = (),
    rejected: str = vocab.REJECTED,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per reason on each case's last rejected row, even if the case moved on.

    A null list gives one null reason; ``[]`` gives one empty reason. ``keep``
    names extra columns of that row to carry along (such as its previous
    status or closing time).
    """
    keys = list(by)
    last = latest_row_per_case(history.where(F.col("status") == F.lit(rejected)), keys)
    exploded = last.select(
        *keys, "case_id", "event_id", *keep, F.posexplode_outer(reason_list_items()).alias("_pos", "_piece")
    )
    return exploded.select(
        *keys,
        "case_id",
        "event_id",
        *keep,
        F.coalesce(F.col("_pos") + 1, F.lit(1)).cast("int").alias("item"),
        strip_whitespace(F.col("_piece")).alias("reason"),
    ).withColumn("label", readable(F.col("reason")))


def _with_group_total(df: DataFrame, totals: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Attach a per-group total: a join on the keys, or a scalar subquery without keys."""
    if by:
        return df.join(totals, list(by), "inner")
    return df.withColumn(name, totals.select(name).scalar())


def rejection_main_causes(exploded: DataFrame, reason_causes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mentions per main cause and each cause's share of all mapped mentions."""
    keys = list(by)
    causes = reason_causes.select("reason", "cause")
    mapped = exploded.join(causes, "reason", "inner")
    counts = mapped.groupBy(*keys, "cause").agg(F.count(F.lit(1)).alias("mentions"))
    # Small aggregate: one row per cause and key group.
    total = F.sum("mentions").over(Window.partitionBy(*keys))
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("mentions") / total).select(
        *keys, "cause", "mentions", "share_pct"
    )


def rejection_reason_shares(exploded: DataFrame, reason_causes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per current reason: distinct cases giving it, as a percentage of distinct
    cases giving any current reason (shares may sum above 100)."""
    keys = list(by)
    current = exploded.join(reason_causes.select("reason"), "reason", "left_semi")
    per_reason = current.groupBy(*keys, "reason").agg(F.count_distinct("case_id").alias("cases"))
    denominators = current.groupBy(*keys).agg(F.count_distinct("case_id").alias("_denominator"))
    out = _with_group_total(per_reason, denominators, keys, "_denominator")
    return out.select(
        *keys,
        "reason",
        readable(F.col("reason")).alias("label"),
        "cases",
        (F.lit(100.0) * F.col("cases") / F.col("_denominator")).alias("share_pct"),
    )


def rank_rejection_reasons(exploded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reasons by distinct cases, most first, ties by reason; the empty reason included."""
    keys = list(by)
    counts = exploded.where(F.col("reason").isNotNull()).groupBy(*keys, "reason").agg(
        F.count_distinct("case_id").alias("cases")
    )
    # Small aggregate: one row per distinct reason code.
    w = Window.partitionBy(*keys).orderBy(F.col("cases").desc(), F.col("reason").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).select(*keys, "reason", "cases", "rank")
