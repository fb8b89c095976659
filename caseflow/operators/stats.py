"""Exact medians that never gather a whole group into one task.

Spark's exact ``median`` keeps every value of a group in one aggregation
buffer. With months or milestones as groups that is an unbounded group, so
the exact median here is found in two passes instead:

1. per group: the count ``n`` and two approximate quantiles just below and
   just above the middle (``percentile_approx`` guarantees a rank error of at
   most ``n / accuracy``). This table has one row per group and is broadcast;
   callers group by calendar months, statuses, services or fixed milestone
   and segment sets, so it stays a few hundred rows whatever the data volume;
2. one pass keeps only the values between the bounds (about ``6 n / accuracy`` per
   group), collapsed to one row per distinct value with its count, and one row
   with the count of all values below them; running sums of those counts give
   each value's rank range, which picks the middle one or two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def _group_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    if by:
        return df, list(by), False
    return df.withColumn("_all", F.lit(0)), ["_all"], True


def _rank_within(rank_col: str):
    """The rank in ``rank_col`` falls on this distinct value's rank range."""
    return (F.col(rank_col) >= F.col("_from")) & (F.col(rank_col) <= F.col("_upto"))


def _median_parts(df: DataFrame, value_col: str, keys: list[str], accuracy: int):
    """Per-group count, mean and exact median; the first pass also yields count and mean."""
    vals = df.select(*keys, F.col(value_col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    delta = 2.0 / accuracy
    probes = F.array(F.lit(max(0.0, 0.5 - delta)), F.lit(min(1.0, 0.5 + delta)))
    first = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_x").alias("mean"),
        F.percentile_approx("_x", probes, accuracy).alias("_b"),
    )
    bounds = first.select(
        *keys,
        "n",
        "mean",
        F.col("_b")[0].alias("_lo"),
        F.col("_b")[1].alias("_hi"),
        # 1-based ranks of the middle value(s)
        F.floor((F.col("n") + 1) / 2).cast("bigint").alias("_k1"),
        F.ceil((F.col("n") + 1) / 2).cast("bigint").alias("_k2"),
    )
    tagged = vals.join(bounds, keys, "inner")
    # Equal values collapse to one row with a count before the shuffle, so heavy ties
    # around the middle cost one row each. All values below the bounds share the null.
    cands = (
        tagged.where(F.col("_x") <= F.col("_hi"))
        .groupBy(*keys, "n", "mean", "_k1", "_k2", F.when(F.col("_x") >= F.col("_lo"), F.col("_x")).alias("_x"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_x")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = cands.withColumn("_upto", F.sum("_c").over(running))
    ranked = ranked.withColumn("_from", F.col("_upto") - F.col("_c") + F.lit(1))
    picked = ranked.where(_rank_within("_k1") | _rank_within("_k2"))
    return picked.groupBy(*keys, "n", "mean").agg(F.avg("_x").alias("median"))


def exact_median(df: DataFrame, value_col: str, by: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact median of ``value_col`` per ``by`` group (mean of the two middle
    values for even counts); nulls are ignored and groups without values are absent."""
    df, keys, synthetic = _group_keys(df, by)
    out = _median_parts(df, value_col, keys, accuracy).select(*keys, "median")
    return out.drop("_all") if synthetic else out


def mean_median_count(df: DataFrame, value_col: str, by: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``n`` (non-null values), ``mean`` and exact ``median`` of ``value_col`` per group."""
    df, keys, synthetic = _group_keys(df, by)
    out = _median_parts(df, value_col, keys, accuracy)
    return out.drop("_all") if synthetic else out
