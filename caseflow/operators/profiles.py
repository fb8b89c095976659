"""Organisation profiles on each case's latest history row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.labels import short_label
from caseflow.operators.history import latest_row_per_case


def latest_case_rows(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each case's latest history row by ``changed_at``, then ``event_id``."""
    return latest_row_per_case(history, by)


def _share_of_total(df: DataFrame, value: str, by: Sequence[str]):
    # Small aggregate: one row per category and key group.
    return F.col(value) / F.sum(value).over(Window.partitionBy(*by))


def profile_size_bands(latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cases per size band, ordered by the band's smallest headcount; ``unknown`` last."""
    keys = list(by)
    bands = (
        latest.where(F.col("size_band").isNotNull())
        .groupBy(*keys, "size_band")
        .agg(F.count_distinct("case_id").alias("cases"), F.min("headcount").alias("_min_headcount"))
    )
    w = Window.partitionBy(*keys).orderBy(
        (F.col("size_band") == F.lit(vocab.UNKNOWN)).asc(), F.col("_min_headcount").asc_nulls_last(), "size_band"
    )
    return bands.withColumn("position", F.row_number().over(w).cast("int")).select(*keys, "size_band", "cases", "position")


def profile_absence_rate(latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cases per whole sick-leave percentage, and the unweighted mean over all cases."""
    keys = list(by)
    rows = latest.where(F.col("absence_pct").isNotNull())
    bins = rows.groupBy(*keys, F.floor("absence_pct").cast("bigint").alias("bin")).agg(
        F.count(F.lit(1)).alias("cases")
    )
    if keys:
        means = rows.groupBy(*keys).agg(F.avg("absence_pct").alias("mean_pct"))
        return bins.join(means, keys, "inner").select(*keys, "bin", "cases", "mean_pct")
    return bins.select("bin", "cases", rows.select(F.avg("absence_pct")).scalar().alias("mean_pct"))


def profile_sectors(latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cases and share of cases per sector; null sectors left out."""
    keys = list(by)
    sectors = latest.where(F.col("sector").isNotNull()).groupBy(*keys, "sector").agg(
        F.count_distinct("case_id").alias("cases")
    )
    return sectors.withColumn("share", _share_of_total(sectors, "cases", keys)).select(*keys, "sector", "cases", "share")


def top_industries(latest: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` primary industries with most cases (ties by name), ranked from 1.

    Per key group a ``row_number() <= k`` filter, which Spark plans as a
    per-partition top-k before the final ranking.
    """
    keys = list(by)
    counts = latest.where(F.col("primary_industry").isNotNull()).groupBy(*keys, "primary_industry").agg(
        F.count_distinct("case_id").alias("cases")
    )
    w = Window.partitionBy(*keys).orderBy(F.col("cases").desc(), F.col("primary_industry").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .withColumn("industry_short", short_label(F.col("primary_industry")))
        .select(*keys, "rank", "primary_industry", "industry_short", "cases")
    )
