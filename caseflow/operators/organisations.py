"""The history of what is known about each organisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.calendar import month_start

TRACKED = ("headcount", "sector", "primary_industry", "municipality_code")


def organisation_history(enriched: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """One row per organisation and unbroken period in which no tracked value changes.

    A null keeps the last known value. Each organisation is laid out by month, and months
    pass on their last values and first changes, so that one with very many events is
    spread over tasks.
    """
    # of events at one instant, the last known value of each column counts
    instants = enriched.groupBy("org_id", "changed_at").agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("event_id"))).alias(c) for c in tracked))
    instants = instants.withColumn("month", month_start(F.col("changed_at")))
    earlier = Window.partitionBy("org_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = instants.groupBy("org_id", "month").agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("changed_at"))).alias(c) for c in tracked))
    passed_on = months.select("org_id", "month", F.row_number().over(Window.partitionBy("org_id").orderBy("month")).alias("month_no"), *(F.last(c, ignorenulls=True).over(earlier).alias(f"before_{c}") for c in tracked))

    in_month = Window.partitionBy("org_id", "month").orderBy("changed_at")
    so_far = in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = instants.join(passed_on, ["org_id", "month"]).select(
        "org_id", "month", "changed_at", (F.row_number().over(in_month) == 1).alias("first"), "month_no",
        F.struct(*(F.coalesce(F.last(c, ignorenulls=True).over(so_far), f"before_{c}").alias(c) for c in tracked)).alias("now"),
        F.struct(*(F.col(f"before_{c}").alias(c) for c in tracked)).alias("passed_on"),
    )
    before = F.when(F.col("first"), F.col("passed_on")).otherwise(F.lag("now").over(in_month))
    known = known.withColumn("before", before)
    starts = known.where((F.col("first") & (F.col("month_no") == 1)) | ~F.col("now").eqNullSafe(F.col("before")))

    firsts = starts.groupBy("org_id", "month").agg(F.min("changed_at").alias("first_start"))
    later = firsts.select("org_id", "month", F.lead("first_start").over(Window.partitionBy("org_id").orderBy("month")).alias("next_start"))
    valid_to = F.coalesce(F.lead("changed_at").over(in_month), F.col("next_start"))
    return starts.join(later, ["org_id", "month"]).select("org_id", F.col("changed_at").alias("valid_from"), valid_to.alias("valid_to"), "now.*")
