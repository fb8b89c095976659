"""Jobs that follow whole cases: closure, likely outcome, paths, deviations and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.operators import collaborations as co
from caseflow.operators import deliveries as deliv
from caseflow.operators import journeys
from caseflow.operators.asof import with_values_as_of
from caseflow.plans import settings
from caseflow.plans.collaboration import current_collaborations
from caseflow.plans.common import history, tables


def case_closure_curve(spark: SparkSession, path: str) -> DataFrame:
    """How long cases take to close, with those still open counted."""
    return journeys.case_closure_curve(history(tables(spark, path)), settings.AS_OF)


def case_outcome_forecast(spark: SparkSession, path: str) -> DataFrame:
    """How likely cases in each open status are to end completed or rejected, and when."""
    return journeys.case_outcome_forecast(history(tables(spark, path)))


def common_case_paths(spark: SparkSession, path: str) -> DataFrame:
    """The most common whole paths that closed cases took through the statuses."""
    return journeys.common_case_paths(history(tables(spark, path)), k=20)


def case_order_deviations(spark: SparkSession, path: str) -> DataFrame:
    """Where completed cases departed from the expected order of statuses."""
    return journeys.case_order_deviations(history(tables(spark, path)))


def delivery_case_status(spark: SparkSession, path: str) -> DataFrame:
    """The status each case had when a service was delivered, to find deliveries outside assistance."""
    t = tables(spark, path)
    delivered = deliv.latest_delivery_state(deliv.deliveries_clean(t.deliveries)).where((F.col("status") == vocab.DELIVERED) & F.col("completed_at").isNotNull())
    values = [F.col("status").alias("case_status"), F.col("owner_id"), F.col("changed_at").alias("status_since")]
    rows = delivered.select("case_id", "service_id", "module_id", "completed_at")
    found = with_values_as_of(rows, F.col("completed_at"), history(t), "case_id", values, ["changed_at", "event_id"])
    return found.withColumn("outside_assistance", F.col("case_status") != vocab.ASSISTING)


def case_overview(spark: SparkSession, path: str) -> DataFrame:
    """One wide row per case: its state, and counts of all that belongs to it.

    Every table is counted per case before it is joined, so none multiplies another.
    """
    t = tables(spark, path)
    position = F.struct("changed_at", "event_id")
    cases = history(t).groupBy("case_id").agg(
        *(F.max_by(c, position).alias(c) for c in ("org_id", "region", "created_at")),
        F.first("current_status").alias("current_status"),
        F.min(F.when(F.col("status") == vocab.ASSISTING, F.col("changed_at"))).alias("first_assisted_at"),
    )
    collab = current_collaborations(t)
    surveys = co.surveys_current(t.surveys, collab).where(F.col("status") == vocab.SURVEY_CLOSED)
    counts = [
        collab.groupBy("case_id").agg(F.count("*").alias("collaborations"), F.count_if(F.col("status") == "ACTIVE").alias("active_collaborations")),
        surveys.groupBy("case_id").agg(
            F.count_if(F.col("survey_type") == vocab.NEEDS_ASSESSMENT).alias("closed_assessments"),
            F.count_if(F.col("survey_type") == vocab.EVALUATION).alias("closed_evaluations"),
        ),
        co.plan_items_current(t.plan_items, collab).groupBy("case_id").agg(F.count_distinct("plan_id").alias("plans")),
        deliv.latest_delivery_state(deliv.deliveries_clean(t.deliveries)).where(F.col("status") == vocab.DELIVERED).groupBy("case_id").agg(F.count("*").alias("delivered_modules")),
    ]
    names = [c for count in counts for c in count.columns if c != "case_id"]
    for count in counts:
        cases = cases.join(count, "case_id", "left")
    return cases.select("case_id", "org_id", "region", "current_status", "created_at", "first_assisted_at", *(F.coalesce(c, F.lit(0)).alias(c) for c in names))
