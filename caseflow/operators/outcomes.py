"""What became of cases: closures that did not hold, overlapping cases of one
organisation, sick leave before and after, and figures revised by late events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.calendar import month_key, month_start
from caseflow.functions.timeutil import ts_lit
from caseflow.operators.events import drop_incomplete_events, status_events
from caseflow.operators.history import add_previous, status_history
from caseflow.operators.series import one_row, with_values
from caseflow.sources.changelog import SOURCE_FILE, SOURCE_ROW, snapshot_at_cutoff

CLOSED_STATUSES = (vocab.COMPLETED, vocab.REJECTED)


def reopened_cases(history: DataFrame, hot_case_rows: int | None = None) -> DataFrame:
    """Cases closed and cases reopened, per month and region of the row that did it.

    Only active and closed rows count. A closed row after an active one, or first of
    its case, is a closure; an active row after a closed one is a reopening.
    """
    rows = history.select(
        "case_id", "event_id", "changed_at", "region",
        F.when(F.col("status").isin(*vocab.ACTIVE_STATUSES), False).when(F.col("status").isin(*CLOSED_STATUSES), True).alias("closed"),
    ).where("closed is not null")
    turns = add_previous(rows, "closed", "was_closed", hot_case_rows).where("closed <> coalesce(was_closed, false)")
    per_case = turns.groupBy(month_key(F.col("changed_at")).alias("month"), "region", "case_id").agg(
        F.bool_or("closed").alias("closed"), F.bool_or(~F.col("closed")).alias("reopened")
    )
    return per_case.groupBy("month", "region").agg(
        F.count_if("closed").alias("closed_cases"), F.count_if("reopened").alias("reopened_cases")
    )


def organisation_case_overlap(history: DataFrame, hot_case_rows: int | None = None) -> DataFrame:
    """Per organisation: its cases, the most that were active at once, since when, and those active now.

    A row in an active status counts from its time up to the case's next row. Starts
    and ends are added up month by month, so that an organisation with very many
    cases is spread over tasks; only monthly totals meet in one window.
    """
    was_active = F.col("previous_status").isin(*vocab.ACTIVE_STATUSES)
    changes = F.array(
        F.struct(F.col("org_id"), F.col("status").isin(*vocab.ACTIVE_STATUSES).cast("long").alias("change")),
        F.struct(F.col("previous_org").alias("org_id"), F.when(was_active, -1).otherwise(0).cast("long").alias("change")),
    )
    steps = (
        add_previous(history.select("case_id", "event_id", "org_id", "status", "previous_status", "changed_at"), "org_id", "previous_org", hot_case_rows)
        .select("changed_at", F.inline(changes))
        .groupBy("org_id", "changed_at").agg(F.sum("change").alias("change"))
        .where("change <> 0")
        .withColumn("month", month_start(F.col("changed_at")))
    )
    in_month = Window.partitionBy("org_id", "month").orderBy("changed_at")
    months = steps.withColumn("level", F.sum("change").over(in_month)).groupBy("org_id", "month").agg(
        F.sum("change").alias("change"), F.max("level").alias("level"), F.min_by("changed_at", F.struct(-F.col("level"), "changed_at")).alias("at")
    )
    earlier = Window.partitionBy("org_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("level") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = months.select("org_id", "at", level.alias("level")).groupBy("org_id").agg(
        F.max("level").alias("peak_active"), F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at")
    )
    cases = history.groupBy("org_id", "case_id").agg(F.bool_or("is_active").alias("active"))
    totals = cases.groupBy("org_id").agg(F.count("case_id").alias("cases"), F.count_if("active").alias("active_now"))
    return totals.join(peaks, "org_id", "left").select(
        "org_id", "cases", F.coalesce("peak_active", F.lit(0)).alias("peak_active"), "peak_at", "active_now"
    )


def absence_change_by_outcome(history: DataFrame, assisting: str = vocab.ASSISTING) -> DataFrame:
    """Sick leave on the first and last row of closed cases, per sector and whether they got assistance.

    Cases that lack either value, or a sector on their last row, are left out.
    """
    position = F.struct("changed_at", "event_id")
    absence = F.when(~F.isnan("absence_pct"), F.col("absence_pct"))
    cases = (
        history.where(F.col("current_status").isin(*CLOSED_STATUSES))
        .groupBy("case_id")
        .agg(
            F.min_by(absence, position).alias("before"),
            F.max_by(absence, position).alias("after"),
            F.max_by("sector", position).alias("sector"),
            F.bool_or(F.col("status") == assisting).alias("assisted"),
        )
        .where("before is not null and after is not null and sector is not null")
    )
    return cases.groupBy("sector", "assisted").agg(
        F.count("*").alias("cases"),
        F.avg("before").alias("mean_before"),
        F.avg("after").alias("mean_after"),
        F.count_if(F.col("after") < F.col("before")).alias("fell"),
    )


def published_figure_revisions(
    case_events: DataFrame,
    as_of,
    months: int = 12,
    statuses: Sequence[str] = (vocab.ASSISTING, vocab.COMPLETED),
    hot_case_rows: int | None = None,
) -> DataFrame:
    """Entries into each status per month, as known when the month ended and as known at ``as_of``.

    Each version of an event is valid for the cutoffs between its own ingestion and
    the next version's, so one pass over the log gives every past state of it. A
    case is only rebuilt for the months in which it may have entered a status.
    """
    by_ingestion = Window.partitionBy("event_id").orderBy("ingested_at", SOURCE_FILE, SOURCE_ROW)
    versions = snapshot_at_cutoff(case_events, as_of).withColumn("replaced_at", F.lead("ingested_at").over(by_ingestion))
    known = status_events(drop_incomplete_events(versions)).select(
        "event_id", "case_id", "status", "event_kind", "changed_at", "ingested_at", "replaced_at"
    )

    end = month_start(ts_lit(as_of))
    month_end = F.add_months(month_start(F.col("changed_at")), 1).cast("timestamp_ntz")
    counted = (
        F.col("status").isin(*statuses)
        & (F.col("changed_at") >= F.add_months(end, -months).cast("timestamp_ntz"))
        & (F.col("changed_at") < end.cast("timestamp_ntz"))
    )
    ends = known.where(counted).groupBy("case_id").agg(F.collect_set(month_end).alias("ends"))
    valid = F.filter(
        F.array_union("ends", F.array(ts_lit(as_of))),
        lambda c: (F.col("ingested_at") < c) & F.coalesce(F.col("replaced_at") >= c, F.lit(True)),
    )
    states = known.join(ends, "case_id").select("event_id", "case_id", "status", "event_kind", "changed_at", F.explode(valid).alias("cutoff"))
    entries = status_history(states, by=["cutoff"], hot_case_rows=hot_case_rows).where(counted)
    figures = entries.groupBy(month_key(F.col("changed_at")).alias("month"), "status").agg(
        F.count_if(F.col("cutoff") == month_end).alias("published"), F.count_if(F.col("cutoff") == ts_lit(as_of)).alias("restated")
    )
    grid = one_row(case_events.sparkSession).select(
        F.explode(F.transform(F.sequence(F.lit(1), F.lit(months)), lambda n: month_key(F.add_months(end, -n)))).alias("month")
    ).select("month", F.explode(F.array(*map(F.lit, statuses))).alias("status"))
    filled = with_values(grid, figures, ["month", "status"], ["published", "restated"])
    return filled.withColumn("revision", F.col("restated") - F.col("published"))
