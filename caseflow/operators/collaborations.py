"""Collaborations within cases, their surveys and plans.

The current state of each entity is its newest ingested version. Case
attributes (region, sector, industry, headcount) come from each case's latest
event and are aggregated to one row per case before they are joined, so the
joins are between per-key tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.bins import right_closed_bin
from caseflow.functions.calendar import iso_week, iso_year, week_end_monday
from caseflow.functions.labels import strip_whitespace
from caseflow.functions.timeutil import hours_between, ts_lit
from caseflow.operators.filters import filter_live_rows
from caseflow.operators.history import latest_row_per_case
from caseflow.operators.series import one_row, period_sequence, with_values
from caseflow.operators.stats import mean_median_count
from caseflow.sources.changelog import latest_version

CASE_ATTRIBUTES: tuple[str, ...] = ("municipality_code", "headcount", "region", "primary_industry", "sector")
ATTACHED: tuple[str, ...] = ("case_id", "region", "sector", "primary_industry")


def case_attributes(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per case (and ``by`` key): attributes of its latest event of any kind."""
    return latest_row_per_case(enriched, by).select(*by, "case_id", *CASE_ATTRIBUTES)


def collaborations_current(
    collaborations: DataFrame,
    enriched: DataFrame,
    deleted: str = vocab.DELETED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Current, non-deleted collaborations with their case's latest attributes.

    Collaborations whose attached sector is null are dropped, which also
    drops those of unknown cases; the outer join therefore plans as an inner
    join. With ``by`` (for example ``scope``), attributes are taken per key
    group of the events, and a collaboration appears once per group its case
    has events in.
    """
    latest = filter_live_rows(latest_version(collaborations, ["collaboration_id"]), deleted=deleted)
    attrs = case_attributes(enriched, by)
    joined = latest.join(attrs, "case_id", "left").where(F.col("sector").isNotNull())
    return joined.select(
        *by, "collaboration_id", "case_id", "status", "created_at", "completed_at", *CASE_ATTRIBUTES
    )


def _attach_collaboration(df: DataFrame, collab: DataFrame, by: Sequence[str] = (), orphan_key=None) -> DataFrame:
    """Each row with its collaboration's attributes; ``by`` has one scope column at most.

    The whole-country scope keeps every row, also of collaborations it does not
    know. A region's scope has the rows of the collaborations it knows.
    """
    side = collab.select(*by, "collaboration_id", *ATTACHED, F.col("status").alias("collaboration_status"))
    if not by:
        return df.join(side, "collaboration_id", "left")
    (scope,) = by
    national = df.join(side.where(F.col(scope) == F.lit(orphan_key)).drop(scope), "collaboration_id", "left")
    regional = df.join(side.where(F.col(scope) != F.lit(orphan_key)), "collaboration_id")
    return national.withColumn(scope, F.lit(orphan_key)).unionByName(regional)


def surveys_current(
    surveys: DataFrame,
    collab: DataFrame,
    deleted: str = vocab.DELETED,
    by: Sequence[str] = (),
    orphan_key: str = vocab.ALL_SCOPE,
) -> DataFrame:
    """Current answered, non-deleted surveys with their collaboration's attributes;
    surveys of unknown collaborations stay with nulls."""
    latest = filter_live_rows(latest_version(surveys, ["survey_id"]), flag="has_answers", deleted=deleted)
    out = _attach_collaboration(latest, collab, by, orphan_key)
    return out.select(
        *by, "survey_id", "collaboration_id", "survey_type", "status", "created_at", "completed_at", "changed_at",
        *ATTACHED, "collaboration_status",
    )


def plan_items_current(
    plan_items: DataFrame,
    collab: DataFrame,
    by: Sequence[str] = (),
    orphan_key: str = vocab.ALL_SCOPE,
) -> DataFrame:
    """Current included plan items with their collaboration's attributes and planned days."""
    latest = filter_live_rows(latest_version(plan_items, ["item_id"]), flag="included", status_col=None)
    out = _attach_collaboration(latest, collab, by, orphan_key).withColumn(
        "duration_days", F.datediff(F.col("end_date"), F.col("start_date")).cast("int")
    )
    return out.select(
        *by, "item_id", "plan_id", "collaboration_id", "topic", "status", "start_date", "end_date", "duration_days",
        *ATTACHED, "collaboration_status",
    )


def survey_time():
    """Completion time of a survey, or its last change when it has none."""
    return F.coalesce(F.col("completed_at"), F.col("changed_at"))


def first_completed_survey(
    collab: DataFrame, surveys: DataFrame, closed: str = vocab.SURVEY_CLOSED, by: Sequence[str] = ()
) -> DataFrame:
    """Per collaboration and survey type, the earliest closed survey time, kept
    only when it is strictly after the collaboration's creation.

    The minimum is aggregated before the join, and the join condition does
    the date check, so one too-early survey removes the pair.
    """
    keys = list(by)
    firsts = (
        surveys.where(F.col("status") == F.lit(closed))
        .groupBy(*keys, "collaboration_id", "survey_type")
        .agg(F.min(survey_time()).alias("first_at"))
    )
    c = collab.select(*keys, "collaboration_id", "created_at", "sector")
    out = firsts.join(c, keys + ["collaboration_id"], "inner").where(F.col("first_at") > F.col("created_at"))
    return out.select(*keys, "collaboration_id", "survey_type", "created_at", "first_at", "sector")


def _weekly(rows: DataFrame, time_col, value: str, by: Sequence[str]) -> DataFrame:
    keys = list(by)
    weeks = rows.select(*keys, week_end_monday(time_col).alias("week_end"))
    counts = weeks.groupBy(*keys, "week_end").agg(F.count(F.lit(1)).alias(value))
    spans = weeks.groupBy(*keys).agg(F.min("week_end").alias("_lo"), F.max("week_end").alias("_hi"))
    grid = spans.select(*keys, F.explode(period_sequence(F.col("_lo"), F.col("_hi"), "week")).alias("week_end"))
    out = with_values(grid, counts, keys + ["week_end"], [value])
    return out.select(
        *keys,
        "week_end",
        iso_year(F.col("week_end")).cast("int").alias("iso_year"),
        iso_week(F.col("week_end")).cast("int").alias("iso_week"),
        value,
    )


def collaborations_weekly(collab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collaborations created per week ending on Monday, zeros included."""
    return _weekly(collab, F.col("created_at"), "created", by)


def surveys_completed_weekly(surveys: DataFrame, by: Sequence[str] = (), closed: str = vocab.SURVEY_CLOSED) -> DataFrame:
    """Closed surveys per type and week ending on Monday, from each type's first
    to its last week, zeros included."""
    rows = surveys.where(F.col("status") == F.lit(closed))
    return _weekly(rows, survey_time(), "completed", list(by) + ["survey_type"])


def milestone_durations(
    first_surveys: DataFrame,
    collab: DataFrame,
    by: Sequence[str] = (),
    sectors: Sequence[str] = vocab.SECTORS,
) -> DataFrame:
    """Hours from creation to each milestone, tagged with segment ``ALL`` and the sector.

    Milestones: the first closed needs assessment, the first closed
    evaluation, and completion.
    """
    keys = list(by)
    assess = first_surveys.where(F.col("survey_type") == F.lit(vocab.NEEDS_ASSESSMENT)).select(
        *keys, F.lit("assessment").alias("milestone"), "sector", hours_between("created_at", "first_at").alias("hours")
    )
    evaluate = first_surveys.where(F.col("survey_type") == F.lit(vocab.EVALUATION)).select(
        *keys, F.lit("evaluation").alias("milestone"), "sector", hours_between("created_at", "first_at").alias("hours")
    )
    complete = collab.where(
        (F.col("status") == F.lit(vocab.COMPLETED)) & F.col("completed_at").isNotNull()
    ).select(*keys, F.lit("completion").alias("milestone"), "sector", hours_between("created_at", "completed_at").alias("hours"))
    rows = assess.unionByName(evaluate).unionByName(complete)
    segments = F.when(F.col("sector").isin(*sectors), F.array(F.lit(vocab.ALL_SCOPE), F.col("sector"))).otherwise(
        F.array(F.lit(vocab.ALL_SCOPE))
    )
    return rows.withColumn("segment", F.explode(segments)).drop("sector")


def milestone_bin(hours, milestone_col: str = "milestone", edges: dict = vocab.MILESTONE_EDGES):
    """Right-closed bin index of ``hours`` with the milestone's edges; -1 outside."""
    expr = None
    for name, e in edges.items():
        b = right_closed_bin(hours, e)
        cond = F.col(milestone_col) == F.lit(name)
        expr = F.when(cond, b) if expr is None else expr.when(cond, b)
    return expr


def _bin_grid(base: DataFrame, keys: Sequence[str], edges: dict, segments: Sequence[str]) -> DataFrame:
    """Every milestone, bin and segment for each row of ``base``, generated without a join."""
    cells = []
    for name, e in edges.items():
        for i in range(len(e) - 1):
            cells.append(F.struct(F.lit(name).alias("milestone"), F.lit(i).alias("bin"),
                                  F.lit(float(e[i])).alias("lower_hours"), F.lit(float(e[i + 1])).alias("upper_hours")))
    grid = base.select(*keys, F.explode(F.array(*cells)).alias("_c")).select(*keys, "_c.*")
    return grid.withColumn("segment", F.explode(F.array(*[F.lit(s) for s in segments])))


def time_to_event_histogram(
    durations: DataFrame,
    edges: dict = vocab.MILESTONE_EDGES,
    segments: Sequence[str] = (vocab.ALL_SCOPE, *vocab.SECTORS),
    by: Sequence[str] = (),
) -> DataFrame:
    """Counts per milestone, segment and right-closed bin, every bin included."""
    keys = list(by)
    counts = (
        durations.withColumn("bin", milestone_bin(F.col("hours"), edges=edges))
        .where(F.col("bin") >= 0)
        .groupBy(*keys, "milestone", "segment", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    base = durations.select(*keys).distinct() if keys else one_row(durations.sparkSession)
    grid = _bin_grid(base, keys, edges, segments)
    out = with_values(grid, counts, keys + ["milestone", "segment", "bin"], ["n"])
    return out.select(*keys, "milestone", "segment", F.col("bin").cast("int"), "lower_hours", "upper_hours", "n")


def time_to_event_summary(durations: DataFrame, edges: dict = vocab.MILESTONE_EDGES, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean and exact median in days per milestone and segment, with the bins
    that hold the mean and the median (-1 when outside every bin)."""
    keys = list(by) + ["milestone", "segment"]
    stats = mean_median_count(durations, "hours", keys)
    return stats.select(
        *keys,
        F.col("n").cast("bigint"),
        (F.col("mean") / 24.0).alias("mean_days"),
        (F.col("median") / 24.0).alias("median_days"),
        milestone_bin(F.col("mean"), edges=edges).cast("int").alias("mean_bin"),
        milestone_bin(F.col("median"), edges=edges).cast("int").alias("median_bin"),
    )


def size_class(headcount: str = "headcount", classes=vocab.SIZE_CLASSES):
    """Size class by headcount upper bounds; null headcount has no class."""
    h = F.col(headcount)
    expr = F.when(h.isNull(), F.lit(None).cast("string"))
    for name, upper in classes:
        expr = expr.when(h <= upper, F.lit(name)) if upper is not None else expr.otherwise(F.lit(name))
    return expr


def collaborations_per_case(collab: DataFrame, status: str = "ACTIVE", by: Sequence[str] = ()) -> DataFrame:
    """Per size class: cases with exactly k collaborations in ``status`` for k from 1
    to the class maximum, zeros included, and their share of the class."""
    keys = list(by)
    rows = collab.where(F.col("status") == F.lit(status)).withColumn("size_class", size_class()).where(
        F.col("size_class").isNotNull()
    )
    per_case = rows.groupBy(*keys, "size_class", "case_id").agg(F.count(F.lit(1)).cast("bigint").alias("k"))
    per_k = per_case.groupBy(*keys, "size_class", "k").agg(F.count(F.lit(1)).alias("cases"))
    classes = per_k.groupBy(*keys, "size_class").agg(F.max("k").alias("_max_k"), F.sum("cases").alias("_class_cases"))
    grid = classes.select(
        *keys, "size_class", "_class_cases", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_max_k"))).alias("k")
    )
    out = with_values(grid, per_k, keys + ["size_class", "k"], ["cases"])
    return out.select(*keys, "size_class", "k", "cases", (F.col("cases") / F.col("_class_cases")).alias("share"))


FUNNEL_STAGES: tuple[str, ...] = ("total", "assessment", "plan", "evaluation")


def collaboration_funnel(
    collab: DataFrame,
    surveys: DataFrame,
    plan_items: DataFrame,
    statuses: Sequence[str] = vocab.COLLABORATION_STATUSES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Distinct collaborations per status and stage, each stage counted on its own,
    with its share of the status's total; always every status and stage."""
    keys = list(by)
    closed = surveys.where(F.col("status") == F.lit(vocab.SURVEY_CLOSED))
    parts = [
        collab.select(*keys, F.lit("total").alias("stage"), F.col("status").alias("cstatus"), "collaboration_id"),
        closed.where(F.col("survey_type") == F.lit(vocab.NEEDS_ASSESSMENT)).select(
            *keys, F.lit("assessment").alias("stage"), F.col("collaboration_status").alias("cstatus"), "collaboration_id"
        ),
        plan_items.select(
            *keys, F.lit("plan").alias("stage"), F.col("collaboration_status").alias("cstatus"), "collaboration_id"
        ),
        closed.where(F.col("survey_type") == F.lit(vocab.EVALUATION)).select(
            *keys, F.lit("evaluation").alias("stage"), F.col("collaboration_status").alias("cstatus"), "collaboration_id"
        ),
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    counts = (
        tagged.where(F.col("cstatus").isNotNull())
        .groupBy(*keys, F.col("cstatus").alias("status"), "stage")
        .agg(F.count_distinct("collaboration_id").alias("value"))
    )
    cells = F.array(*[F.struct(F.lit(s).alias("status"), F.lit(g).alias("stage")) for s in statuses for g in FUNNEL_STAGES])
    base = collab.select(*keys).distinct() if keys else one_row(collab.sparkSession)
    grid = base.select(*keys, F.explode(cells).alias("_c")).select(*keys, "_c.status", "_c.stage")
    out = with_values(grid, counts, keys + ["status", "stage"], ["value"])
    # Small: one row per status and stage.
    total = F.max(F.when(F.col("stage") == "total", F.col("value"))).over(Window.partitionBy(*keys, "status"))
    return out.withColumn("share", F.try_divide(F.col("value").cast("double"), total.cast("double"))).select(
        *keys, "status", "stage", "value", "share"
    )


def plan_topic_status_matrix(
    plan_items: DataFrame,
    plan_topics: DataFrame,
    statuses: Sequence[str] = vocab.PLAN_STATUSES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Included items per topic and status as the full topics-by-statuses grid.

    Topics are compared after trimming white space; topics and statuses
    outside the grid count nowhere.
    """
    keys = list(by)
    counts = plan_items.groupBy(*keys, strip_whitespace(F.col("topic")).alias("topic"), "status").agg(
        F.count(F.lit(1)).alias("items")
    )
    # The topic dimension is small and bounded; it becomes one array value.
    topics = plan_topics.select(F.sort_array(F.collect_list(F.struct("position", "topic")))).scalar()
    base = plan_items.select(*keys).distinct() if keys else one_row(plan_items.sparkSession)
    grid = (
        base.select(*keys, F.explode(topics).alias("_t"))
        .select(*keys, "_t.topic", "_t.position")
        .withColumn("status", F.explode(F.array(*[F.lit(s) for s in statuses])))
    )
    return with_values(grid, counts, keys + ["topic", "status"], ["items"])


def headline_counts(collab: DataFrame, surveys: DataFrame, plan_items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headline figures as (metric, value) rows."""
    keys = list(by)
    closed = F.col("status") == F.lit(vocab.SURVEY_CLOSED)
    c = collab.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("collaborations"),
        F.count_if((F.col("status") == F.lit(vocab.COMPLETED)) & F.col("completed_at").isNotNull()).alias(
            "completed_with_time"
        ),
    )
    s = surveys.groupBy(*keys).agg(
        F.count_if(closed & (F.col("survey_type") == F.lit(vocab.NEEDS_ASSESSMENT))).alias("closed_assessments"),
        F.count_if(closed & (F.col("survey_type") == F.lit(vocab.EVALUATION))).alias("closed_evaluations"),
    )
    p = plan_items.groupBy(*keys).agg(
        F.count_distinct("plan_id").alias("plans"),
        F.count_distinct(F.when(F.col("collaboration_status").isin("ACTIVE", "COMPLETED"), F.col("plan_id"))).alias(
            "plans_active_or_completed"
        ),
    )

    def rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
        pairs = ", ".join(f"'{n}', {n}" for n in names)
        return df.select(*keys, F.expr(f"stack({len(names)}, {pairs})").alias("metric", "value")).select(
            *keys, "metric", F.col("value").cast("bigint").alias("value")
        )

    return (
        rows(c, ["collaborations", "completed_with_time"])
        .unionByName(rows(s, ["closed_assessments", "closed_evaluations"]))
        .unionByName(rows(p, ["plans", "plans_active_or_completed"]))
    )


def leftover_collaborations(collab: DataFrame, history: DataFrame, status: str = vocab.COMPLETED) -> DataFrame:
    """Active collaborations of cases that are completed, with the time the case was.

    That is the first row of the case's last unbroken run of completed rows.
    """
    completes = (F.col("status") == status) & ~F.coalesce(F.col("previous_status") == status, F.lit(False))
    cases = history.where((F.col("current_status") == status) & completes).groupBy("case_id").agg(F.max("changed_at").alias("case_completed_at"))
    return collab.where(F.col("status") == "ACTIVE").join(cases, "case_id").select("collaboration_id", "case_id", "created_at", "case_completed_at")


def completing_versions(collaborations: DataFrame, leftovers: DataFrame, run_at, status: str = vocab.COMPLETED) -> DataFrame:
    """A new newest version of each leftover collaboration that completes it at ``run_at``."""
    newest = latest_version(collaborations.join(leftovers.select("collaboration_id"), "collaboration_id", "left_semi"), ["collaboration_id"])
    at = ts_lit(run_at)
    ingested = F.greatest(at, F.col("ingested_at") + F.expr("INTERVAL 1 MICROSECOND"))
    return newest.withColumns({"status": F.lit(status), "completed_at": at, "changed_at": at, "ingested_at": ingested})
