"""Case activity over time: the unified timeline, idle times, stale cases and caseloads.

Stale counts per day are computed as a sweep: each stale interval adds +1 on
its first stale day and -1 on the day after its last, the signed entries are
aggregated per day and status, and a running sum over the calendar gives the
count. Cases are never expanded into one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.timeutil import date_lit, floor_days_between, ts_lit
from caseflow.operators.history import CHUNK_ROWS, HOT_CASE_ROWS, latest_row_per_case, split_hot_cases
from caseflow.operators.series import calendar_grid, with_values

SOURCE_ORDER: tuple[str, ...] = ("status", "ownership", "delivery")


def activity_timeline(
    history: DataFrame,
    ownership: DataFrame,
    deliveries: DataFrame,
    as_of,
    delivery_status: str = vocab.ASSISTING,
    by: Sequence[str] = (),
    hot_case_rows: int | None = HOT_CASE_ROWS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Status, ownership and delivery rows of each case as one ordered timeline.

    Deliveries carry the constant status ``delivery_status``. Each row gets
    the time of the case's next row (``as_of`` after the last) and the whole
    days in between. Cases with more than ``hot_case_rows`` rows are split
    into ordered time chunks as in the status history; None keeps every case
    whole.
    """
    keys = list(by)
    parts = [
        history.select(*keys, "case_id", F.lit("status").alias("source"), F.col("event_id").alias("row_id"),
                       "status", F.col("changed_at").alias("time")),
        ownership.select(*keys, "case_id", F.lit("ownership").alias("source"), F.col("event_id").alias("row_id"),
                         "status", F.col("changed_at").alias("time")),
        deliveries.select(*keys, "case_id", F.lit("delivery").alias("source"), F.col("delivery_id").alias("row_id"),
                          F.lit(delivery_status).alias("status"), F.col("changed_at").alias("time")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    columns = [*keys, "case_id", "seq", "source", "row_id", "status", "time", "next_at", "gap_days"]
    if hot_case_rows is None:
        return _timeline_whole(rows, keys, as_of).select(*columns)
    ordinary, hot = split_hot_cases(rows, keys, hot_case_rows, chunk_rows, time_col="time")
    return _timeline_whole(ordinary, keys, as_of).select(*columns).unionByName(
        _timeline_chunked(hot, keys, as_of).select(*columns)
    )


def _source_rank():
    return F.array_position(F.array(*[F.lit(s) for s in SOURCE_ORDER]), F.col("source"))


def _timeline_whole(rows: DataFrame, keys: list[str], as_of) -> DataFrame:
    w = Window.partitionBy(*keys, "case_id").orderBy("time", _source_rank(), "row_id")
    return (
        rows.withColumn("seq", F.row_number().over(w).cast("bigint"))
        .withColumn("next_at", F.coalesce(F.lead("time").over(w), ts_lit(as_of)))
        .withColumn("gap_days", floor_days_between(F.col("time"), F.col("next_at")))
    )


def _timeline_chunked(rows: DataFrame, keys: list[str], as_of) -> DataFrame:
    """The timeline of split cases: row numbers continue from the earlier
    chunks' row counts, and a chunk's last row looks ahead to the next
    chunk's first time."""
    ck = [*keys, "case_id", "_chunk"]
    chunks = Window.partitionBy(*keys, "case_id").orderBy("_chunk")
    summary = rows.groupBy(*ck).agg(F.count(F.lit(1)).alias("_n"), F.min("time").alias("_first"))
    carried = summary.select(
        *ck,
        F.coalesce(F.sum("_n").over(chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(chunks).alias("_next_first"),
    )
    w = Window.partitionBy(*ck).orderBy("time", _source_rank(), "row_id")
    return (
        rows.join(carried, ck, "inner")
        .withColumn("seq", (F.row_number().over(w) + F.col("_before")).cast("bigint"))
        .withColumn("next_at", F.coalesce(F.lead("time").over(w), F.col("_next_first"), ts_lit(as_of)))
        .withColumn("gap_days", floor_days_between(F.col("time"), F.col("next_at")))
    )


def last_activity_as_of(
    history: DataFrame,
    ownership: DataFrame,
    deliveries: DataFrame,
    as_of,
    active_statuses: Sequence[str] = vocab.ACTIVE_STATUSES,
    by: Sequence[str] = (),
) -> DataFrame:
    """For cases active at ``as_of``: status then, last status, ownership and
    delivery times, the latest of them, and whole idle days.

    All three are aggregated together, once per case. They have the same columns, so
    that status and ownership events come from one reading of the log.
    """
    keys = list(by) + ["case_id"]
    cutoff = ts_lit(as_of)
    rows = [
        frame.select(*keys, F.col(id).alias("row_id"), status.alias("status"), "changed_at", F.lit(source).alias("source"))
        for frame, id, status, source in (
            (history, "event_id", F.col("status"), "status"),
            (ownership, "event_id", F.col("status"), "ownership"),
            (deliveries, "delivery_id", F.lit(None).cast("string"), "delivery"),
        )
    ]
    of_status = F.col("source") == "status"
    last = [F.max(F.when(F.col("source") == source, F.col("changed_at"))).alias(f"last_{source}_at") for source in SOURCE_ORDER]
    out = (
        rows[0].unionByName(rows[1]).unionByName(rows[2]).where(F.col("changed_at") < cutoff)
        .groupBy(*keys)
        .agg(F.max_by("status", F.when(of_status, F.struct("changed_at", "row_id"))).alias("status_as_of"), F.max("changed_at").alias("last_activity_at"), *last)
        .where(F.col("status_as_of").isin(*active_statuses))
    )
    return out.select(
        *keys, "status_as_of", "last_status_at", "last_ownership_at", "last_delivery_at", "last_activity_at",
        floor_days_between(F.col("last_activity_at"), cutoff).alias("idle_days"),
    )


def idle_days_histogram(last_activity: DataFrame, max_bins: int = 20) -> DataFrame:
    """Idle days in at most ``max_bins`` equal-width bins, empty bins included.

    Values are first counted per distinct idle day, a table bounded by the day
    range rather than by the number of cases; bounds, widths and bins are
    computed on that small table.
    """
    per_day = last_activity.groupBy("idle_days").agg(F.count(F.lit(1)).alias("n"))
    # Small aggregate: one row per distinct idle day, so one partition is fine.
    everything = Window.partitionBy()
    stats = per_day.withColumns(
        {"_lo": F.min("idle_days").over(everything), "_hi": F.max("idle_days").over(everything)}
    ).withColumn("_width", F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.lit(max_bins)).cast("bigint"))
    binned = stats.groupBy(
        F.floor((F.col("idle_days") - F.col("_lo")) / F.col("_width")).cast("int").alias("bin"), "_lo", "_hi", "_width"
    ).agg(F.sum("n").cast("bigint").alias("cases"))
    shape = binned.select("_lo", "_hi", "_width").distinct()
    grid = shape.select(
        "_lo", "_width", F.explode(F.sequence(F.lit(0), F.floor((F.col("_hi") - F.col("_lo")) / F.col("_width")).cast("int"))).alias("bin")
    )
    out = with_values(grid, binned.select("bin", "cases"), ["bin"], ["cases"])
    return out.select(
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_width")).cast("bigint").alias("bin_start"),
        (F.col("_lo") + F.col("bin") * F.col("_width") + F.col("_width") - 1).cast("bigint").alias("bin_end"),
        "cases",
    )


def stale_cases_per_day(
    timeline: DataFrame,
    first_day,
    as_of,
    stale_after_days: int = 30,
    statuses: Sequence[str] = vocab.ACTIVE_STATUSES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per day and status, rows untouched for more than ``stale_after_days`` whole days.

    A row is stale on midnight ``d`` when ``time + N days < d < next_at``,
    and only rows whose gap exceeds N whole days count. ``first_day`` is the
    first calendar day (a column, e.g. a scalar subquery, or a literal).
    """
    keys = list(by)
    n = int(stale_after_days)
    cal_lo = F.to_date(first_day) if not isinstance(first_day, str) else date_lit(first_day)
    cal_hi = date_lit(as_of)
    rows = timeline.where(F.col("status").isin(*statuses) & (F.col("gap_days") > n))
    first = F.greatest(F.date_add(F.to_date(F.col("time") + F.expr(f"INTERVAL {n} DAYS")), 1), cal_lo)
    last = F.least(F.to_date(F.col("next_at") - F.expr("INTERVAL 1 MICROSECOND")), cal_hi)
    spans = rows.select(*keys, "status", first.alias("_first"), last.alias("_last")).where(
        F.col("_first") <= F.col("_last")
    )
    marks = F.array(
        F.struct(F.col("_first").alias("day"), F.lit(1).alias("d")),
        F.struct(F.date_add(F.col("_last"), 1).alias("day"), F.lit(-1).alias("d")),
    )
    deltas = (
        spans.select(*keys, "status", F.explode(marks).alias("_m"))
        .groupBy(*keys, "status", F.col("_m.day").alias("day"))
        .agg(F.sum("_m.d").cast("bigint").alias("delta"))
    )
    status_arr = F.array(*[F.lit(s) for s in statuses])
    base = timeline.select(*keys).distinct() if keys else None
    grid = calendar_grid(base, cal_lo, cal_hi, "day", "day", spark=timeline.sparkSession).withColumn(
        "status", F.explode(status_arr)
    )
    filled = with_values(grid, deltas, keys + ["status", "day"], ["delta"])
    w = Window.partitionBy(*keys, "status").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("stale", F.sum("delta").over(w).cast("bigint")).select(*keys, "day", "status", "stale")


def owner_caseload(history: DataFrame, status: str = vocab.ASSISTING, by: Sequence[str] = ()) -> DataFrame:
    """Owners per caseload among cases now in ``status``, with the mean caseload.

    The owner is ``owner_id`` on the case's last history row; cases without
    an owner are left out.
    """
    keys = list(by)
    last = latest_row_per_case(history.where(F.col("current_status") == F.lit(status)), keys)
    loads = last.where(F.col("owner_id").isNotNull()).groupBy(*keys, "owner_id").agg(
        F.count_distinct("case_id").alias("caseload")
    )
    per_load = loads.groupBy(*keys, "caseload").agg(F.count(F.lit(1)).alias("owners"))
    if keys:
        means = loads.groupBy(*keys).agg(F.avg("caseload").alias("mean_caseload"))
        return per_load.join(means, keys, "inner").select(*keys, "caseload", "owners", "mean_caseload")
    mean = loads.select(F.avg("caseload")).scalar()
    return per_load.select("caseload", "owners", mean.alias("mean_caseload"))
