"""Undo-aware status histories of cases.

The history is rebuilt from the status stream of the event log in four steps,
all as windows over one ``case_id`` partitioning (one shuffle):

1. drop UNDO events that repeat the previous status (no-op undos);
2. cancel undone steps: each remaining UNDO removes itself and the latest
   earlier surviving event, like popping a stack; an UNDO on an empty stack
   removes only itself;
3. previous status and time of each surviving event;
4. the case's current status and whether it is active.

Step 2 looks sequential but needs only two windows. Give normal events +1 and
UNDO events -1 and let ``depth`` be the running sum. A normal event survives
exactly when no later event brings ``depth`` below its own value, that is when
the running minimum of ``depth`` taken from the end of the case back to the
event equals the event's depth. Measured from the end of the case, ``depth`` is
minus the steps still to come, so every step reads a case from its newest event
back and its rows are sorted only once.

Hot cases. A window puts all events of one case into one task, so a case
holding a large share of the log would stall its stage. Cases with more than
``hot_case_rows`` events are therefore cut into ordered time chunks of about
``chunk_rows`` events. The windows run per chunk; what crosses a chunk border
(the status before the chunk, the depth offset, the lowest depth of all later
chunks, the last survivor before the chunk and the case's last survivor) comes
from per-chunk summary rows, a table with one row per chunk. Ordinary cases
keep the single-shuffle path. Events that share one timestamp always share a
chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.timeutil import micros_between, ts_lit

# A case with more status events than this is split into ordered chunks.
HOT_CASE_ROWS = 2_000_000
# Target number of events per chunk of a split case.
CHUNK_ROWS = 500_000

HISTORY_COLUMNS: tuple[str, ...] = (
    "event_id",
    "case_id",
    "org_id",
    "owner_id",
    "status",
    "event_kind",
    "changed_at",
    "created_at",
    "closed_at",
    "region",
    "previous_status",
    "previous_changed_at",
    "current_status",
    "is_active",
)


def case_window(by: Sequence[str] = (), case_col: str = "case_id", descending: bool = False):
    """Events of one case (per extra key in ``by``) in time order, ties by event id."""
    order = [F.col("changed_at"), F.col("event_id")]
    if descending:
        order = [c.desc() for c in order]
    return Window.partitionBy(*by, case_col).orderBy(*order)


def _is_undo(undo_kind: str) -> Column:
    return F.coalesce(F.col("event_kind") == F.lit(undo_kind), F.lit(False))


def mark_noop_undos(events: DataFrame, by: Sequence[str] = (), undo_kind: str = vocab.UNDO_KIND) -> DataFrame:
    """Flag ``noop_undo``: an UNDO whose status equals that of the event just before it."""
    prev = F.lead("status").over(case_window(by, descending=True))
    return events.withColumn("noop_undo", _is_undo(undo_kind) & F.coalesce(F.col("status") == prev, F.lit(False)))


def drop_noop_undos(events: DataFrame, by: Sequence[str] = (), undo_kind: str = vocab.UNDO_KIND) -> DataFrame:
    """Drop no-op undos in one pass over the original order."""
    return mark_noop_undos(events, by, undo_kind).where(~F.col("noop_undo")).drop("noop_undo")


def cancel_undone_events(events: DataFrame, by: Sequence[str] = (), undo_kind: str = vocab.UNDO_KIND) -> DataFrame:
    """Remove every UNDO together with the latest earlier surviving event it undoes."""
    from_end = case_window(by, descending=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.when(_is_undo(undo_kind), F.lit(-1)).otherwise(F.lit(1))
    return (
        events.withColumn("_depth", step - F.sum(step).over(from_end))
        .withColumn("_floor_after", F.min("_depth").over(from_end))
        .where(~_is_undo(undo_kind) & (F.col("_floor_after") == F.col("_depth")))
        .drop("_depth", "_floor_after")
    )


def add_previous_and_current(
    history: DataFrame,
    by: Sequence[str] = (),
    active_statuses: Sequence[str] = vocab.ACTIVE_STATUSES,
) -> DataFrame:
    """Previous status and time per event, and the case's current status and activity."""
    w = case_window(by, descending=True)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    current = F.first("status").over(whole)
    return history.withColumns(
        {
            "previous_status": F.lead("status").over(w),
            "previous_changed_at": F.lead("changed_at").over(w),
            "current_status": current,
            "is_active": current.isin(*active_statuses),
        }
    )


def split_hot_cases(
    events: DataFrame,
    by: Sequence[str] = (),
    hot_case_rows: int = HOT_CASE_ROWS,
    chunk_rows: int = CHUNK_ROWS,
    time_col: str = "changed_at",
) -> tuple[DataFrame, DataFrame]:
    """Rows of ordinary cases, and rows of hot cases with an ordered ``_chunk`` number.

    The per-case sizes are a partial aggregate, so counting a hot case costs
    no more than counting a small one. A hot case's time span is cut into
    equal-width slices sized for ``chunk_rows`` events each; the chunk number
    grows with ``time_col``. The hot-case table has at most
    ``rows / hot_case_rows`` rows; Spark picks its join strategy at run time.
    """
    keys = [*by, "case_id"]
    sizes = (
        events.where(F.col("case_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(time_col).alias("_t0"),
            F.max(time_col).alias("_t1"),
        )
        .where(F.col("_n") > F.lit(hot_case_rows))
    )
    # in double: a span of decades in microseconds times the chunk size overflows a long
    span = (micros_between("_t0", "_t1") + F.lit(1)).cast("double")
    hot = sizes.select(
        *keys,
        "_t0",
        F.greatest(F.lit(1), F.ceil(span * F.lit(chunk_rows) / F.col("_n"))).cast("bigint").alias("_width"),
    )
    ordinary = events.join(hot.select(*keys), keys, "left_anti").select(*events.columns)
    chunk = F.floor(micros_between("_t0", time_col) / F.col("_width")).cast("bigint")
    hot_rows = events.join(hot, keys, "inner").withColumn("_chunk", chunk).select(*events.columns, "_chunk")
    return ordinary, hot_rows


def _chunk_window(by: Sequence[str], descending: bool = False):
    return case_window([*by, "case_id"], case_col="_chunk", descending=descending)


def _chunks_of_case(by: Sequence[str]):
    return Window.partitionBy(*by, "case_id").orderBy("_chunk")


def _position() -> Column:
    return F.struct("changed_at", "event_id")


def _mark_noop_undos_chunked(rows: DataFrame, by: Sequence[str], undo_kind: str) -> DataFrame:
    """``mark_noop_undos`` on chunked rows: a chunk's first event looks back at
    the last status of the chunk before it."""
    ck = [*by, "case_id", "_chunk"]
    tails = rows.groupBy(*ck).agg(F.max_by("status", _position()).alias("_tail"))
    before = tails.select(*ck, F.lag("_tail").over(_chunks_of_case(by)).alias("_before"))
    w = _chunk_window(by)
    prev = F.when(F.row_number().over(w) == 1, F.col("_before")).otherwise(F.lag("status").over(w))
    return (
        rows.join(before, ck, "left")
        .withColumn("noop_undo", _is_undo(undo_kind) & F.coalesce(F.col("status") == prev, F.lit(False)))
        .drop("_before")
    )


def _cancel_undone_chunked(rows: DataFrame, by: Sequence[str], undo_kind: str) -> DataFrame:
    """``cancel_undone_events`` on chunked rows.

    Depth is the running sum inside the chunk plus the sum of all earlier
    chunks; the lowest depth after an event is the lower of the running
    minimum to the end of its chunk and the lowest depth of any later chunk.
    """
    ck = [*by, "case_id", "_chunk"]
    w = _chunk_window(by)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_end = _chunk_window(by, descending=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.when(_is_undo(undo_kind), F.lit(-1)).otherwise(F.lit(1))
    local = rows.withColumn("_local", F.sum(step).over(running)).withColumn(
        "_local_floor", F.min("_local").over(from_end)
    )
    chunks = _chunks_of_case(by)
    summary = (
        local.groupBy(*ck)
        .agg(F.sum(step).alias("_total"), F.min("_local").alias("_local_min"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_total").over(chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("_chunk_min", F.col("_local_min") + F.col("_offset"))
        .withColumn("_later_min", F.min("_chunk_min").over(chunks.rowsBetween(1, Window.unboundedFollowing)))
        .select(*ck, "_offset", "_later_min")
    )
    depth = F.col("_local") + F.col("_offset")
    floor_after = F.least(F.col("_local_floor") + F.col("_offset"), F.col("_later_min"))
    return (
        local.join(summary, ck, "inner")
        .where(~_is_undo(undo_kind) & (floor_after == depth))
        .drop("_local", "_local_floor", "_offset", "_later_min")
    )


def _previous_and_current_chunked(
    survivors: DataFrame, by: Sequence[str], active_statuses: Sequence[str]
) -> DataFrame:
    """``add_previous_and_current`` on chunked rows, carrying the last survivor
    of earlier chunks across chunk borders."""
    ck = [*by, "case_id", "_chunk"]
    chunks = _chunks_of_case(by)
    tails = survivors.groupBy(*ck).agg(
        F.max_by("status", _position()).alias("_tail_status"),
        F.max_by("changed_at", _position()).alias("_tail_at"),
    )
    carried = tails.select(
        *ck,
        F.lag("_tail_status").over(chunks).alias("_before_status"),
        F.lag("_tail_at").over(chunks).alias("_before_at"),
        F.max_by("_tail_status", "_chunk").over(Window.partitionBy(*by, "case_id")).alias("current_status"),
    )
    w = _chunk_window(by)
    first = F.row_number().over(w) == 1
    return (
        survivors.join(carried, ck, "inner")
        .withColumns(
            {
                "previous_status": F.when(first, F.col("_before_status")).otherwise(F.lag("status").over(w)),
                "previous_changed_at": F.when(first, F.col("_before_at")).otherwise(F.lag("changed_at").over(w)),
                "is_active": F.col("current_status").isin(*active_statuses),
            }
        )
        .drop("_before_status", "_before_at")
    )


def _status_history_chunked(
    rows: DataFrame, by: Sequence[str], undo_kind: str, active_statuses: Sequence[str]
) -> DataFrame:
    kept = _mark_noop_undos_chunked(rows, by, undo_kind).where(~F.col("noop_undo")).drop("noop_undo")
    survivors = _cancel_undone_chunked(kept, by, undo_kind)
    return _previous_and_current_chunked(survivors, by, active_statuses).drop("_chunk")


def status_history(
    status_events: DataFrame,
    by: Sequence[str] = (),
    undo_kind: str = vocab.UNDO_KIND,
    active_statuses: Sequence[str] = vocab.ACTIVE_STATUSES,
    hot_case_rows: int | None = HOT_CASE_ROWS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """The rebuilt history: one row per surviving status event, all input columns kept.

    Cases with more than ``hot_case_rows`` events go through the chunked path
    (see the module notes); ``hot_case_rows=None`` keeps every case whole.
    """
    if hot_case_rows is None:
        kept = drop_noop_undos(status_events, by, undo_kind)
        survivors = cancel_undone_events(kept, by, undo_kind)
        return add_previous_and_current(survivors, by, active_statuses)
    ordinary, hot = split_hot_cases(status_events, by, hot_case_rows, chunk_rows)
    whole = status_history(ordinary, by, undo_kind, active_statuses, hot_case_rows=None)
    split = _status_history_chunked(hot, by, undo_kind, active_statuses)
    return whole.unionByName(split.select(*whole.columns))


def add_previous(
    rows: DataFrame, column: str, name: str, hot_case_rows: int | None = None, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add ``name``: the value of ``column`` on the case's row before; null on its first.

    Hot cases are split as in ``status_history``.
    """
    if hot_case_rows is None:
        return rows.withColumn(name, F.lag(column).over(case_window()))
    ordinary, hot = split_hot_cases(rows, (), hot_case_rows, chunk_rows)
    ck = ["case_id", "_chunk"]
    tails = hot.groupBy(*ck).agg(F.max_by(column, _position()).alias("_tail"))
    before = tails.select(*ck, F.lag("_tail").over(_chunks_of_case(())).alias("_before"))
    w = _chunk_window(())
    previous = F.when(F.row_number().over(w) == 1, F.col("_before")).otherwise(F.lag(column).over(w))
    split = hot.join(before, ck, "left").withColumn(name, previous).drop("_before", "_chunk")
    whole = add_previous(ordinary, column, name)
    return whole.unionByName(split)


def undo_anomaly_check(
    status_events: DataFrame,
    by: Sequence[str] = (),
    threshold: int = 10,
    undo_kind: str = vocab.UNDO_KIND,
    raise_error: bool = False,
    hot_case_rows: int | None = HOT_CASE_ROWS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Count no-op undos per ``by`` group and flag groups above ``threshold``.

    The result is a DataFrame, so the check stays lazy. With ``raise_error``
    the counts are fetched (one small row per group) and a failing group
    raises ``ValueError``. Hot cases are split as in ``status_history``.
    """
    if hot_case_rows is None:
        flagged = mark_noop_undos(status_events, by, undo_kind)
    else:
        ordinary, hot = split_hot_cases(status_events, by, hot_case_rows, chunk_rows)
        flagged = mark_noop_undos(ordinary, by, undo_kind).select(*by, "noop_undo").unionByName(
            _mark_noop_undos_chunked(hot, by, undo_kind).select(*by, "noop_undo")
        )
    out = flagged.groupBy(*by).agg(F.count_if(F.col("noop_undo")).alias("noop_undos"))
    out = out.withColumn("threshold", F.lit(threshold).cast("bigint")).withColumn(
        "passed", F.col("noop_undos") <= F.col("threshold")
    )
    if raise_error:
        failed = out.where(~F.col("passed")).limit(1).collect()
        if failed:
            raise ValueError(f"too many no-op undo events: {failed[0].asDict()}")
    return out


def drop_cases_where(
    history: DataFrame, condition: Column, by: Sequence[str] = (), whole_cases: bool = False
) -> DataFrame:
    """Remove every row of a case when ``condition`` holds on any of its rows.

    With ``whole_cases``, for histories without hot cases, a window over the case
    finds that out in the partitioning that the history already has. Otherwise the
    cases to drop are a distinct list, joined away with an anti join, so that a
    large case is streamed and never held in one group.
    """
    keys = [*by, "case_id"]
    if whole_cases:
        hit = F.max(F.coalesce(condition, F.lit(False))).over(Window.partitionBy(*keys))
        return history.withColumn("_hit", hit).where(~F.col("_hit")).select(*history.columns)
    hits = history.where(F.coalesce(condition, F.lit(False))).select(*keys).distinct()
    return history.join(hits, keys, "left_anti").select(*history.columns)


def drop_long_closed_cases(
    history: DataFrame, as_of, days: int = 365, by: Sequence[str] = (), whole_cases: bool = False
) -> DataFrame:
    """Drop cases with any ``closed_at`` strictly before ``as_of - days``; nulls never drop."""
    limit = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return drop_cases_where(history, F.col("closed_at") < limit, by, whole_cases)


def recent_case_cohort(
    history: DataFrame, as_of, days: int = 730, by: Sequence[str] = (), whole_cases: bool = False
) -> DataFrame:
    """Keep cases with no ``created_at`` strictly before ``as_of - days``."""
    limit = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return drop_cases_where(history, F.col("created_at") < limit, by, whole_cases)


def latest_row_per_case(df: DataFrame, by: Sequence[str] = (), case_col: str = "case_id") -> DataFrame:
    """The last row of each case by ``changed_at``, ties by the greater ``event_id``."""
    w = case_window(by, case_col, descending=True)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
