"""Case flow metrics over status histories: transitions, stocks and throughput.

Every operator takes ``by``, extra key columns such as ``scope``, so one plan
computes the country and all regions at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.calendar import month_key, month_start
from caseflow.functions.timeutil import date_lit
from caseflow.operators.series import calendar_grid, order_by_vocabulary, trailing_periods, with_values


def status_transitions(history: DataFrame, by: Sequence[str] = (), deleted: str = vocab.DELETED) -> DataFrame:
    """Rows per (previous status, status), leaving out each case's first row and
    cases whose current status is deleted."""
    return (
        history.where((F.col("current_status") != F.lit(deleted)) & F.col("previous_status").isNotNull())
        .groupBy(*by, "previous_status", "status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def status_node_totals(
    transitions: DataFrame, by: Sequence[str] = (), statuses: Sequence[str] = vocab.GRAPH_STATUSES
) -> DataFrame:
    """Inflow, outflow and displayed total of each graph node, always all nodes.

    The root (the first status) displays its inflow plus the largest edge.
    """
    keys = list(by)
    inflow = transitions.groupBy(*keys, F.col("status").alias("node")).agg(F.sum("transitions").alias("inflow"))
    outflow = transitions.groupBy(*keys, F.col("previous_status").alias("node")).agg(
        F.sum("transitions").alias("outflow")
    )
    top = transitions.groupBy(*keys).agg(F.max("transitions").alias("_top_edge"))
    nodes = F.array(*[F.struct(F.lit(s).alias("node"), F.lit(i + 1).alias("position")) for i, s in enumerate(statuses)])
    grid = top.select(*keys, "_top_edge", F.explode(nodes).alias("_n")).select(
        *keys, "_top_edge", F.col("_n.node").alias("node"), F.col("_n.position").alias("position")
    )
    out = with_values(grid, inflow, keys + ["node"], ["inflow"])
    out = with_values(out, outflow, keys + ["node"], ["outflow"])
    root = F.lit(statuses[0])
    label = F.col("inflow") + F.when(F.col("node") == root, F.coalesce(F.col("_top_edge"), F.lit(0))).otherwise(0)
    return out.select(
        *keys,
        F.col("node").alias("status"),
        F.col("position").cast("int").alias("position"),
        "inflow",
        "outflow",
        label.cast("bigint").alias("label_total"),
    )


def cases_per_status(history: DataFrame, by: Sequence[str] = (), order: Sequence[str] = vocab.CASE_STATUSES) -> DataFrame:
    """Distinct active cases per current status, with the status's position."""
    return (
        history.where(F.col("is_active"))
        .groupBy(*by, "current_status")
        .agg(F.count_distinct("case_id").alias("cases"))
        .withColumn("position", order_by_vocabulary(F.col("current_status"), order))
        .select(*by, "current_status", "position", "cases")
    )


def active_cases_by_dimension(history: DataFrame, column: str = "region", by: Sequence[str] = ()) -> DataFrame:
    """Distinct active cases per value of ``column`` and current status, with the
    value's own distinct total and its rank by that total (ties by value)."""
    keys = list(by)
    active = history.where(F.col("is_active"))
    cells = active.groupBy(*keys, column, "current_status").agg(F.count_distinct("case_id").alias("cases"))
    totals = active.groupBy(*keys, column).agg(F.count_distinct("case_id").alias(f"{column}_total"))
    # One row per value: a small aggregate, ranked within each key group.
    w = Window.partitionBy(*keys).orderBy(F.col(f"{column}_total").desc(), F.col(column).asc())
    totals = totals.withColumn(f"{column}_rank", F.row_number().over(w).cast("int"))
    return cells.join(totals, keys + [column], "inner").select(
        *keys, column, "current_status", "cases", f"{column}_total", f"{column}_rank"
    )


def status_changes(history: DataFrame, statuses: Sequence[str], period_col: str, by: Sequence[str] = ()) -> DataFrame:
    """+1 to each row's status and -1 to its previous status, summed per period.

    Rows are exploded into at most two signed entries and aggregated right
    away, so the result has one row per (keys, period, status).
    """
    entries = F.array(
        F.struct(F.col("status").alias("s"), F.lit(1).alias("d")),
        F.struct(F.col("previous_status").alias("s"), F.lit(-1).alias("d")),
    )
    exploded = history.select(*by, period_col, F.explode(entries).alias("_e")).select(
        *by, period_col, F.col("_e.s").alias("status"), F.col("_e.d").alias("d")
    )
    return (
        exploded.where(F.col("status").isin(*statuses))
        .groupBy(*by, period_col, "status")
        .agg(F.sum("d").cast("bigint").alias("delta"))
    )


def _stock(
    history: DataFrame,
    unit: str,
    period_expr,
    as_of,
    statuses: Sequence[str],
    by: Sequence[str],
    keys_frame: DataFrame | None,
) -> DataFrame:
    keys = list(by)
    h = history.withColumn("period", period_expr)
    changes = status_changes(h, statuses, "period", keys)
    lo = h.select(F.min("period")).scalar()
    hi = date_lit(as_of) if unit == "day" else F.trunc(date_lit(as_of), "month")
    status_arr = F.array(*[F.lit(s) for s in statuses])
    if keys:
        base = keys_frame if keys_frame is not None else h.select(*keys).distinct()
    else:
        base = None
    grid = calendar_grid(base, lo, hi, unit, spark=history.sparkSession).withColumn("status", F.explode(status_arr))
    filled = with_values(grid, changes, keys + ["period", "status"], ["delta"])
    w = Window.partitionBy(*keys, "status").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("closing", F.sum("delta").over(w).cast("bigint")).withColumn(
        "opening", (F.col("closing") - F.col("delta")).cast("bigint")
    )


def status_stock_monthly(
    history: DataFrame,
    as_of,
    statuses: Sequence[str] = vocab.STOCK_STATUSES,
    months: int = 12,
    by: Sequence[str] = (),
) -> DataFrame:
    """Opening and closing stock per month and status over the last ``months``
    months up to the month of ``as_of``; stocks use all earlier months."""
    stock = _stock(history, "month", month_start(F.col("changed_at")), as_of, statuses, by, None)
    stock = trailing_periods(stock, "period", F.trunc(date_lit(as_of), "month"), "month", months)
    return stock.select(*by, month_key(F.col("period")).alias("month"), "status", "opening", "closing")


def status_stock_daily(
    history: DataFrame,
    as_of,
    statuses: Sequence[str] = vocab.STOCK_STATUSES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Opening and closing stock per day and status, from the first event date to
    ``as_of``, on one calendar shared by every key group."""
    stock = _stock(history, "day", F.to_date("changed_at"), as_of, statuses, by, None)
    return stock.select(*by, F.col("period").alias("day"), "status", "opening", "closing")


def status_throughput_monthly(
    history: DataFrame,
    as_of,
    status: str = vocab.ASSISTING,
    months: int = 12,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows entering and leaving ``status`` per month, zero-filled, last ``months``."""
    keys = list(by)
    h = history.withColumn("period", month_start(F.col("changed_at")))
    counts = h.groupBy(*keys, "period").agg(
        F.count_if(F.col("status") == F.lit(status)).alias("entries"),
        F.count_if(F.col("previous_status") == F.lit(status)).alias("exits"),
    )
    lo = h.select(F.min("period")).scalar()
    hi = F.trunc(date_lit(as_of), "month")
    base = h.select(*keys).distinct() if keys else None
    grid = calendar_grid(base, lo, hi, "month", spark=history.sparkSession)
    filled = with_values(grid, counts, keys + ["period"], ["entries", "exits"])
    filled = trailing_periods(filled, "period", hi, "month", months)
    return filled.select(*keys, month_key(F.col("period")).alias("month"), "entries", "exits")


def completions_monthly(history: DataFrame, by: Sequence[str] = (), status: str = vocab.COMPLETED) -> DataFrame:
    """Rows reaching ``status`` per month; months without any are absent."""
    return (
        history.where(F.col("status") == F.lit(status))
        .groupBy(*by, month_key(F.col("changed_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("completions"))
    )
