"""As-of joins: what was known about a key at each row's own moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.calendar import month_start


def with_values_as_of(rows: DataFrame, moment: Column, log: DataFrame, on: str, values: Sequence[Column], order: Sequence[str]) -> DataFrame:
    """Add ``values`` from the last row of ``log`` at or before each row's ``moment``.

    ``order`` names the log's time column and its tie breakers. Values are null where no
    such row exists. Both sides are laid out by key and month; each month passes its last
    values on, so that a key with very many rows is spread over its months.
    """
    time = order[0]
    ties = F.struct(*(F.col(c) for c in order[1:]))
    known = log.select(F.col(on), F.col(time).alias("_time"), ties.alias("_ties"), F.struct(*values).alias("_values"))
    asked = rows.select(F.col(on), moment.alias("_time"), F.struct(*rows.columns).alias("_row"))
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("_month", month_start(F.col("_time")))
    last = F.max_by("_values", F.when(F.col("_values").isNotNull(), F.struct("_time", "_ties")))
    earlier = Window.partitionBy(on).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = both.groupBy(on, "_month").agg(last.alias("_last")).select(on, "_month", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    # log rows come before the rows that ask at the same time
    in_month = Window.partitionBy(on, "_month").orderBy("_time", F.col("_row").isNotNull(), "_ties").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_now", F.last("_values", ignorenulls=True).over(in_month)).where("_row is not null")
    joined = found.join(passed_on, (found[on].eqNullSafe(passed_on[on])) & (found["_month"].eqNullSafe(passed_on["_month"])), "left")
    return joined.select("_row.*", F.coalesce("_now", "_before").alias("_found")).select(*rows.columns, "_found.*")
