"""Days from which a series changes at a lastingly different pace."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_division(change: np.ndarray, shortest: int, weight: float) -> list[int]:
    """Starts of the stretches that explain a series best; exact, over all divisions.

    The total to keep low is the squared difference of each value to the mean of its
    stretch, plus a penalty per stretch that grows with the usual difference between
    neighbours. Of equal totals, the fewest stretches win, then the earliest starts.
    """
    n = len(change)
    if n < 2 * shortest:
        return [0]
    penalty = weight * np.log(n) * np.mean(np.diff(change) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (change, change**2))
    equal = 1e-12 * max(1.0, squares[-1])  # rounding
    totals = np.full(n + 1, np.inf)
    totals[0] = 0
    starts: list[list[int]] = [[] for _ in range(n + 1)]
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        total = totals[begin] + squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin) + penalty
        totals[end] = total.min()
        best = np.flatnonzero(total <= totals[end] + equal).tolist()
        starts[end] = min(([*starts[b], b] for b in best), key=lambda s: (len(s), s))
    return starts[n]


def stock_change_points(stocks: DataFrame, by: tuple[str, ...] = ("scope", "status"), shortest: int = 28, weight: float = 3.0) -> DataFrame:
    """Stretches of days in which a stock changes at the same pace, per ``by`` group.

    ``stocks`` has day, opening and closing. A group has one row per day of the
    calendar, however many cases there are, so it fits a task.
    """
    series = stocks.select(*by, "day", (F.col("closing") - F.col("opening")).cast("double").alias("change"))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        starts = best_division(rows["change"].to_numpy(), shortest, weight)
        ends = [*starts[1:], len(rows)]
        days = rows["day"].tolist()
        found = [(*rows.iloc[0][list(by)], days[a], days[b - 1], rows["change"].iloc[a:b].mean()) for a, b in zip(starts, ends, strict=True)]
        return pd.DataFrame(found, columns=[*by, "first_day", "last_day", "mean_change"])

    fields = ", ".join(f"{name} string" for name in by)
    return series.groupBy(*by).applyInPandas(divide, f"{fields}, first_day date, last_day date, mean_change double")
