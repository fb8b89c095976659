"""Row filters shared by the jobs: segments and live rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import vocab


def filter_segment(df: DataFrame, column: str, values: str | Sequence[str] | None) -> DataFrame:
    """Rows whose ``column`` is one of ``values``; None keeps every row."""
    if values is None:
        return df
    if isinstance(values, str):
        values = [values]
    return df.where(F.col(column).isin(*values))


def filter_live_rows(
    df: DataFrame,
    flag: str | None = None,
    status_col: str | None = "status",
    deleted: str = vocab.DELETED,
) -> DataFrame:
    """Drop deleted rows and, with ``flag``, rows whose flag is not true.

    Run it after choosing the latest version, or an older live version would
    stand in for a deleted one. A null status is not a deletion.
    """
    cond = F.lit(True)
    if status_col is not None:
        cond = cond & ~F.col(status_col).eqNullSafe(F.lit(deleted))
    if flag is not None:
        cond = cond & F.coalesce(F.col(flag), F.lit(False))
    return df.where(cond)
