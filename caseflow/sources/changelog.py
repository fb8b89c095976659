"""Version selection over change logs.

Each change-log table holds several versions of a row; the version with the
newest ingest time wins. The ingest cutoff runs before the choice, so an older
version wins when the newest one arrived after the cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.timeutil import ts_lit


def _order(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Keep one row per key: the first by ``order_by``.

    ``order_by`` lists sort expressions, newest first (use ``.desc()``).
    Planned as a ``row_number() == 1`` window, which Spark turns into a
    per-partition top-1 before the shuffle (WindowGroupLimit), so only one
    candidate per key and input partition crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


# Position of each row in its source, added by ``Tables`` to change-log reads.
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"


def with_source_position(df: DataFrame, rows: bool = True) -> DataFrame:
    """Add the file and row index of each row from the file scan's metadata.

    They cost no data columns and are pruned whenever unused. Only parquet scans know
    row indexes; without ``rows``, a hash of the row stands in, which is as stable.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        (F.col("_metadata.row_index") if rows else F.xxhash64(*df.columns)).alias(SOURCE_ROW),
    )


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str = "ingested_at",
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """The newest ingested version of each key; exact repeats give one row.

    Differing versions with the same ingest time are settled by
    ``tie_breakers`` in ascending order (nulls first). By default the row
    written last in the source wins when the source position is known, so
    reruns over the same files pick the same row while the scan still reads
    only the columns a query needs.
    """
    positioned = SOURCE_FILE in df.columns and SOURCE_ROW in df.columns
    if tie_breakers is None:
        order = [F.col(version_col).desc()]
        if positioned:
            order += [F.col(SOURCE_FILE).desc(), F.col(SOURCE_ROW).desc()]
    else:
        order = [F.col(version_col).desc()] + [F.col(c).asc_nulls_first() for c in tie_breakers]
    out = latest_per_key(df, keys, order)
    return out.drop(SOURCE_FILE, SOURCE_ROW) if positioned else out


def snapshot_at_cutoff(df: DataFrame, cutoff, version_col: str = "ingested_at") -> DataFrame:
    """The log as known strictly before ``cutoff`` (a filter pushed to the scan)."""
    if cutoff is None:
        return df
    return df.where(F.col(version_col) < ts_lit(cutoff))


def latest_before(
    df: DataFrame,
    keys: Sequence[str],
    cutoff,
    version_col: str = "ingested_at",
) -> DataFrame:
    """Apply the cutoff, then keep the newest version per key."""
    return latest_version(snapshot_at_cutoff(df, cutoff, version_col), keys, version_col)


def owners_concerned(log: DataFrame, arrived: DataFrame, key: str, owner: str) -> DataFrame:
    """The owners that newly arrived versions concern.

    A new version can move its key to another owner, so every owner that the key ever
    had is concerned.
    """
    return log.join(arrived.select(key).distinct(), key, "left_semi").select(owner).distinct()


def versions_behind(log: DataFrame, owners: DataFrame, key: str, owner: str) -> DataFrame:
    """All versions of every key that ever belonged to one of the owners.

    Semi joins, so only these rows are shuffled further.
    """
    keys = log.join(owners, owner, "left_semi").select(key).distinct()
    return log.join(keys, key, "left_semi")
