"""Run a Spark job and its expected-result SQL over the same folder and compare the rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "case_events",
    "collaborations",
    "surveys",
    "plan_items",
    "deliveries",
    "municipalities",
    "counties",
    "region_overrides",
    "reason_causes",
    "plan_topics",
)


VERSIONED = ("case_events", "collaborations", "surveys", "plan_items")


def by_source_position(sql: str, version_orders: dict[str, str]) -> str:
    """The statement with ties between versions settled by file row, last row first,
    which is how the jobs settle them on file sources."""
    for order in version_orders.values():
        sql = sql.replace(order, "ingested_at DESC, file_row_number DESC")
    return sql


def duckdb_frame(folder: str, sql: str, row_numbers: bool = False) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        extra = ", file_row_number = true" if row_numbers and name in VERSIONED else ""
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}'{extra})")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str], date_columns: set[str] = frozenset()) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        vals = [_norm(v) for v in rec]
        vals = [v[:10] if (c in date_columns and isinstance(v, str)) else v for c, v in zip(columns, vals)]
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, folder: str, sql: str, tolerance: float = 1e-6, version_orders=None) -> tuple[bool, str]:
    """(equal, message). Columns follow the Spark result; floats match within ``tolerance``.

    With ``version_orders`` the expected result settles version ties by file row.
    """
    columns = spark_df.columns
    got = spark_df.toPandas()
    if version_orders:
        want = duckdb_frame(folder, by_source_position(sql, version_orders), row_numbers=True)
    else:
        want = duckdb_frame(folder, sql)
    missing = [c for c in columns if c not in want.columns]
    if missing:
        return False, f"expected result lacks columns {missing}"
    dates = {f.name for f in spark_df.schema.fields if f.dataType.simpleString() == "date"}
    a, b = rows(got, columns, dates), rows(want, columns, dates)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} expected {len(b)}"
    for ra, rb in zip(a, b):
        for x, y, c in zip(ra, rb, columns):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if abs(x - y) > tolerance * max(1.0, abs(y)):
                    return False, f"column {c}: {ra} != {rb}"
            elif x != y:
                return False, f"column {c}: {ra} != {rb}"
    return True, f"{len(a)} rows equal"
