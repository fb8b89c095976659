"""Bin indexes over fixed, uneven edges.

Both helpers compile to ``CASE WHEN`` chains, which stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_bin(x: Column, edges: Sequence[float], outside: int | None = -1) -> Column:
    """Index ``i`` with ``edges[i] < x <= edges[i + 1]``; ``outside`` when none.

    A null ``x`` gives null.
    """
    expr = None
    for i in range(len(edges) - 1):
        cond = (x > F.lit(float(edges[i]))) & (x <= F.lit(float(edges[i + 1])))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(outside)))


def left_closed_bucket(x: Column, lower_edges: Sequence[float]) -> Column:
    """Index of the largest lower edge not above ``x``; the last bucket is open.

    Values below the first edge and nulls give null.
    """
    expr = None
    for i in reversed(range(len(lower_edges))):
        cond = x >= F.lit(float(lower_edges[i]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))
