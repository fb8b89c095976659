"""Exact top-k search by inner product, block by block.

A pack of rows is cut into ranges of rows that share their heaviest component. Each
block keeps the greatest and least value of every component, so that a query's products
with them add up to a score that no row of the block exceeds. A query takes the blocks
from the highest such bound down and stops where the bound falls below its k-th best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm import vectors
from caseflow.llm.vectors import Best, inner_products

#: Rows in a block.
BLOCK = 128


class _Search:
    """One pack of queries and the best it has found."""

    def __init__(self, queries: dict[str, np.ndarray], k: int):
        self.ids, self.values = queries["id"], queries["values"]
        self.best = Best(len(self.ids), k, queries["low"])

    def visit(self, rows: dict[str, np.ndarray]) -> None:
        ids, values = rows["id"], rows["values"]
        if not values.shape[1]:
            values, self.values = np.zeros((len(ids), 1), np.int64), np.zeros((len(self.ids), 1), np.int64)
        heaviest = np.abs(values).argmax(axis=1)
        order = np.lexsort((values[np.arange(len(ids)), heaviest], heaviest))
        ids, values = ids[order], values[order]
        starts = np.arange(0, len(ids), BLOCK)
        bounds = inner_products(np.maximum(self.values, 0), np.maximum.reduceat(values, starts))
        bounds += inner_products(np.minimum(self.values, 0), np.minimum.reduceat(values, starts))
        turns = np.argsort(-bounds, axis=1, kind="stable")
        for turn in turns.T:
            hopeful = np.flatnonzero(bounds[np.arange(len(turn)), turn] >= self.best.low)
            if not len(hopeful):
                break
            for block in np.unique(turn[hopeful]):
                members = hopeful[turn[hopeful] == block]
                self.score(members, ids[starts[block] : starts[block] + BLOCK], values[starts[block] : starts[block] + BLOCK])

    def score(self, members: np.ndarray, ids: np.ndarray, values: np.ndarray) -> None:
        scores = inner_products(self.values[members], values)
        at, row = np.nonzero((scores >= self.best.low[members, None]) & (self.ids[members, None] != ids))
        self.best.add(members[at], scores[at, row], ids[row])

    def found(self) -> pa.RecordBatch:
        best = self.best
        return pa.RecordBatch.from_arrays([pa.array(self.ids[best.places]), pa.array(best.ids), pa.array(best.scores)], ["query_id", "id", "score"])


def _best(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    pairs = vectors.facing(queries, rows)
    found = vectors.searched(pairs, lambda pack: _Search(pack, k), _Search.visit, _Search.found, "query_id long, id long, score long")
    return vectors.ranked(found, ["query_id"], k)


def top_k(table: DataFrame, wanted: Column | str, k: int, scale: float, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row where ``wanted`` (a condition on ``id``) holds, its k best other rows.

    Components count as floor(scale * x); the score is their integer inner product, and
    ties go to the smaller id. Returns query_id, rank from 1, the found row's id and score;
    all other rows if there are fewer than k. ``quantised`` says which rows take part.
    Queries are first searched among themselves, which tells each how good its k best
    must be before it meets all rows.
    """
    rows = vectors.quantised(table.select(id, vector), scale, id, vector)
    wanted = F.expr(wanted) if isinstance(wanted, str) else wanted
    queries = rows.withColumnRenamed("id", id).where(wanted).withColumnRenamed(id, "id")
    none = F.lit(vectors.LEAST).cast("long")
    first = _best(queries.withColumn("low", none), queries, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("low"))
    queries = queries.join(first, "id", "left").withColumn("low", F.coalesce("low", none))
    return _best(queries, rows, k).select("query_id", "rank", F.col("id").alias(id), "score")
