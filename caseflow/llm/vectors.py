"""Vectors as integers, compared in blocks: a set of queries against all rows.

Both sides are dealt into packs of at most about ``PACK`` vectors. Packs of rows form
stripes, every pack of queries visits every stripe, and what it has found so far in a
stripe narrows what is looked for in the rest of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.tables import stored

PACK = 1024
#: Packs of rows in a stripe, which one task sorts and holds.
STRIPE_PACKS = 64
LEAST = np.iinfo(np.int64).min


def quantised(vectors: DataFrame, scale: float, id: str = "vec_id", vector: str = "embedding", carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows (id, carried columns, values) with each component x as floor(scale * x), stored.

    Rows without an id, without a vector, or with a null, infinite or NaN component are
    left out. Shorter vectors are filled up with zeros. Of rows that share an id, the
    least by carried columns and values counts.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    rows = vectors.where(F.col(id).isNotNull() & usable).select(F.col(id).alias("id"), F.struct(*carry, values.alias("values")).alias("row"))
    rows = stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    width = rows.agg(F.max(F.size("values"))).first()[0] or 0
    return rows.withColumn("values", F.concat("values", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("values"))))


def packs(rows: DataFrame, name: str) -> DataFrame:
    """The rows in packs: a number, and the pack's rows as an array of structs under ``name``."""
    number = max(1, -(-rows.count() // PACK))
    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(number)).alias("pack")).agg(F.collect_list(F.struct(*rows.columns)).alias(name))


def facing(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """Every pack of queries beside every pack of rows, as (pack, queries, rows).

    Queries are copied once per stripe. Within a stripe the packs of rows follow each
    other for one pack of queries.
    """
    row_packs = packs(rows, "rows")
    number = max(1, -(-rows.count() // PACK))
    stripes = min(number, max(number // STRIPE_PACKS, 2 * rows.sparkSession.sparkContext.defaultParallelism))
    dealt = packs(queries, "queries").withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
    row_packs = row_packs.select((F.col("pack") % stripes).cast("int").alias("stripe"), "rows")
    return dealt.hint("merge").join(row_packs, "stripe").select("pack", "queries", "rows")


def unpacked(packed: pa.Scalar) -> dict[str, np.ndarray]:
    """Columns of a pack as arrays; arrays of numbers, all of one length, become matrices."""
    rows, columns = packed.values, {}
    for field in rows.type:
        column = rows.field(field.name)
        if pa.types.is_list(field.type):
            columns[field.name] = column.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        else:
            columns[field.name] = column.to_numpy(zero_copy_only=False)
    return columns


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of a and b, held within 64 bits.

    Floating-point products are exact while no partial sum can leave the mantissa.
    """
    largest = np.linalg.norm(a.astype(float), axis=1).max(initial=0) * np.linalg.norm(b.astype(float), axis=1).max(initial=0)
    if largest < 1 << 52:
        kind = np.float32 if largest < 1 << 23 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, LEAST + 1, -(LEAST + 1)).astype(np.int64)


class Best:
    """The k best (score, id) found so far for each of n places: high scores first, then small ids."""

    def __init__(self, n: int, k: int, low: np.ndarray | None = None):
        self.k = k
        #: Score from which a find can still be among the k best.
        self.low = np.full(n, LEAST) if low is None else low.copy()
        self.places, self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, places: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = scores >= self.low[places]
        if not fits.any():
            return
        places = np.concatenate([self.places, places[fits]])
        scores = np.concatenate([self.scores, scores[fits]])
        ids = np.concatenate([self.ids, ids[fits]])
        order = np.lexsort((ids, -scores, places))
        places = places[order]
        rank = np.arange(len(places)) - np.searchsorted(places, places)
        order, places, rank = order[rank < self.k], places[rank < self.k], rank[rank < self.k]
        self.places, self.scores, self.ids = places, scores[order], ids[order]
        last = rank == self.k - 1
        self.low[places[last]] = np.maximum(self.low[places[last]], self.scores[last])


def searched(
    pairs: DataFrame, start: Callable[[dict], object], visit: Callable[[object, dict], None], found: Callable[[object], pa.RecordBatch], schema: str
) -> DataFrame:
    """What each pack of queries finds while it meets packs of rows one after another.

    ``start`` makes a search from a pack of queries, ``visit`` takes it through one pack
    of rows, and ``found`` gives its results once another pack of queries follows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = search = None
        for batch in batches:
            for pack, queries, rows in zip(*batch.columns, strict=True):
                if search is None or pack != current:
                    if search is not None:
                        yield found(search)
                    current, search = pack, start(unpacked(queries))
                visit(search, unpacked(rows))
        if search is not None:
            yield found(search)

    return pairs.mapInArrow(run, schema)


def ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The k best rows per group with their rank: high scores first, then small ids."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
