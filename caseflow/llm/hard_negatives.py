"""Hard negatives: rows of another label that are almost as close to an anchor as its own kind.

Every vector is rotated and stored as one bit per component, with how far it points
along that code and how much is left over. Counting common bits estimates an anchor's
product with a row; by the Cauchy-Schwarz inequality the leftover can change it only so
much. Rows whose interval cannot hold a score that counts are dropped, and the rest
get their exact integer score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm import vectors
from caseflow.llm.vectors import Best, inner_products

#: Bits per component of an anchor, whose estimates need more than one.
PLANES = 6
CODED = "id long, label string, values array<long>, code array<long>, along double, left double"


@cache
def rotation(width: int) -> np.ndarray:
    """A fixed random rotation, which spreads every vector over all components."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of unsigned 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def one_bit_codes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of rotated vectors, their products with their unit-length codes, and the length left over."""
    turned = values.astype(float) @ rotation(values.shape[1])
    along = np.abs(turned).sum(axis=1) / np.sqrt(max(1, values.shape[1]))
    left = np.sqrt(np.maximum(0, (turned**2).sum(axis=1) - along**2))
    return _words(turned > 0), along, left


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("values")
        code, along, left = one_bit_codes(values.flatten().to_numpy().reshape(len(values), -1))
        offsets = np.arange(len(values) + 1, dtype=np.int32) * code.shape[1]
        code = pa.ListArray.from_arrays(pa.array(offsets), pa.array(code.view(np.int64).ravel()))
        names = ["id", "label", "values", "code", "along", "left"]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), values, code, pa.array(along), pa.array(left)], names)


class _Anchors:
    """One pack of anchors, their bit planes and the best they have found.

    Without ``bands`` the rows of an anchor's own label are searched; with them, for each
    band of scores the rows of other labels within it.
    """

    def __init__(self, anchors: dict[str, np.ndarray], k: int):
        self.ids, self.labels, self.values = anchors["id"], anchors["label"], anchors["values"]
        self.lows, self.highs = anchors.get("lows"), anchors.get("highs")
        places = len(self.ids) if self.lows is None else self.lows.size
        self.best = Best(places, k, anchors["low"] if self.lows is None else self.lows.ravel())
        turned = self.values.astype(float) @ rotation(self.values.shape[1])
        self.length = np.linalg.norm(turned, axis=1)
        self.base = turned.min(axis=1, initial=0)
        self.step = np.maximum(turned.max(axis=1, initial=0) - self.base, 1e-300) / (2**PLANES - 1)
        levels = np.rint((turned - self.base[:, None]) / self.step[:, None]).astype(np.uint8)
        rounded = self.base[:, None] + self.step[:, None] * levels
        self.total = rounded.sum(axis=1)
        self.error = np.abs(turned - rounded).sum(axis=1)
        self.planes = [_words(levels >> plane & 1) for plane in range(PLANES)]

    def intervals(self, rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Bounds that the product of each anchor with each row cannot leave."""
        codes = rows["code"].view(np.uint64)
        root = np.sqrt(max(1, self.values.shape[1]))
        weighted = np.zeros((len(self.ids), len(codes)))
        for plane, words in enumerate(self.planes):
            for word in range(codes.shape[1]):
                weighted += np.bitwise_count(words[:, None, word] & codes[None, :, word]) * float(1 << plane)
        ones = np.bitwise_count(codes).sum(axis=1)
        with_code = (2 * (self.base[:, None] * ones + self.step[:, None] * weighted) - self.total[:, None]) / root
        error = self.error[:, None] / root
        across = np.sqrt(np.maximum(0, self.length[:, None] ** 2 - np.maximum(0, np.abs(with_code) - error) ** 2))
        along, left = rows["along"], rows["left"]
        # the last term covers rounding in the steps above
        reach = along * error + left * across + 1e-9 * (1 + self.length[:, None] * (along + left))
        return along * with_code - reach, along * with_code + reach

    def visit(self, rows: dict[str, np.ndarray]) -> None:
        least, most = self.intervals(rows)
        same = self.labels[:, None] == rows["label"]
        if self.lows is None:
            open_ = same & (self.ids[:, None] != rows["id"]) & (most >= self.best.low[:, None])
        else:
            low = self.best.low.reshape(self.lows.shape)
            open_ = ~same & (most >= low.min(axis=1, initial=-vectors.LEAST - 1)[:, None]) & (least <= self.highs.max(axis=1, initial=vectors.LEAST)[:, None])
        at, row = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
        scores = inner_products(self.values[at], rows["values"][row])
        i, j = np.nonzero(open_[np.ix_(at, row)])
        anchor, score, id = at[i], scores[i, j], rows["id"][row[j]]
        if self.lows is None:
            self.best.add(anchor, score, id)
            return
        for band in range(self.lows.shape[1]):
            within = (score >= self.lows[anchor, band]) & (score <= self.highs[anchor, band])
            self.best.add(anchor[within] * self.lows.shape[1] + band, score[within], id[within])

    def found(self) -> pa.RecordBatch:
        best, bands = self.best, 1 if self.lows is None else self.lows.shape[1]
        columns = [self.ids[best.places // bands], best.places % bands, best.ids, best.scores]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "band", "id", "score"])


def _best(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    pairs = vectors.facing(anchors, rows)
    found = vectors.searched(pairs, lambda pack: _Anchors(pack, k), _Anchors.visit, _Anchors.found, "anchor_id long, band long, id long, score long")
    return vectors.ranked(found, ["anchor_id", "band"], k)


def _share(percent: int) -> Column:
    """A part of the score, exactly."""
    return F.col("score").cast("decimal(20,0)") * F.lit(percent) / F.lit(100)


def hard_negatives(
    table: DataFrame,
    wanted: Column | str,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    most: int = 100,
    scale: float = 256,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives for each anchor (a row where ``wanted``, a condition on ``id``, holds).

    Its positives are the best-scoring other rows of its label. For each of them, the
    negatives are the best-scoring rows of other labels whose score is from ``least`` to
    ``most`` percent of the positive's. Components count as floor(scale * x), the score is
    their integer inner product, and ties go to the smaller id. Rows without a label take
    no part, nor do those that ``quantised`` leaves out. Returns anchor_id, positive_id,
    rank (from 1 per positive), negative_id, positive_score and negative_score.
    """
    rows = table.where(F.col(label).isNotNull()).select(F.col(id).cast("long").alias(id), F.col(label).cast("string").alias("label"), vector)
    rows = vectors.stored(vectors.quantised(rows, scale, id, vector, ("label",)).mapInArrow(_coded, CODED), "codes")
    wanted = F.expr(wanted) if isinstance(wanted, str) else wanted
    anchors = rows.withColumnRenamed("id", id).where(wanted).withColumnRenamed(id, "id").select("id", "label", "values")
    near = vectors.stored(_best(anchors.withColumn("low", F.lit(vectors.LEAST).cast("long")), rows, positives), "positives")

    limits = F.struct("rank", F.ceil(_share(least)).cast("long").alias("low"), F.floor(_share(most)).cast("long").alias("high"))
    bands = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(limits)).alias("bands"))

    # an anchor with fewer positives gets bands that hold no score
    def padded(part: str, value: int) -> Column:
        return F.concat(F.col(f"bands.{part}"), F.array_repeat(F.lit(value).cast("long"), F.lit(positives) - F.size("bands")))

    searching = anchors.join(bands, F.col("id") == F.col("anchor_id")).select("id", "label", "values", padded("low", 1).alias("lows"), padded("high", 0).alias("highs"))
    far = _best(searching, rows, negatives).select("anchor_id", (F.col("band") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor_id", F.col("rank").cast("long").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(far, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
