"""Near-duplicate documents by SimHash fingerprints.

Distinct fingerprints are linked when they differ in few bits. With ``max_bits``
differences spread over a ring of ``max_bits + 2`` segments, two segments at least
are equal, so only fingerprints that share a pair of segments are compared. Of
those, a pair goes on to the full bit count only if, from some segment on, the
differences added up along the ring stay within the length's share of the bits
allowed at every step.

Very many fingerprints can share a pair of segments. Such a bucket is not compared
pairwise: each member is filed under itself and every fingerprint one bit away
within the bucket's free bits, and members filed together, which are at most two
bits apart, are linked through the smallest.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.components import connected_components
from caseflow.llm.tables import stored

SEED = 42
#: Members from which a bucket is linked through neighbours one bit away instead of pair by pair.
PAIRWISE_LIMIT = 64
#: Shingles hashed and added up at a time, which bounds the memory for one long text.
BLOCK = 1 << 16


def fingerprint_of(text: str, shingle: int) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 without words.

    Words are what white space (ASCII) separates, A-Z lower-cased. Texts with fewer
    words than a shingle has count as one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), BLOCK):
        hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts[at : at + BLOCK], ends[at : at + BLOCK], strict=True)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash over word shingles as a long; null counts as an empty text."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t or "", shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _segment(value: Column, i: int, bits: int) -> Column:
    return F.shiftrightunsigned(value, bits * i).bitwiseAND((1 << bits) - 1)


def _chain(differences: list[Column], allowed: int) -> Column:
    """Whether some run round the whole ring stays within its share of the bits at every length."""
    m = len(differences)
    starts = []
    for first in range(m):
        total, within = F.lit(0), F.lit(True)
        for length in range(1, m + 1):
            total = total + differences[(first + length - 1) % m]
            within = within & (total * m <= length * allowed)
        starts.append(within)
    result = starts[0]
    for start in starts[1:]:
        result = result | start
    return result


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2, pairwise_limit: int = PAIRWISE_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits``, at most 2.

    ``fingerprints`` has the columns fp and node, each fp once. Links name nodes.
    Fingerprints over two bits apart are only connected through others between them.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    segments = 4
    bits = 64 // segments
    pairs = list(combinations(range(segments), 2))
    keys = F.array(
        *(
            F.lit(n << 32) + _segment(F.col("fp"), i, bits) * (1 << bits) + _segment(F.col("fp"), j, bits)
            for n, (i, j) in enumerate(pairs)
        )
    )
    filed = fingerprints.select("fp", "node", F.explode(keys).alias("bucket"))
    sizes = filed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    filed = stored(filed.join(sizes, "bucket"), "buckets")

    few = filed.where(F.col("members") <= pairwise_limit)
    left = few.select("bucket", F.col("fp").alias("x"), F.col("node").alias("a"))
    right = few.select("bucket", F.col("fp").alias("y"), F.col("node").alias("b"))
    differing = F.col("x").bitwiseXOR(F.col("y"))
    in_segments = [F.bit_count(_segment(differing, i, bits)) for i in range(segments)]
    compared = left.join(right, "bucket").where("a < b").where(_chain(in_segments, max_bits))
    links = compared.where(F.bit_count(differing) <= max_bits).select("a", "b")

    many = filed.where(F.col("members") > pairwise_limit)
    free = F.element_at(
        F.array(*(F.array(*(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64) if b // bits not in pair)) for pair in pairs)),
        (F.shiftright("bucket", 32) + 1).cast("int"),
    )
    near = F.transform(free, lambda bit: F.col("fp").bitwiseXOR(bit))
    if max_bits == 2:
        near = F.concat(F.array("fp"), near)
        filed_near = many.select("bucket", "node", F.explode(near).alias("near"))
        hubs = filed_near.groupBy("bucket", "near").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
        chained = filed_near.join(hubs, ["bucket", "near"]).select(F.col("node").alias("a"), "b")
    else:
        other = many.select("bucket", F.col("fp").alias("near"), F.col("node").alias("b"))
        chained = many.select("bucket", F.col("node").alias("a"), F.explode(near).alias("near")).join(other, ["bucket", "near"]).select("a", "b")
    return links.union(chained.where("a <> b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint and the smallest id it is linked to, directly or through others.

    Returns id, fingerprint (long) and component_id; other columns are ignored. Null
    and blank texts have fingerprint 0 and are linked with each other. Repeated rows
    stay repeated.
    """
    marked = stored(docs.select(F.col(id).alias("doc_id"), fingerprint(text, shingle).alias("fp")), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    components = connected_components(fingerprint_links(distinct, max_bits))
    named = distinct.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fp").select(F.col("doc_id").alias(id), F.col("fp").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents, all columns, that have the smallest id of their group of near copies."""
    groups = near_duplicates(docs, shingle, max_bits)
    gone = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
