"""Document fingerprints by winnowing, and how alike two texts are by them.

Every run of ``GRAM`` characters has a rolling hash. Of each ``WINDOW`` hashes in a
row the smallest is chosen, the rightmost if several are equal, and kept with its
position. Two texts that share ``GRAM + WINDOW - 1`` characters in a row therefore
share a fingerprint entry, wherever the passage stands.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Both are powers of two, so that hashes and minima are built up by doubling.
GRAM, WINDOW = 16, 16
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def gram_hashes(text: str) -> np.ndarray:
    """A 32-bit hash for each run of ``GRAM`` characters; one for a shorter text, none for an empty one."""
    values = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    if 0 < len(values) < GRAM:
        values = np.concatenate([values, np.zeros(GRAM - len(values), np.uint64)])
    width, power = 1, _BASE
    while width < GRAM and len(values):
        values = values[:-width] * np.uint64(power) + values[width:]
        width, power = 2 * width, power * power % (1 << 64)
    return (values * _MIX) >> np.uint64(32)


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes and their positions in the text, by position."""
    hashes = gram_hashes(text)
    n = len(hashes)
    if not n:
        return hashes, hashes
    # the smallest hash wins, and among equals the one furthest right
    least = hashes << np.uint64(32) | np.arange(n - 1, -1, -1, dtype=np.uint64)
    if n <= WINDOW:
        least = least.min(keepdims=True)
    else:
        width = 1
        while width < WINDOW:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
    chosen = least[np.concatenate(([True], least[1:] != least[:-1]))]
    return chosen >> np.uint64(32), np.uint64(n - 1) - (chosen & np.uint64(0xFFFFFFFF))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of distinct hashes that two fingerprints have in common; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / total if (total := len(a) + len(b) - common) else 1.0


def _digest(hashes: np.ndarray, positions: np.ndarray) -> str:
    return xxhash.xxh3_128_hexdigest(np.concatenate([hashes, positions]).tobytes())


def fingerprint(text: Column | str) -> Column:
    """Each text's fingerprint as an array of (hash, position); null counts as empty and has none."""

    @F.pandas_udf("array<struct<hash:long,position:long>>")
    def fingerprints(texts: pd.Series) -> pd.Series:
        chosen = (winnow(t or "") for t in texts)
        return pd.Series([[{"hash": h, "position": p} for h, p in zip(a.tolist(), b.tolist(), strict=True)] for a, b in chosen], dtype=object)

    return fingerprints(text)


def compare(text: Column | str, *others: Column | str) -> Column:
    """Digest of a text's fingerprint, and digest and likeness of each other text's.

    Returns a struct of ``fingerprint`` and the array ``others`` of (fingerprint,
    likeness) in the order given. Equal texts have equal digests; null counts as empty.
    Texts are taken out of their Arrow batch one row at a time, so that no second copy
    of a batch is held.
    """

    match = pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())])
    found = pa.struct([("fingerprint", pa.string()), ("others", pa.list_(match))])

    @F.arrow_udf("fingerprint string, others array<struct<fingerprint:string,likeness:double>>")
    def compared(first: pa.Array, *rest: pa.Array) -> pa.Array:
        rows = []
        for own, *other in zip(first, *rest, strict=True):
            hashes, positions = winnow(own.as_py() or "")
            chosen = (winnow(t.as_py() or "") for t in other)
            matches = [{"fingerprint": _digest(h, p), "likeness": likeness(hashes, h)} for h, p in chosen]
            rows.append({"fingerprint": _digest(hashes, positions), "others": matches})
        return pa.array(rows, found)

    return compared(text, *others)
