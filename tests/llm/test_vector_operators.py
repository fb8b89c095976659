"""Vector search, hard negatives and source divergence, against brute force over small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from caseflow.llm import hard_negatives, source_divergence, vector_search, vectors

VECTORS = "vec_id long, embedding array<float>, label int, id string, low long"


def some_vectors(n: int, width: int) -> list[tuple]:
    """Random vectors with close copies, equal ones, and rows that take no part."""
    draw = random.Random(n)
    rows = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(n)]
    for i in range(0, n, 3):
        rows[i] = [x + draw.choice((0, 0.01)) for x in rows[0]]
    rows[5] = rows[4]
    out = [(i, row, i % 3, "x", 7) for i, row in enumerate(rows)]
    out += [(n, None, 1, "x", 7), (n + 1, [math.nan] * width, 1, "x", 7), (n + 2, [math.inf] * width, 1, None, 7), (n + 3, [None] * width, 1, "x", None)]
    return [*out, (n + 4, rows[1][:2], None, "x", 7), (n + 5, [], 2, "x", 7), out[1], (None, rows[1], 1, "x", 7)]


def taking_part(rows: list[tuple], scale: int, labelled: bool) -> dict[int, tuple[list[int], int]]:
    usable = {}
    for id, vector, label, *_ in rows:
        if id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector) and (label is not None or not labelled):
            usable[id] = [math.floor(scale * float(np.float32(x))) for x in vector], label
    return usable


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b, strict=False))


@pytest.mark.parametrize(("n", "pack", "block"), [(90, 16, 4), (40, 1024, 128)])
def test_top_k_equals_scoring_all_rows(spark, monkeypatch, n, pack, block):
    monkeypatch.setattr(vectors, "PACK", pack)
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rows = some_vectors(n, 6)
    found = vector_search.top_k(spark.createDataFrame(rows, VECTORS), "vec_id % 4 = 0", 7, 64)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    usable = taking_part(rows, 64, False)
    expected = set()
    for query in (i for i in usable if i % 4 == 0):
        best = sorted((-product(usable[query][0], v), i) for i, (v, _) in usable.items() if i != query)[:7]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_blocks_that_cannot_hold_a_find_are_not_scored(monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 4)
    values = np.repeat(np.eye(4, dtype=np.int64) * 100, 4, axis=0)
    search = vector_search._Search({"id": np.array([99]), "values": np.array([[9, 0, 0, 0]]), "low": np.array([vectors.LEAST])}, 2)
    scored = []
    score = search.score
    monkeypatch.setattr(search, "score", lambda members, ids, block: (scored.extend(ids), score(members, ids, block)))
    search.visit({"id": np.arange(16), "values": values})
    assert sorted(scored) == [0, 1, 2, 3] and search.best.ids.tolist() == [0, 1]


def test_inner_products_are_exact_at_every_size():
    for size in (10, 1 << 20, 1 << 28):
        a, b = np.array([[size, -3, 1]]), np.array([[size + 1, 5, -7], [-size, 2, 2]])
        assert inner(a, b) == [[product(x, y) for y in b.tolist()] for x in a.tolist()]
    assert inner(np.array([[1 << 40]]), np.array([[1 << 40]])) == [[np.iinfo(np.int64).max]]


def inner(a: np.ndarray, b: np.ndarray) -> list[list[int]]:
    return vectors.inner_products(a, b).tolist()


@pytest.mark.parametrize(("n", "pack", "width"), [(80, 16, 5), (60, 1024, 70)])
def test_hard_negatives_equal_scoring_all_rows(spark, monkeypatch, n, pack, width):
    monkeypatch.setattr(vectors, "PACK", pack)
    rows = some_vectors(n, width)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), "vec_id % 5 = 0", positives=3, negatives=2)
    usable = taking_part(rows, 256, True)
    expected = set()
    for anchor in (i for i in usable if i % 5 == 0):
        vector, label = usable[anchor]
        scores = sorted((-product(vector, v), i, other) for i, (v, other) in usable.items() if i != anchor)
        for positive, id, _ in [s for s in scores if s[2] == label][:3]:
            close = [(i, s) for s, i, other in scores if other != label and 80 * -positive <= 100 * -s <= 100 * -positive][:2]
            expected |= {(anchor, id, rank, i, -positive, -s) for rank, (i, s) in enumerate(close, 1)}
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_intervals_hold_the_product():
    draw = np.random.default_rng(3)
    for width in (1, 64, 100):
        values = draw.integers(-300, 300, (50, width))
        values[:5] = values[5:10] + draw.integers(-1, 2, (5, width))
        values[20] = 0
        code, along, left = hard_negatives.one_bit_codes(values)
        anchors = hard_negatives._Anchors({"id": np.arange(50), "label": np.zeros(50), "values": values, "low": np.zeros(50, np.int64)}, 1)
        least, most = anchors.intervals({"code": code.view(np.int64), "along": along, "left": left})
        exact = values @ values.T
        assert (least <= exact).all() and (exact <= most).all()
        assert (np.diag(most - least) <= 2 * left * np.linalg.norm(values, axis=1) + 0.1 * np.diag(exact) + 1).all()


def test_vector_operators_with_empty_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert vector_search.top_k(empty, "vec_id % 4 = 0", 7, 64).count() == 0
    assert hard_negatives.hard_negatives(empty, "vec_id % 4 = 0").count() == 0


def divergence_of(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """The same figures counted and compared in plain Python."""
    within, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        within[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang, source in counts:
        kept = [t for t, n in within[lang].items() if n >= least]
        shares, others = {}, [s for of, s in counts if of == lang]
        whole = sum((counts[lang, s] for s in others), Counter())
        for name, count in [*((s, counts[lang, s]) for s in others), (None, whole)]:
            total = sum(count[t] for t in kept)
            shares[name] = [1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]
        apart = [[(p - q) ** 2 // (p + q) for p, q in zip(shares[source], shares[s], strict=True)] for s in others]
        pairs = sorted((-sum(a), s) for a, s in zip(apart, others, strict=True) if s != source)
        typical = sorted((-((p - q) ** 2 // (p + q)), t) for p, q, t in zip(shares[source], shares[None], kept, strict=True) if counts[lang, source][t] and p > q)
        out += [(lang, source, part, item, -v, rank) for part, items in (("pair", pairs), ("term", typical[:top])) for rank, (v, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_source_divergence_equals_plain_counting(spark, monkeypatch, small):
    if small:  # many parts, sent in several turns, and counts passed on after every batch
        for name, value in {"PART_TERMS": 4, "SENT_BYTES": 2000, "HELD": 3, "CHUNK": 2}.items():
            monkeypatch.setattr(source_divergence, name, value)
    draw = random.Random(8)
    words = ["Apple", "apple", "ÅSE", "åse", "it's", "x1y", "東京", "pear", "fig", "plum", "kiwi", "_lime_"]
    rows = [(draw.choice(["en", "de", None]), draw.choice(["a", "b", "C", None]), " ".join(draw.choices(words[: draw.randint(1, 12)], k=draw.randint(0, 30)))) for _ in range(150)]
    rows += [("en", "silent", None), ("xx", "a", "once"), ("xx", "b", ""), ("yy", "a", "alone")]
    table = spark.createDataFrame([(*row, "clash") for row in rows], "lang string, source string, text string, term string")
    assert sorted(map(tuple, source_divergence.source_divergence(table, 10, 3).collect())) == divergence_of(rows, 10, 3)
    assert source_divergence.source_divergence(table.where("false")).count() == 0


def test_source_counts_travel_in_chunks_of_terms(spark):
    words = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    rows = [("en", f"source {i % 6}", " ".join(words * (1 + i % 2)).encode()) for i in range(24)]
    docs = spark.createDataFrame(rows, "lang string, source string, text binary")
    [chunk] = source_divergence.term_counts(docs, source_divergence.kept_terms(docs, 10)).collect()
    assert sorted(map(bytes, chunk.terms)) == sorted(w.encode() for w in words)
    assert dict(zip(chunk.sources, chunk.totals, strict=True)) == {f"source {i}": 4 * 64 * (1 + i % 2) for i in range(6)}


def test_shares_of_very_frequent_terms_are_exact():
    counts, total, terms = [0, 7, 10**10 + 3, 123_456_789_012], 150_000_000_001, 12_345
    assert source_divergence._shares(np.array(counts), np.array(total), terms).tolist() == [1 + 10**9 * (c + 2) // (total + 2 * terms) for c in counts]
