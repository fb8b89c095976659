"""How far the sources of each language differ in the words they use.

A first pass counts in how many documents of a language each term occurs, and keeps the
common ones. Those get minimal perfect hashes, in parts of bounded size that are sent to
all executors. A second pass counts every occurrence of the kept terms, at the place that
the hash gives; the term stored there tells whether it is that term or a rare one. Counts
travel in chunks of neighbouring places, and each chunk is compared between all sources
at once.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.bpe import PerfectHash
from caseflow.llm.tables import stored

#: Terms per perfect hash, about.
PART_TERMS = 50_000
#: Most bytes of perfect hashes that are sent out at once; beyond it, the texts are read again for the rest.
SENT_BYTES = 64 << 20
#: Terms that a task counts or holds in memory before the counts are passed on.
HELD = 4_000_000
#: Terms whose shares in all sources are compared together.
CHUNK = 512
#: Terms are runs of letters A-Z, a-z and of everything beyond ASCII; A-Z count as a-z.
_AS_TERMS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(_AS_TERMS).split()


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and term, the number of documents with it, in part counts."""
    seen: dict[str, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, terms in seen.items():
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()), pa.array(list(terms.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents"])
        seen.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            seen[lang].update(set(terms_of(text.as_py())))
        if sum(map(len, seen.values())) > HELD:
            yield from counted()
    yield from counted()


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """Terms (lang, term) that occur in at least so many documents of their language."""
    counts = docs.select("lang", "text").mapInArrow(_documents_with, "lang string, term binary, documents long")
    return counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents).select("lang", "term")


def _perfect_hash(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    terms = table.column("term").to_pylist()
    found = PerfectHash(terms)
    placed = [b""] * len(terms)
    for term in terms:
        placed[found(term)] = term
    columns = {"lang": pa.array([key[0].as_py()], pa.string()), "part": pa.array([key[1].as_py()], pa.int64()), "parts": pa.array([key[2].as_py()], pa.int64())}
    return pa.table(columns | {"hash": pa.array([pickle.dumps((found, placed))], pa.binary())})


def perfect_hashes(kept: DataFrame) -> DataFrame:
    """Perfect hashes over each language's terms, in parts by the terms' XXH64 and in ``turn``s of bounded size."""
    parts = kept.groupBy("lang").agg(F.ceil(F.count("*") / PART_TERMS).alias("parts"))
    dealt = kept.join(parts, "lang").withColumn("part", F.pmod(F.xxhash64("term"), "parts"))
    hashes = stored(dealt.groupBy("lang", "part", "parts").applyInArrow(_perfect_hash, "lang string, part long, parts long, hash binary"), "perfect_hashes")
    before = F.sum(F.octet_length("hash")).over(Window.orderBy("lang", "part").rowsBetween(Window.unboundedPreceding, -1))
    turns = hashes.select("lang", "part", F.floor(F.coalesce(before, F.lit(0)) / SENT_BYTES).alias("turn"))
    return hashes.join(turns, ["lang", "part"])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _places(terms: list[bytes], hashes: dict[int, tuple[PerfectHash, list[bytes]]], parts: int) -> np.ndarray:
    """Each term's place among its language's kept terms, -1 for those not in these hashes."""
    places = np.full(len(terms), -1)
    part_of = np.array([_signed(xxhash.xxh64_intdigest(term, 42)) % parts for term in terms]) if parts > 1 else np.zeros(len(terms), np.int64)
    for part, (slot_of, kept) in hashes.items():
        there = np.flatnonzero(part_of == part)
        own = [terms[i] for i in there]
        slots = slot_of.of_all(own)
        found = np.fromiter((kept[slot] == term for slot, term in zip(slots.tolist(), own, strict=True)), bool, len(own))
        places[there[found]] = slots[found] + (part << 32)
    return places


def _lists(values: np.ndarray, begins: np.ndarray | list[int]) -> pa.ListArray:
    """The values as lists that begin at these positions."""
    return pa.ListArray.from_arrays(pa.array(np.append(begins, len(values)), pa.int32()), pa.array(values))


def _occurrences(docs: DataFrame, sent: Broadcast) -> DataFrame:
    """Occurrences of the terms in the hashes sent out, per language, chunk and source, in part counts."""
    held, size = HELD, CHUNK

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[str, dict] = defaultdict(dict)
        for lang, part, _, packed in sent.value:
            hashes[lang][part] = pickle.loads(packed)
        parts = {lang: of for lang, _, of, _ in sent.value}
        numbers: dict[str, defaultdict[bytes, int]] = {}
        texts: dict[str, dict[str, list[np.ndarray]]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, sources in texts.items():
                place_of = _places(list(numbers[lang]), hashes[lang], parts[lang])
                for source, numbered in sources.items():
                    places = place_of[np.concatenate(numbered)]
                    places, times = np.unique(places[places >= 0], return_counts=True)
                    chunks, begins = np.unique(places // size, return_index=True)
                    columns = [pa.array([lang] * len(chunks), pa.string()), pa.array(chunks), pa.array([source] * len(chunks), pa.string())]
                    yield pa.RecordBatch.from_arrays([*columns, _lists(places % size, begins), _lists(times, begins)], ["lang", "chunk", "source", "places", "counts"])
            numbers.clear()
            texts.clear()

        waiting = 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text"), strict=True):
                if lang not in parts:
                    continue
                if lang not in numbers:
                    numbers[lang], texts[lang] = defaultdict(count().__next__), defaultdict(list)
                terms = terms_of(text.as_py())
                texts[lang][source].append(np.fromiter(map(numbers[lang].__getitem__, terms), np.int32, len(terms)))
                waiting += len(terms)
                if waiting > held:
                    yield from passed_on()
                    waiting = 0
        yield from passed_on()

    return docs.select("lang", "source", "text").mapInArrow(counted, "lang string, chunk long, source string, places array<long>, counts array<long>")


def _added_up(occurrences: DataFrame) -> DataFrame:
    """One row per language and chunk: its sources, their counts one after the other, and their totals."""
    size = CHUNK

    def added(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(size, np.int64))
        for batch in batches:
            for source, places, counts in zip(batch.column("source").to_pylist(), batch.column("places"), batch.column("counts"), strict=True):
                sums[source][places.values.to_numpy()] += counts.values.to_numpy()
        columns = [pa.array([key[0].as_py()], pa.string()), pa.array([key[1].as_py()], pa.int64()), pa.array([list(sums)], pa.list_(pa.string()))]
        columns += [_lists(np.concatenate(list(sums.values())), [0]), _lists(np.array([c.sum() for c in sums.values()]), [0])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "sources", "counts", "totals"])

    return occurrences.groupBy("lang", "chunk").applyInArrow(added, "lang string, chunk long, sources array<string>, counts array<long>, totals array<long>")


def _terms_by_chunk(hashes: DataFrame) -> DataFrame:
    """The terms of each language's chunks, in the order of their places."""
    size = CHUNK

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, part, packed in zip(*batch.columns, strict=True):
                kept = pickle.loads(packed.as_py())[1]
                begins = range(0, len(kept), size)
                columns = [pa.array([lang.as_py()] * len(begins), pa.string()), pa.array([((part.as_py() << 32) + b) // size for b in begins], pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([kept[b : b + size] for b in begins], pa.list_(pa.binary()))], ["lang", "chunk", "terms"])

    return hashes.select("lang", "part", "hash").mapInArrow(chunked, "lang string, chunk long, terms array<binary>")


def term_counts(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Occurrences of kept terms in each source, in one row (lang, chunk, sources, counts, totals, terms) per chunk of terms."""
    hashes = stored(perfect_hashes(kept), "perfect_hash_turns")
    counts = []
    for turn in range((hashes.agg(F.max("turn")).first()[0] or 0) + 1):
        sent = [tuple(row) for row in hashes.where(F.col("turn") == turn).select("lang", "part", "parts", "hash").toLocalIterator()]
        counts.append(_added_up(_occurrences(docs, docs.sparkSession.sparkContext.broadcast(sent))))
    return stored(reduce(DataFrame.union, counts).join(_terms_by_chunk(hashes), ["lang", "chunk"]), "term_counts")


def _shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Each count's share of all occurrences in billionths, smoothed so that no term has none.

    The billion is multiplied in two steps, which gives the same whole number and stays within 64 bits.
    """
    of = totals + 2 * terms
    whole, rest = np.divmod((counts + 2) * 31_250, of)
    return 1 + whole * 32_000 + rest * 32_000 // of


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far shares are apart."""
    return (p - q) ** 2 // (p + q)


def _compared(chunks: DataFrame, top: int) -> DataFrame:
    """Per chunk, the difference between any two sources of a language, given once, and the terms that may be a source's most typical."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, known, kept, sources, counts, terms in zip(*batch.columns, strict=True):
                names, totals = known.values.field("source").to_pylist(), known.values.field("total").to_numpy()[:, None]
                items = np.array([name.encode() for name in names], object)
                terms = np.array(terms.as_py() or [], object)
                table = np.zeros((len(names), len(terms)), np.int64)
                if len(terms):
                    row_of = {name: row for row, name in enumerate(names)}
                    table[[row_of[s] for s in sources.as_py()]] = counts.values.to_numpy().reshape(len(sources), -1)[:, : len(terms)]
                shares = _shares(table, totals, kept.as_py()) if len(terms) else table
                usual = _shares(table.sum(axis=0), totals.sum(), kept.as_py()) if len(terms) else table
                for row, name in enumerate(names):
                    found = [("pair", items[row + 1 :], _apart(shares[row], shares[row + 1 :]).sum(axis=1))]
                    if len(terms):
                        more = np.flatnonzero((table[row] > 0) & (shares[row] > usual))
                        values = _apart(shares[row, more], usual[more])
                        first = values >= np.sort(values)[-top:][:1]  # all ties too, since they are ranked by term later
                        found.append(("term", terms[more[first]], values[first]))
                    for part, item, value in found:
                        columns = [pa.array([text] * len(item), pa.string()) for text in (lang.as_py(), name, part)]
                        yield pa.RecordBatch.from_arrays([*columns, pa.array(item, pa.binary()), pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])

    return chunks.mapInArrow(compared, "lang string, source string, part string, item binary, value long")


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Which sources of a language use other words than the rest, and which words these are.

    Terms count if they occur in ``least_documents`` documents of their language. Part
    ``pair`` gives each source's difference to every other source of its language, summed
    over all terms; part ``term`` the ``top`` terms that a source uses more than its
    language does. All shares are integers, so results are exact. Null text, lang and
    source count as empty; further columns are ignored. A source without terms is
    compared like any other, and differences are 0 in a language without kept terms.
    Returns lang, source, part, item, value and rank (from 1, ties by item).
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kept = stored(kept_terms(docs, least_documents), "kept_terms")
    counts = term_counts(docs, kept)

    found = counts.select("lang", F.explode(F.arrays_zip("sources", "totals")).alias("of")).select("lang", F.col("of.sources").alias("source"), F.col("of.totals").alias("total"))
    totals = docs.select("lang", "source", F.lit(0).cast("long").alias("total")).union(found).groupBy("lang", "source").agg(F.sum("total").alias("total"))
    known = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("known"))
    known = known.join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left")
    compared = _compared(known.join(counts, "lang", "left").select("lang", "known", "kept", "sources", "counts", "terms"), top)

    values = compared.groupBy("lang", "source", "part", F.col("item").cast("string").alias("item")).agg(F.sum("value").alias("value"))
    one_way, other_way = F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))
    ways = F.when(F.col("part") == "pair", F.array(one_way, other_way)).otherwise(F.array(one_way))
    values = values.select("lang", "part", "value", F.explode(ways).alias("way")).select("lang", "way.source", "part", "way.item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
