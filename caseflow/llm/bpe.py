"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pre-tokens. A minimal perfect hash over the vocabulary
resolves pre-tokens that are tokens themselves; every other pre-token is merged
with a heap over its linked bytes, lowest rank first and leftmost on ties; the heaps
of many pre-tokens advance together as arrays. Words repeat, so each worker process
remembers the ids of recent words, about twice ``MEMO_ENTRIES`` of them.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain, compress, count, pairwise
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

#: How the byte-level vocabularies cut a text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Kinds of characters in that pattern; those of white space have both lower bits set.
MARK, LETTER, NUMBER, WHITE, SPACE = 0, 1, 2, 3, 7
MEMO_ENTRIES = 200_000
#: Longer words are rare, or whole texts without spaces, and are not remembered.
MEMO_CHARS = 48

_memos: dict[str, dict[str, bytes]] = {}


class PerfectHash:
    """A minimal perfect hash from byte strings to 0..n-1 (hash and displace).

    Keys that share a bucket get the first displacement that sends all of them to
    free slots; keys alone in their bucket take the slots left over directly.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 2)
        members: list[list[bytes]] = [[] for _ in range(self.buckets)]
        for key in keys:
            members[xxhash.xxh64_intdigest(key) % self.buckets].append(key)
        self.displacement = [0] * self.buckets
        taken = bytearray(self.size)
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        for b in (b for b in order if len(members[b]) > 1):
            for d in count(1):
                slots = {xxhash.xxh64_intdigest(key, d) % self.size for key in members[b]}
                if len(slots) == len(members[b]) and not any(taken[s] for s in slots):
                    break
            self.displacement[b] = d
            for s in slots:
                taken[s] = 1
        free = (s for s in range(self.size) if not taken[s])
        for b in (b for b in order if len(members[b]) == 1):
            self.displacement[b] = -1 - next(free)

    def __call__(self, key: bytes) -> int:
        """The slot of a key; any slot for a string that is no key."""
        d = self.displacement[xxhash.xxh64_intdigest(key) % self.buckets]
        return -1 - d if d < 0 else xxhash.xxh64_intdigest(key, d) % self.size

    def of_all(self, keys: list[bytes]) -> np.ndarray:
        """The slots of many strings."""
        n, hashed = len(keys), xxhash.xxh64_intdigest
        d = np.array(self.displacement)[np.fromiter(map(hashed, keys), np.uint64, n) % np.uint64(self.buckets)]
        slots = np.fromiter(map(hashed, keys, np.maximum(d, 0).tolist()), np.uint64, n) % np.uint64(self.size)
        return np.where(d < 0, -1 - d, slots.astype(np.int64))


#: Ids decoded at a time.
IDS_TOGETHER = 1 << 20
#: Pre-tokens of fewer bytes are merged together, so many at a time.
LONG_WORD, WORDS_TOGETHER = 64, 4096
#: Characters of the texts that are encoded at a time.
CHARS_TOGETHER = 1 << 20
#: Marks of a place behind a word's end and of one merged into an earlier one, and the rank of a pair that is no token.
NO_PIECE, MERGED, NO_PAIR = 1 << 30, (1 << 30) + 1, 1 << 24


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(sys.maxunicode + 1, MARK, np.uint8)
    characters = "".join(map(chr, range(len(kinds))))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", WHITE), (" ", SPACE)):
        for run in regex.finditer(pattern, characters):
            kinds[run.start() : run.end()] = kind
    return kinds


def pre_tokens(texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The matches of ``SPLIT_PATTERN`` in texts, and before how many of them each text begins and the last ends."""
    text = "".join([*texts, "\0\0"])  # so that every character has two after it
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    bounds = np.cumsum([0, *map(len, texts)])
    first = np.zeros(len(codes), bool)
    first[bounds] = True
    kinds = character_kinds()[codes]
    runs = kinds & 3
    starts = first.copy()
    # a run of one kind begins, and no space before it belongs to it
    starts[1:] |= (runs[1:] != runs[:-1]) & (kinds[:-1] != SPACE)
    # the last white space before another character is no part of the run before it
    starts[:-1] |= (runs[:-1] == WHITE) & (runs[1:] != WHITE) & ~first[1:]
    quotes = np.flatnonzero(codes[:-2] == ord("'"))
    quotes = quotes[starts[quotes] & ~first[quotes + 1]]
    short = quotes[np.isin(codes[quotes + 1], list(map(ord, "stmd")))]
    pairs = codes[quotes + 1] << 16 | codes[quotes + 2]
    long = quotes[np.isin(pairs, [ord(a) << 16 | ord(b) for a, b in ("re", "ve", "ll")]) & ~first[quotes + 2]]
    starts[short + 1] = starts[long + 1] = False
    starts[short + 2] = starts[long + 3] = True
    places = np.flatnonzero(starts[: bounds[-1] + 1])
    raw = text.encode()
    offsets = places if len(raw) == len(codes) else np.flatnonzero(np.frombuffer(raw, np.int8) >= -64)[places]
    found = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
    return found, np.searchsorted(places, bounds)


def joined(values: pa.LargeBinaryArray, order: pa.Array | np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The values in this order, those between two neighbouring bounds joined."""
    taken = values.take(pa.array(order))
    if taken.null_count:
        raise KeyError("an id has no token")
    _, offsets, data = taken.buffers()
    ends = np.frombuffer(offsets, np.int64)[bounds].tolist()
    return [data[i:j].to_pybytes() for i, j in pairwise(ends)]


class PairRanks:
    """Ranks of the tokens that two neighbouring pieces form, for arrays of pieces.

    A single byte is the piece of its own value, and a longer token that of its rank + 256.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks.get(bytes([b]), -1) for b in range(256)])
        pieces = {token: rank + 256 for token, rank in ranks.items()} | {bytes([b]): b for b in range(256)}
        found = {
            pieces[token[:i]] << 31 | pieces[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in pieces and token[i:] in pieces
        }
        self.keys = np.array([*sorted(found), 1 << 62])
        self.ranks = np.array([*(found[key] for key in sorted(found)), 0], np.int32)
        values = np.arange(256)
        self.of_bytes = np.pad(self.of(values[:, None], values), (0, 1), constant_values=NO_PAIR)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 31 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], np.int32(NO_PAIR))

    def ids(self, pieces: np.ndarray) -> np.ndarray:
        ids = np.where(pieces < 256, self.byte_ids[pieces & 255], pieces - 256)
        if len(ids) and ids.min() < 0:
            raise KeyError("a byte is no token")
        return ids.astype("<u4")


class BytePairEncoder:
    """Encodes and decodes with the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.hash = PerfectHash(list(ranks))
        self.slots = sorted(ranks, key=self.hash)
        self.slot_ids = [ranks[token].to_bytes(4, "little") for token in self.slots]
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.by_id = pa.array(map(self.tokens.get, range(max(self.tokens, default=-1) + 1)), pa.large_binary())
        self.key = xxhash.xxh3_128_hexdigest(repr((pattern, sorted(self.tokens.items()))).encode())
        self.pairs = PairRanks(ranks)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
        """Read a rank file: on each line a token in base64 and its rank."""
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one pre-token that is no token itself."""
        rank_of, n = self.ranks.get, len(word)
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(word[i : i + 2])) is not None]
        heapify(heap)
        end = list(range(1, n + 1))  # of the piece that starts here; 0 once merged into an earlier one
        before = list(range(-1, n))  # start of the piece before the one that starts here
        while heap:
            _, start, stop = heappop(heap)
            middle = end[start]
            if not middle or middle >= stop or end[middle] != stop:
                continue  # one of the two pieces has changed since
            end[start], end[middle] = stop, 0
            before[stop] = start
            if stop < n and (rank := rank_of(word[start : end[stop]])) is not None:
                heappush(heap, (rank, start, end[stop]))
            if start and (rank := rank_of(word[before[start] : stop])) is not None:
                heappush(heap, (rank, before[start], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[word[i : end[i]]])
            i = end[i]
        return ids

    def merge_together(self, words: list[bytes], bits: int) -> list[bytes]:
        """What ``merge`` finds for many pre-tokens of fewer than 2**bits bytes, one merge in each at a time.

        Each word has a column of places for its pieces and a heap of fixed shape over them:
        node k holds the lesser of nodes 2k and 2k+1, and the leaves hold the rank of the
        pair that starts at a place, followed by the place. A level of all heaps is renewed at once.
        """
        n, width, none = len(words), 1 << bits, NO_PAIR << bits
        places = np.arange(width, dtype=np.int32)[:, None]
        letters = np.array(words, f"S{width}").view(np.uint8).reshape(n, width).T.astype(np.int32)
        letters[places >= np.fromiter(map(len, words), np.int32, n)] = 256
        heap = np.full((2 * width, n), none, np.int32)
        heap[width:-1] = self.pairs.of_bytes[letters[:-1], letters[1:]] << bits | places[:-1]
        levels = [(heap[k : 2 * k : 2], heap[k + 1 : 2 * k : 2], heap[k // 2 : k]) for k in (1 << level for level in range(bits, 0, -1))]
        leaves = heap[width:].reshape(-1)
        piece = np.where(letters < 256, letters, NO_PIECE).ravel()
        after = np.arange(n, (width + 1) * n)  # where the next piece of the word is
        before = np.arange(-n, (width - 1) * n)
        before[:n] += width * n  # the last place is always empty
        while True:
            for left, right, lesser in levels:
                np.minimum(left, right, out=lesser)
            going = np.flatnonzero(heap[1] < none)
            if not len(going):
                break
            least = heap[1, going]
            place = least & (width - 1)
            first = place * n + going
            second, left = after[first], before[first]
            third = after[second]
            merged = (least >> bits) + 256
            piece[first], piece[second] = merged, MERGED
            after[first], before[third] = third, first
            ranks = self.pairs.of(np.concatenate([merged, piece[left]]), np.concatenate([piece[third], merged])) << bits
            leaves[first] = ranks[: len(going)] | place
            leaves[left] = ranks[len(going) :] | (left // n).astype(np.int32)
            leaves[second] = none
        piece = piece.reshape(width, n).T
        kept = piece < NO_PIECE
        ids = self.pairs.ids(piece[kept]).tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [ids[i:j] for i, j in pairwise([0, *ends])]

    def encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each pre-token with its ids as little-endian unsigned 32-bit integers."""
        slots = self.hash.of_all(words).tolist()
        whole = list(map(eq, map(self.slots.__getitem__, slots), words))
        yield from zip(compress(words, whole), compress(map(self.slot_ids.__getitem__, slots), whole), strict=True)
        sizes = np.where(whole, 0, np.fromiter(map(len, words), np.int64, len(words)))
        least = 1
        for bits in range(3, LONG_WORD.bit_length()):
            chosen = np.flatnonzero((sizes >= least) & (sizes < 1 << bits)).tolist()
            for k in range(0, len(chosen), WORDS_TOGETHER):
                group = [words[i] for i in chosen[k : k + WORDS_TOGETHER]]
                yield from zip(group, self.merge_together(group, bits), strict=True)
            least = 1 << bits
        for i in np.flatnonzero(sizes >= LONG_WORD).tolist():
            yield words[i], np.array(self.merge(words[i]), "<u4").tobytes()

    def worker(self) -> _Worker:
        return _Worker(self)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian unsigned 32-bit ids stand for."""
        found = np.frombuffer(ids, "<u4")
        runs = (found[k : k + IDS_TOGETHER] for k in range(0, len(found), IDS_TOGETHER))
        return b"".join([joined(self.by_id, run, np.array([0, len(run)]))[0] for run in runs])


class _Worker(dict):
    """Ids of a process's recent words.

    When full, its entries are set aside, and those still in use come back from there.
    """

    def __init__(self, encoder: BytePairEncoder):
        self.encoder = encoder
        self.older: dict[bytes, bytes] = {}

    def _pre_tokens(self, texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        if self.encoder.pattern == SPLIT_PATTERN:
            return pre_tokens(texts)
        found = [regex.findall(self.encoder.pattern, text) for text in texts]
        return pa.array(map(str.encode, chain.from_iterable(found)), pa.large_binary()), np.cumsum([0, *map(len, found)])

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        group, chars = [], 0
        for text in texts:
            group.append(text)
            chars += len(text)
            if chars >= CHARS_TOGETHER:
                yield from self._encode_group(group)
                group, chars = [], 0
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        found, bounds = self._pre_tokens(texts)
        coded = found.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in words if word not in self]
        if self.older:
            self.update((word, self.older[word]) for word in new if word in self.older)
            new = [word for word in new if word not in self]
        self.update(self.encoder.encode_words(new))
        ids = joined(pa.array(map(self.__getitem__, words), pa.large_binary()), coded.indices, bounds)
        for word in compress(new, map(MEMO_CHARS.__lt__, map(len, new))):
            del self[word]
        if len(self) >= MEMO_ENTRIES:
            self.older = dict(self)
            self.clear()
        return ids

    def encode(self, text: str) -> bytes:
        return self._encode_group([text])[0]


def _worker(encoder: BytePairEncoder) -> _Worker:
    if encoder.key not in _memos:
        _memos.clear()
        _memos[encoder.key] = encoder.worker()
    return _memos[encoder.key]


def encode(text: Column | str, encoder: BytePairEncoder) -> Column:
    """Token ids of each text, as little-endian unsigned 32-bit integers.

    Null counts as an empty text, which has no ids. Special tokens' strings are
    ordinary text.
    """

    @F.pandas_udf(BinaryType())
    def ids_of(texts: pd.Series) -> pd.Series:
        worker = _worker(encoder)
        return pd.Series(list(worker.encode_all(text or "" for text in texts)), dtype=object)

    return ids_of(text)


def decode(ids: Column | str, encoder: BytePairEncoder) -> Column:
    """The bytes of each text that ``encode`` gave ids; null gives no bytes."""

    @F.pandas_udf(BinaryType())
    def bytes_of(values: pd.Series) -> pd.Series:
        return pd.Series([encoder.decode(value or b"") for value in values], dtype=object)

    return bytes_of(ids)


def id_array(ids: Column | str) -> Column:
    """Binary ids as an array of integers."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def arrays(values: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(value or b"", "<u4").astype("i4") for value in values], dtype=object)

    return arrays(ids)


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in a folder of tokenizers, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
