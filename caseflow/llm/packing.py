"""Pack tokenized documents into training sequences with little padding.

Documents keep their order. Each partition's tokens form one line, which is cut
where documents or sentences end, or, in sentences with no end in sight, every few
tokens. The cuts minimise padding plus a penalty for each document or sentence cut
in two. The best way to reach a cut is the best over all earlier cuts within one
sequence's length; a queue kept in rising order of cost gives it at once.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from functools import cache
from string import punctuation
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Costs in tokens of padding: another sequence, a cut between sentences, a cut within one.
SEQUENCE_COST, SENTENCE_CUT, WORD_CUT = 4, 4, 32
#: Longest stretch without a place to cut.
LONGEST_STRETCH = 128
#: Tokens gathered before their cuts are chosen.
BLOCK_TOKENS = 1 << 20
MEMO_ENTRIES = 400_000
#: Longer words are rare, or whole texts without spaces, and are not remembered.
MEMO_CHARS = 48
#: Characters that Python takes for white space and the tokenizer does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: How byte-level vocabularies write bytes that are no printable Latin-1 character: from U+0100 on, in order.
_BYTE_LETTERS = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}

#: Shows how a vocabulary treats case, accents, punctuation and white space.
SAMPLE = "Some Words,  déjà vu.\n\tÀ propos: x-y's 12.5% Straße, end."

#: Punctuation after a word is split from it; ">" may end a special token.
MARKS = punctuation.replace(">", "")

_memos: dict[str, WordIds] = {}


@cache
def _stays_a_letter(char: str) -> bool:
    """Whether normalising and lower-casing leave a letter last, which punctuation is then split from."""
    return char.isalpha() and (char.isascii() or normalize("NFC", char).lower()[-1].isalpha())


class WordIds(dict):
    """Ids of recent words, as little-endian unsigned 32-bit integers.

    White space always separates tokens, and so does a letter before punctuation, so
    texts are encoded word by word and each recent word once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        size = self.tokenizer.get_vocab_size()
        self.sentence_end = np.zeros(size, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.sentence_end[i] = token.removesuffix("</w>").endswith((".", "!", "?"))
        #: Whether this vocabulary lower-cases and splits texts as the shortcuts below assume.
        self.by_words = True
        self.by_words = self.of(SAMPLE).tobytes() == self.encode(SAMPLE)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            latin = word.isascii() or max(word) < "\u0250"  # up to there, letters have one lower-case form each
            if latin and len(lower := word.lower()) == len(word) and lower != word:
                ids = self[lower]
            elif word.islower() and is_normalized("NFC", word):
                # nothing to normalise or split, so the merges alone are needed
                letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
                ids = array("I", [token.id for token in self.tokenize(letters)]).tobytes()
            else:
                ids = self.encode(word)
        else:
            stem = word.rstrip(MARKS)
            if stem and stem != word and _stays_a_letter(stem[-1]):
                ids = self[stem] + self[word[len(stem) :]]
            else:
                ids = self.encode(word)
        if len(word) > MEMO_CHARS:
            return ids
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: str) -> np.ndarray:
        if not self.by_words or any(map(text.__contains__, _SEPARATORS)):
            return np.frombuffer(self.encode(text), "<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u4")


def _word_ids(definition: str) -> WordIds:
    key = xxhash.xxh3_128_hexdigest(definition)
    if key not in _memos:
        _memos.clear()
        _memos[key] = WordIds(definition)
    return _memos[key]


def places_to_cut(ids: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a document after which it may be cut, its end included, and what each costs."""
    ends = np.flatnonzero(sentence_end[ids[:-1]]) + 1
    ends = np.append(ends[ends < len(ids) - 1], len(ids))
    costs = np.full(len(ends), SENTENCE_CUT)
    costs[-1] = 0
    gaps = np.diff(ends, prepend=0)
    if gaps.max() > LONGEST_STRETCH:
        wide = gaps > LONGEST_STRETCH
        stretches = zip(ends[wide].tolist(), gaps[wide].tolist(), strict=True)
        extra = np.concatenate([np.arange(e - g + LONGEST_STRETCH, e, LONGEST_STRETCH) for e, g in stretches])
        order = np.argsort(np.concatenate([ends, extra]), kind="stable")
        ends = np.concatenate([ends, extra])[order]
        costs = np.concatenate([costs, np.full(len(extra), WORD_CUT)])[order]
    return ends.astype(np.int64), costs


def choose_cuts(places: list[int], costs: list[int], limit: int = SEQUENCE_TOKENS) -> list[int]:
    """Ends of the sequences that reach the last place from 0 at the least cost.

    A sequence costs its padding up to ``limit``, plus ``SEQUENCE_COST`` and what its end
    costs. Half, a quarter, an eighth and a sixteenth of ``limit`` need no padding; shorter
    sequences are not sought, since they would cut the text into crumbs. Neighbouring
    places are at most ``limit`` apart.
    """
    best, came, at = [0], [0], [0]
    queue = deque([(0, 0)])  # (cost so far + position, place), costs rising
    # earlier places at a distance that needs no padding
    known = np.array([0, *places])
    unpadded: dict[int, list[int]] = {}
    for length in (limit >> k for k in range(1, 5)):
        found = np.searchsorted(known, known - length)
        for j in np.flatnonzero(known[found] == known - length).tolist():
            unpadded.setdefault(j, []).append(int(found[j]))
    for j, (place, cost) in enumerate(zip(places, costs, strict=True), 1):
        while at[queue[0][1]] < place - limit:
            queue.popleft()
        least, origin = queue[0]
        least += limit - place
        for i in unpadded.get(j, ()):
            if best[i] < least:
                least, origin = best[i], i
        total = least + cost + SEQUENCE_COST
        best.append(total)
        came.append(origin)
        at.append(place)
        total += place
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, j))
    ends, j = [], len(places)
    while j:
        ends.append(at[j])
        j = came[j]
    return ends[::-1]


def _powers_of_two(length: int) -> list[int]:
    """A length as a sum of powers of two, largest first."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


class _Packer:
    """Packs one partition's documents as they come."""

    def __init__(self, words: WordIds, limit: int, first_sequence: int):
        self.words, self.limit, self.sequence = words, limit, first_sequence
        self.parts: list[tuple[int | None, int, int, np.ndarray]] = []  # document, start, its tokens, ids
        self.tokens = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        ids = np.append(self.words.of(text or ""), np.uint32(END_OF_DOCUMENT))
        self.parts.append((doc_id, 0, len(ids), ids))
        self.tokens += len(ids)

    def pieces(self, last: bool) -> Iterator[tuple]:
        """Pieces of finished sequences; unless this is the end, the last sequence waits for more."""
        if not self.parts:
            return
        places, costs, begins, at = [], [], [], 0
        for _, _, _, ids in self.parts:
            begins.append(at)
            ends, cost = places_to_cut(ids, self.words.sentence_end)
            places += (ends + at).tolist()
            costs += cost.tolist()
            at += len(ids)
        ends = choose_cuts(places, costs, self.limit)
        waits = 0 if len(ends) == 1 else ends[-2]
        lengths = np.diff([0, *ends]).tolist()
        if last:  # what is left over fits sequences without padding
            lengths = lengths[:-1] + _powers_of_two(lengths[-1])
        else:
            lengths = lengths[:-1]
        begin, part = 0, 0
        for length in lengths:
            offset = 0
            while offset < length:
                doc_id, start, doc_tokens, ids = self.parts[part]
                skip = begin + offset - begins[part]
                take = min(len(ids) - skip, length - offset)
                yield doc_id, start + skip, take, ids[skip : skip + take].tobytes(), doc_tokens, self.sequence, offset
                offset += take
                part += skip + take == len(ids)
            begin += length
            self.sequence += 1
        if last:
            self.parts = []
            return
        part = bisect_right(begins, waits) - 1
        doc_id, start, doc_tokens, ids = self.parts[part]
        skip = waits - begins[part]
        self.parts = [(doc_id, start + skip, doc_tokens, ids[skip:]), *self.parts[part + 1 :]]
        self.tokens = at - waits


def pack(docs: DataFrame, tokenizer_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents, each at its offset in a training sequence.

    Each document's tokens, followed by an end mark, lie in one or more pieces, each
    token in exactly one. Sequences are unpadded at a power of two, else padded to
    ``sequence_tokens``. A null text counts as empty and has only its end mark; other
    columns than doc_id and text are ignored. ``tokenizer_file`` is read once here;
    by default it is word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as lines:
        definition = docs.sparkSession.sparkContext.broadcast(lines.read())
    names = [field.split()[0] for field in PIECES.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(_word_ids(definition.value), sequence_tokens, TaskContext.get().partitionId() << 32)

        def block(last: bool) -> Iterator[pa.RecordBatch]:
            if rows := list(packer.pieces(last)):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, text.as_py())
                if packer.tokens >= BLOCK_TOKENS:
                    yield from block(last=False)
        yield from block(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, PIECES)
