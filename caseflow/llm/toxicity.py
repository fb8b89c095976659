"""Score texts for toxicity by how two zstandard dictionaries compress them.

Both dictionaries hold the words of ordinary text; the toxic one begins with what only
toxic text has, where the other has zero bytes. Ordinary words thus compress alike with
both, and a window of text that is toxic compresses better with the second. A window is
one word, or a phrase that marks toxic text, with fixed filler after it, so that each
distinct one is compressed once however often it occurs, and the filler, which both
dictionaries contain, lets zstandard look for matches up to the window's end. A logistic
curve over a text's gains, fitted on labelled texts, turns them into a probability.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILLER = b" \n0123456789ABCDEFGHIJKLMN"
#: Level and dictionary size (bytes, for either dictionary).
LEVEL, DICTIONARY_BYTES = 12, 110_000
#: Shortest match that the compressor looks for.
MATCH = 4
#: Characters in the parts that mark toxic words; the longer ones mark words built from ordinary syllables.
PART_CHARS = range(4, 9)
#: Part of a word that marks toxic text: in so many toxic texts at least, and so many times as often there as elsewhere.
LEAST_TEXTS, CONTRAST = 8, 20.0
#: Words in the phrases that mark toxic text.
PHRASE_WORDS = (2, 3)
#: Labelled texts that a model is fitted on, at most.
SAMPLE_ROWS = 6_000
#: Near copies: MinHash values of a text, how many of them in a row must agree for two texts to be compared, and the share that must agree in all.
SIGNATURE, BAND, NEAR = 32, 4, 0.6
MEMO_ENTRIES = 400_000
#: Longer words are rare, or whole texts without spaces, and are not remembered.
MEMO_CHARS = 48

_memos: dict[int, _Gains] = {}


def _bare(word: str) -> str:
    """A word without the punctuation around it."""
    return word.strip(string.punctuation)


def _parts(word: str) -> set[str]:
    """Parts of a word with the spaces around it, so that short words have some too."""
    word = f" {word} "
    return {word[i : i + n] for n in PART_CHARS for i in range(len(word) - n + 1)}


def _listed(words: Counter[str], limit: int = DICTIONARY_BYTES) -> bytes:
    """The most frequent words up to the size limit, most frequent last, where references are cheapest."""
    taken, size = [], 0
    for word, _ in sorted(words.items(), key=lambda item: (-item[1], item[0])):
        size += len(word.encode()) + 1
        if size > limit:
            break
        taken.append(word)
    return " ".join(reversed(taken)).encode()


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the weights of the curve from gains to a probability, and the phrases to look for."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()
    phrases: frozenset[tuple[str, ...]] = frozenset()
    #: Length of what only the toxic dictionary has, at its start.
    own_bytes: int = 0

    def gains(self) -> _Gains:
        key = hash((self.ordinary, self.toxic))
        if key not in _memos:
            _memos.clear()
            _memos[key] = _Gains(self)
        return _memos[key]

    def score(self, text: str) -> float:
        z = float(np.dot(_features(text, self.gains()), self.weights))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


class _Gains(dict):
    """Bytes that the toxic dictionary saves against the ordinary one, by word or phrase; 0 if none."""

    def __init__(self, model: ToxicityModel):
        self.phrases = model.phrases
        self.ordinary, self.toxic = self._compressor(model.ordinary), self._compressor(model.toxic)
        own = model.toxic[: model.own_bytes]
        self.known = {own[i : i + MATCH] for i in range(len(own) - MATCH + 1)}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=64, dict_size=len(content), format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)

    def __missing__(self, word: str) -> int:
        window = b" " + _bare(word).encode() + FILLER
        last = len(window) - len(FILLER) - MATCH + 1
        gain = 0
        # without a match in the toxic dictionary there is nothing to save
        if any(window[i : i + MATCH] in self.known for i in range(last + 1)):
            gain = max(0, len(self.ordinary.compress(window)) - len(self.toxic.compress(window)))
        if len(word) > MEMO_CHARS:
            return gain
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        self[word] = gain
        return gain


def _features(text: str, gains: _Gains) -> list[float]:
    """A constant, the three largest gains, their sum, and the text's length.

    By chance, more words in longer texts look a little toxic.
    """
    words = text.lower().split()
    windows = list(words)
    if gains.phrases:
        for n in PHRASE_WORDS:
            windows += map(" ".join, filter(gains.phrases.__contains__, zip(*(words[k:] for k in range(n)))))
    found = sorted(filter(None, map(gains.__getitem__, windows)), reverse=True)
    top = [*found[:3], 0, 0, 0][:3]
    return [1.0, *map(float, top), math.log1p(sum(found)), math.log1p(len(words))]


def _near_copies(texts: list[str]) -> list[list[int]]:
    """Positions of the texts, those of near copies together, by MinHash over runs of three words.

    Sharing a passage is not enough: most of both texts must be the same.
    """
    factors = np.random.default_rng(1).integers(1 << 62, size=SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    group = list(range(len(texts)))

    def first(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    signatures, seen = [], {}
    for i, text in enumerate(texts):
        words = np.array([0, *(xxhash.xxh3_64_intdigest(word) for word in text.lower().split()), 0, 0], np.uint64)
        runs = words[:-2] * factors[0] + words[1:-1] * factors[1] + words[2:] * factors[2]
        runs ^= runs >> np.uint64(32)
        signatures.append(np.array([(runs * factor).min() for factor in factors]))
        for at in range(0, SIGNATURE, BAND):
            other = seen.setdefault((at, signatures[i][at : at + BAND].tobytes()), i)
            if (signatures[i] == signatures[other]).mean() >= NEAR:
                group[first(i)] = first(other)
    found: dict[int, list[int]] = {}
    for i in range(len(texts)):
        found.setdefault(first(i), []).append(i)
    return list(found.values())


def _halves(groups: list[list[int]], toxic: list[int]) -> tuple[list[int], list[int]]:
    """All positions in two halves with as many texts of either label, each group in one half.

    Only a group with more than half of a label's texts is spread over both, since
    the other half would lack examples.
    """
    totals = (len(toxic) - sum(toxic), sum(toxic))
    units = []
    for group in groups:
        n = sum(toxic[i] for i in group)
        spread = 2 * n > totals[1] or 2 * (len(group) - n) > totals[0]
        units += [[i] for i in group] if spread else [group]
    halves: tuple[list[int], list[int]] = ([], [])
    held = np.zeros((2, 2), int)
    for unit in sorted(units, key=len, reverse=True):
        label = max(toxic[i] for i in unit)
        half = int(held[1, label] < held[0, label])
        halves[half].extend(unit)
        for i in unit:
            held[half, toxic[i]] += 1
    return halves


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Build both dictionaries and fit the curve on labelled texts.

    Most of a toxic text is ordinary. What counts as toxic text are its words with a part
    that ordinary texts hardly have, and such phrases of other words. The curve is fitted
    on each half of the texts with dictionaries from the other half, so that it knows
    unseen texts; near copies are in the same half. Identical texts with the same label
    count once, and the order of the texts does not matter.
    """
    rows = sorted(set(zip(texts, toxic, strict=True)), key=lambda row: (xxhash.xxh3_64_intdigest(row[0]), row))
    texts, toxic = [text for text, _ in rows], [label for _, label in rows]
    if len(set(toxic)) < 2:
        return ToxicityModel(FILLER, FILLER, (-30.0 if not any(toxic) else 30.0, *[0.0] * 5))
    groups = _near_copies(texts)
    halves = _halves(groups, toxic)
    features, targets = [], []
    for known, unseen in (halves, halves[::-1]):
        inside = set(known)
        gains = _dictionaries(texts, toxic, [[i for i in group if i in inside] for group in groups]).gains()
        features += [_features(texts[i], gains) for i in unseen]
        targets += [toxic[i] for i in unseen]
    weights = _logistic(np.array(features), np.array(targets, float))
    return replace(_dictionaries(texts, toxic, groups), weights=tuple(weights))


def _dictionaries(texts: list[str], toxic: list[int], groups: list[list[int]]) -> ToxicityModel:
    """How many groups of near copies have each word, by label, and from that both dictionaries."""
    counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    sizes = [0, 0]
    for group in groups:
        for label in (0, 1):
            if own := [texts[i] for i in group if toxic[i] == label]:
                counts[label].update({_bare(word) for text in own for word in text.lower().split()})
                sizes[label] += 1
    parts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for label in (0, 1):
        for word, n in counts[label].items():
            for part in _parts(word):
                parts[label][part] += n
    share = max(1, sizes[1]) / max(1, sizes[0])
    marks = {p for p, n in parts[1].items() if n >= LEAST_TEXTS and n > CONTRAST * share * (parts[0][p] + 0.5)}
    slurs = Counter({word: n for word, n in counts[1].items() if not marks.isdisjoint(_parts(word))})
    phrases = _phrases(texts, toxic, groups, CONTRAST * share, set(slurs))
    # with the filler after them, short words and phrases match as one with the window's own
    slurs = Counter({" " + word + FILLER.decode() if len(word) < MATCH else word: n for word, n in slurs.items()})
    slurs.update({" " + " ".join(phrase) + FILLER.decode(): LEAST_TEXTS for phrase in phrases})
    common, own = _listed(counts[0]), _listed(slurs)
    # the last zero byte keeps matches from running on into the filler
    return ToxicityModel(
        bytes(len(own) + 2) + common + b" \0" + FILLER, b" " + own + b"\0" + common + b" \0" + FILLER, phrases=frozenset(phrases), own_bytes=len(own) + 1
    )


def _phrases(texts: list[str], toxic: list[int], groups: list[list[int]], contrast: float, slurs: set[str]) -> set[tuple[str, ...]]:
    """Phrases that mark toxic text though none of their words does; counted by hash, which takes little memory."""
    found: set[tuple[str, ...]] = set()
    codes = [np.array([xxhash.xxh3_64_intdigest(word) for word in text.lower().split()], np.uint64) for text in texts]
    for n in PHRASE_WORDS:

        def runs(i: int, n: int = n) -> np.ndarray:
            total = np.zeros(max(0, len(codes[i]) - n + 1), np.uint64)
            for k in range(n):
                total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i][k : k + len(total)]
            return total

        own = [[[i for i in group if toxic[i] == label] for group in groups] for label in (0, 1)]
        seen = [np.unique(np.concatenate([runs(i) for i in group])) for group in own[1] if group]
        marks, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *seen]), return_counts=True)
        marks, times = marks[times >= LEAST_TEXTS], times[times >= LEAST_TEXTS]
        elsewhere = np.zeros(len(marks))
        for group in own[0]:
            if group and len(marks):
                elsewhere += np.isin(marks, np.concatenate([runs(i) for i in group]))
        marks = marks[times > contrast * (elsewhere + 0.5)]
        for i in (i for group in own[1] for i in group):
            at = np.flatnonzero(np.isin(runs(i), marks)).tolist()
            words = texts[i].lower().split() if at else []
            for phrase in {tuple(words[k : k + n]) for k in at}:
                if slurs.isdisjoint(phrase) and found.isdisjoint({phrase[:-1], phrase[1:]}):
                    found.add(phrase)
    return found


def _logistic(rows: np.ndarray, targets: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (targets - p) - penalty * weights
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on ``sample_rows`` labelled documents at most, those with the lowest hashed ids.

    The bound is what reaches the driver. ``labels`` has doc_id and toxic (0 or 1);
    rows without a label, and texts that are null, take no part.
    """
    chosen = (
        labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text")
    found = rows.select("text", "toxic").toPandas()
    return train(found["text"].tolist(), found["toxic"].astype(int).tolist())


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that each text is toxic; null counts as an empty text."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return scores(text)
