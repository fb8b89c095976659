"""Probabilistic automata of credential formats, inferred from labelled examples.

The examples of one format form a prefix tree with counts. States whose next
characters and endings are distributed alike, by Hoeffding's bound, are merged,
together with everything below them, until the tree has become a small automaton:
a fixed prefix stays a chain of states, and a random part becomes a loop.
"""

from __future__ import annotations

import math
import random
import string
from dataclasses import dataclass, field

HEX, UPPER_HEX = string.digits + "abcdef", string.digits + "ABCDEF"
ALNUM, BASE32 = string.ascii_letters + string.digits, string.ascii_uppercase + "234567"

#: Public credential formats: fixed prefix, alphabet of the rest, shortest and longest rest.
FORMATS: dict[str, tuple[str, str, int, int]] = {
    "aws_access_key": ("AKIA", BASE32, 16, 16),
    "github_token": ("ghp_", ALNUM, 36, 36),
    "gitlab_token": ("glpat-", ALNUM + "_-", 20, 20),
    "google_api_key": ("AIza", ALNUM + "_-", 35, 35),
    "slack_token": ("xoxb-", string.digits + ALNUM + "-", 40, 56),
    "stripe_key": ("sk_live_", ALNUM, 24, 99),
    "upper_hex_key": ("", UPPER_HEX, 32, 40),
    "hex_key": ("", HEX, 24, 40),
}


def example_credentials(per_format: int = 300, seed: int = 7) -> dict[str, list[str]]:
    """Labelled examples drawn at random from ``FORMATS``; none is a real credential."""
    draw = random.Random(seed)
    return {
        name: [prefix + "".join(draw.choices(letters, k=draw.randint(low, high))) for _ in range(per_format)]
        for name, (prefix, letters, low, high) in FORMATS.items()
    }


@dataclass
class _State:
    passes: int = 0
    ends: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    next: dict[str, int] = field(default_factory=dict)


class FormatAutomaton:
    """The automaton of one format; ``alpha`` is the risk of keeping like states apart."""

    def __init__(self, examples: list[str], alpha: float = 1e-4):
        self._spread = math.sqrt(0.5 * math.log(2 / alpha))
        self._states = [_State()]
        for text in examples:
            self._add(text)
        self._merge_states()
        self.log_p = self._log_probabilities()
        self.log_end = [math.log(state.ends / state.passes) if state.ends else -math.inf for state in (self._states[k] for k in self.kept)]

    def _add(self, text: str) -> None:
        at = self._states[0]
        for letter in text:
            at.passes += 1
            at.counts[letter] = at.counts.get(letter, 0) + 1
            if letter not in at.next:
                at.next[letter] = len(self._states)
                self._states.append(_State())
            at = self._states[at.next[letter]]
        at.passes += 1
        at.ends += 1

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states, and the states that follow them, behave alike."""
        pairs = [(a, b)]
        while pairs:
            i, j = pairs.pop()
            x, y = self._states[i], self._states[j]
            bound = self._spread * (x.passes**-0.5 + y.passes**-0.5)
            if abs(x.ends / x.passes - y.ends / y.passes) > bound:
                return False
            for letter in x.counts.keys() | y.counts.keys():
                if abs(x.counts.get(letter, 0) / x.passes - y.counts.get(letter, 0) / y.passes) > bound:
                    return False
                if letter in x.next and letter in y.next:
                    pairs.append((x.next[letter], y.next[letter]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the automaton at ``a``."""
        pairs = [(a, b)]
        while pairs:
            i, j = pairs.pop()
            x, y = self._states[i], self._states[j]
            x.passes += y.passes
            x.ends += y.ends
            for letter, n in y.counts.items():
                x.counts[letter] = x.counts.get(letter, 0) + n
                if letter in x.next:
                    pairs.append((x.next[letter], y.next[letter]))
                else:
                    x.next[letter] = y.next[letter]

    def _merge_states(self) -> None:
        """Compare each state next to the finished ones with them: most frequent first, latest finished first."""
        kept = [0]
        while True:
            border = [(-state.counts[c], k, c) for k in kept for state in [self._states[k]] for c in state.next if state.next[c] not in kept]
            if not border:
                break
            _, parent, letter = min(border)
            child = self._states[parent].next[letter]
            like = next((k for k in reversed(kept) if self._compatible(k, child)), None)
            if like is None:
                kept.append(child)
            else:
                self._states[parent].next[letter] = like
                self._fold(like, child)
        self.kept = kept

    def _log_probabilities(self) -> list[dict[str, tuple[int, float]]]:
        """For each state, the next state and log-probability of each character."""
        at = {k: n for n, k in enumerate(self.kept)}
        return [
            {c: (at[state.next[c]], math.log(n / state.passes)) for c, n in state.counts.items()}
            for state in (self._states[k] for k in self.kept)
        ]

    def longest(self, text: str, start: int, end: int) -> tuple[int, float]:
        """Where the longest stretch from ``start`` that the format can follow ends, and its log-probability, ending included."""
        state, total = 0, 0.0
        for at in range(start, end):
            step = self.log_p[state].get(text[at])
            if step is None:
                end = at
                break
            state, total = step[0], total + step[1]
        return end, total + self.log_end[state]


def infer_formats(examples: dict[str, list[str]]) -> dict[str, FormatAutomaton]:
    return {name: FormatAutomaton(texts) for name, texts in examples.items()}
