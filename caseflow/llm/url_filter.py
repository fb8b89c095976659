"""Allow or block web pages by their URL.

Stated rules for hosts and paths come first. Where none fits, an Aho-Corasick
automaton finds terms of a weighted vocabulary: one strict term blocks a URL, and so
do several distinct soft ones, where all forms of a word are one term. A term only
counts between characters that are neither letters nor digits.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Terms that block alone.
STRICT = ("casino", "malware", "phishing", "porn", "spam", "viagra", "xxx")
#: Terms of which ``SOFT_LIMIT`` distinct ones block, each with its forms.
SOFT = (
    ("ad", "ads", "advert", "adverts"),
    ("adult", "adults"),
    ("bet", "bets", "betting"),
    ("bonus", "bonuses"),
    ("cheap", "cheaper", "cheapest"),
    ("click", "clicks", "clicking"),
    ("dating",),
    ("farm", "farms", "farming"),
    ("free",),
    ("pill", "pills"),
    ("poker",),
    ("popup", "popups"),
    ("sex", "sexy"),
    ("slot", "slots"),
    ("track", "tracks", "tracker", "trackers", "tracking"),
    ("win", "wins", "winner", "winners", "winning"),
)
SOFT_LIMIT = 2
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and paths that start like the rule's."""

    verdict: str
    host: str
    path: str

    @classmethod
    def of(cls, verdict: str, place: str) -> Rule:
        """A rule from text like ``example.org/en/``."""
        host, slash, path = place.partition("/")
        return cls(verdict, host, slash + path)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, lower-cased, and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    for stop in "?#":
        rest = rest.partition(stop)[0]
    host, slash, path = rest.partition("/")
    return (host.translate(_LOWER), slash + path) if mark else ("", "")


def fitting_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule for the host or a domain above it whose path starts the URL's."""
    fits, domain = [], host
    while domain:
        fits += [rule for rule in rules.get(domain, ()) if path.startswith(rule.path)]
        domain = domain.partition(".")[2]
    return max(fits, key=lambda rule: len(rule.host) + len(rule.path), default=None)


def vocabulary(strict: tuple[str, ...] = STRICT, soft: tuple[tuple[str, ...], ...] = SOFT) -> ahocorasick.Automaton:
    """The automaton; each form has its length, its term's first form, and the term's weight."""
    terms = ahocorasick.Automaton()
    for weight, found in ((1, soft), (SOFT_LIMIT, [(word,) for word in strict])):
        for forms in found:
            for form in forms:
                terms.add_word(form, (len(form), forms[0], weight))
    if terms:
        terms.make_automaton()
    return terms


def is_unwanted(url: str, terms: ahocorasick.Automaton) -> bool:
    text = url.translate(_LOWER)
    found = {
        (term, weight)
        for end, (length, term, weight) in (terms.iter(text) if terms else ())
        if not text[end + 1 : end + 2].isalnum() and not (end >= length and text[end - length].isalnum())
    }
    return sum(weight for _, weight in found) >= SOFT_LIMIT


def judge(url: Column | str, rules: list[Rule], strict: tuple[str, ...] = STRICT, soft: tuple[tuple[str, ...], ...] = SOFT) -> Column:
    """Host, path, rule and verdict (allow or block) of each URL as a struct.

    ``strict`` and ``soft`` are the vocabulary, in lower case; each soft term is given
    with its forms. ``rule`` is null where the vocabulary decided. A null URL has an
    empty host and path and is allowed.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        terms, rows = vocabulary(strict, soft), []
        for url in urls:
            host, path = split_url(url)
            rule = fitting_rule(host, path, by_host)
            verdict = rule.verdict if rule else "block" if is_unwanted(url or "", terms) else "allow"
            rows.append((host, path, rule and rule.host + rule.path, verdict))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    return judged(url)
