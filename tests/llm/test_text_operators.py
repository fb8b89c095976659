"""Operators that work on one text at a time, against public libraries or brute force."""

from __future__ import annotations

import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
import regex

from caseflow.llm import bpe, credential_formats, packing, secret_scan, toxicity, url_filter, winnowing

ODD_TEXTS = ["", " ", "\n\n  a", "a  b   c", "it's 12 o'clock.\n \nNo", "é中 x", "x" * 3000, "tab\tand\x0bmore ", "password: ", "😀 a"]


@pytest.fixture(scope="module")
def encoder():
    return bpe.BytePairEncoder.from_file(bpe.rank_file())


def random_texts(letters: str, n: int, longest: int = 30) -> list[str]:
    draw = random.Random(3)
    return ["".join(draw.choices(letters, k=draw.randint(0, longest))) for _ in range(n)]


def test_ids_equal_the_tiktoken_librarys_and_decode_to_the_text(encoder):
    tiktoken = pytest.importorskip("tiktoken")
    public = tiktoken.Encoding("public", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    worker = encoder.worker()
    for text in [*ODD_TEXTS, "<|endoftext|>", *random_texts("ab 's.,1\n\té中T ", 3000)]:
        ids = worker.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text), repr(text)
        assert encoder.decode(ids) == text.encode()


def test_the_hash_gives_each_token_its_own_slot(encoder):
    assert sorted(map(encoder.hash, encoder.ranks)) == list(range(len(encoder.ranks)))
    assert bpe.PerfectHash([]).size == 0


def test_words_merged_together_get_the_ids_they_get_alone(encoder):
    draw = random.Random(6)
    for bits in (3, 4, 5, 6):
        words = ["".join(draw.choices("aehinot é中1", k=draw.randint(1, 1 << bits))).encode()[: (1 << bits) - 1] for _ in range(500)]
        found = encoder.merge_together(words, bits)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == list(map(encoder.merge, words))
    # "abc" comes from either side, and "ab" alone is no token
    small = bpe.BytePairEncoder({b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"abc": 4, b"ca": 5})
    words = [b"abcabc", b"cabca", b"bcabcab", b"aab"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in small.merge_together(words, 3)] == list(map(small.merge, words))


def test_texts_encoded_together_get_the_ids_they_get_alone(encoder, monkeypatch):
    monkeypatch.setattr(bpe, "CHARS_TOGETHER", 50)
    monkeypatch.setattr(bpe, "WORDS_TOGETHER", 3)
    monkeypatch.setattr(bpe, "IDS_TOGETHER", 7)
    texts = [*ODD_TEXTS, *random_texts("ab 's.,1\n\té中T ", 300)]
    ids = list(encoder.worker().encode_all(texts))
    assert ids == [encoder.worker().encode(text) for text in texts]
    assert [encoder.decode(found).decode() for found in ids] == texts


def test_texts_are_cut_together_as_the_pattern_cuts_each():
    texts = ["", "it'", "s", "'", "re ", " a", "'s's''t 'll", "we'll've", "x'r", "\n", "e", *random_texts("ab'srevl  .1²é\u0301中😀\n\t\x1c\x85\xa0\u3000", 5000, 12), ""]
    found, bounds = bpe.pre_tokens(texts)
    words = [word.decode() for word in found.to_pylist()]
    assert [words[i:j] for i, j in pairwise(bounds.tolist())] == [regex.findall(bpe.SPLIT_PATTERN, text) for text in texts]
    assert bpe.pre_tokens([])[0].to_pylist() == bpe.pre_tokens([""])[0].to_pylist() == []


def test_another_pattern_is_followed_at_spaces_too(encoder):
    words = bpe.BytePairEncoder(encoder.ranks, r"\s|\S+").worker()
    assert words.encode("the end of") == b"".join(encoder.ranks[word].to_bytes(4, "little") for word in (b"the", b" ", b"end", b" ", b"of"))


def test_a_full_memory_changes_no_ids(encoder, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 3)
    texts = random_texts("ab c", 200)
    assert [encoder.worker().encode(t) for t in texts] == list(map(encoder.worker().encode, texts))


def stated_secrets(text: str) -> list[tuple[str, int, int]]:
    """The three patterns searched plainly, failing matches dropped afterwards."""
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_stated_patterns_equal_a_plain_search():
    formats = credential_formats.infer_formats(credential_formats.example_credentials(100))
    draw = random.Random(5)
    # made up for the test
    parts = ["password", "TOKEN", "api_key", ": ", "=", '"', " ", "abc", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef01234567", "token: token: abcdefgh", "é", "_"]
    for text in [*ODD_TEXTS, *("".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(3000))]:
        assert [s for s in secret_scan.find_secrets(text, formats) if s[0] != "format"] == stated_secrets(text), repr(text)


def test_inferred_formats_accept_new_credentials_and_nothing_else():
    formats = credential_formats.infer_formats(credential_formats.example_credentials())
    for name, texts in credential_formats.example_credentials(60, seed=99).items():
        for text in texts:
            found = secret_scan.find_secrets(f"use {text} here", formats)
            assert found, (name, text)
    ordinary = "understandingthatwordscanbelong INTERNATIONALIZATION_OF_THINGS 2024-01-01-2025-01-01-x"
    assert secret_scan.find_secrets(ordinary, formats) == []


def test_long_credentials_and_such_joined_to_other_text():
    formats = credential_formats.infer_formats(credential_formats.example_credentials())
    draw = random.Random(8)
    letters = credential_formats.ALNUM
    # drawn at random for the test; none is a real credential
    stripe = "sk_live_" + "".join(draw.choices(letters, k=99))
    slack = "xoxb-" + "-".join("".join(draw.choices("0123456789", k=13)) for _ in range(2)) + "-" + "".join(draw.choices(letters, k=24))
    github = "ghp_" + "".join(draw.choices(letters, k=36))
    for key in (stripe, slack, github, stripe + "xyz" * 20):
        assert secret_scan.find_secrets(f"use {key} here", formats) == [("format", 4, 4 + len(key))]
        assert secret_scan.find_secrets(f"use old_name-{key} here", formats) == [("format", 13, 13 + len(key))]
    assert secret_scan.find_secrets(f"{github}_backup", formats) == [("format", 0, 40)]
    assert secret_scan.find_secrets("number 20240101123456789012 in-a-long-row-of-joined-words", formats) == []


def test_redaction_replaces_overlapping_spans_once():
    assert secret_scan.redact("ab secret cd", [("assign", 3, 9), ("hex", 5, 9)]) == "ab [secret] cd"


def labelled_texts(n: int, seed: int) -> tuple[list[str], list[int]]:
    """Texts of made-up syllables, of which one in four has invented insults."""
    draw = random.Random(seed)
    syllables = ["ba", "ne", "ti", "lor", "mi", "san", "ke", "du", "fen", "ra"]
    texts, labels = [], []
    for i in range(n):
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(draw.randint(20, 80))]
        if i % 4 == 0:
            words[::9] = draw.choices(["zogwurp", "quixblat", "vyxhomp"], k=len(words[::9]))
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return texts, labels


def test_toxicity_on_held_out_texts():
    model = toxicity.train(*labelled_texts(800, 1))
    texts, labels = labelled_texts(400, 2)
    right = sum((model.score(text) >= 0.3) == label for text, label in zip(texts, labels, strict=True))
    assert right >= 0.97 * len(texts)
    assert all(0 <= model.score(text) <= 1 for text in ODD_TEXTS)


def test_toxicity_without_both_labels():
    assert toxicity.train([], []).score("a") < 0.01
    assert toxicity.train(["a", "b"], [0, 0]).score("a") < 0.01


def test_toxicity_with_a_long_word_shared_by_all_texts():
    footer = " more at https://www.example.org/a/very/long/address/below/every/text"
    texts, labels = labelled_texts(800, 1)
    model = toxicity.train([text + footer for text in texts], labels)
    texts, labels = labelled_texts(400, 2)
    right = sum((model.score(text + footer) >= 0.3) == label for text, label in zip(texts, labels, strict=True))
    assert right >= 0.97 * len(texts)


@pytest.mark.parametrize("insults", [["zog", "qux", "vy"], ["ba neti", "lor sanke mi"]])
def test_toxicity_of_short_insults_and_of_phrases_of_ordinary_words(insults):
    def texts(n: int, seed: int) -> tuple[list[str], list[int]]:
        """Made-up words, with the insults, invented too, in one text of four and their words apart in all."""
        draw, rows = random.Random(seed), []
        for i in range(n):
            words = ["".join(draw.choices(["du", "fen", "ra", "ke", "tilo"], k=draw.randint(1, 4))) for _ in range(60)]
            if " " in insults[0]:
                for k, word in enumerate(" ".join(insults).split()):
                    words[5 + 10 * k] = word
            if i % 4 == 0:
                words[::9] = draw.choices(insults, k=len(words[::9]))
            rows.append(" ".join(" ".join(words).split()[:60]))
        return rows, [int(i % 4 == 0) for i in range(n)]

    model = toxicity.train(*texts(800, 1))
    right = sum((model.score(text) >= 0.3) == label for text, label in zip(*texts(400, 2), strict=True))
    assert right >= 0.97 * 400


def test_toxicity_of_words_built_from_ordinary_syllables_in_any_order_of_the_texts():
    def texts(n: int, seed: int) -> tuple[list[str], list[int]]:
        """Made-up words; those that begin with two invented stems of ordinary syllables are insults."""
        draw, rows = random.Random(seed), []
        syllables = ["lich", "keit", "ach", "ung", "ver", "ein", "tig", "sam"]
        for i in range(n):
            words = ["".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(60)]
            words = [word for word in words if "achlich" not in word and "achkeit" not in word]
            if i % 4 == 0:
                words[::9] = [draw.choice(["achlich", "achkeit"]) + draw.choice(syllables) for _ in words[::9]]
            rows.append(" ".join(words))
        return rows, [int(i % 4 == 0) for i in range(n)]

    known, labels = texts(800, 1)
    model = toxicity.train(known, labels)
    right = sum((model.score(text) >= 0.3) == label for text, label in zip(*texts(400, 2), strict=True))
    assert right >= 0.97 * 400
    assert toxicity.train(known[::-1], labels[::-1]) == model


def test_near_copies_are_in_one_half_and_no_text_is_lost():
    texts, labels = labelled_texts(200, 3)
    texts, labels = texts + [text + " ba" for text in texts], labels * 2
    groups = toxicity._near_copies(texts)
    assert sorted(map(sorted, groups)) == [[i, i + 200] for i in range(200)]
    halves = toxicity._halves(groups, labels)
    assert sorted(halves[0] + halves[1]) == list(range(400))
    assert all((i in halves[0]) == (i + 200 in halves[0]) for i in range(200))
    assert sum(labels[i] for i in halves[0]) == sum(labels) / 2


def test_winnowing_equals_a_window_by_window_search():
    for text in [*ODD_TEXTS, *random_texts("ab", 200, 200)]:
        hashes = winnowing.gram_hashes(text).tolist()
        chosen = []
        for i in range(max(1, len(hashes) - winnowing.WINDOW + 1) if hashes else 0):
            window = hashes[i : i + winnowing.WINDOW]
            at = i + max(j for j, h in enumerate(window) if h == min(window))
            if (hashes[at], at) not in chosen:
                chosen.append((hashes[at], at))
        found = winnowing.winnow(text)
        assert list(zip(found[0].tolist(), found[1].tolist(), strict=True)) == chosen


def test_texts_that_share_a_long_passage_share_a_fingerprint_entry():
    texts = random_texts("abcdefgh ", 100, 200)
    shared = "the guarantee holds for this passage wherever it stands"[: winnowing.GRAM + winnowing.WINDOW - 1]
    for a, b in zip(texts[::2], texts[1::2], strict=True):
        assert winnowing.likeness(winnowing.winnow(a + shared + b)[0], winnowing.winnow(b + shared + a)[0]) > 0


def test_packing_keeps_every_id_once_and_pads_little():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as lines:
        words = packing.WordIds(lines.read())
    texts = [*ODD_TEXTS, "İ É. Ω's \x1c x", *(f"The {t}. " * 40 for t in random_texts("abc é.", 300))]
    packer = packing._Packer(words, 256, 0)
    rows = []
    for i, text in enumerate(texts):
        packer.add(i, text)
        if packer.tokens > 5000:
            rows += packer.pieces(last=False)
    rows += packer.pieces(last=True)
    for i, text in enumerate(texts):
        own = [r for r in rows if r[0] == i]
        expected = [*words.tokenizer.encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert np.frombuffer(b"".join(r[3] for r in own), "<u4").tolist() == expected
        assert [r[1] for r in own] == [sum(r[2] for r in own[:k]) for k in range(len(own))]
    sizes: dict[int, int] = {}
    for _, _, length, _, _, sequence, offset in rows:
        assert sizes.get(sequence, 0) == offset
        sizes[sequence] = offset + length
    padding = sum(0 if n & (n - 1) == 0 else 256 - n for n in sizes.values())
    assert max(sizes.values()) <= 256 and padding < 0.1 * sum(sizes.values())


def test_cuts_cost_no_more_than_any_other_choice():
    draw = random.Random(4)
    for _ in range(100):
        places = np.cumsum([draw.randint(1, 9) for _ in range(9)]).tolist()
        costs = [draw.choice([0, 4, 32]) for _ in places]

        def cost(ends: list[int]) -> float:
            total, begin = 0, 0
            for end in ends:
                size = end - begin
                if size > 16:
                    return float("inf")
                total += (0 if size in (8, 4, 2, 1) else 16 - size) + costs[places.index(end)] + packing.SEQUENCE_COST
                begin = end
            return total

        every = ([p for k, p in enumerate(places[:-1]) if mask >> k & 1] + places[-1:] for mask in range(1 << 8))
        assert cost(packing.choose_cuts(places, costs, 16)) == min(map(cost, every))


def test_url_parts_rules_and_terms():
    assert url_filter.split_url("HTTPS://A.Example.ORG?x=/y") == ("a.example.org", "")
    assert url_filter.split_url("http://h/p/q?x#y") == ("h", "/p/q")
    assert url_filter.split_url(None) == url_filter.split_url("no-scheme/x") == ("", "")
    rules = {"org": [url_filter.Rule.of("allow", "org/")], "b.org": [url_filter.Rule.of("block", "b.org/x")]}
    assert url_filter.fitting_rule("a.b.org", "/xy", rules).verdict == "block"
    assert url_filter.fitting_rule("a.b.org", "/y", rules).verdict == "allow"
    assert url_filter.fitting_rule("ab.com", "/y", rules) is None
    terms = url_filter.vocabulary()
    assert url_filter.is_unwanted("http://casino-x.net/", terms) and not url_filter.is_unwanted("http://casinos.net/", terms)
    assert url_filter.is_unwanted("http://ads.track.net/", terms) and not url_filter.is_unwanted("http://ads.ads.net/", terms)


def test_forms_of_a_soft_term_count_as_one():
    terms = url_filter.vocabulary()
    assert url_filter.is_unwanted("https://free-bets.example.com/en/5462", terms)
    assert url_filter.is_unwanted("http://cheap-pill.net/", terms) and url_filter.is_unwanted("http://slot.net/bonuses", terms)
    assert not url_filter.is_unwanted("http://bet.net/bets/betting", terms) and not url_filter.is_unwanted("http://free.net/alphabets", terms)


def test_packing_ids_equal_the_tokenizer_for_every_letter_before_punctuation():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as lines:
        words = packing.WordIds(lines.read())
    assert words.by_words
    texts = [f"ab{chr(c)}{mark}" for c in range(0x30000) if chr(c).isalpha() for mark in ".,"]
    for text, found in zip(texts, words.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert words.of(text).tolist() == found.ids, text


def test_packing_ids_equal_the_tokenizer_for_marks_and_capitals():
    with open(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", encoding="utf-8") as lines:
        words = packing.WordIds(lines.read())
    texts = [*random_texts("aÉßİǅŸé.,!'><|%-1", 3000, 8), "a<|endoftext|>", "a<|endoftext|>!", *(f"a{chr(c)}b" for c in range(33, 0x600))]
    for text, found in zip(texts, words.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert words.of(text).tolist() == found.ids, text
    words.clear()
    words.encode = None  # words of letters and marks after them need the merges alone
    words[".,"] = words["!!!"] = b""
    assert len(words.of("Élan., école!!!"))


def test_packing_with_a_vocabulary_of_other_rules():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as lines:
        words = packing.WordIds(lines.read())
    text = "Straight From The Source, déjà vu."
    assert words.of(text).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_long_words_are_not_remembered():
    encoder = bpe.BytePairEncoder.from_file(bpe.rank_file()).worker()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as lines:
        words = packing.WordIds(lines.read())
    gains = toxicity.ToxicityModel(toxicity.FILLER, toxicity.FILLER).gains()
    for n in range(20):
        text = chr(0x4E00 + n) * 500
        encoder.encode(text)
        words.of(text)
        gains[text]
    assert max(map(len, [*encoder, *words, *gains])) <= 60
