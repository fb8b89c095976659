"""Operators on whole tables, against brute force over small rows."""

from __future__ import annotations

import random

from caseflow.llm import bpe, exact_dedup, license_scan, packing, secret_scan, simhash, url_filter, warc_fixity, winnowing
from caseflow.llm.components import connected_components

DOCS = "doc_id long, text string, kept string, fp long, lang string"


def reachable(nodes, linked) -> dict[int, int]:
    """The smallest node that each can reach."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_and_stars(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(draw.randint(300, 360), draw.randint(300, 360)) for _ in range(40)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = reachable({n for link in links for n in link}, links)
    assert found == {n: c for n, c in expected.items() if n in found}
    assert all(n in found for a, b in links if a != b for n in (a, b))


def test_fingerprint_links_equal_all_pairs_in_small_and_large_buckets(spark):
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for p in list(prints):
        for _ in range(12):
            p ^= 1 << draw.randint(0, 63)
            prints.add(p)
    rows = [(p - (1 << 64) if p >> 63 else p, n) for n, p in enumerate(sorted(prints))]
    near = [(i, j) for p, i in rows for q, j in rows if i < j and ((p ^ q) & ((1 << 64) - 1)).bit_count() <= 2]
    frame = spark.createDataFrame(rows, "fp long, node long")
    for limit in (64, 1):
        links = [tuple(r) for r in simhash.fingerprint_links(frame, 2, limit).collect()]
        assert reachable(range(len(rows)), links) == reachable(range(len(rows)), near)


def test_near_duplicates_with_odd_rows(spark):
    text = "one two three four five six seven eight"
    rows = [(1, None, "x", 1, "en"), (2, " \n", "x", 1, None), (3, text, None, None, "en"), (4, text.upper(), "x", 1, "en"), (5, text[::-1], "x", 1, "en"), (5, text[::-1], "x", 1, "en")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == [1, 1, 3, 3, 5, 5]
    assert found[0]["fingerprint"] == 0
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "kept", "fp", "lang"] and {r["doc_id"] for r in kept.collect()} == {1, 3, 5}
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_exact_duplicates_equal_grouping_by_text(spark):
    rows = [(1, "a b", "x", 1, "en"), (2, "ab", None, 1, None), (3, " a\tb ", "x", 1, "en"), (4, None, "x", 1, "en"), (5, "", "x", 1, "en"), (6, "c" * 5000, "x", 1, "en"), (7, "c" * 4999 + "d", "x", 1, "en"), (8, " ab", "x", 1, "en")]
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: (3, 3, False), 2: (3, 3, False), 3: (3, 3, True), 4: (4, 2, True), 5: (4, 2, False), 6: (6, 1, True), 7: (7, 1, True), 8: (8, 1, True)}
    assert {r["doc_id"] for r in exact_dedup.without_duplicates(spark.createDataFrame(rows, DOCS)).collect()} == {3, 4, 6, 7, 8}
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_repeated_with_their_id_stay_once(spark):
    rows = [(1, "a b", "x", 1, "en")] * 3 + [(2, "ab", "x", 1, "en")] * 2 + [(3, None, None, None, None)] * 2 + [(4, "c", "x", 1, "en")]
    kept = exact_dedup.without_duplicates(spark.createDataFrame(rows, DOCS))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4] and kept.columns == ["doc_id", "text", "kept", "fp", "lang"]


def test_texts_with_nulls_through_column_operators(spark):
    docs = spark.createDataFrame([(1, None, "x", 1, "en"), (2, "password=abcdef12", None, None, None)], DOCS)  # made up for the test
    encoder = bpe.BytePairEncoder.from_file(bpe.rank_file())
    spans = docs.select("doc_id", secret_scan.secret_spans("text").alias("s"), secret_scan.without_secrets("text").alias("t")).orderBy("doc_id").collect()
    assert spans[0]["s"] == [] and spans[0]["t"] is None
    assert [tuple(s) for s in spans[1]["s"]] == [("assign", 0, 17)] and spans[1]["t"] == "[secret]"
    decoded = docs.select(bpe.decode(bpe.encode("text", encoder), encoder).alias("d")).collect()
    assert {bytes(r["d"]) for r in decoded} == {b"", b"password=abcdef12"}
    alike = docs.select(winnowing.compare("text", "text").alias("c")).collect()
    assert all(r["c"]["others"][0]["likeness"] == 1 and r["c"]["others"][0]["fingerprint"] == r["c"]["fingerprint"] for r in alike)
    pieces = packing.pack(docs).collect()
    assert {r["doc_id"]: r["doc_tokens"] for r in pieces}[1] == 1
    assert packing.pack(docs.limit(0)).count() == 0


def test_license_notices(spark):
    mit = license_scan.TEMPLATES[4][1]
    rows = [(1, "Some words here.\nReleased under the MIT License.\nMore.", "", 0, ""), (2, mit.replace(", and", ",\nand").replace("copy of", "copy\nof"), "", 0, ""), (3, None, "", 0, ""), (4, "", "", 0, ""), (5, "released under the stars", "", 0, ""), (6, "Licensed under CC BY-NC 4.0.", "", 0, "")]
    found = {(r["doc_id"], r["license"]): r["likeness"] for r in license_scan.license_notices(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1, "MIT"] == 1 and found[2, "MIT"] > 0.9 and found[6, "CC-BY-NC-4.0"] == 1
    assert {i for i, _ in found} == {1, 2, 6}


def test_license_notices_among_other_words(spark):
    texts = [
        "Copyright 2021 The Authors. Licensed under CC BY 4.0.",
        "word " * 300 + "and it is released under the MIT License " + "word " * 300,
        "The book was released under the MIT Press name, and " + "word " * 50,
        "Released under the MIT License. " * 2 + "More words follow here.",
        "words " * 20 + license_scan.TEMPLATES[4][1].replace("without restriction", "without any restriction"),
    ]
    found = license_scan.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"], r["notices"]) for r in found} == {(0, "CC-BY-4.0", 1), (1, "MIT", 1), (3, "MIT", 2), (4, "MIT", 1)}
    assert all(r["likeness"] == 1 for r in found if r["doc_id"] < 4)


def test_fixity_audit_finds_exactly_the_damage(spark):
    # deliberately corrupted records
    records = [(f, i * 700_000, f"{f}/{i}".encode()) for f in "ab" for i in range(20)] + [("c", 0, None)]
    damaged = [r for r in records if r[:2] != ("a", 0)]
    damaged[5] = (*damaged[5][:2], b"x")
    damaged.append(("b", 99_000_000, b"new"))
    trees = [warc_fixity.merkle_tree(spark.createDataFrame(r, "file string, offset long, content binary")) for r in (records, damaged)]
    found = {tuple(r) for r in warc_fixity.audit(*trees).collect()}
    assert found == {("a", 0, "missing"), (*damaged[5][:2], "changed"), ("b", 99_000_000, "added")}
    assert warc_fixity.audit(trees[0], trees[0]).count() == 0


def test_fixity_audit_with_several_records_at_one_offset(spark):
    # deliberately corrupted records, a case per file
    cases = {
        "lost copy": ([(0, b"x"), (0, b"x")], [(0, b"x")], {(0, "missing")}),
        "changed neighbour": ([(0, b"x"), (0, b"y"), (9, b"z")], [(0, b"y"), (0, b"x"), (9, b"w")], {(9, "changed")}),
        "changed and added": ([(0, b"x")], [(0, b"y"), (0, b"y")], {(0, "changed"), (0, "added")}),
        "no offset": ([(None, b"x")], [(None, b"x")], set()),
        "lost file": ([(7, b"")], [], {(7, "missing")}),
        None: ([(5, b"x")], [(5, None)], {(5, "changed")}),
    }
    trees = [warc_fixity.merkle_tree(spark.createDataFrame([(f, *r) for f, case in cases.items() for r in case[side]], "file string, offset long, content binary")) for side in (0, 1)]
    assert {tuple(r) for r in warc_fixity.audit(*trees).collect()} == {(f, *found) for f, case in cases.items() for found in case[2]}


def test_judged_urls(spark):
    pages = spark.createDataFrame([(1, None), (2, "https://X.org/a"), (3, "http://spam.net/")], "page_id long, url string")
    found = pages.select("page_id", url_filter.judge("url", [url_filter.Rule.of("allow", "org/")]).alias("j")).orderBy("page_id").collect()
    assert [tuple(r["j"]) for r in found] == [("", "", None, "allow"), ("x.org", "/a", "org/", "allow"), ("spam.net", "/", None, "block")]


def test_urls_judged_by_another_vocabulary(spark):
    urls = spark.createDataFrame([(1, "https://a.example/lottery"), (2, "https://a.example/casino"), (3, "https://quick-loans.example/"), (4, None)], "n long, url string")

    def blocked(*vocabulary) -> list[int]:
        return [r["n"] for r in urls.where(url_filter.judge("url", [], *vocabulary)["verdict"] == "block").orderBy("n").collect()]

    assert blocked(("lottery",), (("quick",), ("loan", "loans"))) == [1, 3]
    assert blocked((), ()) == []
    assert blocked() == [2]


def test_simhash_by_its_definition():
    import xxhash

    text = "The the cat sat on\tthe mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_of(text, 3) % (1 << 64) == expected
