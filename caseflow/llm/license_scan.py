"""Find licence notices in texts by likeness to templates, in DataFrame operations alone.

Paragraphs, lines, sentences, and stretches of a template's length within longer
paragraphs are compared with the templates by the Dice coefficient over word bigrams.
A text can only be alike enough if it has most of a template's bigrams, so any few of
them that are more than it may lack tell which documents are worth comparing, and
most are not.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence names with the wording of a notice, a grant or a reference.
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
LIKENESS = 0.8


def _words(text: Column) -> Column:
    """A text's lower-case words, of letters and digits."""
    return F.split(F.trim(_normalised(text)), " ")


def _normalised(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")


def _bigrams(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b))


def _marks(templates: list[list[str]], likeness: float) -> list[str]:
    """Bigrams of which every text that is like a template has one: as many of each template as it may lack, and one more.

    Long ones are taken, since they are rare elsewhere.
    """
    marks: set[str] = set()
    for bigrams in templates:
        needed = math.ceil(len(bigrams) * likeness / (2 - likeness) - 1e-9)
        rare = sorted(set(bigrams), key=lambda bigram: (bigram not in marks, -len(bigram), bigram))
        marks.update(rare[: len(rare) - needed + 1])
    return sorted(marks)


def license_notices(
    docs: DataFrame, templates: list[tuple[str, str]] | None = None, likeness: float = LIKENESS, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """For each document and licence with a notice in it, the likest notice's Dice coefficient.

    Returns id, license, likeness and notices (how many were found); documents
    without one have no row. Sizes count every bigram, what two texts share counts
    once. In a paragraph, notices are counted as lines, as sentences and as stretches
    that do not overlap, and the highest count holds. Null texts have no notices;
    other columns are ignored.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(templates or TEMPLATES, "license string, wording string").select("license", _bigrams(_words(F.col("wording"))).alias("known"))
    marks = _marks([row["known"] for row in known.collect()], likeness)
    # an array of one text, so that it is normalised once for all marks
    marked = F.exists(F.array(_normalised(F.col(text))), lambda t: reduce(Column.__or__, [t.contains(mark) for mark in marks]))
    paragraphs = docs.select(F.col(id), F.col(text).alias("text")).where(marked).select(
        id, F.posexplode(F.split("text", r"\n(?:[^\p{L}\p{N}\n]*\n)+")).alias("paragraph_no", "paragraph")
    )
    # texts alike enough share at least this part of the larger one's bigrams
    share = likeness / (2 - likeness)

    def parts(pattern: str) -> Column:
        return F.transform(F.split("paragraph", pattern), lambda part: _bigrams(_words(part)))

    # every part is normalised once, before it meets the templates
    own = paragraphs.select(id, "paragraph_no", _bigrams(_words(F.col("paragraph"))).alias("own"), parts(r"\n").alias("lines"), parts(r"(?<=[.!?])\s+").alias("sentences"))
    own = own.where(F.size("own") > 0)
    large_enough = F.size("own") >= share * F.size("known") - 1e-9
    pairs = own.join(F.broadcast(known), large_enough & (F.size(F.array_intersect("own", "known")) >= share * F.size("known") - 1e-9))

    def alike(bigrams: Column) -> Column:
        return 2 * F.size(F.array_intersect(bigrams, F.col("known"))) / (F.size(bigrams) + F.size("known"))

    def whole(found: Column) -> Column:
        """Likeness of the parts that are alike; those too short or too long for it are not compared."""
        sized = F.filter(found, lambda part: F.size(part).between(share * F.size("known") - 1e-9, F.size("known") / share + 1e-9))
        return F.filter(F.transform(sized, alike), lambda likeness_of: likeness_of >= likeness)

    # the likest stretch starts with a bigram of the template, or ends where the paragraph does
    last = F.size("own") - F.size("known") + 1
    at = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | F.array_contains("known", F.get("own", i - 1)))
    stretches = F.transform(at, lambda i: F.struct(i.alias("at"), alike(F.slice("own", i, F.size("known"))).alias("likeness")))
    stretches = F.when(last >= 1, F.filter(stretches, lambda found: found["likeness"] >= likeness)).otherwise(F.slice(F.array(F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("likeness"))), 1, 0))
    apart = F.aggregate(
        "stretches", F.struct(F.lit(1).alias("free"), F.lit(0).alias("n")),
        lambda seen, s: F.when(s["at"] >= seen["free"], F.struct((s["at"] + F.size("known")).alias("free"), (seen["n"] + 1).alias("n"))).otherwise(seen),
    )["n"]
    found = pairs.select(
        id, "license", whole(F.array("own")).alias("paragraphs"), whole(F.col("lines")).alias("lines"), whole(F.col("sentences")).alias("sentences"),
        stretches.alias("stretches"), "known", "paragraph_no",
    )
    best = F.struct(
        F.array_max(F.concat("paragraphs", "lines", "sentences", F.col("stretches.likeness"))).alias("likeness"),
        F.greatest(F.size("paragraphs"), F.size("lines"), F.size("sentences"), apart).alias("notices"),
    )
    # a generator, since a filter on these columns would compute them twice
    found = found.select(id, "license", "paragraph_no", F.inline(F.filter(F.array(best), lambda b: b["notices"] > 0)))
    # templates of one licence can find the same notice
    found = found.groupBy(id, "license", "paragraph_no").agg(F.max("likeness").alias("likeness"), F.max("notices").alias("notices"))
    return found.groupBy(id, "license").agg(F.max("likeness").alias("likeness"), F.sum("notices").alias("notices"))
