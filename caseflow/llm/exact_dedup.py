"""Exact duplicates by progressive refinement, in DataFrame operations alone.

Texts are grouped by length, then by a hash of their beginning, and only texts whose
group has other members by then are hashed whole. Which groups those are is kept as
slot numbers below ``SLOTS``, so that table has a fixed largest size and can be sent
to every executor; texts never move. Texts that share a slot by chance are hashed in
vain, no more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tables import stored

#: White space that does not count: space, tab, line feed, vertical tab, form feed, carriage return.
IGNORED = " \t\n\x0b\f\r"
PREFIX_CHARS = 256
#: Most rows that the table of groups, which is broadcast, can have (8 bytes each).
SLOTS = 1 << 20


def normalised(text: Column | str) -> Column:
    """A text without its ASCII white space; null counts as empty."""
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return reduce(lambda value, space: F.replace(value, F.lit(space), F.lit("")), IGNORED, whole)


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """For each row the id of the row that stays for its text, and how many rows have that text.

    Texts are equal if they are without white space. Of equal texts, the one with the
    most characters stays, and of those the one with the smallest id. Returns id,
    keep_id, group_size and kept, after the columns in ``carry``; other columns are
    ignored. Rows with the same id and text are counted, and stay or go, together.
    """
    short = normalised(text)
    slot = F.pmod(F.xxhash64(F.length(short), F.substring(short, 1, PREFIX_CHARS)), F.lit(SLOTS))
    shared = docs.select(slot.alias("slot")).groupBy("slot").agg(F.count("*").alias("rows")).where("rows > 1").select("slot", F.lit(True).alias("shared"))
    hashed = docs.select(*carry, F.col(id), F.length(F.coalesce(text, F.lit(""))).alias("__chars"), short.alias("__short"), slot.alias("slot"))
    hashed = hashed.join(F.broadcast(shared), "slot", "left").select(
        *carry, id, "__chars", F.when(F.col("shared"), F.unhex(F.sha2("__short", 256))).alias("__hash")
    )
    hashed = stored(hashed, "text_hashes")

    copies = (
        hashed.where("__hash is not null").groupBy("__hash")
        .agg(F.min(F.struct((-F.col("__chars")).alias("c"), F.col(id).alias("id"))).alias("first"), F.count("*").alias("group_size"))
        .where("group_size > 1").select("__hash", F.col("first.id").alias("keep_id"), "group_size")
    )
    # stored, so that the join shuffles both sides and can split a text with very many copies
    return hashed.join(stored(copies, "copies"), "__hash", "left").select(
        *carry,
        id,
        F.coalesce("keep_id", id).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col(id), F.col("keep_id").isNull()).alias("kept"),
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, all columns, without those that another one stands for.

    Of rows repeated with the same id and text, one stays.
    """
    gone = exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])
