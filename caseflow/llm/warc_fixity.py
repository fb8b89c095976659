"""Fixity audit of WARC replicas by Merkle trees.

Every record has a hash. Records of a file are grouped by ranges of their offset,
ranges by larger ranges, and so on up to the whole file, and each group's hash is
that of its members' in order. Two replicas with equal file hashes are equal. Where
they differ, only the differing groups are opened, level by level, down to the
records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tables import stored

#: Bytes of offset that one group spans, by level from the smallest; a last level spans the file.
#: A record takes at least a few hundred bytes, so a group has a few thousand members at most.
SPANS = (1 << 20, 1 << 28, 1 << 36)


def _level(nodes: DataFrame, level: int, span: Column) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("at", "hash")))
    return (
        nodes.groupBy("file", span.alias("part")).agg(F.sha2(F.array_join(F.transform(ordered, lambda m: F.concat_ws(":", m["at"], m["hash"])), ","), 256).alias("hash"))
        .select("file", F.lit(level).alias("level"), F.col("part").alias("at"), "hash")
    )


def merkle_tree(records: DataFrame) -> DataFrame:
    """The tree of every file: file, level (0 for records), at and hash.

    ``records`` has file, offset (long) and content (binary). ``at`` is a record's
    offset, or the first offset of a group. A null content counts as empty, and a null
    file as a file of its own. Equal records at one offset share a node, whose hash
    ends in their number.
    """
    hashes = records.groupBy("file", F.col("offset").alias("at"), F.sha2(F.coalesce("content", F.lit(b"")), 256).alias("hash")).agg(F.count("*").alias("copies"))
    hash = F.when(F.col("copies") > 1, F.concat_ws("*", "hash", "copies")).otherwise(F.col("hash"))
    levels = [stored(hashes.select("file", F.lit(0).alias("level"), "at", hash.alias("hash")), "record_hashes")]
    for level, span in enumerate(SPANS, 1):
        levels.append(stored(_level(levels[-1], level, F.col("at") - F.pmod("at", F.lit(span))), "range_hashes"))
    levels.append(_level(levels[-1], len(SPANS) + 1, F.lit(0).cast("long")))
    tree = levels[0]
    for nodes in levels[1:]:
        tree = tree.union(nodes)
    return tree


def _same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    return reduce(Column.__and__, (left[name].eqNullSafe(right[name]) for name in names))


def _opened(tree: DataFrame, level: int, differing: DataFrame) -> DataFrame:
    """Nodes of a level in the groups that differ one level above."""
    span = F.col("at") - F.pmod("at", F.lit(SPANS[level])) if level < len(SPANS) else F.lit(0).cast("long")
    nodes = tree.where(F.col("level") == level).withColumn("above", span)
    groups = differing.select("file", F.col("at").alias("above"))
    return nodes.join(groups, _same(nodes, groups, ["file", "above"]), "left_semi")


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Groups (file, at) whose hash is not the same on both sides."""
    both = left.select("file", "at", "hash", F.lit(1).alias("side")).union(right.select("file", "at", "hash", F.lit(-1).alias("side")))
    # equal nodes cancel each other out
    return both.groupBy("file", "at", "hash").agg(F.sum("side").alias("side")).where("side <> 0").select("file", "at").distinct()


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas' trees: file, offset and what happened.

    ``finding`` is ``changed``, or ``missing`` or ``added`` for a record that only the
    left or only the right replica has. Where several records share an offset, as many as
    possible count as changed, and each finding is reported once.
    """
    top = len(SPANS) + 1
    found = _differing(left.where(F.col("level") == top), right.where(F.col("level") == top))
    for level in range(top - 1, 0, -1):
        found = stored(_differing(_opened(left, level, found), _opened(right, level, found)), "differing")
    parts = F.split("hash", r"\*")
    sides = [_opened(tree, 0, found).select("file", "at", parts[0].alias("hash"), (sign * F.coalesce(F.get(parts, F.lit(1)).cast("long"), F.lit(1))).alias("copies")) for tree, sign in ((left, 1), (right, -1))]
    records = sides[0].union(sides[1]).groupBy("file", "at", "hash").agg(F.sum("copies").alias("copies"))
    lost = records.groupBy("file", "at").agg(F.sum(F.greatest("copies", F.lit(0))).alias("lost"), F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("new"))
    findings = F.array(
        F.when(F.least("lost", "new") > 0, "changed"), F.when(F.col("lost") > F.col("new"), "missing"), F.when(F.col("new") > F.col("lost"), "added")
    )
    return lost.select("file", F.col("at").alias("offset"), F.explode(F.array_compact(findings)).alias("finding"))
