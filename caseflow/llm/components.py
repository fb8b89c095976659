"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from caseflow.llm.tables import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the least of a and everything a is linked to."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def _summary(links: DataFrame) -> Row:
    """One row that changes when the links do."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Every node in ``links`` (a, b: long) with the smallest node it can reach.

    Alternates two steps that keep components as they are: larger neighbours of a
    node are linked to its least neighbour, then so are its smaller ones. The links
    end as stars around each component's smallest node, after a number of rounds
    that grows with the logarithm of the component's size. No step gathers a
    component in memory; the links of one node are sorted in one task, which spills.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "links")
    before, state = None, _summary(links)
    while state != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        around = _least_neighbour(large)
        small = around.select(F.col("b").alias("a"), F.col("m").alias("b")).union(around.select("a", F.col("m").alias("b")))
        links = stored(small.where("a <> b").distinct(), "links")
        before, state = state, _summary(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
