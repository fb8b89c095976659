"""Handovers of cases between owners, and who ends up with the cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.history import add_previous
from caseflow.session import stored

#: Steps planned together before their result is stored and looked at.
STEPS = 6


def handovers(ownership: DataFrame, hot_case_rows: int | None = None) -> DataFrame:
    """How often cases went from one user (``giver``) to another (``taker``)."""
    rows = ownership.where(F.col("actor_id").isNotNull()).select("case_id", "event_id", "changed_at", F.col("actor_id").alias("taker"))
    return add_previous(rows, "taker", "giver", hot_case_rows).where("giver <> taker").groupBy("giver", "taker").agg(F.count("*").alias("handovers"))


def owner_handover_rank(given: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Users by how strongly cases end up with them: user_id, given, taken and score.

    A user's score is a fixed share plus what others pass on, each in proportion to the
    handovers they gave. Users who gave none pass theirs on to everybody, which is the
    same for all and is made up for when the scores are scaled to add up to 1. What all
    later steps would add shrinks by about the same factor each time, so it is added
    at once; steps are repeated until that result stands still within ``tolerance``.
    """
    given = stored(given, "handovers")
    ends = [given.select(F.col(name).alias("user_id"), *(F.col("handovers").alias(n) if n == kind else F.lit(0).cast("long").alias(n) for n in ("given", "taken"))) for name, kind in (("giver", "given"), ("taker", "taken"))]
    users = stored(ends[0].union(ends[1]).groupBy("user_id").agg(F.sum("given").alias("given"), F.sum("taken").alias("taken")), "handover_users")
    shares = given.join(users.select(F.col("user_id").alias("giver"), "given"), "giver").select("giver", "taker", (damping * F.col("handovers") / F.col("given")).alias("share"))
    shares = stored(shares, "handover_shares")
    own = users.select("user_id", F.lit(1.0).alias("score"))
    reached, gained, result, moved = own, None, None, 1.0
    while moved > tolerance:
        after = reached.select("user_id", "score")
        for _ in range(STEPS):
            passed_on = shares.join(after, shares["giver"] == after["user_id"]).select(F.col("taker").alias("user_id"), (F.col("share") * F.col("score")).alias("score"))
            after = own.union(passed_on).groupBy("user_id").agg(F.sum("score").alias("score"))
        before = reached.select("user_id", F.col("score").alias("before"))
        reached = stored(after.join(before, "user_id").select("user_id", "score", (F.col("score") - F.col("before")).alias("gain")), "handover_scores")
        last, gained = gained, reached.agg(F.sum("gain")).first()[0]
        if not gained:
            result = reached
            break
        factor = gained / last if last else 0.0
        previous, result = result, reached.select("user_id", (F.col("score") + F.col("gain") * factor / (1 - factor)).alias("score"))
        if previous is not None:
            change = result.join(previous.withColumnRenamed("score", "before"), "user_id")
            moved = change.agg(F.sum(F.abs(F.col("score") - F.col("before"))) / F.sum("score")).first()[0]
    total = result.select(F.sum("score")).scalar()
    return users.join(result.select("user_id", "score"), "user_id").select("user_id", "given", "taken", (F.col("score") / total).alias("score"))
