"""Streamed tables and alerts do not depend on the order in which rows arrive, and go on
after a stop without loss or duplicates."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from caseflow.sources.changelog import latest_version
from caseflow.sources.schemas import CASE_EVENTS
from caseflow.sources.tables import Tables
from caseflow.streaming import idle_alerts, upsert


def test_upsert_resumes_and_keeps_newest(spark, data_dir):
    log = spark.read.schema(CASE_EVENTS).parquet(os.path.join(data_dir, "odd", "case_events.parquet"))
    work = tempfile.mkdtemp(prefix="caseflow-stream-")
    incoming = os.path.join(work, "incoming")
    # Newest versions arrive first and older ones later, split over several files.
    newest = Window.partitionBy("event_id").orderBy(F.col("ingested_at").desc(), *[F.col(c) for c in log.columns])
    ranked = log.withColumn("_r", F.row_number().over(newest))
    first = ranked.where(F.col("_r") == 1).drop("_r")
    later = ranked.where(F.col("_r") > 1).drop("_r")
    first.repartition(3).write.parquet(os.path.join(incoming, "part1"))
    table = os.path.join(work, "table")
    checkpoint = os.path.join(work, "checkpoint")

    stream = upsert.read_change_stream(spark, os.path.join(incoming, "*"), max_files_per_trigger=1)
    upsert.start_upsert(stream, table, checkpoint).awaitTermination()
    after_first = upsert.current_versions(spark, table).count()

    later.repartition(2).write.parquet(os.path.join(incoming, "part2"))
    # a new query on the same checkpoint continues with the files it has not seen
    stream = upsert.read_change_stream(spark, os.path.join(incoming, "*"), max_files_per_trigger=1)
    upsert.start_upsert(stream, table, checkpoint).awaitTermination()
    current = upsert.current_versions(spark, table)

    expected = latest_version(log, ["event_id"])
    assert after_first == expected.count()
    assert current.count() == expected.count()
    assert current.select("event_id").distinct().count() == current.count()
    # each kept row is one of its event's versions with the greatest ingest time
    newest = log.withColumn("_max", F.max("ingested_at").over(Window.partitionBy("event_id"))).where(
        F.col("ingested_at") == F.col("_max")
    )
    cols = list(upsert.STREAM_COLUMNS)
    assert current.select(*cols).subtract(newest.select(*cols)).count() == 0


def arrive(incoming: str, name: str, part, number: int) -> None:
    part.coalesce(1).write.parquet(os.path.join(incoming, f"{name}.parquet", f"part={number}"))


def test_alerts_do_not_depend_on_arrival_and_are_sent_once(spark, data_dir):
    whole = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="caseflow-alerts-")
    incoming, base = os.path.join(work, "incoming"), os.path.join(work, "state")
    expected = sorted(map(tuple, idle_alerts.idle_case_alerts(spark, whole).collect()))
    logs = {name: spark.read.parquet(os.path.join(whole, f"{name}.parquet")) for name in ("case_events", "deliveries")}
    parts = {name: log.randomSplit([1.0, 1.0], seed=5) for name, log in logs.items()}
    places = {name: os.path.join(whole, f"{name}.parquet") for name in ("municipalities", "counties", "region_overrides")}
    t = Tables(spark, incoming, locations=places)
    as_of = "2026-04-01 00:00:00"
    notices = []
    for number in range(2):  # each run is a restart on the same checkpoint
        for name, halves in parts.items():
            arrive(incoming, name, halves[number], number)
        idle_alerts.start_watching(t, base, cutoff=as_of).awaitTermination()
        notices += idle_alerts.send_notices(spark, base, as_of).collect()
    assert sorted(map(tuple, idle_alerts.alerts(spark, base, as_of).collect())) == expected
    assert idle_alerts.send_notices(spark, base, as_of).count() == 0
    # what was sent and not withdrawn is what holds now
    standing = {}
    for n in notices:
        standing[tuple(n)[:4]] = standing.get(tuple(n)[:4], 0) + n.sent
    assert any(n.sent == -1 for n in notices)
    assert {k for k, sent in standing.items() if sent} == {row[:4] for row in expected} and set(standing.values()) <= {0, 1}
    # later, cases without new rows are due as well
    later = idle_alerts.send_notices(spark, base, "2026-06-01 00:00:00")
    assert later.where("sent = 1").count() > 0


def test_first_rows_are_not_copied_to_find_what_they_concern(spark, data_dir, tmp_path):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(root))
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    idle_alerts.start_watching(t, str(tmp_path / "state")).awaitTermination()
    made = {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before}
    assert "histories" in made and not made & {"event", "delivery"}
