"""Table layouts and formats, and rows that no table of the usual kind holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caseflow.operators import collaborations as co
from caseflow.operators import events, periods
from caseflow.plans import cases
from caseflow.sources import Tables
from caseflow.sources.schemas import TABLE_SCHEMAS
from caseflow.streaming import upsert


def test_a_folder_of_part_files_streams_like_one_file(spark, data_dir, tmp_path):
    one = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{one}/case_events.parquet").repartition(3).write.parquet(f"{tmp_path}/parts/case_events.parquet")
    spark.createDataFrame([], TABLE_SCHEMAS["case_events"]).write.parquet(f"{tmp_path}/none/case_events.parquet")
    single, parts = (upsert.case_events_stream_latest(spark, path) for path in (one, f"{tmp_path}/parts"))
    versions = ["event_id", "ingested_at"]
    assert single.count() == parts.count() > 0
    assert single.select(versions).exceptAll(parts.select(versions)).count() == 0
    assert upsert.case_events_stream_latest(spark, f"{tmp_path}/none").count() == 0


def test_tables_in_orc_and_csv(spark, data_dir, tmp_path):
    source = Tables(spark, f"{data_dir}/sf0.001")
    spark.read.parquet(source.location("case_events")).write.orc(f"{tmp_path}/case_events.orc")
    orc = Tables(spark, str(tmp_path), fmt="orc")
    latest = events.case_events_latest(orc.case_events, dt.datetime(2030, 1, 1))
    assert latest.count() == events.case_events_latest(source.case_events, dt.datetime(2030, 1, 1)).count() > 0
    source.counties.write.option("header", "true").csv(f"{tmp_path}/counties.csv")
    assert Tables(spark, str(tmp_path), fmt="csv").counties.exceptAll(source.counties).count() == 0


def test_a_table_that_grows_is_checked_again(spark, tmp_path):
    row = {f.name: None for f in TABLE_SCHEMAS["case_events"]} | {"case_id": "c", "event_id": "e"}
    frame = spark.createDataFrame([row], TABLE_SCHEMAS["case_events"])
    frame.write.parquet(f"{tmp_path}/case_events.parquet")
    assert Tables(spark, str(tmp_path)).case_split_rows(1) is None
    frame.write.mode("append").parquet(f"{tmp_path}/case_events.parquet")
    assert Tables(spark, str(tmp_path)).case_split_rows(1) == 1


def test_malformed_industry_texts_have_no_industry(spark):
    texts = ['[{"name":"A"}]', '[{"name":"A"}] junk', "[{'name':'A'}]", "[]", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "industries string").select(events.primary_industry()).collect()
    assert [r[0] for r in found] == ["A", None, None, None, None, None]


def test_every_survey_counts_for_the_country(spark):
    at = dt.datetime(2025, 1, 1)
    surveys = spark.createDataFrame(
        [(f"s{i}", i, "EVALUATION", "CLOSED", True, at, at, at, at) for i in (1, 2, 3)], TABLE_SCHEMAS["surveys"]
    )
    # collaboration 1 is known to a region only, 2 to both, 3 to nobody
    rows = [("NORTH", 1), ("NORTH", 2), ("ALL", 2)]
    collab = spark.createDataFrame(rows, "scope string, collaboration_id long").select(
        "*", *(F.lit("x").alias(c) for c in (*co.ATTACHED, "status"))
    )
    found = co.surveys_current(surveys, collab, by=["scope"]).select("scope", "survey_id").collect()
    assert sorted(map(tuple, found)) == [("ALL", "s1"), ("ALL", "s2"), ("ALL", "s3"), ("NORTH", "s1"), ("NORTH", "s2")]


def test_the_country_is_reported_without_any_event(spark, data_dir, tmp_path):
    for name in ("municipalities", "counties", "region_overrides"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], TABLE_SCHEMAS["case_events"]).write.parquet(f"{tmp_path}/case_events.parquet")
    assert [tuple(r) for r in cases.undo_anomaly_check(spark, str(tmp_path)).collect()] == [("ALL", 0, 10, True)]


def test_period_counts_with_and_without_rows(spark):
    rows = [("A", dt.datetime(2025, 1, d)) for d in (1, 2, 3)] + [("B", dt.datetime(2025, 1, 2))]
    history = spark.createDataFrame(rows, "status string, changed_at timestamp")
    count = lambda start, end: {tuple(r) for r in periods.period_event_count(history, start, end).collect()}
    assert count("2025-01-01", "2025-01-04") == {("ALL", 3), ("A", 2), ("B", 1)}
    assert count("2026-01-01", "2026-01-04") == {("ALL", 0)}
