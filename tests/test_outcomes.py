"""Outcome and source-quality jobs on small cases worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from test_examples import events, sequence

from caseflow.functions.timeutil import utc_time
from caseflow.operators import history as hist
from caseflow.operators import outcomes
from caseflow.plans.collaboration import surveys_current
from caseflow.plans.quality import source_quality_report
from caseflow.plans.reports import read_report_table, write_report_tables

SPLIT = [None, 1]  # whole cases, and every case with several rows cut into chunks


@pytest.mark.parametrize("split", SPLIT)
def test_closures_and_reopenings(spark, split):
    steps = ["ASSISTING", "COMPLETED", "COMPLETED", "NEW", "ASSESSING"]
    h = hist.status_history(events(spark, sequence("c1", steps) + [("c2", "REJECTED", None, dt.datetime(2024, 1, 2))]))
    assert [tuple(r) for r in outcomes.reopened_cases(h, split).collect()] == [("2024-01", "r", 2, 1)]


@pytest.mark.parametrize("split", SPLIT)
def test_overlap_starts_when_the_second_case_does(spark, split):
    def day(n, month=1):
        return dt.datetime(2024, month, n)

    rows = [("a", "ASSESSING", None, day(1)), ("a", "COMPLETED", None, day(5)), ("b", "MAPPING", None, day(5)),
            ("b", "REJECTED", None, day(3, 2)), ("c", "ASSISTING", None, day(1, 2)), ("d", "NEW", None, day(1))]
    h = hist.status_history(events(spark, rows))
    assert [tuple(r) for r in outcomes.organisation_case_overlap(h, split).collect()] == [("900000001", 4, 2, day(1, 2), 1)]


def test_faulty_rows_are_counted_and_set_aside(spark, data_dir, tmp_path):
    path = os.path.join(data_dir, "odd")
    report = {(r.table_name, r.check_name): r for r in source_quality_report(spark, path, str(tmp_path / "faults")).collect()}
    assert len(report) == 10
    found = spark.read.parquet(str(tmp_path / "faults")).groupBy("table_name", "check_name").count().collect()
    assert {(r.table_name, r.check_name): r["count"] for r in found} == {k: r.rows_failed for k, r in report.items() if r.rows_failed}
    orphans = surveys_current(spark, path).where("collaboration_status is null")
    assert report["surveys", "no_collaboration"].rows_failed == orphans.count()


def test_utc_time_does_not_depend_on_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
        instant = F.timestamp_micros(F.lit(1_698_541_200_000_001))
        assert spark.range(1).select(utc_time(instant)).first()[0] == dt.datetime(2023, 10, 29, 1, 0, 0, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_report_tables_are_replaced_together(spark, tmp_path):
    def rows(value):
        return spark.range(1).select(F.lit("s").alias("section"), F.lit("ALL").alias("scope"), value.alias("value"))

    out = str(tmp_path)
    write_report_tables({"a": rows(F.lit(1)), "b": rows(F.lit(1))}, out)
    with pytest.raises(Exception, match="broken"):
        write_report_tables({"a": rows(F.lit(2)), "b": rows(F.raise_error(F.lit("broken")).cast("int"))}, out)
    assert [read_report_table(spark, out, name).first().value for name in ("a", "b")] == [1, 1]
