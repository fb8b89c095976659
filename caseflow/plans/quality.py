"""Checks of the source logs, and jobs over logs that arrive as exported files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.timeutil import normalize_timestamps
from caseflow.operators import collaborations as co
from caseflow.operators.deliveries import parse_iso_date
from caseflow.operators.events import drop_incomplete_events, with_completeness
from caseflow.operators.filters import filter_live_rows
from caseflow.operators.geography import remap_municipality_codes
from caseflow.plans import settings
from caseflow.plans.collaboration import current_collaborations
from caseflow.plans.common import tables
from caseflow.session import scratch_path
from caseflow.sources.changelog import latest_before, latest_version
from caseflow.sources.tables import Tables, scan_csv_dimension

REGISTER_COLUMNS = ["municipality_code", "municipality_name", "county_name", "previous_code"]


def _checked_logs(t: Tables) -> list[tuple[str, str, DataFrame, dict[str, Column]]]:
    """Each log's name, key and rows, and for each fault the condition of a faulty row."""
    known = current_collaborations(t)
    live = filter_live_rows(latest_version(t.collaborations, ["collaboration_id"]), deleted=vocab.DELETED)
    with_sector = known.select("collaboration_id", F.lit(True).alias("has_sector"))
    unfinished = F.col("completed_at").isNull()
    orphan = F.col("collaboration_status").isNull()
    return [
        ("case_events", "event_id", latest_version(t.case_events, ["event_id"]), {
            "no_municipality": F.col("municipality_code").isNull(),
            "no_county": F.col("county_code").isNull(),
            "no_industry": F.col("industries").isNull() | (F.col("industries") == "[]"),
        }),
        ("collaborations", "collaboration_id", live.join(with_sector, "collaboration_id", "left"), {
            "no_sector": F.col("has_sector").isNull(),
            "no_completion_time": (F.col("status") == "COMPLETED") & unfinished,
        }),
        ("surveys", "survey_id", co.surveys_current(t.surveys, known), {
            "no_collaboration": orphan,
            "no_completion_time": (F.col("status") == vocab.SURVEY_CLOSED) & unfinished,
        }),
        ("plan_items", "item_id", co.plan_items_current(t.plan_items, known), {
            "no_collaboration": orphan,
            "ends_before_start": F.col("end_date") < F.col("start_date"),
        }),
        ("deliveries", "delivery_id", t.deliveries, {
            "bad_deadline": F.col("deadline").isNotNull() & parse_iso_date(F.col("deadline")).isNull(),
        }),
    ]


def source_quality_report(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Count the rows of each log that have a known fault, and set them aside.

    The table, key and fault of every such row are written to ``out``, by default a
    new folder under the session's checkpoint folder. Faults never stop the run.
    """
    faults, counts = [], []
    for table, key, rows, checks in _checked_logs(tables(spark, path)):
        failed = F.array_compact(F.array(*(F.when(fault, F.lit(check)) for check, fault in checks.items())))
        faults.append(rows.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key"), F.explode(failed).alias("check_name")))
        totals = rows.agg(F.count("*").alias("rows_checked"), *(F.count_if(fault).alias(check) for check, fault in checks.items()))
        per_check = F.array(*(F.struct(F.lit(c).alias("check_name"), "rows_checked", F.col(c).alias("rows_failed")) for c in checks))
        counts.append(totals.select(F.lit(table).alias("table_name"), F.inline(per_check)))
    set_aside, report = faults[0], counts[0]
    for more_faults, more_counts in zip(faults[1:], counts[1:], strict=True):
        set_aside, report = set_aside.unionByName(more_faults), report.unionByName(more_counts)
    set_aside.write.partitionBy("table_name").parquet(out or scratch_path(spark, "faulty-rows"))
    return report


def municipality_activity(spark: SparkSession, events: str, register: str, cutoff=settings.INGEST_CUTOFF) -> DataFrame:
    """Events, cases and first and last change in every municipality of a register.

    ``events`` is a folder of ORC files with zoned times, ``register`` a CSV file
    with a header. Municipalities without events have zeros; names stay as written.
    """
    municipalities = scan_csv_dimension(spark, register, REGISTER_COLUMNS)
    log = normalize_timestamps(spark.read.orc(events))
    current = remap_municipality_codes(drop_incomplete_events(latest_before(with_completeness(log), ["event_id"], cutoff)), municipalities)
    per_case = current.groupBy("municipality_code", "case_id").agg(
        F.count("*").alias("events"), F.min("changed_at").alias("first"), F.max("changed_at").alias("last")
    )
    activity = per_case.groupBy("municipality_code").agg(
        F.sum("events").alias("events"), F.count("case_id").alias("cases"),
        F.min("first").alias("first_changed_at"), F.max("last").alias("last_changed_at"),
    )
    return municipalities.join(activity, "municipality_code", "left").select(
        "municipality_code", "municipality_name", "county_name",
        F.coalesce("events", F.lit(0)).alias("events"), F.coalesce("cases", F.lit(0)).alias("cases"),
        "first_changed_at", "last_changed_at",
    )
