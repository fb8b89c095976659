"""Alerts for active cases that nobody has touched for a while, from streamed logs.

Event and delivery rows arrive as one stream. Each micro-batch stores its rows, rebuilds
the cases they concern, and stores those cases' quiet periods anew; the newest set of a
case counts. So rows may arrive in any order: a late row or a correction adds, moves or
ends quiet periods.

Quiet periods know no clock. Which of them call for an alert is decided for a given time,
so a case gets its alert although nothing new arrives for it. Notices are kept as well:
each alert is sent once, and withdrawn if later rows disprove it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.timeutil import floor_days_between, ts_lit
from caseflow.operators.activity import activity_timeline
from caseflow.operators.asof import with_values_as_of
from caseflow.operators.deliveries import deliveries_clean
from caseflow.operators.events import case_events_enriched, case_events_latest, ownership_events, status_events, with_completeness
from caseflow.operators.history import HOT_CASE_ROWS, status_history
from caseflow.plans import settings
from caseflow.session import scratch_path, stored
from caseflow.sources.changelog import owners_concerned, snapshot_at_cutoff, versions_behind, with_source_position
from caseflow.sources.schemas import CASE_EVENTS, DELIVERIES
from caseflow.sources.tables import Tables, exists
from caseflow.streaming.upsert import stream_table

LOGS = {"event": (CASE_EVENTS, "event_id"), "delivery": (DELIVERIES, "delivery_id")}
PERIODS = "case_id string, last_activity_at timestamp_ntz, status string, next_at timestamp_ntz, batch_id long"
NOTICES = "case_id string, last_activity_at timestamp_ntz, status string, alert_at timestamp_ntz, sent int, sent_for timestamp_ntz"
#: Stands for the next activity where there is none.
NEVER = "9999-12-31 00:00:00"


def quiet_periods(t: Tables, events: DataFrame, deliveries: DataFrame, cases: DataFrame | None, days: int) -> DataFrame:
    """Times of activity with more than ``days`` whole days until the case's next, or without a next.

    ``events`` and ``deliveries`` hold all versions of the rows of ``cases``, or of all
    cases if that is None. ``status`` is the case's status at that time.
    """
    latest, delivered = case_events_latest(with_completeness(events)), deliveries_clean(deliveries)
    latest, delivered = (rows.where("case_id is not null") if cases is None else rows.join(cases, "case_id", "left_semi") for rows in (latest, delivered))
    enriched = case_events_enriched(latest, t.counties, t.region_overrides, t.municipalities)
    enriched = stored(enriched.select("case_id", "event_id", "status", "event_kind", "changed_at"), "newest")
    sizes = events.groupBy("case_id").count().union(deliveries.groupBy("case_id").count())
    hot = None if sizes.where(F.col("count") > HOT_CASE_ROWS // 2).isEmpty() else HOT_CASE_ROWS
    history = stored(status_history(status_events(enriched), hot_case_rows=hot).select("case_id", "event_id", "status", "changed_at"), "histories")
    timeline = activity_timeline(history, ownership_events(enriched), delivered, NEVER, hot_case_rows=hot)
    quiet = timeline.where(F.col("gap_days") > days).select("case_id", F.col("time").alias("last_activity_at"), "next_at")
    return with_values_as_of(quiet, F.col("last_activity_at"), history, "case_id", [F.col("status")], ["changed_at", "event_id"])


def start_watching(t: Tables, base: str, days: int = settings.STALE_AFTER_DAYS, cutoff=None):
    """Start the query that keeps the quiet periods under ``base`` up to date; stops when all input is read.

    With ``cutoff``, event versions ingested from then on are left out, as if they had not arrived.
    """
    spark = t.spark
    events = snapshot_at_cutoff(stream_table(spark, t.path, "case_events", CASE_EVENTS), cutoff).select(F.struct("*").alias("event"))
    deliveries = stream_table(spark, t.path, "deliveries", DELIVERIES).select(F.struct("*").alias("delivery"))

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(f"{base}/received")
        received = spark.read.parquet(f"{base}/received")
        # without earlier rows, every row is new and every case concerned
        alone = received.where(F.col("batch_id") != batch_id).isEmpty()
        logs, concerned = {}, []
        for kind, (schema, key) in LOGS.items():
            rows = with_source_position(received.where(F.col(kind).isNotNull()))
            rows = rows.select(*(F.col(f"{kind}.{c}").alias(c) for c in schema.names), "batch_id", "_source_file", "_source_row")
            if alone:
                rows = rows.where(F.col(key).isNotNull())
                concerned.append(rows.select("case_id").distinct())
            else:
                concerned.append(owners_concerned(rows, rows.where(F.col("batch_id") == batch_id), key, "case_id"))
            logs[kind] = rows.drop("batch_id")
        cases = stored(concerned[0].union(concerned[1]).distinct(), "cases")
        if alone:
            periods = quiet_periods(t, *logs.values(), None, days)
        else:
            periods = quiet_periods(t, *(stored(versions_behind(logs[kind], cases, LOGS[kind][1], "case_id"), kind) for kind in LOGS), cases, days)
        # a case without quiet periods leaves one empty row, which takes its earlier ones back
        periods = cases.join(periods, "case_id", "left").withColumn("batch_id", F.lit(batch_id).cast("long"))
        periods.select("case_id", "last_activity_at", "status", "next_at", "batch_id").write.mode("append").parquet(f"{base}/periods")

    both = events.unionByName(deliveries, allowMissingColumns=True)
    return both.writeStream.foreachBatch(update).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()


def alerts(spark: SparkSession, base: str, as_of, days: int = settings.STALE_AFTER_DAYS, statuses: Sequence[str] = vocab.ACTIVE_STATUSES) -> DataFrame:
    """Alerts that hold at ``as_of``: one per quiet period of an active case."""
    if not exists(spark, f"{base}/periods"):
        return spark.createDataFrame([], PERIODS).select("case_id", "last_activity_at", "status", F.col("next_at").alias("alert_at"), F.col("next_at").alias("resumed_at"))
    periods = spark.read.schema(PERIODS).parquet(f"{base}/periods")
    newest = F.max("batch_id").over(Window.partitionBy("case_id"))
    periods = periods.withColumn("newest", newest).where("batch_id = newest and last_activity_at is not null").distinct()
    now = ts_lit(as_of)
    resumed = F.when(F.col("next_at") < now, F.col("next_at"))
    due = (F.col("last_activity_at") < now) & (floor_days_between(F.col("last_activity_at"), F.coalesce(resumed, now)) > days)
    alert_at = F.col("last_activity_at") + F.expr(f"INTERVAL {days + 1} DAYS")
    return periods.where(due & F.col("status").isin(*statuses)).select("case_id", "last_activity_at", "status", alert_at.alias("alert_at"), resumed.alias("resumed_at"))


def send_notices(spark: SparkSession, base: str, as_of, days: int = settings.STALE_AFTER_DAYS) -> DataFrame:
    """Notices due at ``as_of`` that were not sent before: ``sent`` is 1 for an alert, -1 for its withdrawal."""
    path = f"{base}/notices"
    key = ["case_id", "last_activity_at", "status", "alert_at"]
    wanted = alerts(spark, base, as_of, days).select(*key, F.lit(1).alias("sent"))
    if exists(spark, path):
        standing = spark.read.schema(NOTICES).parquet(path).select(*key, (-F.col("sent")).alias("sent"))
        wanted = wanted.union(standing).groupBy(*key).agg(F.sum("sent").cast("int").alias("sent")).where("sent <> 0")
    notices = stored(wanted.withColumn("sent_for", ts_lit(as_of)), "notices")
    notices.write.mode("append").parquet(path)
    return notices


def idle_case_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Stream the logs of a table folder and return the alerts at the report date.

    What the stream stores goes to a new folder under the session's checkpoint folder.
    """
    base = scratch_path(spark, "idle_cases")
    start_watching(Tables(spark, path), base, cutoff=settings.INGEST_CUTOFF).awaitTermination()
    return alerts(spark, base, settings.AS_OF)
