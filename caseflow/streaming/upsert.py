"""Continuous upsert of the event change log into a current-version table.

The log is read as a stream of appended files. A streaming aggregation keeps the newest
version of each event in Spark's own state, so a version that arrives late never replaces
a newer one, and every micro-batch appends the events it changed to the table. Readers
take the newest version per event. A restarted query goes on from its checkpoint; a
micro-batch that is repeated after a crash appends the same versions again, which
changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseflow.session import scratch_path
from caseflow.sources.changelog import latest_version
from caseflow.sources.schemas import CASE_EVENTS
from caseflow.sources.tables import exists, is_folder

STREAM_COLUMNS: tuple[str, ...] = (
    "event_id",
    "case_id",
    "status",
    "event_kind",
    "changed_at",
    "ingested_at",
    "owner_id",
    "municipality_code",
    "county_code",
    "actor_id",
)


def read_change_stream(
    spark: SparkSession,
    source: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: StructType = CASE_EVENTS,
) -> DataFrame:
    """A change-log folder as a stream of appended parquet files."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """A table of a folder as a stream, whether it is a folder of files or a single file."""
    source = os.path.join(folder, f"{name}.parquet")
    if is_folder(spark, source):
        return read_change_stream(spark, source, schema=schema)
    return read_change_stream(spark, folder, file_glob=f"{name}.parquet", schema=schema)


def start_upsert(
    stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    key: str = "event_id",
    version_col: str = "ingested_at",
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the upsert query; returns the ``StreamingQuery``.

    ``available_now`` processes everything present and stops (a scheduled
    run); otherwise the query keeps running with ``processing_time`` triggers.
    """
    newest = stream.groupBy(key).agg(F.max_by(F.struct(*stream.columns), version_col).alias("row")).select("row.*")

    def append(changed: DataFrame, _: int) -> None:
        changed.write.mode("append").parquet(table_path)

    writer = newest.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_versions(spark: SparkSession, table_path: str, key: str = "event_id", version_col: str = "ingested_at") -> DataFrame:
    """The newest version of each key; no rows before the stream has written any."""
    if not exists(spark, table_path):
        return spark.createDataFrame([], CASE_EVENTS)
    return latest_version(spark.read.schema(CASE_EVENTS).parquet(table_path), [key], version_col)


def case_events_stream_latest(spark: SparkSession, path: str) -> DataFrame:
    """Stream the event log of a table folder into a fresh current-version table.

    The table and the query checkpoint go to a new folder under the
    session's checkpoint folder.
    """
    base = scratch_path(spark, "case_events_current")
    table_path = os.path.join(base, "table")
    stream = stream_table(spark, path, "case_events", CASE_EVENTS)
    start_upsert(stream, table_path, os.path.join(base, "checkpoint")).awaitTermination()
    return current_versions(spark, table_path).select(*STREAM_COLUMNS)
