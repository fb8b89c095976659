"""Typed reads of the change-log tables and their dimensions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseflow.sources.changelog import with_source_position
from caseflow.sources.schemas import DIMENSIONS, TABLE_SCHEMAS, VERSIONED


def is_folder(spark: SparkSession, location: str) -> bool:
    """Whether a location is a folder of part files rather than one file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()


def exists(spark: SparkSession, location: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Total size of the files at a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def scan_typed_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read any Spark source with a declared schema.

    Declaring the schema keeps codes as text and types stable whatever the
    writer inferred, and lets the scan prune columns and push filters down.
    """
    reader = spark.read.format(fmt).schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(location)


def scan_csv_dimension(spark: SparkSession, location: str, columns: list[str]) -> DataFrame:
    """Read columns of a UTF-8 CSV file by the names in its header, all as text.

    Quoted values may hold commas, line breaks and doubled quotes.
    """
    reader = spark.read.options(header=True, inferSchema=False, encoding="UTF-8", multiLine=True, quote='"', escape='"')
    return reader.csv(location).select(*columns)


# Outcome of the hot-key check per (application, location, size of its files, key,
# bound). A table that has grown is checked again.
_HOT_KEYS: dict[tuple[str, str, int, str, int], bool] = {}


def has_hot_keys(spark: SparkSession, df: DataFrame, key: str, location: str, max_rows: int) -> bool:
    """Whether any value of ``key`` has more than ``max_rows`` rows.

    Reads only the key column and counts with a partial aggregate; done once
    per application and state of the table's files.
    """
    cache_key = (spark.sparkContext.applicationId, location, stored_bytes(spark, location), key, max_rows)
    if cache_key not in _HOT_KEYS:
        sizes = df.where(F.col(key).isNotNull()).groupBy(key).count()
        _HOT_KEYS[cache_key] = sizes.where(F.col("count") > F.lit(max_rows)).limit(1).count() > 0
    return _HOT_KEYS[cache_key]


class Tables:
    """The tables of one folder, read lazily with their declared schemas.

    ``path`` holds one ``<name>.<fmt>`` entry per table. Spark broadcasts a
    dimension where the size of its files allows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fmt: str = "parquet",
        locations: dict[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self.locations = dict(locations or {})

    def location(self, name: str) -> str:
        return self.locations.get(name) or os.path.join(self.path, f"{name}.{self.fmt}")

    def table(self, name: str) -> DataFrame:
        """A table with its declared schema; versioned change logs also carry
        each row's source position, used to settle ties between versions."""
        options = {"header": "true"} if self.fmt == "csv" else None
        df = scan_typed_table(self.spark, self.location(name), TABLE_SCHEMAS[name], self.fmt, options)
        return with_source_position(df, rows=self.fmt == "parquet") if name in VERSIONED else df

    def case_split_rows(self, hot_case_rows: int) -> int | None:
        """``hot_case_rows`` if some case has more raw event rows than that, else None.

        Raw rows per case bound the status events of any case (and of any
        case within a scope), so None means no case needs splitting and the
        status history can keep every case whole.
        """
        return self._split_rows("case_events", hot_case_rows)

    def delivery_split_rows(self, hot_case_rows: int) -> int | None:
        """``hot_case_rows`` if some case has more raw delivery rows than that, else None."""
        return self._split_rows("deliveries", hot_case_rows)

    def _split_rows(self, name: str, hot_case_rows: int) -> int | None:
        raw = scan_typed_table(self.spark, self.location(name), TABLE_SCHEMAS[name], self.fmt)
        hot = has_hot_keys(self.spark, raw, "case_id", self.location(name), hot_case_rows)
        return hot_case_rows if hot else None

    def dimension(self, name: str) -> DataFrame:
        if name not in DIMENSIONS:
            raise KeyError(f"{name} is not a dimension table")
        return self.table(name)

    @property
    def case_events(self) -> DataFrame:
        return self.table("case_events")

    @property
    def collaborations(self) -> DataFrame:
        return self.table("collaborations")

    @property
    def surveys(self) -> DataFrame:
        return self.table("surveys")

    @property
    def plan_items(self) -> DataFrame:
        return self.table("plan_items")

    @property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @property
    def municipalities(self) -> DataFrame:
        return self.dimension("municipalities")

    @property
    def counties(self) -> DataFrame:
        return self.dimension("counties")

    @property
    def region_overrides(self) -> DataFrame:
        return self.dimension("region_overrides")

    @property
    def reason_causes(self) -> DataFrame:
        return self.dimension("reason_causes")

    @property
    def plan_topics(self) -> DataFrame:
        return self.dimension("plan_topics")
