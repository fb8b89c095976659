"""Regions, municipality code changes and geographic rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.labels import slug


def with_region(
    df: DataFrame,
    counties: DataFrame,
    region_overrides: DataFrame,
    county_col: str = "county_code",
    municipality_col: str = "municipality_code",
    keep_county_name: bool = False,
) -> DataFrame:
    """Add ``region`` (slugged, ``unknown`` when none) and optionally ``county_name``.

    A county listed with a null region is split between regions: there the
    region comes from the municipality's override alone, with no fallback to
    the county. Both lookups are small dimensions joined by broadcast.
    """
    c = counties.select(
        F.col("county_code").alias("_county_key"),
        F.col("county_name").alias("_county_name"),
        F.col("region").alias("_county_region"),
    )
    o = region_overrides.select(
        F.col("municipality_code").alias("_override_key"),
        F.col("region").alias("_override_region"),
    )
    joined = df.join(c, F.col(county_col) == F.col("_county_key"), "left").join(
        o, F.col(municipality_col) == F.col("_override_key"), "left"
    )
    split_county = F.col("_county_key").isNotNull() & F.col("_county_region").isNull()
    raw = F.when(split_county, F.col("_override_region")).otherwise(F.col("_county_region"))
    out = joined.withColumn("region", F.coalesce(slug(raw), F.lit(vocab.UNKNOWN)))
    if keep_county_name:
        out = out.withColumn("county_name", F.col("_county_name"))
    return out.drop("_county_key", "_county_name", "_county_region", "_override_key", "_override_region")


def code_changes(municipalities: DataFrame) -> DataFrame:
    """Old code to current code, one row per old code."""
    return municipalities.groupBy(F.col("previous_code").alias("_old_code")).agg(
        F.min("municipality_code").alias("_new_code")
    )


def remap_municipality_codes(
    df: DataFrame,
    municipalities: DataFrame,
    code_col: str = "municipality_code",
    out_col: str | None = None,
) -> DataFrame:
    """Replace an old municipality code by the code that succeeded it; keep unmatched codes."""
    # No hint: the planner broadcasts it when the size estimated from the
    # dimension file is under the broadcast threshold, and shuffles otherwise.
    lookup = code_changes(municipalities)
    joined = df.join(lookup, F.col(code_col) == F.col("_old_code"), "left")
    return joined.withColumn(out_col or code_col, F.coalesce(F.col("_new_code"), F.col(code_col))).drop(
        "_old_code", "_new_code"
    )


def assign_region(
    case_events: DataFrame,
    counties: DataFrame,
    region_overrides: DataFrame,
    municipalities: DataFrame,
) -> DataFrame:
    """Region, county name and current code for each county and municipality pair seen."""
    pairs = (
        case_events.select("county_code", "municipality_code")
        .where(F.col("county_code").isNotNull() & F.col("municipality_code").isNotNull())
        .distinct()
    )
    out = with_region(pairs, counties, region_overrides, keep_county_name=True)
    out = remap_municipality_codes(out, municipalities, out_col="new_municipality_code")
    return out.select("county_code", "municipality_code", "county_name", "region", "new_municipality_code")


def geo_rollup(collaborations: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Collaborations per municipality, zeros included, with region and county totals.

    Counts are aggregated before the join; the totals are window sums over the
    small per-municipality result.
    """
    counts = collaborations.groupBy("municipality_code").agg(F.count(F.lit(1)).alias("collaborations"))
    base = municipalities.select("municipality_code", "municipality_name", "county_code", "region")
    joined = base.join(counts, "municipality_code", "left").withColumn(
        "collaborations", F.coalesce(F.col("collaborations"), F.lit(0)).cast("bigint")
    )
    return joined.withColumn(
        "region_total", F.sum("collaborations").over(Window.partitionBy("region")).cast("bigint")
    ).withColumn("county_total", F.sum("collaborations").over(Window.partitionBy("county_code")).cast("bigint"))
