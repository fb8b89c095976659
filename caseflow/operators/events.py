"""Event change log: latest versions, cleaning, enrichment and stream routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import vocab
from caseflow.functions.calendar import month_key
from caseflow.functions.labels import short_label
from caseflow.operators.geography import remap_municipality_codes, with_region
from caseflow.sources.changelog import latest_before

ENRICHED_COLUMNS: tuple[str, ...] = (
    "event_id",
    "case_id",
    "org_id",
    "owner_id",
    "status",
    "event_kind",
    "changed_at",
    "created_at",
    "closed_at",
    "rejection_reasons",
    "headcount",
    "absence_pct",
    "sector",
    "municipality_code",
    "county_code",
    "actor_id",
    "actor_role",
    "unit_name",
    "region",
    "month",
    "primary_industry",
    "industry_short",
    "size_band",
)


def case_events_latest(case_events: DataFrame, cutoff=None) -> DataFrame:
    """The newest version of each event ingested strictly before ``cutoff``.

    No row is removed for its content; DELETED rows and null kinds stay.
    """
    return latest_before(case_events, ["event_id"], cutoff)


# Whether a row is complete, added by ``with_completeness``.
COMPLETE = "_complete"


def is_complete():
    """Whether a row has a municipality, a county and no empty industry list.

    A null industry list is complete; only the literal text ``[]`` is not.
    """
    return (
        F.col("municipality_code").isNotNull()
        & F.col("county_code").isNotNull()
        & ~F.coalesce(F.col("industries") == F.lit("[]"), F.lit(False))
    )


def with_completeness(events: DataFrame) -> DataFrame:
    """Judge each version before the newest is chosen, so that the long industry
    lists are not sorted and shuffled for jobs that read nothing else of them."""
    return events.withColumn(COMPLETE, is_complete())


def drop_incomplete_events(events: DataFrame) -> DataFrame:
    """Drop rows without a municipality or county, or with an empty industry list."""
    if COMPLETE in events.columns:
        return events.where(F.col(COMPLETE)).drop(COMPLETE)
    return events.where(is_complete())


def primary_industry(industries: str = "industries", field: str = "name"):
    """The ``field`` of the first element of a JSON array text; null if missing or malformed.

    The text must be one value: within an object further elements are an error, and
    within an array further members are.
    """
    parts = F.try_parse_json(F.concat(F.lit('{"all":'), F.col(industries), F.lit("}"))), F.try_parse_json(F.concat(F.lit("["), F.col(industries), F.lit("]")))
    return F.when(parts[0].isNotNull() & parts[1].isNotNull(), F.get_json_object(F.col(industries), f"$[0].{field}"))


def size_band(headcount: str = "headcount"):
    """Headcount band; null headcount is ``unknown`` and a negative one has no band."""
    h = F.col(headcount)
    expr = F.when(h.isNull(), F.lit(vocab.UNKNOWN)).when(h < 0, F.lit(None).cast("string"))
    bands = vocab.SIZE_BANDS
    for (label, _), (_, next_lower) in zip(bands[:-1], bands[1:]):
        expr = expr.when(h < next_lower, F.lit(label))
    return expr.otherwise(F.lit(bands[-1][0]))


def case_events_enriched(
    latest: DataFrame,
    counties: DataFrame,
    region_overrides: DataFrame,
    municipalities: DataFrame,
) -> DataFrame:
    """Clean the latest events and add region, current municipality code,
    month, primary industry, its short label and the size band."""
    df = drop_incomplete_events(latest)
    df = with_region(df, counties, region_overrides)
    df = remap_municipality_codes(df, municipalities)
    industry = primary_industry()
    derived = {
        "month": month_key(F.col("changed_at")),
        "primary_industry": industry,
        "industry_short": short_label(industry),
        "size_band": size_band(),
    }
    return df.select(*[derived.get(c, F.col(c)).alias(c) for c in ENRICHED_COLUMNS])


def event_class():
    """``ownership``, ``process`` or ``status`` by exact event kind; null is ``status``."""
    kind = F.col("event_kind")
    return (
        F.when(kind.isin(*vocab.OWNERSHIP_KINDS), F.lit("ownership"))
        .when(kind.isin(*vocab.PROCESS_KINDS), F.lit("process"))
        .otherwise(F.lit("status"))
    )


def split_event_log(enriched: DataFrame) -> DataFrame:
    """Tag every event with exactly one stream: ownership, process or status."""
    return enriched.withColumn("event_class", event_class())


def status_events(enriched: DataFrame) -> DataFrame:
    return split_event_log(enriched).where(F.col("event_class") == "status").drop("event_class")


def ownership_events(enriched: DataFrame) -> DataFrame:
    return split_event_log(enriched).where(F.col("event_class") == "ownership").drop("event_class")


def fan_out_scopes(df: DataFrame, region_col: str = "region", unknown: str = vocab.UNKNOWN) -> DataFrame:
    """One copy of each row in scope ``ALL`` and one in its region's scope.

    Rows whose region is unknown or null only count in ``ALL``. Later windows,
    joins and groupings add ``scope`` to their keys, so every scope is
    computed in the same plan.
    """
    region = F.col(region_col)
    scopes = F.when(
        region.isNull() | (region == F.lit(unknown)), F.array(F.lit(vocab.ALL_SCOPE))
    ).otherwise(F.array(F.lit(vocab.ALL_SCOPE), region))
    return df.withColumn("scope", F.explode(scopes))
