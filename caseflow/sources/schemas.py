"""Declared schemas of the change-log tables and the dimensions.

Codes such as municipality and county numbers are text, so leading zeros
survive. Timestamps are naive UTC (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B, TS, DT = StringType(), LongType(), DoubleType(), BooleanType(), TimestampNTZType(), DateType()

CASE_EVENTS = _schema(
    ("event_id", S),
    ("case_id", S),
    ("org_id", S),
    ("owner_id", S),
    ("status", S),
    ("event_kind", S),
    ("changed_at", TS),
    ("created_at", TS),
    ("closed_at", TS),
    ("rejection_reasons", S),
    ("headcount", L),
    ("lost_days", D),
    ("absence_pct", D),
    ("sector", S),
    ("industries", S),
    ("municipality_code", S),
    ("county_code", S),
    ("actor_id", S),
    ("actor_role", S),
    ("unit_name", S),
    ("ingested_at", TS),
)

COLLABORATIONS = _schema(
    ("collaboration_id", L),
    ("case_id", S),
    ("name", S),
    ("status", S),
    ("created_at", TS),
    ("completed_at", TS),
    ("changed_at", TS),
    ("ingested_at", TS),
)

SURVEYS = _schema(
    ("survey_id", S),
    ("collaboration_id", L),
    ("survey_type", S),
    ("status", S),
    ("has_answers", B),
    ("created_at", TS),
    ("completed_at", TS),
    ("changed_at", TS),
    ("ingested_at", TS),
)

PLAN_ITEMS = _schema(
    ("item_id", S),
    ("plan_id", S),
    ("collaboration_id", L),
    ("topic", S),
    ("status", S),
    ("included", B),
    ("start_date", DT),
    ("end_date", DT),
    ("changed_at", TS),
    ("ingested_at", TS),
)

DELIVERIES = _schema(
    ("delivery_id", S),
    ("case_id", S),
    ("service_id", L),
    ("service_name", S),
    ("module_id", L),
    ("status", S),
    ("deadline", S),
    ("created_at", TS),
    ("completed_at", TS),
    ("changed_at", TS),
    ("actor_id", S),
    ("actor_role", S),
)

MUNICIPALITIES = _schema(
    ("municipality_code", S),
    ("county_code", S),
    ("county_name", S),
    ("region", S),
    ("municipality_name", S),
    ("previous_code", S),
)

COUNTIES = _schema(("county_code", S), ("county_name", S), ("region", S))

REGION_OVERRIDES = _schema(("municipality_code", S), ("county_code", S), ("region", S))

REASON_CAUSES = _schema(("reason", S), ("cause", S))

PLAN_TOPICS = _schema(("topic", S), ("position", L))

TABLE_SCHEMAS: dict[str, StructType] = {
    "case_events": CASE_EVENTS,
    "collaborations": COLLABORATIONS,
    "surveys": SURVEYS,
    "plan_items": PLAN_ITEMS,
    "deliveries": DELIVERIES,
    "municipalities": MUNICIPALITIES,
    "counties": COUNTIES,
    "region_overrides": REGION_OVERRIDES,
    "reason_causes": REASON_CAUSES,
    "plan_topics": PLAN_TOPICS,
}

# Change logs holding several versions of each key.
VERSIONED: tuple[str, ...] = ("case_events", "collaborations", "surveys", "plan_items")

# Fixed-size lookup tables. They are broadcast after a row-count check.
DIMENSIONS: tuple[str, ...] = (
    "municipalities",
    "counties",
    "region_overrides",
    "reason_causes",
    "plan_topics",
)
