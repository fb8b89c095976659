"""Run settings of the daily report job.

The daily run computes every figure as of one report date. ``REPORT_DATE``
is the date the shipped configuration reports on; it is both the ingest
cutoff of the case page and the "now" of every as-of computation. Pass other
values to the jobs to report on another day.
"""

from __future__ import annotations

REPORT_DATE = "2026-04-01 00:00:00"

# Ingest cutoff of the case-flow page: versions ingested later are ignored.
INGEST_CUTOFF = REPORT_DATE

# "Now" for stocks, idle times, stale cases and cohorts.
AS_OF = REPORT_DATE

# Cases closed more than this many days before the report date leave the
# stock series and the rejection shares.
LONG_CLOSED_DAYS = 365

# Cases created more than this many days before the report date leave the
# transition graph cohort.
RECENT_COHORT_DAYS = 730

# A case is stale after this many whole days without activity.
STALE_AFTER_DAYS = 30

# Health-check period: the calendar month around this date, and the twelve
# months up to it.
HEALTH_CHECK_DATE = "2026-03-15"
HEALTH_CHECK_UNIT = "month"
HEALTH_CHECK_PERIODS = 12

# The year of history rows counted by the period event count.
PERIOD_START = "2025-01-01 00:00:00"
PERIOD_END = "2026-01-01 00:00:00"

# Service counts cover this month (start included, end excluded).
SERVICE_PERIOD_START = "2026-03-01 00:00:00"
SERVICE_PERIOD_END = "2026-04-01 00:00:00"
