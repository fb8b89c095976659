"""Vocabularies and fixed constants of the case-management domain.

Operators take these as parameters; the values here are the defaults.
"""

from __future__ import annotations

# Case statuses in their workflow order (the status after each event).
CASE_STATUSES: tuple[str, ...] = (
    "NEW",
    "ASSESSING",
    "CONTACTING",
    "MAPPING",
    "ASSISTING",
    "COMPLETED",
    "REJECTED",
    "DELETED",
)

# A case is active while it is in one of these statuses; NEW is not active.
ACTIVE_STATUSES: tuple[str, ...] = ("ASSESSING", "CONTACTING", "MAPPING", "ASSISTING")

# Statuses tracked by the stock series: every status except NEW.
STOCK_STATUSES: tuple[str, ...] = CASE_STATUSES[1:]

# Nodes of the transition graph: every status except DELETED.
GRAPH_STATUSES: tuple[str, ...] = CASE_STATUSES[:7]

DELETED = "DELETED"
ASSISTING = "ASSISTING"
COMPLETED = "COMPLETED"
REJECTED = "REJECTED"

# Event kinds. UNDO reverts the previous step; ownership and process events do
# not change the case status. Any other kind, or none, is a status event.
UNDO_KIND = "UNDO"
OWNERSHIP_KINDS: tuple[str, ...] = ("TAKE_OWNERSHIP",)
PROCESS_KINDS: tuple[str, ...] = (
    "PROCESS_CREATED",
    "PROCESS_CHANGED",
    "PROCESS_DELETED",
    "PROCESS_COMPLETED",
    "PROCESS_AUTO_COMPLETED",
    "PROCESS_CANCELLED",
)

# Roles.
SUPERUSER = "SUPERUSER"
SYSTEM_ACTOR = "SYSTEM"

# Collaboration, survey, plan and delivery vocabularies.
COLLABORATION_STATUSES: tuple[str, ...] = ("ACTIVE", "COMPLETED", "CANCELLED")
NEEDS_ASSESSMENT = "NEEDS_ASSESSMENT"
EVALUATION = "EVALUATION"
SURVEY_CLOSED = "CLOSED"
PLAN_STATUSES: tuple[str, ...] = ("PLANNED", "ONGOING", "COMPLETED", "CANCELLED")
DELIVERED = "DELIVERED"

# Sectors, compared by name.
SECTORS: tuple[str, ...] = ("STATE", "MUNICIPAL", "PRIVATE")

# Organisation size bands by headcount, with their inclusive lower bounds.
SIZE_BANDS: tuple[tuple[str, int], ...] = (
    ("0", 0),
    ("1-4", 1),
    ("5-19", 5),
    ("20-49", 20),
    ("50-99", 50),
    ("100+", 100),
)
UNKNOWN = "unknown"

# Lower edges of the ten dwell-time buckets, in seconds: 0 s, 1 min, 10 min,
# 1 h, 8 h, 1 day, 10 days, 30 days, 100 days, 365 days. The last is open.
DWELL_EDGES_SECONDS: tuple[int, ...] = (
    0,
    60,
    600,
    3_600,
    28_800,
    86_400,
    864_000,
    2_592_000,
    8_640_000,
    31_536_000,
)

# Bin edges in hours for the time from collaboration creation to the first
# closed needs assessment; bins are (lower, upper].
ASSESSMENT_EDGES_HOURS: tuple[float, ...] = (
    0, 1 / 6, 0.5, 1, 2, 4, 12, 24, 48, 72, 96, 120, 144, 168, 336, 504, 730,
    1460, 2190, 2920, 4380, 8760, 13140,
)

# Bin edges in hours for the time to the first closed evaluation and to
# completion; bins are (lower, upper].
MILESTONE_EDGES_HOURS: tuple[float, ...] = (
    0, 24, 168, 336, 504, 730, 1460, 1825, 2190, 2920, 3285, 3650, 4015, 4380,
    4745, 5110, 5475, 5840, 6570, 7300, 8030, 8760, 17520,
)

# Collaboration milestones and the edges each is binned with.
MILESTONE_EDGES: dict[str, tuple[float, ...]] = {
    "assessment": ASSESSMENT_EDGES_HOURS,
    "evaluation": MILESTONE_EDGES_HOURS,
    "completion": MILESTONE_EDGES_HOURS,
}

# Organisation size classes used when counting collaborations per case:
# (name, inclusive upper headcount bound or None for no bound).
SIZE_CLASSES: tuple[tuple[str, int | None], ...] = (
    ("small", 20),
    ("medium", 100),
    ("large", None),
)

# Scope name of the whole country in reports fanned out over regions.
ALL_SCOPE = "ALL"
