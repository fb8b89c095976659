"""Spark-native analytics over case-management change logs.

The library turns versioned change logs (case events, collaborations, surveys,
plan items and service deliveries) into clean status histories and computes
process metrics from them: transitions, stocks over time, throughput, dwell
times, stale cases, funnels, time-to-event distributions and regional rollups.

Layout:

- ``caseflow.sources``: typed table reads and latest-version selection.
- ``caseflow.functions``: column expressions (labels, calendars, bins, durations).
- ``caseflow.operators``: DataFrame-to-DataFrame operators.
- ``caseflow.plans``: jobs that read a folder of tables and run one operator
  chain, and the report jobs that fan out over scopes.
- ``caseflow.streaming``: continuous upsert of the event change log.
"""

from caseflow.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
