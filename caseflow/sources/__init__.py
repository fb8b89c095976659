"""Table reads, declared schemas and change-log version selection."""

from caseflow.sources.changelog import latest_before, latest_per_key, latest_version, snapshot_at_cutoff
from caseflow.sources.tables import Tables, scan_csv_dimension, scan_typed_table

__all__ = [
    "Tables",
    "latest_before",
    "latest_per_key",
    "latest_version",
    "scan_csv_dimension",
    "scan_typed_table",
    "snapshot_at_cutoff",
]
