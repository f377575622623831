"""Batch jobs and reports, one package per subject area.

Each package's `queries` module runs its jobs on a folder of source tables.
"""

from datetime import UTC, date, datetime

# Snapshot timestamp of the operational tables.
EXTRACT_TIME = datetime(2025, 6, 24, tzinfo=UTC)

# Default reporting date for queries that cover a single date.
REPORTING_DATE = date(2025, 5, 31)
