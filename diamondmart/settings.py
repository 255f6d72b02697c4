"""Parameters of the mart and their defaults."""

from __future__ import annotations

from datetime import date, datetime, timezone

# The club the dashboards are built around.
FOCUS_TEAM = "Red Sox"
# The club name the team-analysis cohort aggregates are filtered on (full form).
COHORT_TEAM = "Boston Red Sox"
# Calendar spine: day offsets 0..CALENDAR_DAYS-1 from CALENDAR_START.
CALENDAR_START = date(2000, 1, 1)
CALENDAR_DAYS = 10951
# Seven-day snapshot retention.
SNAPSHOT_RETENTION_DAYS = 7

# Fixed load times for reproducible runs: the first daily build and the next day's run.
FIRST_LOAD_TIME = datetime(2019, 9, 23, 6, 0, tzinfo=timezone.utc)
NEXT_LOAD_TIME = datetime(2019, 9, 24, 6, 0, tzinfo=timezone.utc)

# Upper bound on rows of a side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000
