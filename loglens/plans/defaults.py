"""Default parameters of the scheduled jobs."""

from __future__ import annotations

from datetime import date

# The report window: one week, given as date texts in UTC.
START_TEXT = "2026年11月08日00:00:00"
STOP_TEXT = "2026年11月15日00:00:00"
ZONE = "UTC"

# The date a run publishes its reports under.
RUN_DATE = date(2026, 11, 16)

# Range of run dates rolled up by the weekly roll-up.
ROLLUP_FIRST = date(2026, 11, 9)
ROLLUP_LAST = date(2026, 11, 15)

# Row-key range of the cell-store jobs, in epoch milliseconds (the same week).
START_MS = 1794096000000
STOP_MS = 1794700800000

TOP_K = 20
COUNT_BY_KEY_FIELD = "response"

# The client that log lookups are for.
CLIENT_IP = "203.0.113.77"
