"""Default timestamps and filter parameters for the named queries.

No query reads the system clock, so runs are reproducible. A scheduler passes its own values.
"""

from datetime import UTC, date, datetime

from playtide.jobs.onboarding import NewRule

REPORT_AS_OF = datetime(2026, 4, 25, 17, 30, tzinfo=UTC)
DASHBOARD_UPDATED_AT = datetime(2026, 4, 27, tzinfo=UTC)
LAST_METRICS_REFRESH = datetime(2026, 4, 26, tzinfo=UTC)
KEEP_FULL_HISTORY_FROM = datetime(2026, 4, 18, tzinfo=UTC)

SCAN_CATEGORIES = ("idle", "spooky", "seasonal")
SCAN_FIRST_DATE = date(2026, 3, 1)
SCAN_LAST_DATE = date(2026, 3, 31)

NEW_RULE = NewRule("epic", "Epic", 670, ("tiny", "mega", "giant", "empire"))

TRAIN_HISTORY_BEFORE = date(2026, 4, 6)
LAST_BREAKOUT_DAY = date(2026, 4, 23)
TRAIN_TITLES_BEFORE = date(2026, 3, 23)
