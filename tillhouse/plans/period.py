"""Default reporting period. Jobs never read the system clock, so runs are reproducible."""

from datetime import UTC, date, datetime

LAST_MONTH = date(2025, 6, 1)
LAST_DAY = date(2025, 6, 30)
CLOSING_DAY = date(2025, 7, 1)
CLOSING_TIME = datetime(2025, 7, 1, tzinfo=UTC)
