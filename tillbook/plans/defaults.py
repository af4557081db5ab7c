"""Default parameters for the predefined queries. All values are fixed and independent of the system clock."""

from datetime import UTC, date, datetime

AS_OF = datetime(2024, 5, 1, tzinfo=UTC)
MONTH_FIRST = date(2024, 4, 1)
MONTH_LAST = date(2024, 4, 30)
CLOSED_FIRST = date(2024, 3, 1)
CLOSED_LAST = date(2024, 3, 31)
PUBLISHED_AT = datetime(2024, 3, 1, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)
FORECAST_START = date(2024, 4, 15)
