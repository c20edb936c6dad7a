"""Dates, bounding boxes and collection IDs used by the predefined plans."""

from datetime import UTC, date, datetime

from scenevault.model import Box

RUN_TIME = datetime(2025, 8, 21, 5, tzinfo=UTC)

# The last day of the month containing RUN_TIME, and a day in the following month.
LAST_DAY = date(2025, 8, 31)
NEXT_MONTH = date(2025, 9, 1)

WORKFLOW_MONTH = date(2025, 5, 1)
CACHE_REGION = Box(-100, 40, -90, 50)
SEARCH_RANGE = "2025-05-01T00:00:00Z/2025-05-31T23:59:59Z"
SEARCH_BOX = Box(-90, 45, -85, 50)

COLLECTION_A = "OPTA30_2.0"
COLLECTION_B = "OPTB30_2.0"

VOLUME_TRAINING_END = date(2025, 5, 31)
VOLUME_FORECAST_END = date(2025, 7, 31)
RISK_SCORING_START = datetime(2025, 4, 1, tzinfo=UTC)
