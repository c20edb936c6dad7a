"""SQL expressions to parse and format timestamps and map granule time spans to days and months.

Catalog queries use inclusive windows ending at 23:59:59. A granule that crosses midnight
therefore matches both days, while a timestamp strictly between 23:59:59 and midnight matches none.
"""

from scenevault.functions.sql import ascending_sequence

# ISO 8601 date with optional time, fractional seconds (up to six digits) and UTC offset.
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?"
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Fall back to time_start when time_end is null or precedes it.
SPAN_END = "greatest(time_start, time_end)"
FIRST_DAY = "CAST(time_start + INTERVAL 999999 MICROSECONDS AS date)"
LAST_DAY = f"CAST({SPAN_END} AS date)"

# Lag between a granule's acquisition and its publication or latest revision.
LAG_MICROS = "(unix_micros(updated) - unix_micros(time_start))"


def parse_timestamp(text: str) -> str:
    """Parse a string matching `TIMESTAMP_PATTERN` as a timestamp, or null if it is invalid.

    Spark's cast only supports UTC offsets up to 18 hours, so larger ones are subtracted manually.
    """
    validated = rf"regexp_extract({text}, r'\A{TIMESTAMP_PATTERN}\z', 0)"
    local_timestamp = (
        rf"try_cast(regexp_extract({validated}, r'(.*T.*)[+-]..:..', 1) AS timestamp)"
    )
    offset = f"try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)"
    return f"coalesce(try_cast({validated} AS timestamp), {local_timestamp} - {offset})"


def parse_local_date(text: str) -> str:
    """Parse the date part of a timestamp string without time zone conversion."""
    return f"IF({parse_timestamp(text)} IS NOT NULL, try_cast(left({text}, 10) AS date), NULL)"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as an ISO 8601 UTC string with microsecond precision."""
    return rf"date_format({timestamp}, 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSS\'Z\'')"


def month_start(day: str) -> str:
    return f"trunc(CAST({day} AS date), 'MM')"


def month_number(day: str) -> str:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return f"(year({day}) * 12 + month({day}) - 1)"


def epoch_day(timestamp: str) -> str:
    return f"unix_date(CAST({timestamp} AS date))"


def span_overlaps(start: str, end: str) -> str:
    return f"(time_start <= {end} AND (time_start >= {start} OR time_end >= {start}))"


def span_days(start: str, end: str) -> str:
    """Return the dates in [start, end] whose query windows overlap the granule's time span."""
    return ascending_sequence(
        f"greatest({FIRST_DAY}, {start})", f"least({LAST_DAY}, {end})"
    )


def span_months(start: str, end: str) -> str:
    """Return the month numbers whose query windows overlap the time span within [start, end]."""
    return ascending_sequence(
        month_number(f"greatest({FIRST_DAY}, {start})"),
        month_number(f"least({LAST_DAY}, {end})"),
    )
