"""Value objects used as job arguments, validated on construction."""

import calendar
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple, Self

from scenevault.functions.times import TIMESTAMP_PATTERN

PROTOCOLS = ("s3", "https")
DAY_END = time(23, 59, 59)

# A collection's ID is its short name plus this product version.
COLLECTION_SUFFIX = "_2.0"


class Month(NamedTuple):
    """A monthly partition of a collection, built, skipped or replaced as a unit."""

    collection_id: str
    year: int
    month: int

    @property
    def start(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def end(self) -> date:
        return date(
            self.year, self.month, calendar.monthrange(self.year, self.month)[1]
        )

    def __str__(self) -> str:
        return f"{self.collection_id} {self.year:04d}-{self.month:02d}"


class Collection(NamedTuple):
    """An archived product with its ID, catalogue concept ID and first date with data."""

    collection_id: str
    concept_id: str
    origin_date: date

    def month_of(self, day: date) -> Month:
        return Month(self.collection_id, day.year, day.month)

    def months(self, start: date, end: date) -> list[Month]:
        """List the months from `start` to `end`, including partial months."""
        indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
        return [
            Month(self.collection_id, index // 12, index % 12 + 1) for index in indices
        ]

    def days(self, start: date, end: date) -> list["Day"]:
        """List the days from `start` to `end` inclusive, skipping those before `origin_date`."""
        return [
            Day(self, day) for day in days_between(max(start, self.origin_date), end)
        ]


class Day(NamedTuple):
    """One day of a collection, the granularity of the link cache."""

    collection: Collection
    day: date

    @property
    def month(self) -> Month:
        return self.collection.month_of(self.day)


@dataclass(frozen=True)
class Box:
    """A search bounding box in degrees. Must have positive area and not cross the antimeridian."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self) -> None:
        for side, limit in (("west", 180), ("east", 180), ("south", 90), ("north", 90)):
            if not -limit <= getattr(self, side) <= limit:
                raise ValueError(f"{side} lies outside -{limit}..{limit} in {self}")
        for low, high in (("west", "east"), ("south", "north")):
            if getattr(self, low) >= getattr(self, high):
                raise ValueError(f"{low} is not below {high} in {self}")

    @property
    def sides(self) -> tuple[float, ...]:
        return tuple(map(float, (self.west, self.south, self.east, self.north)))


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts at {self.start}, after its end {self.end}"
            )

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse `start/end`, where each bound is a date or an ISO 8601 timestamp."""
        bounds = text.split("/")
        if len(bounds) != 2:
            raise ValueError(f"a range is written start/end, not {text!r}")
        return cls(*map(parse_instant, bounds))

    @classmethod
    def of_days(cls, start: date, end: date) -> Self:
        """Return the catalogue query window, from `start` 00:00:00 to `end` 23:59:59 UTC."""
        return cls(
            datetime.combine(start, time.min, UTC), datetime.combine(end, DAY_END, UTC)
        )


def parse_instant(text: str) -> datetime:
    """Parse a date or an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    if not re.fullmatch(TIMESTAMP_PATTERN, text):
        raise ValueError(f"unreadable time {text!r}")
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def check_protocol(protocol: str) -> str:
    if protocol not in PROTOCOLS:
        raise ValueError(f"the protocol is one of {PROTOCOLS}, not {protocol!r}")
    return protocol


def days_between(start: date, end: date) -> list[date]:
    return [
        date.fromordinal(day) for day in range(start.toordinal(), end.toordinal() + 1)
    ]


def target_month(run_time: date, month_offset: int = -1) -> date:
    """Return the first day of the run's month for offset 0, otherwise of the previous month."""
    current = date(run_time.year, run_time.month, 1)
    return (
        current if month_offset == 0 else (current - timedelta(days=1)).replace(day=1)
    )
