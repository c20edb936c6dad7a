"""Tests for argument value types and storage paths."""

from datetime import UTC, date, datetime

import pytest

from scenevault import layout
from scenevault.model import Box, Month, TimeRange, target_month
from scenevault.sources import storage
from tests.builders import A


@pytest.mark.parametrize(
    ("sides", "complaint"),
    [
        ((-181, 0, 1, 1), "west lies outside"),
        ((0, 0, 181, 1), "east lies outside"),
        ((0, -91, 1, 1), "south lies outside"),
        ((0, 0, 1, float("nan")), "north lies outside"),
        ((179, 0, -179, 1), "west is not below east"),
        ((0, 1, 1, 1), "south is not below north"),
    ],
)
def test_box_rejects_invalid_bounds_with_specific_error(sides, complaint):
    with pytest.raises(ValueError, match=complaint):
        Box(*sides)


def test_time_range_parses_dates_and_utc_offsets():
    assert TimeRange.parse("2025-05-01/2025-05-01T05:30:01+05:30") == TimeRange(
        datetime(2025, 5, 1, tzinfo=UTC), datetime(2025, 5, 1, 0, 0, 1, tzinfo=UTC)
    )


@pytest.mark.parametrize(
    "text",
    ["2025-05-01", "2025-05-02/2025-05-01", "2025-05-01/soon", "2025-02-30/2025-03-01"],
)
def test_time_range_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        TimeRange.parse(text)


@pytest.mark.parametrize(
    ("offset", "month"), [(0, "2025-01"), (-1, "2024-12"), (5, "2024-12")]
)
def test_nonzero_offset_selects_previous_month(offset, month):
    assert target_month(date(2025, 1, 31), offset) == date.fromisoformat(f"{month}-01")


def test_collection_days_start_at_origin_date():
    days = A.days(date(2024, 8, 1), date(2024, 8, 31))
    assert [days[0].day, len(days)] == [A.origin_date, 19]


def test_link_paths_are_zero_padded_and_archive_paths_are_not():
    assert (
        layout.day_file("X_2.0", date(2025, 3, 4))
        == "links/X_2.0/2025/03/2025-03-04.json"
    )
    assert (
        layout.standard_file(Month("X_2.0", 2025, 3))
        == "year=2025/month=3/X_2.0-2025-3.parquet"
    )


@pytest.mark.parametrize("path", ["../x", "links/../../x", "/etc/x"])
def test_storage_join_rejects_path_traversal(path):
    with pytest.raises(ValueError):
        storage.join("s3a://bucket/store", path)
