"""Validate entry point calls in bulk, apply defaults, and plan the requested work.

Requests are independent of each other. Text is not normalised, and dates are used as written.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from scenevault import layout
from scenevault.functions import times
from scenevault.functions.sql import (
    first_matching_label,
    is_blank,
    literal,
    lookup,
    ascending_sequence,
)
from scenevault.layout import MONTH_KEY
from scenevault.model import COLLECTION_SUFFIX, PROTOCOLS, Collection
from scenevault.operators.calendar import day_spine, with_origin_date
from scenevault.operators.completeness import compare_day_files
from scenevault.operators.frames import aggregate_by, union_all, with_columns
from scenevault.operators.links import filter_to_link_folders
from scenevault.operators.spatial_order import FETCH_BATCH_SIZE

SKIP_EXISTING = "coalesce(skip_existing, true)"
UNKNOWN_COLLECTION = "origin_date IS NULL"
DAILY_ERRORS = {
    "missing_collection": is_blank("short_name"),
    "missing_date": is_blank("date_text"),
    "invalid_collection": UNKNOWN_COLLECTION,
    "invalid_date": "day IS NULL",
    "invalid_box": "array_size(bounding_box) NOT IN (0, 4)",
    "invalid_protocol": f"protocol NOT IN ({', '.join(map(literal, PROTOCOLS))})",
}


def validate_daily_requests(
    requests: DataFrame, collections: Sequence[Collection], listing: DataFrame
) -> DataFrame:
    """Validate `cache_day` calls and determine whether to run or skip each one."""
    calls = _daily_calls(requests, collections)
    calls = _with_stored_flag(with_columns(calls, path=layout.day_file_sql()), listing)
    return _build_validation_result(
        calls,
        DAILY_ERRORS,
        path="path",
        protocol="coalesce(protocol, 's3')",
        skip_existing=SKIP_EXISTING,
        action=first_matching_label({"skip": f"{SKIP_EXISTING} AND stored"}, "run"),
    )


def validate_monthly_requests(
    requests: DataFrame,
    collections: Sequence[Collection],
    listing: DataFrame,
    version: str = layout.DEFAULT_VERSION,
) -> DataFrame:
    """Validate `write_month` calls and determine whether to skip, refuse or run each one."""
    error_conditions = {
        "missing_collection": is_blank("short_name"),
        "missing_yearmonth": is_blank("yearmonth"),
        "invalid_collection": UNKNOWN_COLLECTION,
        "invalid_yearmonth": "month_start IS NULL",
    }
    action_conditions = {
        "skip": f"{SKIP_EXISTING} AND stored",
        "refuse": "coalesce(require_complete_links, true) AND complete IS NOT TRUE",
    }
    path = layout.standard_file_sql(
        literal(version), "collection_id", "year(month_start)", "month(month_start)"
    )
    calls = _distinct_calls(requests, "write_month", collections)
    calls = with_columns(
        calls, month_start=times.month_start(times.parse_local_date("yearmonth"))
    )
    completed_paths = listing.selectExpr(
        f"{layout.normalize_completion_marker_sql()} AS path"
    ).distinct()
    calls = _with_stored_flag(with_columns(calls, path=path), completed_paths).join(
        _cached_months(listing, collections), ["collection_id", "month_start"], "left"
    )
    return _build_validation_result(
        calls,
        error_conditions,
        path="path",
        batch_size=f"coalesce(batch_size, {FETCH_BATCH_SIZE})",
        action=first_matching_label(action_conditions, "run"),
    )


def validate_workflow_requests(
    requests: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Validate `month_workflow` calls and resolve the month from `yearmonth` or the run time."""
    run_day = f"IF(event_time IS NULL, date(received_at), {times.parse_local_date('event_time')})"
    target = f"""IF(yearmonth IS NULL,
                    add_months({run_day}, IF(month_offset = 0, 0, -1)),
                    {times.parse_local_date("yearmonth")})"""
    error_conditions = {
        "missing_collection": is_blank("short_name"),
        "invalid_collection": UNKNOWN_COLLECTION,
        "invalid_yearmonth": "month_start IS NULL AND yearmonth IS NOT NULL",
        "invalid_time": "month_start IS NULL",
    }
    calls = _distinct_calls(requests, "month_workflow", collections)
    return _build_validation_result(
        with_columns(calls, month_start=times.month_start(target)),
        error_conditions,
        collection_id="collection_id",
        origin_date="origin_date",
        month_start="month_start",
        skip_existing=SKIP_EXISTING,
    )


def workflow_days(validated_calls: DataFrame) -> DataFrame:
    """Expand valid workflow calls into one row per day to cache."""
    months = with_columns(
        validated_calls, year_month="date_format(month_start, 'yyyy-MM')"
    )
    return day_spine(months).select(
        "request_id", "day", "collection_id", "year_month", "skip_existing"
    )


def plan_backfills(requests: DataFrame, collections: Sequence[Collection]) -> DataFrame:
    """Validate `backfill` calls and list their months, defaulting to all complete months."""
    start = f"IF({is_blank('start_date')}, origin_date, {times.parse_local_date('start_date')})"
    previous_month = "add_months(date(received_at), -1)"
    end = f"IF({is_blank('end_date')}, {previous_month}, {times.parse_local_date('end_date')})"
    error_conditions = {
        "missing_collection": is_blank("short_name"),
        "invalid_collection": UNKNOWN_COLLECTION,
        "invalid_start": "first_month IS NULL",
        "invalid_end": "last_month IS NULL",
        "reversed": "first_month > last_month",
    }
    calls = with_columns(
        _distinct_calls(requests, "backfill", collections),
        first_month=times.month_start(start),
        last_month=times.month_start(end),
    )
    return _build_validation_result(
        with_columns(
            calls,
            starts=ascending_sequence("first_month", "last_month", "INTERVAL 1 MONTH"),
        ),
        error_conditions,
        collection_id="collection_id",
        origin_date="origin_date",
        n_months="array_size(starts)",
        months="CAST(starts AS array<string>)",
    )


def planned_days(requests: DataFrame, collections: Sequence[Collection]) -> DataFrame:
    """Return each distinct `concept_id` and `day` that valid calls would query in the catalogue."""
    month_columns = ["collection_id", "origin_date", "month_start"]
    backfills = plan_backfills(requests, collections).selectExpr(
        "collection_id",
        "origin_date",
        "explode(CAST(months AS array<date>)) AS month_start",
    )
    months = (
        validate_workflow_requests(requests, collections)
        .select(*month_columns)
        .union(backfills)
        .distinct()
    )
    daily_calls = _daily_calls(requests, collections).filter(
        f"{first_matching_label(DAILY_ERRORS)} IS NULL"
    )
    concept_ids = {c.collection_id: c.concept_id for c in collections}
    concept_id = lookup("collection_id", concept_ids, "string")
    days = union_all([day_spine(months), daily_calls])
    return days.selectExpr(f"{concept_id} AS concept_id", "day").distinct()


def _daily_calls(requests: DataFrame, collections: Sequence[Collection]) -> DataFrame:
    calls = _distinct_calls(requests, "cache_day", collections)
    return with_columns(calls, day=times.parse_local_date("date_text"))


def _distinct_calls(
    requests: DataFrame, entry_point: str, collections: Sequence[Collection]
) -> DataFrame:
    """Return an entry point's calls, deduplicated by `request_id` to handle redelivery."""
    calls = requests.filter(f"entry_point = {literal(entry_point)}").dropDuplicates(
        ["request_id"]
    )
    with_collection = with_columns(
        calls, collection_id=f"concat(short_name, '{COLLECTION_SUFFIX}')"
    )
    return with_origin_date(with_collection, collections)


def _with_stored_flag(calls: DataFrame, listing: DataFrame) -> DataFrame:
    return calls.join(listing.selectExpr("path", "true AS stored"), "path", "left")


def _cached_months(listing: DataFrame, collections: Sequence[Collection]) -> DataFrame:
    """Return a `complete` flag for each link folder in the store."""
    folders = filter_to_link_folders(listing).select(*MONTH_KEY).distinct()
    months = with_columns(folders, month_start="make_date(file_year, file_month, 1)")
    return aggregate_by(
        compare_day_files(with_origin_date(months, collections), listing),
        ["collection_id", "month_start"],
        complete="every(expected AND found)",
    )


def _build_validation_result(
    calls: DataFrame, error_conditions: Mapping[str, str], **columns: str
) -> DataFrame:
    """Return each call's first `error` and the given columns, which are null for invalid calls."""
    return with_columns(calls, error=first_matching_label(error_conditions)).selectExpr(
        "request_id",
        "error",
        *(
            f"IF(error IS NULL, {expr}, NULL) AS {name}"
            for name, expr in columns.items()
        ),
    )
