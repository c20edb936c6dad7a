"""Search archive rows by time range and bounding box, and validate search requests."""

from pyspark.sql import DataFrame

from scenevault.functions import boxes, times
from scenevault.functions.sql import (
    first_matching_label,
    literal,
    lookup,
    ascending_sequence,
)
from scenevault.model import Box, TimeRange
from scenevault.operators.frames import (
    with_column_computed_once,
    ensure_parallelism,
    aggregate_by,
    with_columns,
)
from scenevault.operators.joins import size_checked_join

SEARCH_COLUMNS = ["search_id", "wanted_collection", "start", "end", *boxes.BBOX_FIELDS]


def search(
    scenes: DataFrame, time_range: TimeRange | None = None, box: Box | None = None
) -> DataFrame:
    """Filter to rows within the time range whose bounding box intersects the search box."""
    if time_range:
        start = literal(time_range.start)
        end = literal(time_range.end)
        scenes = scenes.filter(f"datetime >= {start} AND datetime <= {end}")
    if box:
        bounds = tuple(map(literal, box.sides))
        scenes = scenes.filter(
            f"{boxes.bbox_intersects('bbox', bounds)} AND {boxes.is_valid_bbox()}"
        )
    return scenes


def asset_list(scenes: DataFrame) -> DataFrame:
    """Return the distinct assets of each scene."""
    return (
        scenes.filter("id IS NOT NULL")
        .selectExpr("collection_id", "id", "inline(assets)")
        .select("collection_id", "id", "asset_name", "href")
        .dropna()
        .distinct()
    )


def validate_searches(requests: DataFrame) -> DataFrame:
    """Parse search requests and set `problem` on those that are malformed."""
    start, end = (
        times.parse_timestamp(f"split_part(time_range, '/', {part})") for part in (1, 2)
    )
    parsed = f"""named_struct(
        'start', {start}, 'end', {end}, 'verdict', {boxes.validate_search_bbox("bbox")})"""
    range_errors = {
        "missing_range": "time_range IS NULL",
        "unreadable_range": "size(split(time_range, '/')) != 2 OR start IS NULL OR `end` IS NULL",
        "reversed_range": "start > `end`",
    }
    return with_columns(
        with_column_computed_once(requests, "parsed", parsed).select(
            *requests.columns, "parsed.*"
        ),
        wanted_collection="collection_id",
        **{field: f"get(bbox, {i})" for i, field in enumerate(boxes.BBOX_FIELDS)},
        problem=f"coalesce({first_matching_label(range_errors)}, 'box_' || nullif(verdict, 'ok'))",
    ).drop("verdict")


def valid_searches(requests: DataFrame) -> DataFrame:
    """Return valid searches in the batch search schema, checkpointed to avoid reparsing."""
    validated = validate_searches(ensure_parallelism(requests, "search_id"))
    return validated.filter("problem IS NULL").select(*SEARCH_COLUMNS).checkpoint()


def malformed(requests: DataFrame) -> DataFrame:
    invalid = validate_searches(requests).filter("problem IS NOT NULL")
    return invalid.select(*requests.columns, "problem")


def file_bounds(scenes: DataFrame) -> DataFrame:
    """Return the row count and min/max datetime of each archive file."""
    return aggregate_by(
        scenes,
        ["collection_id", "file_path"],
        n_rows="count(*)",
        min_datetime="min(datetime)",
        max_datetime="max(datetime)",
    )


def prune_files(searches: DataFrame, files: DataFrame) -> DataFrame:
    """Return the files each search must read after pruning by min/max datetime.

    Two intervals overlap if one starts within the other. Each search is therefore joined exactly
    once to every file in its collection that starts in one of its months, or starts earlier and
    extends into its first month.
    """
    files = files.checkpoint()
    file_start, file_end = map(times.month_number, ("min_datetime", "max_datetime"))
    search_start, search_end = map(times.month_number, ("start", "end"))
    collection_stats = aggregate_by(
        files,
        ["collection_id"],
        n="count(*)",
        months=f"array(min({file_start}), max({file_end}))",
    ).collect()
    bounds = [
        month for row in collection_stats for month in row.months if month is not None
    ]
    min_month = min(bounds, default=1)
    max_month = max(bounds, default=0)
    months = ascending_sequence(
        f"greatest({search_start}, {min_month})", f"least({search_end}, {max_month})"
    )
    start_keys = f"coalesce(transform({months}, month -> struct(month, true AS starts)), array())"
    probes = searches.selectExpr(
        "*",
        "struct(wanted_collection AS id) AS scope",
        f"inline(array_append({start_keys}, struct({search_start} AS month, false AS starts)))",
    )
    file_keys = f"transform({ascending_sequence(file_start, file_end)}, month -> struct(month, month = {file_start} AS starts))"
    scopes = "array(struct(collection_id AS id), struct(NULL AS id))"
    file_months = with_columns(
        files.selectExpr("*", f"inline({file_keys})"), scope=f"explode({scopes})"
    )
    overlapping_files = size_checked_join(
        probes, file_months, ["scope", "month", "starts"]
    ).filter("min_datetime <= end AND max_datetime >= start")
    scan_stats = aggregate_by(
        overlapping_files,
        ["search_id"],
        kept_files="sort_array(collect_list(file_path))",
        rows_to_read="sum(n_rows)",
    )
    file_counts = {row.collection_id: row.n for row in collection_stats}
    n_collection_files = (
        f"coalesce({lookup('wanted_collection', file_counts, 'bigint')}, 0)"
    )
    return searches.join(scan_stats, "search_id", "left").selectExpr(
        "search_id",
        f"IF(wanted_collection IS NULL, {sum(file_counts.values())}, {n_collection_files}) AS n_files",
        "coalesce(kept_files, array()) AS kept_files",
        "coalesce(rows_to_read, 0) AS rows_to_read",
    )
