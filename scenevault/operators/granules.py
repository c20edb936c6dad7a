"""Queries on the catalogue table: search, daily listings, links, footprints and revisions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from scenevault.functions import boxes, times, urls
from scenevault.functions.sql import first_matching_label, let, literal
from scenevault.model import Box, Collection, TimeRange, check_protocol
from scenevault.operators.calendar import earliest_origin, filter_by_collections
from scenevault.operators.frames import (
    with_column_computed_once,
    aggregate_by,
    with_columns,
)
from scenevault.operators.joins import size_checked_join
from scenevault.operators.pages import ENTRY_KEY, parse_entries

HREFS = "links.href"


def search(
    granules: DataFrame,
    collections: Sequence[Collection],
    time_range: TimeRange | None = None,
    box: Box | None = None,
) -> DataFrame:
    """Filter granules by collection and, optionally, by time range and bounding box overlap."""
    matches = filter_by_collections(granules, collections)
    if time_range:
        matches = matches.filter(
            times.span_overlaps(literal(time_range.start), literal(time_range.end))
        )
    if box:
        intersects = boxes.bbox_intersects("footprint", tuple(map(literal, box.sides)))
        matches = matches.filter(let("footprint", boxes.footprint_bbox(), intersects))
    return matches


def explode_by_day(
    granules: DataFrame,
    collections: Sequence[Collection],
    end_date: date,
    start_date: date | None = None,
    box: Box | None = None,
) -> DataFrame:
    """Return one row per granule and `day` it is listed on.

    `start_date` defaults to the origin date of the granule's collection.
    """
    range_start = start_date or earliest_origin(collections, end_date)
    time_range = TimeRange.of_days(min(range_start, end_date), end_date)
    days = times.span_days(
        literal(start_date) if start_date else "origin_date", literal(end_date)
    )
    return with_columns(
        search(granules, collections, time_range, box), day=f"explode({days})"
    )


def with_footprint(granules: DataFrame) -> DataFrame:
    return with_column_computed_once(granules, "footprint", boxes.footprint_bbox())


def with_url(granules: DataFrame, protocol: str) -> DataFrame:
    """Add `url`, the first item document link for the protocol, or null if there is none."""
    return with_column_computed_once(
        granules, "url", urls.first_document_link(HREFS, check_protocol(protocol))
    )


def protocol_links(granules: DataFrame) -> DataFrame:
    """Return each granule's HTTPS and S3 document links and which protocols are available."""
    access_conditions = {
        "both": "https_url IS NOT NULL AND s3_url IS NOT NULL",
        "https": "https_url IS NOT NULL",
        "s3": "s3_url IS NOT NULL",
    }
    return (
        granules.selectExpr("id", f"{urls.filter_document_links(HREFS)} AS documents")
        .selectExpr(
            "id",
            f"{urls.first_document_link('documents', 'https')} AS https_url",
            f"{urls.first_document_link('documents', 's3')} AS s3_url",
            "coalesce(array_size(documents), 0) AS n_document_links",
        )
        .selectExpr("*", f"{first_matching_label(access_conditions, 'none')} AS access")
    )


def latest_revisions(entries: DataFrame) -> DataFrame:
    """Return the latest entry per id by `updated`. Ties go to the entry harvested last."""
    value_columns = ", ".join(name for name in entries.columns if name != "id")
    latest_expr = (
        f"max_by(struct({value_columns}), struct(updated, {', '.join(ENTRY_KEY)}))"
    )
    return aggregate_by(entries, ["id"], newest=latest_expr).select("id", "newest.*")


def merge_revisions(granules: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert page entries into the granule table and label each row with its `action`.

    Entries must have `id` and `updated`. Only these columns are compared, and only new or updated
    entries are fully parsed. The existing rows, which are wide and mostly unchanged, are shuffled
    only if the change set is too large to broadcast.
    """
    existing = granules.selectExpr("id", "updated AS stored_updated")
    changes = (
        latest_revisions(entries.select("id", "updated", *ENTRY_KEY))
        .join(existing, "id", "left")
        .filter("stored_updated IS NULL OR updated > stored_updated")
        .selectExpr(
            "id",
            *ENTRY_KEY,
            "IF(stored_updated IS NULL, 'inserted', 'updated') AS action",
        )
        .checkpoint()
    )
    unchanged = size_checked_join(granules, changes.select("id"), ["id"], "left_anti")
    changed_entries = size_checked_join(
        entries, changes.drop("id"), ENTRY_KEY
    ).dropDuplicates(ENTRY_KEY)
    upserts = parse_entries(changed_entries).select(*granules.columns, "action")
    return with_columns(unchanged, action="'kept'").unionByName(upserts)
