"""Parse entries and links from raw catalogue pages, and check harvests for completeness.

Pages may be ingested twice. Wherever a page is reduced to a few values, it is deduplicated after
parsing, so that bodies are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scenevault.functions import json_values, tiles, times, urls
from scenevault.functions.json_values import ANYTHING, BOOLEAN, OBJECT_TEXT, TEXT
from scenevault.functions.sql import first_matching_label, is_blank, let
from scenevault.model import check_protocol
from scenevault.operators.frames import (
    with_column_computed_once,
    aggregate_by,
    with_columns,
)
from scenevault.operators.joins import lookup_join

PAGE_KEY = ["harvest_id", "page_no"]
ENTRY_KEY = [*PAGE_KEY, "entry_no"]

# Entries are parsed individually, so that a malformed entry does not invalidate its page.
PAGE_SHAPE = {"feed": {"entry": [OBJECT_TEXT]}}
LINK_SHAPE = {
    "rel": TEXT,
    "title": TEXT,
    "hreflang": TEXT,
    "href": TEXT,
    "inherited": BOOLEAN,
    "length": TEXT,
}
ENTRY_SHAPE = {
    "id": TEXT,
    "title": TEXT,
    "producer_granule_id": TEXT,
    "collection_concept_id": TEXT,
    "time_start": TEXT,
    "time_end": TEXT,
    "updated": TEXT,
    # A numeric string, which only a variant can distinguish from a JSON number.
    "cloud_cover": ANYTHING,
    "day_night_flag": TEXT,
    "dataset_id": TEXT,
    "data_center": TEXT,
    "coordinate_system": TEXT,
    "original_format": TEXT,
    "browse_flag": BOOLEAN,
    "online_access_flag": BOOLEAN,
    "polygons": [[TEXT]],
    "links": [LINK_SHAPE],
}
ENTRY_TIMESTAMP_FIELDS = ("time_start", "time_end", "updated")

# A page without a continuation token is the last of its harvest.
IS_LAST_PAGE = is_blank("search_after")

# An audited harvest can be used even if the reported hit count was wrong.
IS_FULLY_READ = "verdict IN ('ok', 'miscount')"

ENTRY_HREFS = (
    json_values.parse_object("entry", {"links": [{"href": TEXT}]}) + ".links.href"
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add `entries` for valid pages and a `problem` label for invalid ones."""
    body_expr = json_values.parse_object(
        "IF(http_status = 200, body, NULL)", PAGE_SHAPE
    )
    problem_conditions = {
        "http_error": "http_status != 200",
        "empty_body": is_blank("body"),
        "unreadable_body": "entries IS NULL",
    }
    parsed_pages = with_column_computed_once(
        pages, "entries", f"{body_expr}.feed.entry"
    )
    return with_columns(parsed_pages, problem=first_matching_label(problem_conditions))


def bad_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter("entries IS NULL").drop("entries")


def explode_entries(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per raw JSON `entry`, with its page key and 1-based `entry_no`."""
    entries = parsed_pages.selectExpr(
        *PAGE_KEY, "posexplode(entries) AS (position, entry)"
    )
    return entries.selectExpr(*PAGE_KEY, "position + 1 AS entry_no", "entry")


def parse_entries(
    entries: DataFrame, fields: Sequence[str] = tuple(ENTRY_SHAPE)
) -> DataFrame:
    """Parse the requested fields of each `entry` into granule columns."""
    columns = {name: f"granule.{name}" for name in fields}
    for name in columns.keys() & ENTRY_TIMESTAMP_FIELDS:
        columns[name] = times.parse_timestamp(columns[name])
    if "cloud_cover" in columns:
        columns["cloud_cover"] = json_values.text(columns["cloud_cover"])
    if "title" in columns:
        columns["tile_id"] = tiles.extract_tile_id(columns["title"])
    granule_expr = json_values.parse_object(
        "entry", {name: ENTRY_SHAPE[name] for name in fields}
    )
    return with_columns(
        with_column_computed_once(entries, "granule", granule_expr), **columns
    ).drop("granule")


def with_urls(parsed_pages: DataFrame, protocol: str) -> DataFrame:
    """Add `urls`: the document link of each entry that has one, in entry order."""
    url_expr = urls.first_document_link(ENTRY_HREFS, check_protocol(protocol))
    return with_columns(
        parsed_pages, urls=f"array_compact(transform(entries, entry -> {url_expr}))"
    )


def page_summaries(parsed_pages: DataFrame) -> DataFrame:
    """Deduplicate pages, replacing their content with `n_entries` (null for an invalid page)."""
    summaries = with_columns(
        parsed_pages, n_entries="array_size(entries)", closing=IS_LAST_PAGE
    )
    return summaries.drop("body", "entries", "problem", "search_after").dropDuplicates(
        PAGE_KEY
    )


def audit_harvests(summaries: DataFrame) -> DataFrame:
    """Return each harvest's page and entry counts and its completeness `verdict`."""
    verdict_conditions = {
        "bad_page": "n_good < n_pages",
        "gap": "first_page != 1 OR last_page != n_pages",
        "unfinished": "NOT closed",
        "miscount": "hits != n_entries",
    }
    harvests = aggregate_by(
        summaries,
        ["harvest_id"],
        collection_concept_id="min_by(collection_concept_id, page_no)",
        query_day="min_by(query_day, page_no)",
        hits="min_by(hits, page_no)",
        n_pages="count(*)",
        n_entries="coalesce(sum(n_entries), 0)",
        n_good="count(n_entries)",
        first_page="min(page_no)",
        last_page="max(page_no)",
        closed="max_by(closing, page_no)",
    )
    audited = with_columns(
        harvests, verdict=first_matching_label(verdict_conditions, "ok")
    )
    return audited.drop("n_good", "first_page", "last_page", "closed")


def complete_harvests(summaries: DataFrame) -> DataFrame:
    """Return the harvests whose valid pages are contiguous from 1 to the first `closing` page."""
    valid_pages = summaries.filter("n_entries IS NOT NULL AND page_no >= 1")
    last_pages = aggregate_by(
        valid_pages.filter("closing"), ["harvest_id"], n_pages="min(page_no)"
    )
    totals = aggregate_by(
        lookup_join(valid_pages, last_pages, ["harvest_id"], "inner").filter(
            "page_no <= n_pages"
        ),
        ["harvest_id", "n_pages"],
        n_entries="sum(n_entries)",
        completed_at="max(fetched_at)",
        n_arrived="count(*)",
    )
    return totals.filter("n_arrived = n_pages").drop("n_arrived")


def count_link_defects(parsed_pages: DataFrame) -> DataFrame:
    """Count entries and malformed links per collection and link extraction outcome."""
    raw_links = json_values.cast("try_parse_json(entry)", "links", "string")
    verdict_conditions = {
        "no_links": f"hrefs IS NULL AND {raw_links} IS NULL",
        "not_a_list": "hrefs IS NULL",
        "ok": f"{urls.first_document_link('hrefs', 'https')} IS NOT NULL",
        "s3_only": f"{urls.first_document_link('hrefs', 's3')} IS NOT NULL",
    }
    finding_struct = f"""named_struct(
        'verdict', {first_matching_label(verdict_conditions, "no_match")},
        'n_bad', coalesce(array_size(filter(hrefs, href -> href IS NULL)), 0))"""
    findings_expr = (
        f"transform(entries, entry -> {let('hrefs', ENTRY_HREFS, finding_struct)})"
    )
    entry_findings = (
        parsed_pages.selectExpr(
            *PAGE_KEY, "collection_concept_id", f"{findings_expr} AS findings"
        )
        .dropDuplicates(PAGE_KEY)
        .selectExpr("collection_concept_id", "inline(findings)")
    )
    return aggregate_by(
        entry_findings,
        ["collection_concept_id", "verdict"],
        n_entries="count(*)",
        n_bad_links="sum(n_bad)",
    )
