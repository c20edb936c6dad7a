"""Completeness and staleness checks for the link cache.

A month is complete when its folder contains exactly the expected day files. An empty file counts
as present. An unexpected file fails the check, because a build would read it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from scenevault import layout
from scenevault.functions import urls
from scenevault.layout import MONTH_KEY
from scenevault.model import Collection
from scenevault.operators import granules as catalog
from scenevault.operators.calendar import day_spine, month_spine
from scenevault.operators.frames import aggregate_by, union_all, with_columns
from scenevault.operators.links import filter_to_link_folders

# Every day of a month is expected, except that a collection's first month starts at `origin_date`.
FIRST_EXPECTED_DAY = (
    "IF(trunc(origin_date, 'MM') = month_start, origin_date, month_start)"
)


def compare_day_files(months: DataFrame, listing: DataFrame) -> DataFrame:
    """Reconcile the link folders of `months`, flagging each path as `expected`, `found` or both."""
    expected_files = day_spine(months, FIRST_EXPECTED_DAY).selectExpr(
        "collection_id",
        "month_start",
        f"{layout.day_file_sql()} AS path",
        "true AS expected",
    )
    actual_files = (
        filter_to_link_folders(listing)
        .join(months, MONTH_KEY)
        .selectExpr("collection_id", "month_start", "path", "true AS found")
    )
    return expected_files.join(
        actual_files, ["collection_id", "month_start", "path"], "full"
    ).fillna(False)


def month_completeness(
    months: DataFrame, listing: DataFrame, links: DataFrame
) -> DataFrame:
    """Report each month's completeness, with counts of missing, extra and empty day files."""
    link_counts = aggregate_by(links, ["path"], n="count(*)")
    return aggregate_by(
        compare_day_files(months, listing).join(link_counts, "path", "left"),
        ["collection_id", "month_start"],
        n_expected="count_if(expected)",
        n_missing="count_if(NOT found)",
        n_extra="count_if(NOT expected)",
        n_empty="count_if(found AND n IS NULL)",
        n_links="coalesce(sum(IF(found, n, 0)), 0)",
        complete="every(expected AND found)",
    )


def find_file_gaps(
    collections: Sequence[Collection],
    end: date,
    listing: DataFrame,
    links: DataFrame,
    granules: DataFrame,
) -> DataFrame:
    """List missing day files with their granule counts and extra files with their link counts."""
    months = month_spine(listing.sparkSession, collections, end)
    granule_counts = aggregate_by(
        catalog.explode_by_day(granules, collections, end),
        ["collection_id", "day"],
        n="count(*)",
    ).selectExpr(f"{layout.day_file_sql()} AS path", "n AS n_granules")
    return (
        compare_day_files(months, listing)
        .filter("expected != found")
        .join(granule_counts, "path", "left")
        .join(aggregate_by(links, ["path"], n_links="count(*)"), "path", "left")
        .selectExpr(
            "path",
            "collection_id",
            "IF(expected, 'missing', 'extra') AS problem",
            "coalesce(IF(expected, n_granules, n_links), 0) AS n_affected",
        )
    )


def check_cache_staleness(
    collections: Sequence[Collection],
    end: date,
    listing: DataFrame,
    links: DataFrame,
    granules: DataFrame,
    protocol: str = "s3",
) -> DataFrame:
    """Compare each day's cached links with the current catalogue.

    Links are compared by file name, so a different protocol or host does not make a cached
    day stale.
    """
    name_expr = f"{urls.file_name('url')} AS name"
    catalog_links = catalog.with_url(
        catalog.explode_by_day(granules, collections, end), protocol
    )
    catalog_names = catalog_links.filter("url IS NOT NULL").selectExpr(
        f"{layout.day_file_sql()} AS path", name_expr, "true AS is_current"
    )
    comparison = aggregate_by(
        union_all(
            [catalog_names, links.selectExpr("path", name_expr, "false AS is_current")]
        ),
        ["path", "name"],
        in_catalog="any(is_current)",
        in_cache="any(NOT is_current)",
    )
    changes = aggregate_by(
        comparison,
        ["path"],
        n_kept="count_if(in_catalog AND in_cache)",
        n_added="count_if(NOT in_cache)",
        n_removed="count_if(NOT in_catalog)",
    )
    months = month_spine(listing.sparkSession, collections, end)
    day_paths = day_spine(months).selectExpr(f"{layout.day_file_sql()} AS path")
    files = (
        listing.select("path")
        .join(day_paths, "path")
        .join(changes, "path", "left")
        .fillna(0)
    )
    return with_columns(files, stale="n_added + n_removed > 0")
