"""Reconcile the catalogue with the archive by monthly count and by individual scene.

`hits` holds the catalogue's monthly counts, from `catalog_hits` or the remote service.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from scenevault.functions import numbers, times, urls
from scenevault.functions.sql import first_matching_label, literal
from scenevault.layout import MONTH_KEY
from scenevault.model import Collection
from scenevault.operators.calendar import (
    earliest_origin,
    month_spine,
    filter_by_collections,
)
from scenevault.operators.frames import aggregate_by, union_all, with_columns
from scenevault.operators.granules import HREFS
from scenevault.operators.items import parse_usable_items
from scenevault.operators.joins import lookup_join

SCENE_KEY = ["collection_id", "id"]
SOURCES = ("catalog", "archive", "difference")

# The percentage of the catalogue's granules that the archive is expected to hold.
TARGET_PERCENT = 99


def catalog_hits(
    granules: DataFrame, collections: Sequence[Collection], end_date: date
) -> DataFrame:
    """Count granules per collection and month by time overlap, as a temporal query does.

    Months run from the earliest origin through the month of `end_date`. `carried_in` counts the
    hits that started in an earlier month.
    """
    start_date = earliest_origin(collections, end_date)
    overlaps = filter_by_collections(granules, collections).selectExpr(
        "collection_id",
        f"{times.month_number('time_start')} AS start_number",
        f"explode({times.span_months(literal(start_date), literal(end_date))}) AS number",
    )
    counts = aggregate_by(
        overlaps,
        ["collection_id", "number"],
        hits="count(*)",
        carried_in="count_if(start_number < number)",
    )
    months = month_spine(granules.sparkSession, collections, end_date, start_date)
    return (
        with_columns(months, number=times.month_number("month_start"))
        .join(counts, ["collection_id", "number"], "left")
        .fillna(0, ["hits", "carried_in"])
        .drop("number")
    )


def archive_counts(scenes: DataFrame) -> DataFrame:
    return aggregate_by(scenes, MONTH_KEY, n_archive="count(*)")


def month_pivot(scenes: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Count rows per month partition, pivoted to one named column per collection plus a total."""
    counts = aggregate_by(
        scenes.selectExpr("file_year AS year", "file_month AS month", "collection_id"),
        ["year", "month"],
        **{
            name: f"count_if(collection_id = {literal(key)})"
            for name, key in columns.items()
        },
    )
    return with_columns(counts, total=" + ".join(columns)).orderBy("year", "month")


def completeness_ratio(hits: DataFrame, scenes: DataFrame) -> DataFrame:
    """Check archive completeness against the target for each month since a collection's origin."""
    return (
        hits.filter(f"month_start >= {times.month_start('origin_date')}")
        .join(archive_counts(scenes), MONTH_KEY, "left")
        .fillna(0, ["n_archive"])
        .selectExpr(
            "collection_id",
            "month_start",
            "hits AS n_catalog",
            "n_archive",
            "try_divide(n_archive, hits) AS ratio",
            f"100 * n_archive >= {TARGET_PERCENT} * hits AS meets_target",
        )
    )


def reconciliation_report(
    hits: DataFrame, scenes: DataFrame, prefixes: Mapping[str, str]
) -> DataFrame:
    """Compare monthly counts in wide format, with prefixed columns per collection plus totals.

    Differences are computed only for months present in both sources, and are 0 otherwise.
    `total_gap` is always computed, so it also reveals months that are missing entirely.
    """
    counts = union_all([hits, archive_counts(scenes)])
    counts = counts.filter(col("collection_id").isin(*prefixes.values()))
    predicates = {
        prefix: f"collection_id = {literal(key)}" for prefix, key in prefixes.items()
    }
    in_both_sources = "count(hits) > 0 AND count(n_archive) > 0"
    columns = {}
    for prefix, predicate in {**predicates, "total": "true"}.items():
        n_catalog, n_archive = (
            f"coalesce(sum(IF({predicate}, {count}, 0)), 0)"
            for count in ("hits", "n_archive")
        )
        columns[f"{prefix}_catalog"] = n_catalog
        columns[f"{prefix}_archive"] = n_archive
        columns[f"{prefix}_difference"] = (
            f"IF({in_both_sources}, {n_catalog} - {n_archive}, 0)"
        )
    months = counts.withColumnsRenamed({"file_year": "year", "file_month": "month"})
    pivoted = aggregate_by(months, ["year", "month"], **columns)
    return with_columns(pivoted, total_gap="total_catalog - total_archive")


def reconciliation_series(
    hits: DataFrame, scenes: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Unpivot the report into a monthly series per collection and source, without totals."""
    prefixes = {f"c{i}": c.collection_id for i, c in enumerate(collections)}
    structs = ", ".join(
        f"struct({literal(key)} AS collection_id, '{source}' AS source, {prefix}_{source} AS n)"
        for prefix, key in prefixes.items()
        for source in SOURCES
    )
    return (
        reconciliation_report(hits, scenes, prefixes)
        .filter("year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12")
        .selectExpr(
            "make_date(year, month, 1) AS month_start", f"inline(array({structs}))"
        )
    )


def top_gaps(hits: DataFrame, scenes: DataFrame, n_months: int = 12) -> DataFrame:
    """Rank the months by how many more granules the catalogue has than the archive."""
    counts = hits.join(archive_counts(scenes), MONTH_KEY, "left")
    months = aggregate_by(
        counts,
        ["month_start"],
        n_catalog="sum(hits)",
        n_archive="coalesce(sum(n_archive), 0)",
    )
    gaps = with_columns(
        months,
        difference="IF(n_archive = 0, 0, n_catalog - n_archive)",
        gap="n_catalog - n_archive",
    )
    return (
        gaps.orderBy(desc("difference"), "month_start")
        .limit(n_months)
        .selectExpr(
            "row_number() OVER (ORDER BY difference DESC, month_start) AS pos", "*"
        )
    )


def find_missing_granules(
    granules: DataFrame,
    scenes: DataFrame,
    links: DataFrame,
    documents: DataFrame,
    collections: Sequence[Collection],
) -> DataFrame:
    """Return granules missing from the archive, with the pipeline stage that dropped each one."""
    candidates = filter_by_collections(granules, collections).selectExpr(
        "id AS granule_id",
        "collection_id",
        "title AS id",
        f"greatest({times.FIRST_DAY}, origin_date) <= {times.LAST_DAY} AS has_day",
        f"{urls.first_document_link(HREFS, 's3')} AS s3_url",
        f"{urls.first_document_link(HREFS, 'https')} AS https_url",
    )
    missing = lookup_join(
        candidates, scenes.select(*SCENE_KEY).distinct(), SCENE_KEY, "left_anti"
    )
    url_sources = [
        links.selectExpr("url", "true AS is_link"),
        parse_usable_items(documents, []).selectExpr("url", "false AS is_link"),
    ]
    cached_urls = aggregate_by(
        union_all(url_sources),
        ["url"],
        cached="any(is_link)",
        fetched="any(NOT is_link)",
    ).filter("cached")
    granule_urls = missing.selectExpr(
        "granule_id",
        "collection_id",
        "id AS title",
        "has_day",
        "s3_url IS NOT NULL AS has_link",
        "explode_outer(array_compact(array(s3_url, https_url))) AS url",
    )
    causes = {
        "no_link": "NOT any(has_link)",
        "no_day": "NOT any(has_day)",
        "not_cached": "count_if(cached) = 0",
        "no_document": "count_if(fetched) = 0",
    }
    return aggregate_by(
        lookup_join(granule_urls, cached_urls, ["url"], "left"),
        ["granule_id", "collection_id", "title"],
        cause=first_matching_label(causes, "not_archived"),
    )


def find_orphaned_scenes(
    granules: DataFrame, scenes: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Return archived scenes that are no longer in the catalogue, with their file paths."""
    catalog_keys = filter_by_collections(granules, collections).selectExpr(
        "collection_id", "title AS id"
    )
    scenes_with_id = scenes.filter("id IS NOT NULL")
    return aggregate_by(
        lookup_join(scenes_with_id, catalog_keys.distinct(), SCENE_KEY, "left_anti"),
        SCENE_KEY,
        n_rows="count(*)",
        file_paths="sort_array(collect_set(file_path))",
        last_datetime="max(datetime)",
    )


def find_metadata_drift(
    granules: DataFrame, scenes: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Return archived scenes whose cloud cover or time differs from the latest granule revision."""
    revisions = filter_by_collections(granules, collections).selectExpr(
        "collection_id",
        "title AS id",
        f"struct(updated, id, time_start, {numbers.parse_decimal('cloud_cover')} AS cloud) AS granule",
    )
    latest_revisions = aggregate_by(revisions, SCENE_KEY, granule="max(granule)")
    archive_cloud, catalog_cloud = map(
        numbers.known_cloud, ("cloud_cover", "granule.cloud")
    )
    return (
        lookup_join(scenes, latest_revisions, SCENE_KEY, "inner")
        .selectExpr(
            *SCENE_KEY,
            "file_path",
            "granule.id AS granule_id",
            f"{archive_cloud} AS archive_cloud",
            f"{catalog_cloud} AS catalog_cloud",
            f"coalesce({archive_cloud} != {catalog_cloud}, false) AS cloud_differs",
            "datetime IS DISTINCT FROM granule.time_start AS time_differs",
        )
        .filter("cloud_differs OR time_differs")
        .distinct()
    )
