"""Plans for writing, reading and auditing the link cache."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.jobs.cache import cache_harvests, cache_links
from scenevault.jobs.restore import restore_link_cache
from scenevault.model import Day
from scenevault.operators import completeness, links
from scenevault.operators.calendar import month_spine
from scenevault.operators.frames import (
    create_local_dataframe,
    ensure_parallelism,
    aggregate_by,
)
from scenevault.operators.pages import PAGE_KEY
from scenevault.plans.parameters import CACHE_REGION, LAST_DAY
from scenevault.plans.stores import new_cache
from scenevault.session import scratch_folder
from scenevault.sources.catalog import CatalogTable, day_table
from scenevault.sources.tables import Tables


def daily_link_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the HTTPS links for every collection and day, and read the files back."""
    tables = Tables(spark, data_dir)
    cache = new_cache(spark)
    cache_links(CatalogTable(tables.granules), _all_days(tables), cache)
    return cache.lists().select("path", "pos", "url")


def daily_link_cache_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the S3 links for granules in one region, and return each day's URL list."""
    tables = Tables(spark, data_dir)
    cache, days = new_cache(spark), _all_days(tables)
    cache_links(
        CatalogTable(tables.granules), days, cache, box=CACHE_REGION, protocol="s3"
    )
    sorted_urls = "sort_array(collect_list(struct(link_id, url))).url"
    return (
        day_table(spark, days)
        .join(aggregate_by(cache.links(), ["path"], urls=sorted_urls), "path", "left")
        .selectExpr("collection_id", "day", "coalesce(urls, array()) AS urls")
    )


def daily_link_cache_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume caching, skipping existing files, and return each day's action and link count."""
    tables = Tables(spark, data_dir)
    cache = new_cache(spark)
    restore_link_cache(tables.store_objects, tables.cached_links, cache)
    results = cache_links(
        CatalogTable(tables.granules),
        _all_days(tables),
        cache,
        protocol="s3",
        skip_existing=True,
    )
    results_df = create_local_dataframe(
        spark,
        [(result.path, result.action, result.n_links) for result in results],
        "path string, action string, n_written bigint",
    )
    existing_counts_df = aggregate_by(tables.cached_links, ["path"], n_kept="count(*)")
    return results_df.join(existing_counts_df, "path", "left").selectExpr(
        "path", "action", "coalesce(n_written, n_kept, 0) AS n_links"
    )


def page_link_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract an ordered link list from the pages of each completed catalog query."""
    pages_df = ensure_parallelism(Tables(spark, data_dir).catalog_pages, *PAGE_KEY)
    return cache_harvests(pages_df, scratch_folder(spark, "harvests"))


def link_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the link files and read them as monthly lists, including empty days."""
    tables = Tables(spark, data_dir)
    cache = new_cache(spark)
    restore_link_cache(tables.store_objects, tables.cached_links, cache)
    month_cols = ("collection_id", "file_year AS year", "file_month AS month")
    return cache.lists().selectExpr("path", "pos", *month_cols, "url", "month_pos")


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the cache contains exactly the expected daily files for each month."""
    tables = Tables(spark, data_dir)
    months_df = month_spine(spark, tables.collections, LAST_DAY)
    return completeness.month_completeness(
        months_df, tables.store_objects, tables.cached_links
    )


def link_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and unexpected files that block a monthly build, and the affected scenes."""
    tables = Tables(spark, data_dir)
    return completeness.find_file_gaps(
        tables.collections,
        LAST_DAY,
        tables.store_objects,
        tables.cached_links,
        tables.granules,
    )


def link_cache_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cached days that no longer match the catalog."""
    tables = Tables(spark, data_dir)
    return completeness.check_cache_staleness(
        tables.collections,
        LAST_DAY,
        tables.store_objects,
        tables.cached_links,
        tables.granules,
    )


def link_host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hosts a build must access and the link volume for each."""
    return links.host_summary(Tables(spark, data_dir).cached_links)


def _all_days(tables: Tables) -> list[Day]:
    return [day for c in tables.collections for day in c.days(c.origin_date, LAST_DAY)]
