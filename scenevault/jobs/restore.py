"""Restore a store from its exported tables so that jobs can resume from that state."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scenevault import layout
from scenevault.model import Month
from scenevault.operators.frames import union_all
from scenevault.operators.links import filter_to_link_folders
from scenevault.sources.archive import Archive
from scenevault.sources.link_files import LinkCache, write_link_lists


def restore_link_cache(
    listing: DataFrame, cached_links: DataFrame, cache: LinkCache
) -> None:
    """Write every file listed under a link folder, including unexpected and empty files."""
    files = filter_to_link_folders(listing).select("path")
    links = cached_links.join(files, "path", "left_semi")
    write_link_lists(union_all([links, files]), cache.root, ["link_id"])


def restore_completed_months(
    listing: DataFrame, scenes: DataFrame, months: Iterable[Month], archive: Archive
) -> None:
    """Write the rows of each month in `months` whose standard archive file is in the listing."""
    months_by_path = {
        f"{archive.version}/{month.collection_id}/{layout.standard_file(month)}": month
        for month in months
    }
    listed_paths = listing.filter(col("path").isin(list(months_by_path))).select("path")
    completed_months = {months_by_path[row.path] for row in listed_paths.collect()}
    archive.write_empty_months(
        completed_months - archive.replace_months(scenes, completed_months)
    )
