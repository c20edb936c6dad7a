"""Archive search plans: a single search over stored files, or all submitted searches as a batch."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.functions import boxes
from scenevault.jobs.publish import publish_collections
from scenevault.jobs.search import search_archive
from scenevault.layout import MONTH_KEY
from scenevault.model import TimeRange
from scenevault.operators import batch_search, search
from scenevault.plans.parameters import SEARCH_BOX, SEARCH_RANGE
from scenevault.plans.stores import restore_archive
from scenevault.session import scratch_folder, run_concurrently
from scenevault.sources.outputs import write_report
from scenevault.sources.tables import Tables

HIT_COLUMNS = [*MONTH_KEY, "id", "datetime", "cloud_cover", "bbox.*"]


def archive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every collection's month partitions by time range and bounding box."""
    archive = restore_archive(Tables(spark, data_dir))
    return search_archive(archive, SEARCH_RANGE, SEARCH_BOX.sides).select(*HIT_COLUMNS)


def snapshot_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search snapshots by time range and bounding box, as a reader without list permission."""
    archive = restore_archive(Tables(spark, data_dir))
    ids = [snapshot.collection_id for snapshot in publish_collections(archive)]
    hits = search_archive(archive, SEARCH_RANGE, SEARCH_BOX.sides, ids, published=True)
    return hits.select(*HIT_COLUMNS)


def search_asset_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the band and preview assets to download for a search."""
    scenes = Tables(spark, data_dir).archive_scenes
    return search.asset_list(
        search.search(scenes, TimeRange.parse(SEARCH_RANGE), SEARCH_BOX)
    )


def search_box_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted search's bounding box and return the first rule it violates."""
    requests = Tables(spark, data_dir).search_requests
    return requests.selectExpr(
        "search_id", f"{boxes.validate_search_bbox('bbox')} AS verdict"
    )


def search_file_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which archive files each search must read after pruning by time bounds."""
    searches, scenes = _load_searches_and_scenes(spark, data_dir)
    return search.prune_files(searches, search.file_bounds(scenes))


def batch_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each valid search and write a report of the rejected searches."""
    rejected = search.malformed(Tables(spark, data_dir).search_requests)
    counts, _ = run_concurrently(
        spark,
        lambda: batch_search.count_matches(*_load_searches_and_scenes(spark, data_dir)),
        lambda: write_report(rejected, scratch_folder(spark, "rejected-searches")),
    )
    return counts


def batch_search_clearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three scenes with the lowest cloud cover for each search."""
    return batch_search.least_cloudy_matches(
        *_load_searches_and_scenes(spark, data_dir)
    )


def batch_search_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each search's bounding box matches against the exact scene footprints."""
    return batch_search.count_footprint_matches(
        *_load_searches_and_scenes(spark, data_dir)
    )


def search_mosaic_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of scenes that covers each search's bounding box."""
    return batch_search.mosaic_cover(*_load_searches_and_scenes(spark, data_dir))


def _load_searches_and_scenes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return search.valid_searches(tables.search_requests), tables.archive_scenes
