"""Plans for validating, profiling and rewriting the archive."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.jobs import maintain
from scenevault.jobs.export import export_months
from scenevault.layout import MONTH_KEY
from scenevault.operators import quality
from scenevault.plans.stores import new_archive, restore_archive
from scenevault.session import scratch_folder
from scenevault.sources import geoparquet
from scenevault.sources.outputs import write_report
from scenevault.sources.tables import Tables


def archive_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive in Hilbert order, and return the stored row order for verification."""
    reclustered_df = maintain.recluster(
        Tables(spark, data_dir).archive_scenes, new_archive(spark)
    )
    return reclustered_df.select(*MONTH_KEY, "pos", "id", "datetime", "curve_index")


def archive_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, rewriting it with one row per scene."""
    deduped_df = maintain.dedupe(
        Tables(spark, data_dir).archive_scenes, new_archive(spark)
    )
    file_cols = ("file_year", "file_month", "file_path")
    return deduped_df.select(
        "collection_id", "id", *file_cols, "datetime", "n_copies", "n_months"
    )


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly linked and revised documents into the archive without rebuilding it."""
    tables = Tables(spark, data_dir)
    merged_df = maintain.upsert(
        restore_archive(tables), tables.cached_links, tables.item_documents
    )
    return merged_df.select(*MONTH_KEY, "id", "datetime", "cloud_cover", "action")


def archive_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of rows that would cause incorrect search results, and count them per file."""
    scenes_df = Tables(spark, data_dir).archive_scenes
    write_report(quality.failing_rows(scenes_df), scratch_folder(spark, "failing-rows"))
    return quality.failures_per_file(scenes_df)


def archive_geo_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive and write each month's geometry types and extent."""
    scenes_df = Tables(spark, data_dir).archive_scenes
    return geoparquet.write_month_metadata(scenes_df, scratch_folder(spark, "store"))


def geoparquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as GeoParquet files in Hilbert order, and return per-file metadata."""
    ordered_df = maintain.with_curve_position(
        Tables(spark, data_dir).archive_scenes.drop("file_path")
    )
    files_df = export_months(ordered_df, new_archive(spark))
    return files_df.drop("size", "min_micros", "max_micros")


def archive_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of each collection, ordered by ID."""
    preview_df = quality.preview(Tables(spark, data_dir).archive_scenes)
    return preview_df.select("collection_id", "pos", "id", "file_path", "datetime")


def approx_distinct_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct scene and tile counts per month, per collection and overall."""
    return quality.estimate_distinct_counts(Tables(spark, data_dir).archive_scenes)
