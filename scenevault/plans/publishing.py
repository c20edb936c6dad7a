"""Plans for publishing snapshots, querying them and auditing their history."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.jobs import publish
from scenevault.layout import MONTH_KEY
from scenevault.model import TimeRange
from scenevault.operators import inventory
from scenevault.operators.frames import aggregate_by, with_columns
from scenevault.plans.parameters import SEARCH_RANGE
from scenevault.plans.stores import restore_archive
from scenevault.sources import iceberg
from scenevault.sources.tables import Tables


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and republish each collection, and summarize its latest snapshot by month."""
    archive = restore_archive(Tables(spark, data_dir))
    publish.publish_collections(archive)
    publish.publish_collections(archive)
    return publish.published_months(archive)


def portable_table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each collection as a static Iceberg table, and aggregate its manifest entries."""
    archive = restore_archive(Tables(spark, data_dir))
    publish.publish_collections(archive)
    return aggregate_by(
        with_columns(iceberg.listed_files(archive), table_format="'iceberg'"),
        [*MONTH_KEY, "table_format", "format_version", "metadata_path"],
        n_rows="sum(n_rows)",
        min_datetime="min(min_datetime)",
        max_datetime="max(max_datetime)",
    )


def snapshot_range_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshot rows in a time range, pruning files by their min/max bounds."""
    archive = restore_archive(Tables(spark, data_dir))
    collection_ids = [s.collection_id for s in publish.publish_collections(archive)]
    return publish.count_range(
        archive, collection_ids, TimeRange.parse(SEARCH_RANGE)
    ).select("collection_id", "n_rows", "n_months", "n_months_kept")


def archive_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each collection's data files from the object store listing."""
    tables = Tables(spark, data_dir)
    return inventory.file_inventory(
        tables.store_objects, tables.archive_scenes, tables.collections
    )


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that reference missing files, and stored files not in the latest snapshot."""
    tables = Tables(spark, data_dir)
    return inventory.audit_files(tables.table_snapshots, tables.store_objects)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each published snapshot changed the file list."""
    tables = Tables(spark, data_dir)
    return inventory.history(tables.table_snapshots, tables.archive_scenes)


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read exactly the rows visible in each collection's latest snapshot."""
    tables = Tables(spark, data_dir)
    return inventory.latest_snapshot_rows(
        tables.table_snapshots, tables.archive_scenes
    ).select(
        "snapshot_id", "collection_id", "file_path", "id", "datetime", "cloud_cover"
    )
