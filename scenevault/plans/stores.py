"""Factories for the scratch stores used by plans that write data."""

from pyspark.sql import SparkSession

from scenevault.jobs.workflows import Workflow
from scenevault.session import scratch_folder
from scenevault.sources.archive import Archive
from scenevault.sources.catalog import CatalogTable
from scenevault.sources.documents import DocumentTable
from scenevault.sources.link_files import LinkCache
from scenevault.sources.tables import Tables


def new_cache(spark: SparkSession) -> LinkCache:
    return LinkCache(spark, scratch_folder(spark, "store"))


def new_archive(spark: SparkSession) -> Archive:
    return Archive(spark, scratch_folder(spark, "store"))


def restore_archive(tables: Tables) -> Archive:
    """Write the landed archive rows to a new archive, partitioned by month."""
    archive = new_archive(tables.spark)
    archive.replace_months(tables.archive_scenes)
    return archive


def new_workflow(tables: Tables) -> Workflow:
    """Create a workflow over the landed catalogue and documents, backed by an empty store."""
    archive = new_archive(tables.spark)
    return Workflow(
        CatalogTable(tables.granules),
        DocumentTable(tables.item_documents),
        LinkCache(tables.spark, archive.root),
        archive,
    )
