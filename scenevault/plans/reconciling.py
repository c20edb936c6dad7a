"""Plans for reconciling the archive with the catalog."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.operators import reconcile
from scenevault.operators.frames import ensure_parallelism
from scenevault.plans.parameters import COLLECTION_A, COLLECTION_B, LAST_DAY
from scenevault.sources.tables import Tables


def catalog_month_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog granules that overlap each month, per collection."""
    hits_df = _catalog_hits(Tables(spark, data_dir))
    return hits_df.select("collection_id", "month_start", "hits", "carried_in")


def archive_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly archive row counts into one column per collection, plus a total."""
    pivot_cols = {"n_a": COLLECTION_A, "n_b": COLLECTION_B}
    return reconcile.month_pivot(Tables(spark, data_dir).archive_scenes, pivot_cols)


def reconcile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly catalog and archive counts side by side."""
    tables = Tables(spark, data_dir)
    prefixes = {"a": COLLECTION_A, "b": COLLECTION_B}
    collections = [
        c for c in tables.collections if c.collection_id in prefixes.values()
    ]
    hits_df = reconcile.catalog_hits(tables.granules, collections, LAST_DAY)
    return reconcile.reconciliation_report(hits_df, tables.archive_scenes, prefixes)


def reconcile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation as long-format monthly time series for charting."""
    tables = Tables(spark, data_dir)
    return reconcile.reconciliation_series(
        _catalog_hits(tables), tables.archive_scenes, tables.collections
    )


def archive_completeness_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the archive contains at least 99% of each month's catalog granules."""
    tables = Tables(spark, data_dir)
    return reconcile.completeness_ratio(_catalog_hits(tables), tables.archive_scenes)


def top_gap_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 months with the largest difference between catalog and archive counts."""
    tables = Tables(spark, data_dir)
    return reconcile.top_gaps(_catalog_hits(tables), tables.archive_scenes)


def missing_granule_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the granules missing from the archive, and the pipeline stage that dropped each."""
    tables = Tables(spark, data_dir)
    documents_df = ensure_parallelism(tables.item_documents, "url")
    return reconcile.find_missing_granules(
        tables.granules,
        tables.archive_scenes,
        tables.cached_links,
        documents_df,
        tables.collections,
    )


def orphan_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived scenes that are no longer in the catalog."""
    tables = Tables(spark, data_dir)
    return reconcile.find_orphaned_scenes(
        tables.granules, tables.archive_scenes, tables.collections
    )


def catalog_archive_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived scenes whose cloud cover or timestamp no longer matches the catalog."""
    tables = Tables(spark, data_dir)
    return reconcile.find_metadata_drift(
        tables.granules, tables.archive_scenes, tables.collections
    )


def _catalog_hits(tables: Tables) -> DataFrame:
    return reconcile.catalog_hits(tables.granules, tables.collections, LAST_DAY)
