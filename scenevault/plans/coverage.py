"""Plans for analyzing archive coverage by tile and location."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.operators import coverage
from scenevault.plans.parameters import COLLECTION_A, COLLECTION_B
from scenevault.sources.tables import Tables


def tile_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scene count, cloud cover and clearest scene per tile and month."""
    return coverage.monthly_tile_stats(Tables(spark, data_dir).archive_scenes)


def tile_revisit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tile's clear-scene revisit frequency and longest gap."""
    return coverage.revisit_gaps(Tables(spark, data_dir).archive_scenes)


def cross_collection_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each collection A scene to the collection B scene nearest in time on the same tile."""
    scenes_df = Tables(spark, data_dir).archive_scenes
    return coverage.nearest_in_time(scenes_df, COLLECTION_A, COLLECTION_B)


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each collection's coverage density on a global one-degree grid."""
    return coverage.degree_grid_coverage(Tables(spark, data_dir).archive_scenes)


def daily_coverage_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's footprints into connected coverage regions."""
    return coverage.daily_regions(Tables(spark, data_dir).archive_scenes)


def adaptive_spatial_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the globe into cells with bounded row counts to handle spatial skew."""
    return coverage.adaptive_cells(Tables(spark, data_dir).archive_scenes)
