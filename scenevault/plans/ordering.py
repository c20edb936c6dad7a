"""Plans for indexing tiles on the Hilbert curve and sorting links spatially."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.operators import spatial_order
from scenevault.operators.frames import ensure_parallelism
from scenevault.operators.links import filter_to_link_folders
from scenevault.sources.tables import Tables


def tile_corner_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the southwest corner of every tile referenced by the cached links."""
    return _load_tiles(spark, data_dir).selectExpr(
        "tile", "n_rows AS n_links", "valid", "lon", "lat"
    )


def tile_curve_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tile's grid cell and Hilbert curve index."""
    return _load_tiles(spark, data_dir).select("tile", "x", "y", "curve_index")


def link_curve_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each month's links in stable spatial order and split them into fetch batches."""
    links_df = filter_to_link_folders(
        ensure_parallelism(Tables(spark, data_dir).cached_links, "link_id")
    )
    month_cols = ("collection_id", "file_year AS year", "file_month AS month")
    return spatial_order.order_links(links_df).selectExpr(
        "link_id", *month_cols, "curve_index", "pos", "batch_no"
    )


def approx_curve_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the curve indexes that split each collection's links into 16 similarly sized files."""
    return spatial_order.curve_splits(
        filter_to_link_folders(Tables(spark, data_dir).cached_links)
    )


def _load_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    links_df = Tables(spark, data_dir).cached_links
    return spatial_order.locate_tiles(spatial_order.count_tiles(links_df, "url"))
