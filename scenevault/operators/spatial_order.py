"""Order the archive spatially by the Hilbert curve index of each tile's corner point."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from scenevault.functions import curve, tiles
from scenevault.layout import MONTH_KEY
from scenevault.operators.frames import (
    with_column_computed_once,
    aggregate_by,
    with_columns,
)
from scenevault.operators.ordering import with_position

FETCH_BATCH_SIZE = 1000


def count_tiles(df: DataFrame, source_column: str) -> DataFrame:
    """Count rows per `tile` extracted from `source_column`, excluding rows without a tile ID."""
    tile_ids = df.selectExpr(f"{tiles.extract_tile_id(source_column)} AS tile")
    return aggregate_by(tile_ids, ["tile"], n_rows="count(tile)").filter("n_rows > 0")


def locate_tiles(df: DataFrame) -> DataFrame:
    """Add a validity flag, corner coordinates, grid cell and Hilbert index for each `tile`."""
    cells = with_column_computed_once(df, "corner", tiles.corner("tile")).selectExpr(
        *df.columns,
        "corner IS NOT NULL AS valid",
        "corner.lon",
        "corner.lat",
        f"{curve.grid_x('corner.lon')} AS x",
        f"{curve.grid_y('corner.lat')} AS y",
    )
    return with_columns(
        cells,
        curve_index=f"IF(valid, {curve.hilbert_index('x', 'y')}, {curve.NULL_CURVE_INDEX})",
    )


def with_curve_index(df: DataFrame, source_column: str) -> DataFrame:
    """Add the `curve_index` of the tile extracted from `source_column`.

    The inverse projection runs once per tile, not per row. The grid has 192,000 valid tiles,
    which bounds the broadcast size regardless of the input size.
    """
    tiled = with_columns(
        df.drop("curve_index"), _tile=tiles.extract_tile_id(source_column)
    )
    tile_lookup = locate_tiles(tiled.selectExpr("_tile AS tile").distinct()).filter(
        "valid"
    )
    indexed = tiled.join(
        broadcast(tile_lookup.selectExpr("tile AS _tile", "curve_index")),
        "_tile",
        "left",
    )
    return indexed.fillna({"curve_index": curve.NULL_CURVE_INDEX}).drop("_tile")


def order_links(links: DataFrame, batch_size: int = FETCH_BATCH_SIZE) -> DataFrame:
    """Number each month's links by Hilbert index, then listing order, and assign fetch batches."""
    indexed = with_curve_index(links, "url").drop("url")
    ordered = with_position(indexed, MONTH_KEY, ["curve_index", "path", "link_id"])
    return with_columns(ordered, batch_no=f"(pos - 1) div {batch_size} + 1")


def curve_splits(links: DataFrame, n_files: int = 16) -> DataFrame:
    """Find the Hilbert indexes that split each collection's links into files of similar size.

    Pre-aggregating by tile bounds the row count by the number of tiles in the grid, so exact
    quantiles cost less than an approximate quantile sketch over the links.
    """
    tiled = links.selectExpr("collection_id", f"{tiles.extract_tile_id('url')} AS tile")
    tile_counts = locate_tiles(
        aggregate_by(tiled, ["collection_id", "tile"], n="count(*)")
    )
    cumulative_counts = with_columns(
        tile_counts,
        n_links="sum(n) OVER (PARTITION BY collection_id)",
        reached="sum(n) OVER (PARTITION BY collection_id ORDER BY curve_index, tile)",
    )
    is_split_point = f"k * n_links > (reached - n) * {n_files} AND k * n_links <= reached * {n_files}"
    return cumulative_counts.selectExpr(
        "collection_id",
        f"explode(filter(sequence(1, {n_files}), k -> k < {n_files} AND {is_split_point})) AS split_no",
        "n_links",
        "curve_index AS split_index",
    )
