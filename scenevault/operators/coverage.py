"""Archive coverage by tile and grid cell: density, revisit gaps, scene pairs and regions."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode

from scenevault.functions import boxes, curve, numbers, tiles, times
from scenevault.functions.sql import literal, lookup
from scenevault.operators.frames import (
    with_column_computed_once,
    aggregate_by,
    union_all,
    with_columns,
)

CLEAR_PERCENT = 20
GRID_COLUMNS = 360


def monthly_tile_stats(scenes: DataFrame) -> DataFrame:
    """Return scene and day counts, mean cloud cover and the clearest scene per tile and month."""
    deduplicated = (
        scenes.filter("datetime IS NOT NULL")
        .select("collection_id", "id", "datetime", "cloud_cover")
        .distinct()
    )
    enriched = with_columns(
        _with_tile(deduplicated),
        month_start=times.month_start("datetime"),
        cloud=numbers.known_cloud(),
    )
    return aggregate_by(
        enriched,
        ["collection_id", "tile", "month_start"],
        n_scenes="count(*)",
        n_days="bigint(bit_count(bit_or(shiftleft(1L, day(datetime)))))",
        mean_cloud="avg(cloud)",
        clearest_id="min(IF(cloud IS NULL, NULL, struct(cloud, datetime, id))).id",
    )


def revisit_gaps(
    scenes: DataFrame, max_cloud_cover: float = CLEAR_PERCENT
) -> DataFrame:
    """Summarise the gaps between consecutive clear days for each tile.

    Rows are deduplicated by tile and day first, so the number of days bounds each window partition.
    """
    clear_day_expr = (
        f"IF(cloud_cover BETWEEN 0 AND {max_cloud_cover}, date(datetime), NULL)"
    )
    days = _with_tile(scenes).selectExpr("tile", f"{clear_day_expr} AS day").distinct()
    gap_expr = "datediff(lead(day) OVER (PARTITION BY tile ORDER BY day), day)"
    return aggregate_by(
        with_columns(days, gap=gap_expr),
        ["tile"],
        n_clear_days="count(day)",
        mean_gap_days="avg(gap)",
        max_gap_days="max(gap)",
        max_gap_start="min(IF(gap IS NULL, NULL, struct(-gap, day))).day",
    )


def nearest_in_time(
    scenes: DataFrame, collection_id: str, other_collection_id: str, max_hours: int = 24
) -> DataFrame:
    """Match each scene to the other collection's nearest scene in time on the same tile.

    This as-of join avoids generating pairs by unioning both sides and finding neighbours with
    window functions. Time is bucketed by `max_hours` to spread skewed tiles across tasks. Each
    bucket needs only the last candidate of the previous bucket and the first of the next.
    """
    tolerance_us = max_hours * times.MICROS_PER_HOUR
    bucketed = with_columns(
        _with_tile(scenes.filter("datetime IS NOT NULL")),
        micros="unix_micros(datetime)",
        stretch=numbers.floor_div("unix_micros(datetime)", tolerance_us),
    )
    left_scenes = bucketed.filter(f"collection_id = {literal(collection_id)}")
    left_scenes = left_scenes.select("tile", "stretch", "micros", "id").distinct()
    right_scenes = bucketed.filter(f"collection_id = {literal(other_collection_id)}")
    candidates = aggregate_by(
        right_scenes, ["tile", "stretch", "micros"], match_id="min(id)"
    )
    boundary_rows = aggregate_by(
        candidates,
        ["tile", "stretch"],
        ends="""array(min(struct(micros, match_id, stretch - 1 AS stretch)),
                      max(struct(micros, match_id, stretch + 1 AS stretch)))""",
    ).selectExpr("tile", "inline(ends)")

    candidate_expr = "IF(match_id IS NULL, NULL, struct(match_id, micros))"
    prev_expr, next_expr = (f"""last({candidate_expr}, true) OVER (
            PARTITION BY tile, stretch ORDER BY micros {direction}, match_id NULLS LAST
            ROWS UNBOUNDED PRECEDING)""" for direction in ("ASC", "DESC"))
    nearest_expr = f"""CASE
        WHEN micros - earlier.micros <= least({tolerance_us}, later.micros - micros) THEN earlier
        WHEN later.micros - micros <= {tolerance_us} THEN later END"""
    return (
        with_columns(
            union_all([left_scenes, candidates, boundary_rows]),
            earlier=prev_expr,
            later=next_expr,
        )
        .filter("id IS NOT NULL")
        .selectExpr("id", "micros", "tile", f"{nearest_expr} AS nearest")
        .selectExpr(
            "id",
            "timestamp_micros(micros) AS datetime",
            "tile",
            "nearest.match_id",
            "nearest.micros - micros AS offset_us",
        )
    )


def degree_grid_coverage(scenes: DataFrame) -> DataFrame:
    """Count the distinct scenes and days that cover each one-degree cell."""
    return aggregate_by(
        _explode_degree_cells(scenes.filter("id IS NOT NULL")),
        ["collection_id", "cell_x", "cell_y"],
        n_scenes="count(DISTINCT id)",
        n_days="count(DISTINCT date(datetime))",
        last_datetime="max(datetime)",
    )


def daily_regions(scenes: DataFrame) -> DataFrame:
    """Label the connected components of covered one-degree cells per collection and day.

    Deduplication, applied map-side first, reduces any number of scenes to at most the globe's
    64,800 cells per day. Each day is therefore labelled in one pass, even for long swaths.
    """

    @arrow_udf("array<array<int>>")
    def split_regions(daily_cells: pa.Array) -> pa.Array:
        regions = [connected_regions(cells) for cells in daily_cells.to_pylist()]
        return pa.array(regions, pa.list_(pa.list_(pa.int32())))

    covered_cells = _explode_degree_cells(
        scenes.filter("datetime IS NOT NULL")
    ).selectExpr(
        "collection_id",
        "date(datetime) AS day",
        f"(cell_y + 90) * {GRID_COLUMNS} + cell_x + 180 AS cell",
    )
    keys = ["collection_id", "day"]
    return (
        aggregate_by(covered_cells.distinct(), keys, cells="collect_list(cell)")
        .select(*keys, explode(split_regions("cells")).alias("region"))
        .selectExpr(
            *keys, "array_min(region) AS region_id", "size(region) AS n", "region"
        )
        .selectExpr(*keys, "region_id", "n", "explode(region) AS cell")
        .selectExpr(
            *keys,
            f"cell % {GRID_COLUMNS} - 180 AS cell_x",
            f"int(cell div {GRID_COLUMNS}) - 90 AS cell_y",
            "region_id",
            "bigint(n) AS region_cells",
        )
    )


def connected_regions(cells: list[int]) -> list[list[int]]:
    """Group cell IDs into 8-connected components, wrapping across the antimeridian."""
    unvisited, regions = set(cells), []
    while unvisited:
        region = [unvisited.pop()]
        for cell in region:
            row, column = divmod(cell, GRID_COLUMNS)
            neighbours = unvisited.intersection(
                (row + dy) * GRID_COLUMNS + (column + dx) % GRID_COLUMNS
                for dy in (-1, 0, 1)
                for dx in (-1, 0, 1)
            )
            unvisited -= neighbours
            region.extend(neighbours)
        regions.append(region)
    return regions


def adaptive_cells(scenes: DataFrame, n_shares: int = 64) -> DataFrame:
    """Return quadtree leaves, splitting cells with more than 1 / `n_shares` of a collection's rows.

    Counts for all depths are rolled up at once from the finest cells. A cell is a leaf if its
    parent exceeds the threshold and it is either within the threshold or at maximum depth.
    """
    corners = scenes.filter(boxes.is_valid_bbox()).selectExpr(
        "collection_id",
        f"{curve.grid_x('bbox.xmin')} AS x",
        f"{curve.grid_y('bbox.ymin')} AS y",
    )
    base_counts = aggregate_by(
        corners, ["collection_id", "x", "y"], n="count(*)"
    ).checkpoint()
    ancestors = with_columns(
        with_columns(base_counts, depth=f"explode(sequence(1, {curve.ORDER}))"),
        cell_x=f"shiftright(x, {curve.ORDER} - depth)",
        cell_y=f"shiftright(y, {curve.ORDER} - depth)",
    )
    keys = ["collection_id", "depth", "cell_x", "cell_y"]
    sibling_window = "PARTITION BY collection_id, depth, cell_x div 2, cell_y div 2"
    cells = with_columns(
        aggregate_by(ancestors, keys, n_rows="sum(n)"),
        n_parent=f"sum(n_rows) OVER ({sibling_window})",
    )
    totals = dict(aggregate_by(base_counts, ["collection_id"], n="sum(n)").collect())
    return (
        with_columns(cells, n_all=lookup("collection_id", totals, "bigint"))
        .filter(f"n_parent * {n_shares} > n_all")
        .filter(f"n_rows * {n_shares} <= n_all OR depth = {curve.ORDER}")
        .select(*keys, "n_rows")
    )


def _with_tile(scenes: DataFrame) -> DataFrame:
    return with_column_computed_once(
        scenes, "tile", tiles.extract_tile_id("id")
    ).filter("tile IS NOT NULL")


def _explode_degree_cells(scenes: DataFrame) -> DataFrame:
    valid_scenes = scenes.filter(boxes.is_valid_bbox())
    with_cell_x = with_columns(
        valid_scenes, cell_x=f"explode({boxes.degree_columns()})"
    )
    return with_columns(with_cell_x, cell_y=f"explode({boxes.degree_rows()})")
