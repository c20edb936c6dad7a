"""Join searches to scenes in space and time without materialising every matching pair.

Searches and scenes cluster in the same locations, so the number of pairs grows quadratically.
Scenes are therefore pre-aggregated into a tree whose nodes each belong to one collection: coarse
grid cells over a multi-day period, fine cells within these, and blocks of scenes with the same
day and nearly the same bounding box. The grid and the date range bound the number of cells,
regardless of the number of scenes.

1. Large searches are equi-joined to coarse cells, and small searches to fine cells.
2. A search that fully matches a node uses the node's precomputed aggregates.
3. Only partially matched nodes are expanded, down to row-level checks at the leaves. If few cells
   match partially, the blocks and rows of all other cells are pruned before these joins shuffle.

The result is exact.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from scenevault.functions import boxes, times
from scenevault.functions.sql import literal, named_struct, ascending_sequence
from scenevault.operators.frames import (
    ensure_parallelism,
    aggregate_by,
    union_all,
    with_columns,
)
from scenevault.operators.joins import counted_join, sliced_join

COARSE_CELL, FINE_CELL, BLOCK = range(3)
BLOCK_STEPS_PER_DEGREE = 4
PERIOD_BITS = 3
MAX_BROADCAST_CELLS = 100_000

# Cell sizes in degrees. A search and a scene are joined on the coarser of their two grids.
GRIDS = (4, 36, 360)
SEARCH_GRIDS = GRIDS[:2]
MAX_FINE_SEARCH_DEGREES = 16

# Padding added to a scene's extent to allow for floating-point rounding.
REACH_MARGIN_DEGREES = 1e-6

WRAPS = "bbox.xmin > bbox.xmax"
WIDTH = f"bbox.xmax - bbox.xmin + IF({WRAPS}, 360, 0)"
HEIGHT = "bbox.ymax - bbox.ymin"


class Matches(NamedTuple):
    """Searches paired with fully matched nodes and with the remaining matching rows."""

    nodes: DataFrame
    rows: DataFrame


def filter_searchable(scenes: DataFrame) -> DataFrame:
    return scenes.filter(f"datetime IS NOT NULL AND {boxes.is_valid_bbox()}")


def with_nodes(scenes: DataFrame, alike: str = "X''") -> DataFrame:
    """Add `nodes`, one per level, to searchable rows. `alike` is an extra block grouping key."""
    bbox_key = "0L"
    for field in ("xmin", "ymin", "xmax", "ymax"):
        bucket = f"floor((bbox.{field} + 180) * {BLOCK_STEPS_PER_DEGREE})"
        bbox_key = f"({bbox_key} * {361 * BLOCK_STEPS_PER_DEGREE} + {bucket})"

    def build_node(
        search_grid: int, bbox_key: str = "-1L", day: str = "0", group_key: str = "X''"
    ) -> str:
        cell_size = f"greatest(grid, {search_grid})"
        column = f"pmod(floor((bbox.xmin + 180) / {cell_size}), 360 div {cell_size})"
        row = f"floor((bbox.ymin + 90) / {cell_size})"
        cell = _cell_join_key("grid", str(search_grid), column, row, "period")
        key_fields = {"cell": cell, "shape": bbox_key, "day": day, "alike": group_key}
        return named_struct(
            key_fields | {"collection_id": "collection_id", "wraps": WRAPS}
        )

    fine, coarse = SEARCH_GRIDS
    day = times.epoch_day("datetime")
    grid_cases = " ".join(
        f"WHEN greatest({WIDTH}, {HEIGHT}) <= {g} THEN {g}" for g in GRIDS[:-1]
    )
    gridded = with_columns(
        scenes,
        grid=f"CASE {grid_cases} ELSE {GRIDS[-1]} END",
        period=f"shiftright({day}, {PERIOD_BITS})",
    )
    nodes = f"array({build_node(coarse)}, {build_node(fine)}, {build_node(fine, bbox_key, day, alike)})"
    return with_columns(gridded.checkpoint(), nodes=nodes)


def explode_nodes(members: DataFrame) -> DataFrame:
    """Explode each row into its three nodes, adding `level`, `node` and `parent`."""
    exploded = members.selectExpr("*", "posexplode(nodes) AS (level, node)")
    return with_columns(exploded, parent="get(nodes, level - 1)").drop("nodes")


def summarise_nodes(members: DataFrame, **aggregates: str) -> DataFrame:
    """Compute each node's bounds and the given aggregates over its rows.

    A search disjoint from `hull` intersects no rows; one that intersects `core` intersects all.
    """
    return aggregate_by(
        explode_nodes(ensure_parallelism(members, "grid", "period")),
        ["node", "parent", "level", "grid", "period"],
        n_members="count(*)",
        first_datetime="min(datetime)",
        last_datetime="max(datetime)",
        width=f"max({WIDTH})",
        height=f"max({HEIGHT})",
        hull=bounds_agg_expr("bbox", "min", "max"),
        core=bounds_agg_expr("bbox", "max", "min"),
        **aggregates,
    )


def bounds_agg_expr(box: str, lower_agg: str, upper_agg: str) -> str:
    """Aggregate bounding boxes, using `lower_agg` for west/south and `upper_agg` for east/north."""
    field_aggs = {
        "xmin": lower_agg,
        "ymin": lower_agg,
        "xmax": upper_agg,
        "ymax": upper_agg,
    }
    return named_struct(
        {field: f"{agg}({box}.{field})" for field, agg in field_aggs.items()}
    )


def match(
    searches: DataFrame,
    members: DataFrame,
    nodes: DataFrame,
    node_predicate: str = "true",
) -> Matches:
    """Join searches to nodes and rows so that each matching row is covered exactly once.

    `node_predicate` is an extra condition that a node must satisfy to count as a full match.
    """
    nodes = nodes.checkpoint()
    layer_stats = aggregate_by(
        nodes,
        ["level", "grid"],
        first="min(period)",
        last="max(period)",
        width="max(width)",
        height="max(height)",
        n_nodes="count(*)",
        n_members="max(n_members)",
    ).collect()

    def get_max_members(level: int) -> int:
        return max(
            (layer.n_members for layer in layer_stats if layer.level == level),
            default=0,
        )

    may_match = f"""first_datetime <= end AND last_datetime >= start
                    AND {boxes.bbox_intersects("hull", wraps="node.wraps")}
                    AND coalesce(wanted_collection = node.collection_id, true)"""
    is_full_match = f"""first_datetime >= start AND last_datetime <= end
                  AND {boxes.bbox_intersects("core", wraps="node.wraps")} AND ({node_predicate})"""

    def get_partial_matches(pairs: DataFrame) -> DataFrame:
        partial_matches = pairs.filter(
            f"({may_match}) AND ({is_full_match}) IS NOT TRUE"
        )
        return partial_matches.selectExpr(
            *(f"`{name}`" for name in searches.columns), "node AS parent"
        )

    cells = nodes.filter(f"level != {BLOCK}")
    n_cells = sum(layer.n_nodes for layer in layer_stats if layer.level != BLOCK)
    join_cells = partial(counted_join, n_rows=n_cells, max_rows=MAX_BROADCAST_CELLS)
    keyed_cells = with_columns(cells, cell="node.cell")
    initial_pairs = join_cells(
        _explode_probe_cells(searches, layer_stats), keyed_cells, keys=["cell"]
    )
    fine_pairs = join_cells(
        get_partial_matches(initial_pairs.filter(f"level = {COARSE_CELL}")),
        cells,
        keys=["parent"],
    )
    cell_pairs = union_all([initial_pairs.drop("cell"), fine_pairs])
    partial_pairs = get_partial_matches(
        cell_pairs.filter(f"level = {FINE_CELL}")
    ).checkpoint()

    blocks = nodes.filter(f"level = {BLOCK}")
    rows = with_columns(members, parent=f"nodes[{FINE_CELL}]")
    partial_cells = partial_pairs.select("parent").distinct()
    if n_cells <= MAX_BROADCAST_CELLS or partial_cells.count() <= MAX_BROADCAST_CELLS:
        blocks = blocks.join(broadcast(partial_cells), "parent", "left_semi")
        rows = rows.join(broadcast(partial_cells), "parent", "left_semi")
    block_pairs = sliced_join(
        blocks, partial_pairs, "parent", get_max_members(FINE_CELL)
    )
    rows = with_columns(rows, parent=f"nodes[{BLOCK}]").drop("nodes")
    return Matches(
        union_all([cell_pairs, block_pairs]).filter(
            f"({may_match}) AND {is_full_match}"
        ),
        sliced_join(
            rows, get_partial_matches(block_pairs), "parent", get_max_members(BLOCK)
        ).filter(
            f"datetime >= start AND datetime <= end AND {boxes.bbox_intersects('bbox')}"
        ),
    )


def _cell_join_key(
    scene_grid: str, search_grid: str, column: str, row: str, period: str
) -> str:
    """Pack the grid sizes, cell coordinates and time period into one join key."""
    layer = f"(bigint({period}) * 512 + {scene_grid}) * 512 + {search_grid}"
    return f"(({layer}) * 128 + {column}) * 128 + {row}"


def _explode_probe_cells(searches: DataFrame, layer_stats: Sequence[Row]) -> DataFrame:
    """Explode each search into all cells that may contain a matching scene's south-west corner."""
    fine, coarse = SEARCH_GRIDS
    is_small = f"greatest(east - west, north - south) <= {MAX_FINE_SEARCH_DEGREES}"
    start, end = (
        f"shiftright({times.epoch_day(bound)}, {PERIOD_BITS})"
        for bound in ("start", "end")
    )
    cells = ["CAST(array() AS array<bigint>)"]
    for layer in sorted(layer for layer in layer_stats if layer.level == COARSE_CELL):
        cell_size = f"greatest({layer.grid}, search_grid)"
        west = f"west - {literal(layer.width + REACH_MARGIN_DEGREES)}"
        south = f"south - {literal(layer.height + REACH_MARGIN_DEGREES)}"
        columns = f"""array_distinct(transform(
            sequence(floor(({west} + 180) / {cell_size}), floor((east + 180) / {cell_size})),
            x -> pmod(x, 360 div {cell_size})))"""
        rows = f"""sequence(greatest(0, floor(({south} + 90) / {cell_size})),
                            floor((north + 90) / {cell_size}))"""
        periods = ascending_sequence(
            f"greatest({start}, {layer.first})", f"least({end}, {layer.last})"
        )
        cell = _cell_join_key(str(layer.grid), "search_grid", "x", "y", "period")
        cells.append(
            f"""flatten(transform({columns}, x -> flatten(transform({rows}, y ->
                transform(coalesce({periods}, array()), period -> {cell})))))"""
        )
    gridded = with_columns(searches, search_grid=f"IF({is_small}, {fine}, {coarse})")
    return with_columns(gridded, cell=f"explode(concat({', '.join(cells)}))").drop(
        "search_grid"
    )
