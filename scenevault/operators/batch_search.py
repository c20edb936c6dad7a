"""Batch evaluation of submitted searches. `searches` comes from `search.valid_searches`."""

from pyspark.sql import DataFrame

from scenevault.functions import boxes, wkb
from scenevault.functions.sql import let, literal
from scenevault.operators.frames import aggregate_by, with_columns
from scenevault.operators.joins import lookup_join
from scenevault.operators.search_join import (
    BLOCK,
    bounds_agg_expr,
    explode_nodes,
    match,
    filter_searchable,
    summarise_nodes,
    with_nodes,
)

PLACEMENT_COLUMNS = ["collection_id", "datetime", "bbox"]
PLACEMENT_STRUCT = f"struct({', '.join(PLACEMENT_COLUMNS)})"
IS_RANKABLE = "id IS NOT NULL AND cloud_cover BETWEEN 0 AND 100"

# Number of sample points along each side of the search box, used to measure mosaic coverage.
POINTS_PER_SIDE = 4


def count_matches(searches: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return the row count, distinct scene count and time range of each search's matches."""
    counts = aggregate_by(
        partial_counts(searches, scenes),
        ["search_id"],
        n_rows="sum(n_rows)",
        n_scenes="sum(n_ids) + count(DISTINCT uncounted_id)",
        first_datetime="min(first_datetime)",
        last_datetime="max(last_datetime)",
    )
    return _fill_unmatched_searches(searches, counts)


def partial_counts(searches: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return partial aggregates for `count_matches`, one per search and matching node or row.

    An ID stored with several timestamps or locations is counted at the first, its `anchor`. A
    node's aggregate is used only if the search also matches the anchors of its rows. A row whose
    anchor does not match emits its ID for a separate distinct count.
    """
    placements = aggregate_by(
        filter_searchable(scenes), ["id", *PLACEMENT_COLUMNS], n_rows="count(*)"
    )
    members = with_nodes(
        with_columns(
            _flag_duplicate_ids(placements),
            anchor=f"IF(anchor = {PLACEMENT_STRUCT}, NULL, anchor)",
            n_ids=f"IF(id IS NULL OR anchor != {PLACEMENT_STRUCT}, 0L, 1L)",
        ).drop("id")
    )
    nodes = summarise_nodes(
        members,
        n_rows="sum(n_rows)",
        n_ids="sum(n_ids)",
        first_anchor="min(anchor.datetime)",
        last_anchor="max(anchor.datetime)",
        anchor_core=bounds_agg_expr("anchor.bbox", "max", "min"),
        anchored_abroad="any(anchor.collection_id != collection_id)",
    )
    all_anchors_match = f"""first_anchor IS NULL OR first_anchor >= start AND last_anchor <= end
                        AND {boxes.bbox_intersects("anchor_core", wraps="false")}
                        AND (wanted_collection IS NULL OR NOT anchored_abroad)"""
    row_anchor_matches = f"""anchor.datetime >= start AND anchor.datetime <= end
                         AND {boxes.bbox_intersects("anchor.bbox")}
                         AND coalesce(wanted_collection = anchor.collection_id, true)"""
    matches = match(searches, members, nodes, all_anchors_match)
    count_columns = ("search_id", "n_rows", "n_ids")
    return matches.nodes.selectExpr(
        *count_columns,
        "first_datetime",
        "last_datetime",
        "string(NULL) AS uncounted_id",
    ).union(
        matches.rows.selectExpr(
            *count_columns,
            "datetime",
            "datetime",
            f"IF(NOT ({row_anchor_matches}), shared_id, NULL)",
        )
    )


def least_cloudy_matches(
    searches: DataFrame, scenes: DataFrame, n_scenes: int = 3
) -> DataFrame:
    """Return the `n_scenes` least cloudy scenes per search, breaking ties by newest first."""
    rank_expr = "struct(cloud_cover, -unix_micros(datetime) AS age, id) AS rank"
    ranked = (
        filter_searchable(scenes)
        .filter(IS_RANKABLE)
        .selectExpr("id", *PLACEMENT_COLUMNS, rank_expr)
        .distinct()
    )
    members = with_nodes(_flag_duplicate_ids(ranked).drop("anchor"))
    best_ranks = aggregate_by(
        explode_nodes(members), ["node", "id", "shared_id"], rank="min(rank)"
    )
    top_per_node = aggregate_by(
        _top_n_per_key(best_ranks, ["node"], n_scenes),
        ["node"],
        leaders="collect_list(struct(shared_id, rank))",
    )
    matches = match(
        searches,
        members,
        summarise_nodes(members).join(top_per_node.hint("merge"), "node"),
    )
    candidates = matches.nodes.selectExpr("search_id", "inline(leaders)").union(
        matches.rows.select("search_id", "shared_id", "rank")
    )
    # Rank each duplicate ID separately first, so its rows cannot push other scenes out of the top N.
    top_candidates = _top_n_per_key(candidates, ["search_id", "shared_id"], n_scenes)
    deduplicated = aggregate_by(
        with_columns(top_candidates, id="rank.id"),
        ["search_id", "id"],
        rank="min(rank)",
    )
    return _top_n_per_key(deduplicated, ["search_id"], n_scenes).selectExpr(
        "search_id",
        "pos",
        "id",
        "timestamp_micros(-rank.age) AS datetime",
        "rank.cloud_cover",
    )


def count_footprint_matches(searches: DataFrame, scenes: DataFrame) -> DataFrame:
    """Count each search's bounding box matches and exact footprint intersections.

    Footprints are decoded before the join. A search box that contains a vertex of every footprint
    in a node intersects them all, so exact tests are needed only near its boundary. There, scenes
    with the same day and footprint share a single test.
    """
    placements = aggregate_by(
        filter_searchable(scenes), [*PLACEMENT_COLUMNS, "geometry"], n_rows="count(*)"
    )
    decoded = with_columns(
        placements.withColumn("outline", wkb.to_outline("geometry")),
        geometry="unhex(sha2(geometry, 256))",
        corner="get(flatten(outline), 0)",
    )
    members = with_nodes(decoded, alike="geometry")
    nodes = summarise_nodes(
        members,
        n_rows="sum(n_rows)",
        n_outlined="sum(IF(corner IS NULL, 0, n_rows))",
        corners="array(min(corner.x1), min(corner.y1), max(corner.x1), max(corner.y1))",
        outline=f"first(IF(level = {BLOCK}, outline, NULL))",
    )
    contains_corners = """n_outlined = 0 OR corners[0] >= west AND corners[1] >= south
                       AND corners[2] <= east AND corners[3] <= north"""
    matches = match(searches, members, nodes, f"level = {BLOCK} OR {contains_corners}")
    n_intersecting = f"IF({boxes.outline_intersects_bbox('outline')}, n_rows, 0)"
    match_counts = matches.nodes.selectExpr(
        "search_id",
        "n_rows",
        f"IF({contains_corners}, n_outlined, {n_intersecting}) AS n_meeting",
    ).union(matches.rows.selectExpr("search_id", "n_rows", n_intersecting))
    counts = aggregate_by(
        match_counts, ["search_id"], n_box="sum(n_rows)", n_footprint="sum(n_meeting)"
    )
    return _fill_unmatched_searches(searches, counts)


def mosaic_cover(searches: DataFrame, scenes: DataFrame) -> DataFrame:
    """Select scenes covering a grid of sample points in each search box, using greedy set cover.

    Each step picks the scene with the most uncovered points, then the lowest cloud cover. Only the
    best scene per coverage bitmask can be picked, leaving at most 15 * 15 candidates per search.
    """
    rank_expr = "struct(cloud_cover, id, bbox) AS rank"
    members = with_nodes(
        filter_searchable(scenes)
        .filter(IS_RANKABLE)
        .selectExpr(*PLACEMENT_COLUMNS, rank_expr)
    )
    hull_mask, core_mask = (
        _coverage_bitmask(box, "node.wraps") for box in ("hull", "core")
    )
    nodes = summarise_nodes(members, rank="min(rank)")
    matches = match(
        _with_sample_points(searches), members, nodes, f"{hull_mask} = {core_mask}"
    )
    row_mask = _coverage_bitmask("bbox", "bbox.xmin > bbox.xmax")
    candidates = matches.nodes.selectExpr(
        "search_id", "rank", f"{hull_mask} AS points"
    ).union(matches.rows.selectExpr("search_id", "rank", row_mask))
    best_per_mask = aggregate_by(
        candidates.filter("points != 0"), ["search_id", "points"], rank="min(rank)"
    )
    options = aggregate_by(
        best_per_mask,
        ["search_id"],
        options="sort_array(collect_list(struct(rank, points)))",
    )
    next_pick = """array_max(transform(options, (option, place) -> struct(
        bit_count(option.points & ~cover.points) AS n_new_points, -place AS preference,
        option.rank.id AS id, option.points AS points)))"""
    updated_cover = """named_struct(
        'points', cover.points | pick.points,
        'picks', array_append(cover.picks, struct(pick.id AS id, pick.n_new_points AS n)))"""
    picks_expr = f"""aggregate(
        sequence(1, {POINTS_PER_SIDE**2}),
        named_struct('points', 0, 'picks', CAST(array() AS array<struct<id: string, n: int>>)),
        (cover, turn) -> IF(cover.points = reachable, cover, {let("pick", next_pick, updated_cover)}),
        cover -> cover.picks)"""
    return (
        with_columns(options, reachable="aggregate(options.points, 0, (a, b) -> a | b)")
        .selectExpr("search_id", f"posexplode({picks_expr}) AS (turn, pick)")
        .selectExpr(
            "search_id", "turn + 1 AS pick_no", "pick.id", "pick.n AS n_new_points"
        )
    )


def _with_sample_points(searches: DataFrame) -> DataFrame:
    """Add the longitudes `x0`, `x1`, ... and latitudes `y0`, `y1`, ... of the sample points."""
    coordinates = {
        f"{axis}{step}": f"{low} + {literal(step + 0.5)} * ({high} - {low}) / {POINTS_PER_SIDE}"
        for axis, low, high in (("x", "west", "east"), ("y", "south", "north"))
        for step in range(POINTS_PER_SIDE)
    }
    return with_columns(searches, **coordinates)


def _coverage_bitmask(box: str, wraps: str) -> str:
    """Return SQL for a bitmask of the sample points inside `box` or on its boundary."""
    column_bits, row_bits = [], []
    for step in range(POINTS_PER_SIDE):
        x, y = f"x{step}", f"y{step}"
        contains_x = boxes.longitudes_overlap(f"{box}.xmin", f"{box}.xmax", wraps, x, x)
        contains_y = f"{box}.ymin <= {y} AND {box}.ymax >= {y}"
        column_bits.append(f"IF({contains_x}, {1 << step}, 0)")
        row_bits.append(f"IF({contains_y}, {1 << step * POINTS_PER_SIDE}, 0)")
    return f"(({' + '.join(column_bits)}) * ({' + '.join(row_bits)}))"


def _flag_duplicate_ids(df: DataFrame) -> DataFrame:
    """Add `shared_id` and `anchor` (the ID's minimum placement) to rows with a duplicate ID.

    Unique IDs can be counted and ranked in partial aggregates. The few duplicate IDs must be
    tracked separately until all of a search's matches are combined.
    """
    df = df.checkpoint()
    counts = aggregate_by(
        df.filter("id IS NOT NULL"),
        ["id"],
        n="count(*)",
        anchor=f"min({PLACEMENT_STRUCT})",
    )
    duplicates = counts.filter("n > 1").selectExpr("id", "id AS shared_id", "anchor")
    return lookup_join(df, duplicates, ["id"], "left")


def _top_n_per_key(df: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Keep the top `n_rows` by `rank` per key. Each task applies the limit before the shuffle."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY rank)"
    )
    return with_columns(df, pos=row_number_expr).filter(f"pos <= {n_rows}")


def _fill_unmatched_searches(searches: DataFrame, counts: DataFrame) -> DataFrame:
    return searches.select("search_id").join(counts, "search_id", "left").fillna(0)
