"""Data quality checks and summaries for archive rows."""

from pyspark.sql import DataFrame

from scenevault.functions import boxes, tiles, wkb
from scenevault.functions.sql import is_blank
from scenevault.layout import MONTH_KEY
from scenevault.operators.frames import aggregate_by, union_all, with_columns
from scenevault.operators.joins import size_checked_join
from scenevault.operators.ordering import nulls_last_sort_key

# Failure conditions that cause a search to miss a row or match it incorrectly.
QUALITY_RULES = {
    "no_id": is_blank("id"),
    "no_datetime": "datetime IS NULL",
    "outside_month": "year(datetime) != file_year OR month(datetime) != file_month",
    "no_box": f"{boxes.is_valid_bbox()} IS NOT TRUE",
    "no_geometry": "coalesce(length(geometry), 0) = 0",
    "cloud_range": "cloud_cover NOT BETWEEN 0 AND 100",
}

# Per-row bounds for computing an extent. A box crossing the antimeridian spans all longitudes.
EXTENT = {
    bound: f"IF({boxes.is_valid_bbox()}, {value}, NULL)"
    for bound, value in (
        ("xmin", "IF(bbox.xmin > bbox.xmax, -180, bbox.xmin)"),
        ("ymin", "bbox.ymin"),
        ("xmax", "IF(bbox.xmin > bbox.xmax, 180, bbox.xmax)"),
        ("ymax", "bbox.ymax"),
    )
}

# 2^14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def failing_rows(scenes: DataFrame) -> DataFrame:
    """Return the rows that violate any quality rule, listing the violations in `broken_rules`."""
    violations = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in QUALITY_RULES.items()
    )
    failing = scenes.filter(
        " OR ".join(f"({condition})" for condition in QUALITY_RULES.values())
    )
    return with_columns(failing, broken_rules=f"array_compact(array({violations}))")


def failures_per_file(scenes: DataFrame) -> DataFrame:
    """Count failing rows per file and quality rule."""
    failure_counts = {
        name: f"count_if({condition})" for name, condition in QUALITY_RULES.items()
    }
    return (
        aggregate_by(scenes, ["file_path"], n_rows="count(*)", **failure_counts)
        .unpivot(["file_path", "n_rows"], list(QUALITY_RULES), "rule_name", "n_failed")
        .select("file_path", "rule_name", "n_failed", "n_rows")
    )


def geo_extents(scenes: DataFrame) -> DataFrame:
    """Return each month's geometry types and spatial extent."""
    type_exprs = ", ".join(
        f"IF(any(geometry_type = '{name}'), '{name}', NULL)"
        for name in sorted(wkb.TYPE_NAMES.values())
    )
    return aggregate_by(
        with_columns(scenes, geometry_type=wkb.type_name("geometry")),
        MONTH_KEY,
        n_rows="count(*)",
        n_geometries="count(geometry)",
        geometry_types=f"array_compact(array({type_exprs}))",
        **{bound: f"{bound[1:]}({value})" for bound, value in EXTENT.items()},
    )


def preview(scenes: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return each collection's first `n_rows` by id. Each task shuffles only its local top rows."""
    order_by = "ORDER BY id NULLS LAST, file_path, datetime NULLS LAST"
    ranked = with_columns(
        scenes, pos=f"row_number() OVER (PARTITION BY collection_id {order_by})"
    )
    return ranked.filter(f"pos <= {n_rows}")


def deduplicate_scenes(scenes: DataFrame) -> DataFrame:
    """Keep each scene's earliest stored row in full, and count its copies and distinct months.

    Duplicates are detected from the key columns alone. Only duplicated rows are ranked, and each
    task shuffles only its first row per scene.
    """
    keys = ["collection_id", "id"]
    scenes_with_id = scenes.filter("id IS NOT NULL")
    monthly_counts = aggregate_by(scenes_with_id, [*MONTH_KEY, "id"], n="count(*)")
    copy_counts = aggregate_by(
        monthly_counts, keys, n_copies="sum(n)", n_months="count(*)"
    )
    with_counts = size_checked_join(
        scenes_with_id, copy_counts.filter("n_copies > 1"), keys, "left"
    )
    order_by = [
        c
        for c in ("file_year", "file_month", "file_path", "datetime")
        if c in scenes.columns
    ]
    rank = f"row_number() OVER (PARTITION BY collection_id, id ORDER BY {nulls_last_sort_key(*order_by)})"
    deduplicated = with_columns(
        with_counts.filter("n_copies > 1"), copy_no=rank
    ).filter("copy_no = 1")
    non_duplicates = with_counts.filter("n_copies IS NULL").fillna(
        1, ["n_copies", "n_months"]
    )
    return non_duplicates.unionByName(deduplicated.drop("copy_no"))


def estimate_distinct_counts(scenes: DataFrame) -> DataFrame:
    """Estimate distinct scenes and tiles per month, per collection and overall, in one scan.

    Rollups merge the monthly HyperLogLog sketches, so they count a scene in two months only once.
    """
    source_columns = {"n_scenes": "id", "n_tiles": "tile"}
    sketches = aggregate_by(
        with_columns(scenes, tile=tiles.extract_tile_id("id")),
        MONTH_KEY,
        n_rows="count(*)",
        **{
            name: f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
            for name, column in source_columns.items()
        },
    )
    period = "format_string('%04d-%02d', file_year, file_month)"
    sketches = with_columns(sketches, period=period).checkpoint()
    totals = {
        "n_rows": "coalesce(sum(n_rows), 0)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in source_columns
        },
    }
    grouping_sets = (["collection_id", "period"], ["collection_id"], [])
    return union_all(
        aggregate_by(sketches, keys, **totals) for keys in grouping_sets
    ).fillna("all")
