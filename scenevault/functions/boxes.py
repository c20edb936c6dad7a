"""SQL expressions for bounding boxes and footprints in longitude/latitude coordinates.

A scene bbox is a struct of inclusive xmin, ymin, xmax and ymax bounds. It crosses the
antimeridian when xmin > xmax. A search bbox never crosses the antimeridian.
"""

from scenevault.functions.numbers import DECIMAL_PATTERN
from scenevault.functions.sql import first_matching_label, let

BBOX_FIELDS = ("west", "south", "east", "north")

# Four or more latitude/longitude pairs. The possessive quantifier avoids backtracking on long rings.
RING_PATTERN = rf"\A\s*(?:{DECIMAL_PATTERN}\s+{DECIMAL_PATTERN}(?:\s+|\z)){{4,}}+\z"


def is_valid_bbox(bbox: str = "bbox") -> str:
    """Check that all four bounds are in range and ymin <= ymax. Returns null for null input."""
    return (
        f"({bbox}.xmin BETWEEN -180 AND 180 AND {bbox}.xmax BETWEEN -180 AND 180"
        f" AND {bbox}.ymin >= -90 AND {bbox}.ymax <= 90 AND {bbox}.ymin <= {bbox}.ymax)"
    )


def longitudes_overlap(xmin: str, xmax: str, wraps: str, west: str, east: str) -> str:
    xmin_check = f"{xmin} <= {east}"
    xmax_check = f"{xmax} >= {west}"
    return f"(({xmin_check} AND {xmax_check}) OR ({wraps} AND ({xmin_check} OR {xmax_check})))"


def bbox_intersects(
    bbox: str, search_bounds: tuple[str, ...] = BBOX_FIELDS, wraps: str | None = None
) -> str:
    """Check whether a scene bbox overlaps or touches a search bbox."""
    west, south, east, north = search_bounds
    wraps = wraps or f"{bbox}.xmin > {bbox}.xmax"
    lon_overlaps = longitudes_overlap(f"{bbox}.xmin", f"{bbox}.xmax", wraps, west, east)
    return f"({bbox}.ymin <= {north} AND {bbox}.ymax >= {south} AND {lon_overlaps})"


def validate_search_bbox(bounds: str) -> str:
    """Return the first failed validation rule for a [west, south, east, north] array, or 'ok'."""
    west, south, east, north = (f"get({bounds}, {index})" for index in range(4))
    rules = {
        "missing": f"{bounds} IS NULL",
        "malformed": f"array_size({bounds}) != 4 OR {west} + {south} + {east} + {north} IS NULL",
        "west_range": f"{west} NOT BETWEEN -180 AND 180",
        "east_range": f"{east} NOT BETWEEN -180 AND 180",
        "south_range": f"{south} NOT BETWEEN -90 AND 90",
        "north_range": f"{north} NOT BETWEEN -90 AND 90",
        "lon_order": f"{west} >= {east}",
        "lat_order": f"{south} >= {north}",
    }
    return first_matching_label(rules, "ok")


def footprint_bbox(polygons: str = "polygons") -> str:
    """Compute the bbox, `n_points` and `wraps` for the catalog's `lat lon lat lon ...` rings.

    Malformed rings are skipped entirely. A footprint spanning more than 180 degrees of longitude
    is assumed to cross the antimeridian.
    """
    rings = f"flatten(array_compact({polygons}))"
    parsed_rings = rf"""
        transform(filter({rings}, ring -> ring RLIKE r'{RING_PATTERN}'),
                  ring -> CAST(regexp_extract_all(ring, r'\S+', 0) AS array<double>))"""
    in_range = (
        "array_size(filter(ring, (value, i) -> abs(value) > 90 + i % 2 * 90)) = 0"
    )
    axes = let(
        "numbers",
        f"flatten(filter({parsed_rings}, ring -> {in_range}))",
        """named_struct('lats', filter(numbers, (value, i) -> i % 2 = 0),
                        'lons', filter(numbers, (value, i) -> i % 2 = 1))""",
    )
    wraps = "array_max(axes.lons) - array_min(axes.lons) > 180"
    return let(
        "axes",
        axes,
        f"""named_struct(
            'n_points', coalesce(array_size(axes.lats), 0),
            'xmin', array_min(IF({wraps}, filter(axes.lons, lon -> lon >= 0), axes.lons)),
            'ymin', array_min(axes.lats),
            'xmax', array_max(IF({wraps}, filter(axes.lons, lon -> lon < 0), axes.lons)),
            'ymax', array_max(axes.lats),
            'wraps', {wraps})""",
    )


def degree_columns(bbox: str = "bbox") -> str:
    """Return the one-degree grid columns (-180 to 179) covered by a bbox."""
    first, last = (
        f"least(int(floor({bbox}.{bound})), 179)" for bound in ("xmin", "xmax")
    )
    wrapped_range = f"array_union(sequence({first}, 179), sequence(-180, {last}))"
    return f"IF({bbox}.xmin > {bbox}.xmax, {wrapped_range}, sequence({first}, {last}))"


def degree_rows(bbox: str = "bbox") -> str:
    """Return the one-degree grid rows (-90 to 89) covered by a bbox."""
    first, last = (
        f"least(int(floor({bbox}.{bound})), 89)" for bound in ("ymin", "ymax")
    )
    return f"sequence({first}, {last})"


def outline_intersects_bbox(
    outline: str, search_bounds: tuple[str, ...] = BBOX_FIELDS
) -> str:
    """Check whether any polygon, represented as an array of edges, intersects a search bbox.

    Each edge is checked with a separating axis test on the coordinate axes and the edge normal.
    If no edge intersects, the bbox may still be inside the polygon, which is detected by ray
    casting from its southwest corner (even-odd rule).
    """
    west, south, east, north = search_bounds
    cross_y_terms = ", ".join(f"(e.x2 - e.x1) * ({y} - e.y1)" for y in (south, north))
    cross_x_terms = ", ".join(f"(e.y2 - e.y1) * ({x} - e.x1)" for x in (west, east))
    edge_intersects = f"""
        least(e.x1, e.x2) <= {east} AND greatest(e.x1, e.x2) >= {west}
        AND least(e.y1, e.y2) <= {north} AND greatest(e.y1, e.y2) >= {south}
        AND least({cross_y_terms}) <= greatest({cross_x_terms}) AND greatest({cross_y_terms}) >= least({cross_x_terms})"""
    ray_crosses = f"""
        (e.y1 > {south}) != (e.y2 > {south})
        AND {west} < e.x1 + try_divide(({south} - e.y1) * (e.x2 - e.x1), e.y2 - e.y1)"""
    polygon_intersects = f"exists(edges, e -> {edge_intersects}) OR array_size(filter(edges, e -> {ray_crosses})) % 2 = 1"
    return f"coalesce(exists({outline}, edges -> {polygon_intersects}), false)"
