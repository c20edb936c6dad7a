"""Hilbert curve indexing on a longitude/latitude grid, for spatial clustering within a file."""

ORDER = 14
GRID_SIZE = 1 << ORDER

# One past the maximum Hilbert index, so scenes without a valid tile sort last.
NULL_CURVE_INDEX = GRID_SIZE * GRID_SIZE


def grid_x(lon: str) -> str:
    return _grid_cell(lon, 180)


def grid_y(lat: str) -> str:
    return _grid_cell(lat, 90)


def hilbert_index(x: str, y: str) -> str:
    """Return a cell's index on the Hilbert curve from (0, 0) to (GRID_SIZE - 1, 0).

    Each level accumulates the quadrant's rank, then maps the cell to that quadrant's orientation:
    the lower-left quadrant is transposed, and the lower-right is transposed and reflected.
    """
    x_bit = "getbit(cell.x, level)"
    y_bit = "getbit(cell.y, level)"
    max_coord = GRID_SIZE - 1
    return f"""aggregate(
        sequence({ORDER - 1}, 0),
        named_struct('x', {x}, 'y', {y}, 'distance', 0L),
        (cell, level) -> named_struct(
            'x', CASE WHEN {y_bit} = 1 THEN cell.x WHEN {x_bit} = 1 THEN {max_coord} - cell.y
                      ELSE cell.y END,
            'y', CASE WHEN {y_bit} = 1 THEN cell.y WHEN {x_bit} = 1 THEN {max_coord} - cell.x
                      ELSE cell.x END,
            'distance', cell.distance * 4 + IF({x_bit} = 1, 3 - {y_bit}, {y_bit})),
        cell -> cell.distance)"""


def _grid_cell(degrees: str, max_degrees: int) -> str:
    cell = f"int(floor(({degrees} + {max_degrees}) / {2 * max_degrees} * {GRID_SIZE}))"
    return f"IF({degrees} IS NULL, NULL, greatest(0, least({cell}, {GRID_SIZE - 1})))"
