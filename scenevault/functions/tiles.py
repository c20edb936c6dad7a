"""SQL expressions to extract MGRS 100 km tile ids and compute their southwest corners."""

from scenevault.functions.sql import let, literal

# Captures the tile id in a scene name or URL.
TILE_PATTERN = r"\.T([0-9]{2}[A-Z]{3})\."

# MGRS letters in grid order. Each zone uses eight of the column letters.
BAND_LETTERS = "CDEFGHJKLMNPQRSTUVWX"
COLUMN_LETTERS = "ABCDEFGHJKLMNPQRSTUVWXYZ"
ROW_LETTERS = "ABCDEFGHJKLMNPQRSTUV"

# WGS84 and UTM constants.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
CENTRAL_SCALE = 0.9996
KM_PER_DEGREE = 111

# Krueger series for the inverse transverse Mercator projection, in powers of the third flattening.
_N = FLATTENING / (2 - FLATTENING)
GRID_RADIUS_KM = (
    CENTRAL_SCALE * EQUATORIAL_RADIUS_KM / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)
TO_SPHERE_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
TO_LATITUDE_COEFFICIENTS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def extract_tile_id(text: str) -> str:
    """Extract the first tile id from a name or URL without validating it, or null if absent."""
    return f"nullif(regexp_extract({text}, r'{TILE_PATTERN}', 1), '')"


def is_valid(tile_id: str) -> str:
    """Check that a tile id has a valid zone number and valid band, column and row letters."""
    zone, _, column, _ = _parse_tile_id(tile_id)
    pattern = (
        f"^(0[1-9]|[1-5][0-9]|60)[{BAND_LETTERS}][{COLUMN_LETTERS}][{ROW_LETTERS}]$"
    )
    return f"({tile_id} RLIKE '{pattern}' AND {column} div 8 = ({zone} - 1) % 3)"


def corner(tile_id: str) -> str:
    """Return the `lon` and `lat` of a tile's southwest corner, or null for an invalid tile id."""
    zone, band, column, row = _parse_tile_id(tile_id)
    easting = f"({column} % 8 - 4) * 100"
    # Row letters repeat every 2,000 km, so use the square closest to the latitude band's center.
    row_offset = f"pmod({row} - IF({zone} % 2 = 0, 5, 0), 20) * 100"
    band_center = (
        f"IF({band} = {len(BAND_LETTERS) - 1}, 78, {band} * 8 - 76) * {KM_PER_DEGREE}"
    )
    northing = (
        f"({row_offset} + 2000 * rint(({band_center} - {row_offset} - 50) / 2000))"
    )

    radius = literal(GRID_RADIUS_KM)
    grid = f"named_struct('north', {northing} / {radius}, 'east', {easting} / {radius})"
    north_correction = _series_sum(
        TO_SPHERE_COEFFICIENTS, "sin({k} * grid.north) * cosh({k} * grid.east)"
    )
    east_correction = _series_sum(
        TO_SPHERE_COEFFICIENTS, "cos({k} * grid.north) * sinh({k} * grid.east)"
    )
    sphere = f"named_struct('north', grid.north - {north_correction}, 'east', grid.east - {east_correction})"
    lon = let(
        "angle",
        f"{zone} * 6 - 183 + degrees(atan2(sinh(sphere.east), cos(sphere.north)))",
        "angle + CASE WHEN angle < -180 THEN 360 WHEN angle > 180 THEN -360 ELSE 0 END",
    )
    lat = let(
        "conformal",
        "asin(sin(sphere.north) / cosh(sphere.east))",
        f"degrees(conformal + {_series_sum(TO_LATITUDE_COEFFICIENTS, 'sin({k} * conformal)')})",
    )
    point = let(
        "sphere", let("grid", grid, sphere), f"named_struct('lon', {lon}, 'lat', {lat})"
    )
    return f"IF({is_valid(tile_id)}, {point}, NULL)"


def _parse_tile_id(tile_id: str) -> tuple[str, ...]:
    """Return the zone number and the zero-based indices of the band, column and row letters."""
    letter_indices = (
        f"(instr('{letters}', substr({tile_id}, {position}, 1)) - 1)"
        for position, letters in enumerate(
            (BAND_LETTERS, COLUMN_LETTERS, ROW_LETTERS), start=3
        )
    )
    return f"try_cast(left({tile_id}, 2) AS int)", *letter_indices


def _series_sum(coefficients: tuple[float, ...], template: str) -> str:
    terms = (
        f"{literal(c)} * {template.format(k=2 * j)}"
        for j, c in enumerate(coefficients, start=1)
    )
    return f"({' + '.join(terms)})"
