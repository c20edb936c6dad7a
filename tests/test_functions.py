"""Tests for scalar expressions: MGRS tiles, Hilbert indexes, strict JSON parsing and SQL literals."""

import json
import math
import random
from datetime import date
from itertools import pairwise, product

import pytest

from scenevault.functions import curve, json_values, tiles, times
from scenevault.functions.sql import literal
from scenevault.model import parse_instant
from scenevault.operators.frames import (
    with_column_computed_once,
    create_local_dataframe,
)
from scenevault.operators.spatial_order import locate_tiles
from tests.compare import rows


def locate(spark, tile_ids):
    locations_df = locate_tiles(
        create_local_dataframe(
            spark, [(tile_id,) for tile_id in tile_ids], "tile string"
        )
    )
    return {row.tile: row for row in locations_df.collect()}


def project_to_utm(lon: float, lat: float) -> tuple[float, float]:
    """Return UTM easting (from the central meridian) and northing in km, using Snyder's series."""
    e2 = 0.00669437999014
    phi, ep2 = math.radians(lat), e2 / (1 - e2)
    n = 6378.137 / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    a = math.radians(lon) * math.cos(phi)
    arc = (
        6367.449146 * phi - 16.038509 * math.sin(2 * phi) + 0.016833 * math.sin(4 * phi)
    )
    x = (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * a**5 / 120
    )
    y = (
        a**2 / 2
        + (5 - t + 9 * c + 4 * c * c) * a**4 / 24
        + (61 - 58 * t + t * t) * a**6 / 720
    )
    return 0.9996 * n * x, 0.9996 * (arc + n * math.tan(phi) * y)


def test_known_tiles(spark):
    expected = {
        "33NWA": (15.0, 0.0, 8874, 8192),
        "15TWN": (-93.0, 46.9535, 3959, 12465),
        "15TVM": (-94.2925, 46.0463, 3900, 12383),
        "60WWV": (177.0, 66.7185, 16247, 14264),
        "21JXN": (-56.0065, -25.3132, 5643, 5887),
    }
    locations = locate(spark, expected)
    assert {
        t: (round(r.lon, 4), round(r.lat, 4), r.x, r.y) for t, r in locations.items()
    } == expected
    assert [locations[t].curve_index for t in ("15TWN", "21JXN")] == [
        100626620,
        36241328,
    ]


def test_corners_project_back_onto_the_100_km_grid(spark):
    zones = {1: "ABCDEFGH", 32: "JKLMNPQR", 60: "STUVWXYZ"}
    tile_ids = [
        f"{zone:02d}{band}{column}{row}"
        for zone, columns in zones.items()
        for band, column, row in product("FJMNRU", columns, "AFLRV")
    ]
    for tile_id, location in locate(spark, tile_ids).items():
        zone = int(tile_id[:2])
        easting, northing = project_to_utm(
            (location.lon - zone * 6 + 363) % 360 - 180, location.lat
        )
        assert easting == pytest.approx(
            (zones[zone].index(tile_id[3]) - 4) * 100, abs=0.005
        )
        assert northing == pytest.approx(round(northing, -2), abs=0.005)
        assert -180 <= location.lon <= 180


def test_tiles_at_latitude_band_boundaries_resolve_to_correct_band(spark):
    expected = {}
    for band_index, band in enumerate(tiles.BAND_LETTERS):
        south = band_index * 8 - 80
        for lat in (south + 0.01, south + (11.99 if band == "X" else 7.99)):
            grid_row = math.floor(project_to_utm(0, lat)[1] / 100)
            expected[f"31{band}E{tiles.ROW_LETTERS[grid_row % 20]}"] = grid_row * 100
    locations = locate(spark, expected)
    assert {
        tile_id: round(project_to_utm(0, row.lat)[1])
        for tile_id, row in locations.items()
    } == expected


def test_invalid_tiles_sort_last(spark):
    locations = locate(
        spark, ["00TDS", "61TDS", "16IDS", "16YDS", "16TJS", "16TDW", "16TOS", "", None]
    )
    assert {(r.valid, r.lon, r.x, r.curve_index) for r in locations.values()} == {
        (False, None, None, 2**28)
    }


def test_consecutive_hilbert_indexes_map_to_adjacent_cells(spark):
    cells_df = spark.range(1024).selectExpr(
        "int(4096 + id % 32) AS x", "int(12288 + id div 32) AS y"
    )
    sorted_cells = rows(cells_df, curve.hilbert_index("x", "y"), "x", "y")
    assert all(
        (b[0] - a[0], abs(b[1] - a[1]) + abs(b[2] - a[2])) == (1, 1)
        for a, b in pairwise(sorted_cells)
    )
    index_exprs = [
        curve.hilbert_index(x, y)
        for x, y in (("0", "0"), ("8192", "8192"), ("16383", "0"))
    ]
    assert rows(spark.range(1), *index_exprs) == [(0, 2**27, 2**28 - 1)]


def test_parsers_accept_only_a_single_json_object(spark):
    valid_bodies = ['{"a":"x"}', ' \n{"a":1,"a":"x"}\t', '{"b":{"c":1,"c":2},"a":"x"}']
    # Intentionally malformed.
    invalid_bodies = [
        '{"a":"x"} y',
        '{"a":"x"}{}',
        '{"a":"x"},{}',
        '{"a":"x"}]}',
        '[{"a":"x"}]',
        "{'a':'x'}",
    ]
    invalid_bodies += [
        '{"a":"x",}',
        '{"b":NaN,"a":"x"}',
        '{"b":[01],"a":"x"}',
        '{"a":"x"',
        "null",
        '""',
        "",
    ]
    invalid_bodies += [
        '{"a":"x"},null]} junk',
        '{"a":"y"}],"pair":[{"a":"x"}',
        '{"a":"x"},null],"b":[1',
    ]
    invalid_bodies += ['{"a":"x"}] junk', '{"a":"x"},{"a":"x"}']
    bodies_df = create_local_dataframe(
        spark, [(body,) for body in valid_bodies + invalid_bodies], "body string"
    )
    variant_results = rows(
        bodies_df, "body", f"{json_values.parse_variant('body')} IS NOT NULL"
    )
    assert sorted(body for body, is_object in variant_results if is_object) == sorted(
        valid_bodies
    )
    item_expr = json_values.parse_object("body", {"a": json_values.TEXT})
    actual = rows(bodies_df, "body", f"{item_expr} IS NOT NULL", f"{item_expr}.a")
    assert set(actual) == {(b, True, "x") for b in valid_bodies} | {
        (b, False, None) for b in invalid_bodies
    }


@pytest.mark.parametrize(
    ("shape", "fits"),
    [
        (json_values.TEXT, lambda value: isinstance(value, str)),
        (json_values.NUMBER, lambda value: type(value) in (int, float)),
        (json_values.INTEGER, lambda value: type(value) is int and abs(value) < 2**31),
        (json_values.BOOLEAN, lambda value: isinstance(value, bool)),
        (json_values.OBJECT_TEXT, lambda value: isinstance(value, dict)),
    ],
)
def test_type_mismatch_yields_null_without_affecting_other_fields(spark, shape, fits):
    raw_values = [
        7,
        -7,
        2**40,
        10**30,
        0.5,
        1e-7,
        1.5e300,
        True,
        False,
        None,
        [1],
        {"k": 1},
        "x",
        "",
    ]
    values = raw_values + [json.dumps(value) for value in raw_values]
    bodies = [
        (i, json.dumps({"a": v, "b": [v], "c": "kept"})) for i, v in enumerate(values)
    ]
    item_expr = json_values.parse_object(
        "body", {"a": shape, "b": [shape], "c": json_values.TEXT}
    )
    actual = rows(
        create_local_dataframe(spark, bodies, "at int, body string"), "at", item_expr
    )
    for (_, parsed), value in zip(actual, values, strict=True):
        expected = (
            ('{"k":1}' if isinstance(value, dict) else value) if fits(value) else None
        )
        assert parsed["a"] == parsed["b"][0] == pytest.approx(expected)
        assert parsed["c"] == "kept"


def test_fuzzed_json_parsing_matches_python(spark):
    def parse_with_python(body: str) -> tuple:
        try:
            item = json.loads(body, parse_constant=int)
        except ValueError:
            item = None
        item_id = item.get("id") if isinstance(item, dict) else None
        return isinstance(item, dict), item_id if isinstance(item_id, str) else None

    rng = random.Random(3)
    valid_body = '{"id":"a","bbox":[1,2.5],"x":{"y":[null,1]},"assets":{"b":{"href":"c"}},"p":{"q":1}}'
    bodies = []
    for _ in range(5000):
        start = rng.randrange(len(valid_body))
        replacement = rng.choice([*"{}[]\",:\\ 0e-'\n", "", "NaN"])
        bodies.append(
            valid_body[:start]
            + replacement
            + valid_body[start + rng.choice([0, 1, 1, 3, 9]) :]
        )
    shape = {
        "id": json_values.TEXT,
        "bbox": [json_values.NUMBER],
        "assets": json_values.MapShape({"href": json_values.ANYTHING}),
        "p": json_values.OBJECT_TEXT,
    }
    bodies_df = create_local_dataframe(spark, enumerate(bodies), "at int, body string")
    parsed_df = with_column_computed_once(
        bodies_df, "item", json_values.parse_object("body", shape)
    )
    actual = rows(parsed_df, "at", "body", "item IS NOT NULL", "item.id")
    assert [row[1:] for row in actual] == [
        (body, *parse_with_python(body)) for body in bodies
    ]
    variant_results = rows(
        bodies_df, "at", f"{json_values.parse_variant('body')} IS NOT NULL"
    )
    assert variant_results == [(row[0], row[2]) for row in actual]


def test_timezone_offset_parsing_matches_python(spark):
    offsets = ["", "Z", "+18:00", "+18:01", "+19:00", "-19:30", "-23:59", "-00:30"]
    valid_timestamps = [f"2025-05-01T03:04:05.25{offset}" for offset in offsets]
    invalid_timestamps = [
        "2025-05-01T00:00:00+24:00",
        "2025-02-30T00:00:00+19:00",
        "x+19:00",
        None,
    ]
    df = create_local_dataframe(
        spark, enumerate(valid_timestamps + invalid_timestamps), "at int, text string"
    )
    expected = [
        *map(parse_instant, valid_timestamps),
        *[None] * len(invalid_timestamps),
    ]
    assert rows(df, "at", times.parse_timestamp("text")) == list(enumerate(expected))


@pytest.mark.parametrize(
    "value", ["it's \\ ${spark.master} é", -7, 1e-7, date(2025, 5, 1)]
)
def test_sql_literals_round_trip(spark, value):
    assert rows(spark.range(1), literal(value)) == [(value,)]
