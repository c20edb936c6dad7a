"""Convert footprints between GeoJSON and 2D well-known binary (WKB).

Spark has no built-in for either conversion, so both run as Arrow UDFs on the geometry column only.
For encoding, Spark parses the coordinates and NumPy serializes each batch from the Arrow buffers.
"""

import json
import math
import struct
from collections.abc import Callable
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, DataType
from pyspark.sql.pandas.types import to_arrow_type

from scenevault.functions.json_values import STRICT_OPTIONS
from scenevault.functions.sql import let, named_struct

# WKB type codes.
POLYGON = 3
MULTI_POLYGON = 6
TYPE_NAMES = {POLYGON: "Polygon", MULTI_POLYGON: "MultiPolygon"}

EDGE_TYPE = "struct<x1: double, y1: double, x2: double, y2: double>"

Ring = list[tuple[float, float]]


def type_name(wkb: str) -> str:
    """Return SQL for the geometry type in a WKB header of either byte order; null if unsupported."""
    branches = " ".join(
        f"WHEN substr({wkb}, 1, 5) IN (X'01{code:02X}000000', X'00000000{code:02X}') THEN '{name}'"
        for code, name in TYPE_NAMES.items()
    )
    return f"CASE {branches} END"


def parse_geojson(geojson: str) -> str:
    """Return SQL that parses GeoJSON text into a shape struct; null unless it is a (multi)polygon.

    The struct has `multi`, `polygons` (nested coordinates), `n_points` and `exact`. `exact` is true
    if conversion to WKB is lossless: no extra coordinate dimensions and no extra JSON members.
    """

    def parse_coordinates(depth: int) -> str:
        schema = f"coordinates {'array<' * depth}double{'>' * depth}, malformed string"
        parsed = f"from_json(geojson, '{schema}', {STRICT_OPTIONS})"
        return let(
            "parsed", parsed, "IF(parsed.malformed IS NULL, parsed.coordinates, NULL)"
        )

    nested = f"""CASE from_json(geojson, 'type string').type
        WHEN 'Polygon' THEN struct(false AS multi, array({parse_coordinates(3)}) AS polygons)
        WHEN 'MultiPolygon' THEN struct(true AS multi, {parse_coordinates(4)} AS polygons) END"""
    points = "flatten(flatten(nested.polygons))"
    is_valid = f"""forall({points}, point -> array_size(point) >= 2)
                   AND forall(flatten({points}), number -> number IS NOT NULL)"""
    shape = {
        "multi": "nested.multi",
        "polygons": "nested.polygons",
        "n_points": f"size({points})",
        "exact": f"""size(flatten({points})) = 2 * size({points})
                     AND size(json_object_keys(geojson)) = 2""",
    }
    return let(
        "geojson",
        geojson,
        let("nested", nested, f"IF({is_valid}, {named_struct(shape)}, NULL)"),
    )


def from_shape(shape: Column | str) -> Column:
    """Encode a shape struct from `parse_geojson` as little-endian WKB."""
    return arrow_udf(encode, BinaryType())(shape)


def to_geojson(wkb: Column | str) -> Column:
    """Decode WKB to GeoJSON text; null if it cannot be parsed."""
    return _make_distinct_value_udf(geojson_text, "string")(wkb)


def to_outline(wkb: Column | str) -> Column:
    """Decode WKB to one array of edges per polygon; null if it cannot be parsed."""
    return _make_distinct_value_udf(outline, f"array<array<{EDGE_TYPE}>>")(wkb)


def encode(shapes: pa.Array) -> pa.Array:
    """Encode a batch of shapes as WKB, bottom-up: points, rings, polygons, multipolygons."""
    fields = dict(zip(shapes.type.names, shapes.flatten(), strict=True))
    polygons = fields["polygons"].flatten()
    rings = polygons.flatten()
    points = rings.flatten()
    coordinates = points.flatten().to_numpy(zero_copy_only=False).astype("<f8")
    data = coordinates[_list_offsets(points)[:-1, None] + [0, 1]].view(np.uint8).ravel()
    byte_offsets = 16 * np.arange(len(points) + 1)
    is_multi = fields["multi"].fill_null(False).to_numpy(zero_copy_only=False)
    for list_array, prefix, has_header in (
        (rings, b"", np.ones(len(rings), bool)),
        (polygons, struct.pack("<BI", 1, POLYGON), np.ones(len(polygons), bool)),
        (fields["polygons"], struct.pack("<BI", 1, MULTI_POLYGON), is_multi),
    ):
        list_offsets = _list_offsets(list_array)
        counts = (
            np.diff(list_offsets)[has_header]
            .astype("<u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        headers = np.hstack(
            [np.tile(np.frombuffer(prefix, np.uint8), (len(counts), 1)), counts]
        )
        byte_offsets = byte_offsets[list_offsets]
        header_size = headers.shape[1]
        data = np.insert(
            data, np.repeat(byte_offsets[:-1][has_header], header_size), headers.ravel()
        )
        byte_offsets = byte_offsets + header_size * np.concatenate(
            [[0], np.cumsum(has_header)]
        )
    buffers = [
        shapes.is_valid().buffers()[1],
        *map(pa.py_buffer, (byte_offsets.astype("<i4"), data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(shapes), buffers)


def decode(wkb: bytes) -> tuple[int, list[list[Ring]]] | None:
    """Parse WKB of either byte order into its type code and polygons."""
    stream = BytesIO(wkb)
    try:
        byte_order, type_code, count = _read_header(stream)
        if type_code == MULTI_POLYGON:
            polygons = [
                _read_polygon(stream, *_read_header(stream)) for _ in range(count)
            ]
        else:
            polygons = [_read_polygon(stream, byte_order, type_code, count)]
    except (ValueError, KeyError, struct.error):
        return None
    return None if stream.read(1) else (type_code, polygons)


def geojson_text(wkb: bytes) -> str | None:
    if (decoded := decode(wkb)) is None:
        return None
    type_code, polygons = decoded
    coordinates = polygons if type_code == MULTI_POLYGON else polygons[0]
    return json.dumps({"type": TYPE_NAMES[type_code], "coordinates": coordinates})


def outline(wkb: bytes) -> list[list[tuple[float, ...]]] | None:
    """Return each polygon's edges, including those of its holes. Open rings are closed."""
    if (decoded := decode(wkb)) is None:
        return None
    return [
        [edge for ring in rings for edge in _ring_edges(ring)] for rings in decoded[1]
    ]


def _ring_edges(ring: Ring) -> list[tuple[float, ...]]:
    vertices = ring[1:] if len(ring) > 1 and ring[0] == ring[-1] else ring
    return [vertices[i - 1] + vertex for i, vertex in enumerate(vertices)]


def _list_offsets(list_array: pa.Array) -> np.ndarray:
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _read_header(stream: BytesIO) -> tuple[str, int, int]:
    byte_order = {b"\x00": ">", b"\x01": "<"}[stream.read(1)]
    return byte_order, *struct.unpack(f"{byte_order}II", stream.read(8))


def _read_polygon(
    stream: BytesIO, byte_order: str, type_code: int, n_rings: int
) -> list[Ring]:
    if type_code != POLYGON:
        raise ValueError(f"geometry type {type_code} is no polygon")
    rings = []
    for _ in range(n_rings):
        (n_points,) = struct.unpack(f"{byte_order}I", stream.read(4))
        values = struct.unpack(
            f"{byte_order}{2 * n_points}d", stream.read(16 * n_points)
        )
        if not all(map(math.isfinite, values)):
            raise ValueError("a coordinate is not finite")
        rings.append(list(zip(values[::2], values[1::2], strict=True)))
    return rings


def _make_distinct_value_udf(
    convert: Callable, return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `convert` once per distinct value in a batch.

    Scenes that cover their whole tile share a footprint, so batches contain many duplicates.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def convert_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        converted = [convert(value) for value in encoded.dictionary.to_pylist()]
        return pa.array(converted, arrow_type).take(encoded.indices)

    return arrow_udf(convert_batch, spark_type)
