"""Check plans with no SQL equivalent against brute-force Python over the same tables."""

import json
import struct
from fractions import Fraction

import pytest

from scenevault.functions import wkb
from scenevault.plans import documents
from scenevault.plans.sql import prepend_shared_ctes
from tests.builders import multi_polygon_wkb, rectangle
from tests.compare import rows, run_sql

BBOX_FIELDS = ("west", "south", "east", "north")


def query(data_dir: str, statement: str) -> list[dict]:
    return run_sql(data_dir, prepend_shared_ctes(statement)).to_pylist()


def clip(ring: list, axis: int, bound: Fraction, side: int) -> list:
    """Clip a ring to an axis-aligned half-plane using exact arithmetic."""
    clipped = []
    for start, end in zip(ring[-1:] + ring, ring, strict=False):
        start_distance, end_distance = (
            side * (point[axis] - bound) for point in (start, end)
        )
        if start_distance * end_distance < 0:
            fraction = start_distance / (start_distance - end_distance)
            clipped.append(
                tuple(a + fraction * (b - a) for a, b in zip(start, end, strict=True))
            )
        if end_distance >= 0:
            clipped.append(end)
    return clipped


def clip_ring_to_bbox(ring: list, bbox: list[float]) -> list:
    points = [tuple(map(Fraction, point)) for point in ring]
    for i, bound in enumerate(bbox):
        points = clip(points, i % 2, Fraction(bound), 1 if i < 2 else -1)
    return points


def footprint_intersects_bbox(geometry: bytes | None, bbox: list[float]) -> bool:
    """Return whether the footprint's interior or boundary intersects the bounding box."""

    def doubled_area(ring: list) -> Fraction:
        pairs = zip(ring[-1:] + ring, ring, strict=False)
        return abs(sum(a[0] * b[1] - a[1] * b[0] for a, b in pairs))

    _, polygons = (geometry and wkb.decode(geometry)) or (None, [])
    for shell, *holes in polygons:
        if doubled_area(clip_ring_to_bbox(shell, bbox)) > sum(
            doubled_area(clip_ring_to_bbox(hole, bbox)) for hole in holes
        ):
            return True
        edges = (
            list(e) for r in (shell, *holes) for e in zip(r[-1:] + r, r, strict=False)
        )
        if any(clip_ring_to_bbox(edge, bbox) for edge in edges):
            return True
    return False


def is_nested(value: object, depth: int) -> bool:
    if not isinstance(value, list):
        return False
    if depth == 0:
        return len(value) >= 2 and all(
            type(coordinate) in (int, float) for coordinate in value
        )
    return all(is_nested(element, depth - 1) for element in value)


@pytest.mark.parametrize("order", "<>")
def test_wkb_decoding(order):
    rings = [[tuple(point) for point in rectangle(-1.5, 2, 3, 4)]]
    valid_wkb = multi_polygon_wkb([rings, rings], order)
    assert wkb.decode(valid_wkb) == (wkb.MULTI_POLYGON, [rings, rings])
    # Intentionally malformed: truncation at every offset, a trailing byte, an oversized point count.
    malformed_wkbs = [valid_wkb[:size] for size in range(len(valid_wkb))]
    malformed_wkbs += [valid_wkb + b"\0", struct.pack("<BIII", 1, 3, 1, 2**32 - 1)]
    assert not any(map(wkb.decode, malformed_wkbs))


def expected_item(scene: dict) -> dict:
    def drop_nulls(mapping: dict) -> dict:
        return {key: value for key, value in mapping.items() if value is not None}

    timestamps = {
        name: scene[name] and f"{scene[name]:%Y-%m-%dT%H:%M:%S.%fZ}"
        for name in ("datetime", "start_datetime", "end_datetime")
    }
    software = scene["processing_software"]
    properties = {
        **timestamps,
        "platform": scene["platform"],
        "eo:cloud_cover": scene["cloud_cover"],
        "view:sun_azimuth": scene["sun_azimuth"],
        "view:azimuth": scene["view_azimuth"],
        "sat:relative_orbit": scene["relative_orbit"],
        **{
            f"proj:{name}": scene[f"proj_{name}"]
            for name in ("epsg", "shape", "transform")
        },
        "processing:software": software
        and drop_nulls(
            {key.replace("_", " ").title(): value for key, value in software.items()}
        ),
    }
    named_assets = [
        a for a in scene["assets"] or [] if a and a["asset_name"] is not None
    ]
    assets = {
        a["asset_name"]: drop_nulls({"href": a["href"]}) for a in reversed(named_assets)
    }
    fields = {
        "type": "Feature",
        "collection": scene["collection_id"],
        **{name: scene[name] for name in ("id", "stac_version", "stac_extensions")},
        "bbox": scene["bbox"] and list(scene["bbox"].values()),
        "assets": None if scene["assets"] is None else assets,
        "properties": {"datetime": None, **drop_nulls(properties)},
    }
    geometry = json.loads(wkb.geojson_text(scene["geometry"] or b"") or "null")
    return {"geometry": geometry, **drop_nulls(fields)}
