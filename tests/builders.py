"""Test data builders. All scenes, hosts and documents are synthetic."""

import json
import struct
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from scenevault.model import Collection

A = Collection("OPTA30_2.0", "C1-TEST", date(2024, 8, 13))
B = Collection("OPTB30_2.0", "C2-TEST", date(2024, 11, 19))


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_arrow_table(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def url_of(name: str, protocol: str = "s3") -> str:
    return f"{protocol}://scenes.example/{name}_stac.json"


def granule(
    name: str, start: str, end: str | None = None, collection=A, **columns
) -> dict:
    return {
        "id": f"G-{name}",
        "title": name,
        "collection_concept_id": collection.concept_id,
        "time_start": at(start),
        "time_end": end and at(end),
        "updated": at(start),
        "links": [{"href": url_of(name, protocol)} for protocol in ("https", "s3")],
        **columns,
    }


def document(name: str, acquired_at: str = "2025-05-02T10:00:00Z", **fields) -> dict:
    item = {
        "type": "Feature",
        "id": name,
        "properties": {"datetime": acquired_at},
        **fields,
    }
    return {
        "url": url_of(name),
        "last_modified": at("2025-08-01"),
        "body": json.dumps(item),
    }


def box(xmin: float, ymin: float, xmax: float, ymax: float) -> dict:
    return {"xmin": xmin, "ymin": ymin, "xmax": xmax, "ymax": ymax}


def make_scene(
    name: str | None, acquired_at: str | None, month: int = 5, collection=A, **columns
) -> dict:
    collection_id = collection.collection_id
    return {
        "id": name,
        "collection_id": collection_id,
        "file_path": f"v2/{collection_id}/year=2025/month={month}/{collection_id}-2025-{month}.parquet",
        "file_year": 2025,
        "file_month": month,
        "datetime": acquired_at and at(acquired_at),
        **columns,
    }


def make_page(
    harvest_id: int, page_no: int, entries: list, closing: bool = False, **columns
) -> dict:
    return {
        "harvest_id": harvest_id,
        "page_no": page_no,
        "collection_concept_id": A.concept_id,
        "query_day": date(2025, 5, 2),
        "fetched_at": at(f"2025-06-01T00:{page_no:02d}:00"),
        "http_status": 200,
        "search_after": None if closing else f"after-{page_no}",
        "body": json.dumps({"feed": {"entry": entries}}),
        **columns,
    }


def entry(name: str, updated: str = "2025-05-03T00:00:00Z", **fields) -> dict:
    return {
        "id": f"G-{name}",
        "title": name,
        "time_start": "2025-05-02T10:00:00Z",
        "updated": updated,
        "links": [{"href": url_of(name, protocol)} for protocol in ("https", "s3")],
        **fields,
    }


def polygon_wkb(rings: list, byte_order: str = "<") -> bytes:
    encoded = struct.pack(f"{byte_order}BII", byte_order == "<", 3, len(rings))
    for ring in rings:
        encoded += struct.pack(f"{byte_order}I", len(ring))
        encoded += b"".join(
            struct.pack(f"{byte_order}dd", *point[:2]) for point in ring
        )
    return encoded


def multi_polygon_wkb(polygons: list, byte_order: str = "<") -> bytes:
    header = struct.pack(f"{byte_order}BII", byte_order == "<", 6, len(polygons))
    return header + b"".join(polygon_wkb(rings, byte_order) for rings in polygons)


def rectangle(west: float, south: float, east: float, north: float) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]
