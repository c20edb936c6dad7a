"""Parse the declared fields and properties of item documents into flat, typed columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scenevault.functions import json_values, times, wkb
from scenevault.functions.json_values import (
    INTEGER,
    LONG,
    NUMBER,
    OBJECT_TEXT,
    TEXT,
    MapShape,
)
from scenevault.functions.sql import named_struct
from scenevault.operators.frames import with_column_computed_once

# Top-level fields of an item document.
ITEM_SHAPE = {
    "id": TEXT,
    "type": TEXT,
    "collection": TEXT,
    "stac_version": TEXT,
    "stac_extensions": [TEXT],
    "bbox": [NUMBER],
    "geometry": OBJECT_TEXT,
    "properties": OBJECT_TEXT,
    "assets": MapShape({"href": TEXT}),
    "links": [{"rel": TEXT, "href": TEXT, "type": TEXT, "title": TEXT}],
}

SOFTWARE = {
    "atmospheric_correction": "Atmospheric Correction",
    "cloud_masking": "Cloud Masking",
}

# Properties available to every reader, as column name -> (JSON key, shape).
PROPERTIES = {
    "datetime": ("datetime", TEXT),
    "start_datetime": ("start_datetime", TEXT),
    "end_datetime": ("end_datetime", TEXT),
    "platform": ("platform", TEXT),
    "cloud_cover": ("eo:cloud_cover", NUMBER),
    "sun_azimuth": ("view:sun_azimuth", NUMBER),
    "view_azimuth": ("view:azimuth", NUMBER),
    "relative_orbit": ("sat:relative_orbit", INTEGER),
    "proj_epsg": ("proj:epsg", INTEGER),
    "proj_shape": ("proj:shape", [LONG]),
    "proj_transform": ("proj:transform", [NUMBER]),
    "processing_software": (
        "processing:software",
        dict.fromkeys(SOFTWARE.values(), TEXT),
    ),
}
TIME_PROPERTIES = ("datetime", "start_datetime", "end_datetime")

BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")

STANDARD_COLUMNS = (
    "id",
    "type",
    "stac_version",
    "stac_extensions",
    "bbox",
    "geometry",
    *PROPERTIES,
    "assets",
    "links",
)


def complete_array_or_null(array_expr: str) -> str:
    """Return a SQL expression that evaluates to the array, or to null if any element is null."""
    return (
        f"IF(forall({array_expr}, element -> element IS NOT NULL), {array_expr}, NULL)"
    )


def _property_expr(column: str, properties: str = "properties") -> str:
    key, shape = PROPERTIES[column]
    value = f"{properties}.`{key}`"
    if column in TIME_PROPERTIES:
        return times.parse_timestamp(value)
    if isinstance(shape, dict):
        return (
            f"CAST({value} AS {json_values.spark_type(dict.fromkeys(SOFTWARE, TEXT))})"
        )
    return complete_array_or_null(value) if isinstance(shape, list) else value


def _build_column_readers() -> dict[str, tuple[str, str]]:
    """Map each supported column to its top-level field and the SQL expression that extracts it."""
    bbox_struct = named_struct(
        {name: f"item.bbox[{i}]" for i, name in enumerate(BBOX_FIELDS)}
    )
    asset_struct = named_struct({"asset_name": "asset.key", "href": "asset.value.href"})
    properties = json_values.parse_variant_map("item.properties")
    type_struct = named_struct(
        {"property": "member.key", "json_type": json_values.type_name("member.value")}
    )
    property_types = f"transform(map_entries({properties}), member -> {type_struct})"
    return {
        **{name: (name, f"item.{name}") for name in ITEM_SHAPE},
        **{column: ("properties", _property_expr(column)) for column in PROPERTIES},
        "property_types": ("properties", property_types),
        "stac_extensions": (
            "stac_extensions",
            complete_array_or_null("item.stac_extensions"),
        ),
        "bbox": (
            "bbox",
            f"IF(array_size({complete_array_or_null('item.bbox')}) = 4, {bbox_struct}, NULL)",
        ),
        **dict.fromkeys(
            ["geometry", "shape"], ("geometry", wkb.parse_geojson("item.geometry"))
        ),
        "assets": (
            "assets",
            f"transform(map_entries(item.assets), asset -> {asset_struct})",
        ),
        "n_assets": ("assets", "array_size(map_keys(item.assets))"),
    }


COLUMN_READERS = _build_column_readers()


def parse_items(
    documents: DataFrame, columns: Sequence[str] = STANDARD_COLUMNS
) -> DataFrame:
    """Add the requested item columns and `usable`, true if `body` is a single valid JSON object.

    Only the fields these columns need are extracted; the rest of the body is only validated.
    """
    fields = [COLUMN_READERS[name][0] for name in columns] or ["id"]
    item_expr = json_values.parse_object(
        "body", {name: ITEM_SHAPE[name] for name in fields}
    )
    parsed = with_column_computed_once(documents, "item", item_expr)
    if requested_properties := dict(
        PROPERTIES[name] for name in columns if name in PROPERTIES
    ):
        properties_expr = json_values.parse_object(
            "item.properties", requested_properties
        )
        parsed = with_column_computed_once(parsed, "properties", properties_expr)
    items = parsed.selectExpr(
        *documents.columns,
        "item IS NOT NULL AS usable",
        *(f"{COLUMN_READERS[name][1]} AS {name}" for name in columns),
    )
    if "geometry" in columns:
        items = with_column_computed_once(items, "_shape", "geometry")
        items = items.withColumn("geometry", wkb.from_shape("_shape")).drop("_shape")
    return items


def parse_usable_items(
    documents: DataFrame, columns: Sequence[str] = STANDARD_COLUMNS
) -> DataFrame:
    """Replace `body` with the requested item columns and drop unusable documents."""
    return parse_items(documents, columns).filter("usable").drop("body", "usable")


def encode_geometries(documents: DataFrame) -> DataFrame:
    """Return each usable document's footprint as WKB, with its geometry type and point count."""
    encoded = parse_usable_items(documents, ["shape"]).withColumn(
        "geometry", wkb.from_shape("shape")
    )
    return encoded.selectExpr(
        "url",
        f"{wkb.type_name('geometry')} AS geometry_type",
        "shape.n_points",
        "geometry",
    )
