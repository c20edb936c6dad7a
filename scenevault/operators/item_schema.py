"""Schema inference for a collection's items, based on the JSON types in all its documents.

The schema follows STAC GeoParquet: the item's top-level fields, plus one column per property.
Spark counts documents by shape (their variant schema). Only the distinct shapes are parsed, on
the executors, and only one count per field and type is collected to plan the write.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, when, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from scenevault import schemas
from scenevault.functions.types import get_field_types, to_struct_type
from scenevault.layout import MONTH_KEY
from scenevault.operators.frames import aggregate_by
from scenevault.operators.items import PROPERTIES, TIME_PROPERTIES

# JSON text for values the other columns cannot store losslessly; null for nearly all items.
REMAINDER_COLUMN = "item_remainder"

# Holds the stored `assets` value when the `assets` column is a list of names and hrefs.
ASSET_OBJECTS = "asset_objects"

ITEM_FIELDS_DDL = """
    type string, stac_version string, stac_extensions array<string>, id string,
    links array<struct<href: string, rel: string>>, assets struct<>
"""

# Non-property columns: top-level item fields, and columns added by jobs and readers.
RESERVED_NAMES = frozenset(
    [
        *"type stac_version stac_extensions id collection geometry bbox links assets".split(),
        *"url curve_index query_day file_path n_copies n_months merge_action merge_run".split(),
        *"year month pos action item_json _file _row".split(),
        *(column for column, (key, _) in PROPERTIES.items() if column != key),
        *MONTH_KEY,
        REMAINDER_COLUMN,
        ASSET_OBJECTS,
    ]
)
ESCAPE_PREFIX = "properties:"

# All other numbers are stored as doubles, since a later month may contain fractional values.
INTEGER_PROPERTIES = ("proj:epsg", "proj:shape", "sat:relative_orbit")

# Variant schema type names for each JSON type. Frequency ties go to the type listed first.
JSON_TYPES = {
    DoubleType(): ("BIGINT", "DECIMAL", "DOUBLE"),
    StringType(): ("STRING",),
    BooleanType(): ("BOOLEAN",),
    ArrayType(NullType()): ("ARRAY",),
    StructType(): ("OBJECT",),
}

# The Spark types that can store each variant type unchanged. Numbers are treated as doubles.
COMPATIBLE_SPARK_TYPES = {
    name: (type(dtype),) for dtype, names in JSON_TYPES.items() for name in names
} | {
    "BIGINT": (DoubleType, IntegralType),
    "OBJECT": (StructType, MapType),
}

# Parquet does not support empty structs, so objects that are always empty get this field.
PLACEHOLDER_FIELDS = {"_empty": BooleanType()}

# Rarer or deeper nested fields are left out of the schema and kept in the remainder column.
MAX_NESTED_FIELDS = 1000
MAX_DEPTH = 6

SHAPE_TOKEN_PATTERN = re.compile(r"(?:(`(?:[^`]|``)*`|\w+): )?([A-Z]+)(<?)|>")


@dataclass
class TypeCounts:
    """Type frequencies for a field and, recursively, its nested fields or array elements."""

    counts: Counter[str] = field(default_factory=Counter)
    inner: dict[str | None, Self] = field(
        default_factory=lambda: defaultdict(TypeCounts)
    )

    @classmethod
    def pooled(cls, nodes: Iterable[Self]) -> Self:
        merged = cls()
        for node in nodes:
            merged.counts += node.counts
            for key, child in node.inner.items():
                merged.inner[key] = cls.pooled([merged.inner[key], child])
        return merged

    def members(self) -> list[str]:
        """Return the nested field names, most frequent first."""
        keys = (
            key for key, child in self.inner.items() if key is not None and child.counts
        )
        return sorted(keys, key=lambda key: (-self.inner[key].counts.total(), key))


def shape_expr(document: str) -> str:
    """Return a SQL expression for a variant's schema, without decimal precision and scale."""
    precision_pattern = r"(`[^`]*`)|(?<=DECIMAL)\([0-9]+,[0-9]+\)"
    return (
        f"regexp_replace(schema_of_variant({document}), r'{precision_pattern}', '$1')"
    )


def with_shape_id(df: DataFrame) -> DataFrame:
    """Add `shape_id`, keeping the long `shape` string only on its first occurrence per batch."""

    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), bool)
        mask[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(mask)

    hashed = df.withColumn("shape_id", xxhash64("shape"))
    is_first = arrow_udf(is_first_occurrence, BooleanType())("shape_id")
    return hashed.withColumn("shape", when(is_first, col("shape")))


def type_counts_by_collection(shapes: DataFrame) -> dict[str, TypeCounts]:
    """Aggregate rows of `collection_id, shape, n_links` into type counts per collection."""
    field_struct = pa.struct({"path": pa.list_(pa.string()), "type": pa.string()})

    def parse_shapes(batch: pa.Array) -> pa.Array:
        fields = [
            [
                entry
                for entry in _iter_shape_fields(shape)
                if len(entry[0]) <= MAX_DEPTH and entry[1] != "VARIANT"
            ]
            for shape in batch.tolist()
        ]
        return pa.array(fields, pa.list_(field_struct))

    parse_shapes_udf = arrow_udf(
        parse_shapes, "array<struct<path: array<string>, type: string>>"
    )
    counts = aggregate_by(
        shapes.select("collection_id", "n_links", inline(parse_shapes_udf("shape"))),
        ["collection_id", "path", "type"],
        n="sum(n_links)",
    )
    property_path = "IF(get(path, 0) = 'properties', slice(path, 1, 2), array())"
    rank = f"row_number() OVER (PARTITION BY collection_id, {property_path} ORDER BY n DESC, path, type)"
    top_fields = counts.selectExpr("*", f"{rank} AS rank").filter(
        f"rank <= {MAX_NESTED_FIELDS}"
    )
    type_counts = defaultdict(TypeCounts)
    for collection_id, path, type_name, count, _ in top_fields.collect():
        node = type_counts[collection_id]
        for segment in path:
            node = node.inner[segment]
        node.counts[type_name] = count
    return type_counts


def infer_item_schema(
    type_counts: TypeCounts, existing_schema: StructType
) -> StructType:
    """Infer the item schema. Existing columns keep their type but may gain nested fields."""
    existing_types = get_field_types(existing_schema)
    columns = {
        name: _infer_type(
            type_counts.inner[name], existing_types.get(name, declared_type)
        )
        for name, declared_type in get_field_types(
            StructType.fromDDL(ITEM_FIELDS_DDL)
        ).items()
        if type_counts.inner[name].counts or name in ("type", "id")
    }
    columns |= {"geometry": BinaryType(), "bbox": DataType.fromDDL(schemas.BOX)}

    properties = type_counts.inner["properties"]
    name_by_key = {key: name for name, key in property_keys(existing_types).items()}
    used_names = {
        name.lower()
        for name in (
            *RESERVED_NAMES,
            *existing_types,
            *(key for key, _ in PROPERTIES.values()),
        )
    }
    name_by_key |= {key: key for key, _ in PROPERTIES.values()}
    for key in dict.fromkeys(["datetime", *properties.members()]):
        if key not in name_by_key:
            is_available = _is_valid_field_name(
                key, used_names
            ) and not key.lower().startswith((ESCAPE_PREFIX, "_"))
            name_by_key[key] = key if is_available else _escape_key(key)
            used_names.add(key.lower())
        default_type = TimestampType() if key in TIME_PROPERTIES else NullType()
        base_type = existing_types.get(name_by_key[key], default_type)
        columns[name_by_key[key]] = _infer_type(
            properties.inner[key], base_type, key in INTEGER_PROPERTIES
        )
    return to_struct_type(columns)


def fits(shape: str, schema: StructType) -> bool:
    """Return whether every field in a shape exists in the schema with a compatible type."""
    for path, type_name in _iter_shape_fields(shape):
        field_type = schema
        for segment in path:
            match field_type:
                case StructType():
                    field_type = get_field_types(field_type).get(segment)
                case ArrayType():
                    field_type = field_type.elementType
                case MapType():
                    field_type = field_type.valueType
        if not isinstance(
            field_type, (VariantType, *COMPATIBLE_SPARK_TYPES.get(type_name, ()))
        ):
            return False
    return True


def property_keys(columns: Iterable[str]) -> dict[str, str]:
    """Map each property column to its JSON key, skipping reserved columns."""
    return {
        name: (
            unquote(name.removeprefix(ESCAPE_PREFIX))
            if name.startswith(ESCAPE_PREFIX)
            else name
        )
        for name in columns
        if name not in RESERVED_NAMES
    }


def unify_column_names(columns: Iterable[str]) -> dict[str, str]:
    """Return a rename mapping that gives each property one unique name across collections."""
    columns, name_by_key, used_names = list(columns), {}, set()
    key_by_name = property_keys(columns)
    for name, key in key_by_name.items():
        name_by_key.setdefault(
            key, _escape_key(key) if name.lower() in used_names else name
        )
        used_names.add(name_by_key[key].lower())
    return {
        name: name_by_key[key_by_name[name]] if name in key_by_name else name
        for name in columns
    }


def _escape_key(key: str) -> str:
    """Prefix and percent-encode a conflicting key, including capitals since Spark ignores case."""
    encoded = re.sub(
        "%..|[A-Z]", lambda m: m[0] if m[0][1:] else f"%{ord(m[0]):X}", quote(key)
    )
    return ESCAPE_PREFIX + encoded


def _is_valid_field_name(key: str, used_names: set[str]) -> bool:
    return bool(key) and key.lower() not in used_names and "${" not in key


def _infer_type(
    type_counts: TypeCounts, base_type: DataType, prefer_integer: bool = False
) -> DataType:
    """Extend `base_type` with new fields, or use the most frequent type if it is `NullType`."""
    if base_type == NullType():
        base_type = max(
            JSON_TYPES,
            key=lambda dtype: sum(
                type_counts.counts[name] for name in JSON_TYPES[dtype]
            ),
        )
        if not type_counts.counts:
            base_type = StringType()
        elif base_type == DoubleType() and prefer_integer:
            base_type = (
                base_type
                if type_counts.counts.keys() & {"DECIMAL", "DOUBLE"}
                else LongType()
            )
    match base_type:
        case ArrayType():
            return ArrayType(
                _infer_type(
                    type_counts.inner[None], base_type.elementType, prefer_integer
                )
            )
        case MapType():
            value_counts = TypeCounts.pooled(
                type_counts.inner[key] for key in type_counts.members()
            )
            return MapType(
                base_type.keyType, _infer_type(value_counts, base_type.valueType)
            )
        case StructType():
            fields = get_field_types(base_type)
            used_names = {name.lower() for name in fields}
            for key in type_counts.members():
                if _is_valid_field_name(key, used_names):
                    fields[key] = NullType()
                    used_names.add(key.lower())
            inferred = {
                key: _infer_type(type_counts.inner[key], dtype)
                for key, dtype in fields.items()
            }
            return to_struct_type(inferred or PLACEHOLDER_FIELDS)
    return base_type


def _iter_shape_fields(shape: str) -> Iterator[tuple[list[str | None], str]]:
    """Yield the path and type of each non-null field. None in a path denotes an array element."""
    parents: list[str | None] = []
    for name, type_name, open_bracket in SHAPE_TOKEN_PATTERN.findall(shape):
        if not type_name:
            parents.pop()
            continue
        segment = (
            name[1:-1].replace("``", "`") if name.startswith("`") else name or None
        )
        if type_name != "VOID":
            yield [*parents, segment][1:], type_name
        if open_bracket:
            parents.append(segment)
