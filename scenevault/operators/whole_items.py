"""Convert complete STAC items to and from STAC GeoParquet columns without losing any fields.

Nearly all documents match one of a few JSON schemas known to be compatible with the columns, and
are parsed in a single pass of Spark's JSON reader. The rest are parsed value by value: type
mismatches become null, and fields that do not round-trip are stored in `REMAINDER_COLUMN`.

Files use this storage schema. Readers also get the normalized archive columns, such as
`cloud_cover` for `eo:cloud_cover`, which have the same types in every collection.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from scenevault import schemas
from scenevault.functions import json_values, times, wkb
from scenevault.functions.json_values import (
    VARIANT_MAP_TYPE,
    STRICT_OPTIONS,
    cast,
    to_json_without_nulls,
)
from scenevault.functions.sql import let, literal, named_struct
from scenevault.functions.types import to_ddl, get_field_types, quoted, to_struct_type
from scenevault.layout import MONTH_KEY
from scenevault.operators.frames import with_column_computed_once, aggregate_by
from scenevault.operators.item_schema import (
    ASSET_OBJECTS,
    REMAINDER_COLUMN,
    fits,
    property_keys,
)
from scenevault.operators.items import (
    BBOX_FIELDS,
    PROPERTIES,
    SOFTWARE,
    TIME_PROPERTIES,
    complete_array_or_null,
)

PLAIN_FIELDS = ("type", "stac_version", "stac_extensions", "id", "links", "assets")
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
TYPE_CATEGORIES = {
    "timestamp": TIMESTAMP_TYPES,
    "number": NumericType,
    "boolean": BooleanType,
    "array": ArrayType,
    "object": (StructType, MapType),
    "string": DataType,
}


def with_document(df: DataFrame) -> DataFrame:
    """Add a `document` variant column that is null unless `body` is a single valid JSON object."""
    return with_column_computed_once(df, "document", json_values.parse_variant("body"))


def to_item_columns(
    df: DataFrame,
    schema: StructType,
    shapes: Mapping[int, str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Parse each valid `body` into the `schema` and remainder columns, keeping `passthrough_cols`.

    Each row must have a `shape_id`; `shapes` maps the common IDs to their JSON schemas.
    """
    column_types = get_field_types(schema)
    keys_by_column = property_keys(schema.names)
    timestamp_cols = [
        name
        for name in keys_by_column
        if isinstance(column_types[name], TIMESTAMP_TYPES)
    ]
    read_types = {
        name: StringType() if name in timestamp_cols else column_types[name]
        for name in keys_by_column
    }
    plain_fields = {
        name: column_types[name] for name in PLAIN_FIELDS if name in column_types
    }
    item_fields = plain_fields | {
        "bbox": ArrayType(DoubleType()),
        "properties": to_struct_type(
            {keys_by_column[name]: dtype for name, dtype in read_types.items()}
        ),
    }
    exprs = {name: f"properties.{quoted(name)}" for name in keys_by_column}
    exprs |= {
        n: f"CAST({times.parse_timestamp(exprs[n])} AS {to_ddl(column_types[n])})"
        for n in timestamp_cols
    }
    bbox_size = f"array_size({complete_array_or_null('item.bbox')})"
    max_offset = "size(item.bbox) div 2"
    bounds = (
        f"item.bbox[{index}]"
        for index in (0, 1, f"int({max_offset})", f"int({max_offset}) + 1")
    )
    bbox_expr = f"IF({bbox_size} IN (4, 6), {named_struct(dict(zip(BBOX_FIELDS, bounds, strict=True)))}, NULL)"
    loss_conditions = {
        "bbox": f"NOT {bbox_size} <=> 4",
        "geometry": "shape.exact IS NOT TRUE",
    }
    parse_failures = {
        keys_by_column[name]: f"typed.{quoted(name)} IS NULL" for name in timestamp_cols
    }
    remainder_conditions = [
        "NOT exact OR properties IS NULL",
        *(
            f"item.{name} IS NOT NULL AND {condition}"
            for name, condition in loss_conditions.items()
        ),
        *(
            f"properties.{quoted(name)} IS NOT NULL AND {parse_failures[keys_by_column[name]]}"
            for name in timestamp_cols
        ),
    ]

    parsed_df = (
        df.selectExpr(
            *passthrough_cols,
            "body",
            f"inline(array({_read_item(item_fields, shapes)}))",
        )
        .selectExpr(
            "*",
            f"CAST(item.properties AS {to_ddl(to_struct_type(read_types))}) AS properties",
            f"{wkb.parse_geojson('item.geometry')} AS shape",
        )
        .selectExpr("*", f"{named_struct(exprs)} AS typed")
    )
    return parsed_df.selectExpr(
        *(f"item.{name}" for name in plain_fields),
        "shape AS geometry",
        f"{bbox_expr} AS bbox",
        "typed.*",
        f"IF({' OR '.join(remainder_conditions)}, {_remainder_expr(loss_conditions, parse_failures)}, NULL) AS {REMAINDER_COLUMN}",
        *passthrough_cols,
    ).withColumn("geometry", wkb.from_shape("geometry"))


def with_item_json(scenes_df: DataFrame) -> DataFrame:
    """Add an `item_json` column with each archive row serialized as nested, single-line JSON.

    Null values are omitted, except for the required datetime and geometry fields.
    """
    stored_exprs = _stored_column_exprs(scenes_df)
    column_types = get_field_types(scenes_df.schema)
    property_exprs = {
        key: (
            times.format_timestamp(stored_exprs[name])
            if isinstance(column_types.get(name), TIMESTAMP_TYPES)
            else stored_exprs[name]
        )
        for name, key in property_keys(stored_exprs).items()
    }
    datetime_expr = f"CAST({property_exprs.get('datetime', 'NULL')} AS variant)"
    field_exprs = {
        name: stored_exprs[name]
        for name in (*PLAIN_FIELDS, "collection")
        if name in stored_exprs
    } | {
        "bbox": f"IF(bbox IS NULL, NULL, array({', '.join(_box_sides(column_types['bbox']))}))",
        "geometry": "parse_json(coalesce(item_json, 'null'))",
        "properties": named_struct(
            property_exprs
            | {"datetime": f"coalesce({datetime_expr}, parse_json('null'))"}
        ),
    }
    df = scenes_df.withColumn("item_json", wkb.to_geojson("geometry"))
    df = df.withColumn(
        "item_json", F.expr(to_json_without_nulls(named_struct(field_exprs)))
    )
    if REMAINDER_COLUMN not in stored_exprs:
        return df
    merged_json = f"IF({REMAINDER_COLUMN} IS NULL, item_json, {_merge_item_json('item_json', REMAINDER_COLUMN)})"
    return df.withColumn("item_json", F.expr(merged_json))


def to_storage_schema(scenes_df: DataFrame) -> DataFrame:
    """Convert archive rows to the storage schema, preferring STAC columns over archive aliases."""
    stored_exprs = _stored_column_exprs(scenes_df)
    return scenes_df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in stored_exprs.items())
    )


def archive_column_exprs(column_types: dict[str, DataType]) -> dict[str, str]:
    """Return SQL expressions for read-schema columns that are missing or stored differently."""
    keys_by_column = {column: key for column, (key, _) in PROPERTIES.items()}
    exprs = {
        name: _cast_stored_value(
            quoted(keys_by_column.get(name, name)),
            column_types.get(keys_by_column.get(name)),
            target_type,
        )
        for name, target_type in get_field_types(
            StructType.fromDDL(schemas.READ_COLUMNS)
        ).items()
        if name not in column_types
    }
    ntz_cols = (
        name for name in TIME_PROPERTIES if column_types.get(name) == TimestampNTZType()
    )
    exprs |= {name: f"timestamp({name})" for name in ntz_cols}
    if isinstance(column_types.get("assets"), StructType | MapType):
        hrefs = f"from_json({to_json_without_nulls('assets')}, 'map<string, struct<href: string>>')"
        asset = named_struct({"asset_name": "asset.key", "href": "asset.value.href"})
        exprs |= {"assets": f"transform(map_entries({hrefs}), asset -> {asset})"}
        exprs |= {ASSET_OBJECTS: quoted("assets")}
    return exprs


def string_property_expr(df: DataFrame, key: str) -> str:
    """Return a SQL expression for a property's string values, regardless of its column type."""
    source_exprs = [
        json_values.text(json_values.to_variant(quoted(name)))
        for name, property_key in property_keys(df.columns).items()
        if property_key == key
    ]
    if REMAINDER_COLUMN in df.columns:
        remainder_properties = cast(
            f"parse_json({REMAINDER_COLUMN})", "properties", VARIANT_MAP_TYPE
        )
        source_exprs.append(
            json_values.text(f"try_element_at({remainder_properties}, {literal(key)})")
        )
    return f"coalesce({', '.join([*source_exprs, 'string(NULL)'])})"


def with_property(
    stored_df: DataFrame, key: str, value: str, condition: str
) -> DataFrame:
    """Set a scalar property on the storage-schema rows that match `condition`."""
    column_types = get_field_types(stored_df.schema)
    column = quoted(key)
    cast_value = (
        f"try_cast({value} AS {to_ddl(column_types[key])})"
        if key in column_types
        else value
    )
    remainder_value = f"coalesce(CAST(IF({cast_value} = {value}, NULL, {value}) AS variant), parse_json('null'))"
    patch = (
        f"to_json({named_struct({'properties': named_struct({key: remainder_value})})})"
    )
    remainder = REMAINDER_COLUMN if REMAINDER_COLUMN in column_types else "string(NULL)"
    new_remainder = _merge_item_json(f"coalesce({remainder}, '{{}}')", patch)
    new_remainder = f"""nullif({new_remainder}, '{{"properties":{{}}}}')"""
    new_value = f"IF({cast_value} = {value}, {cast_value}, NULL)"
    old_value = column if key in column_types else "NULL"
    return stored_df.withColumns(
        {
            key: F.expr(f"IF({condition}, {new_value}, {old_value})"),
            REMAINDER_COLUMN: F.expr(f"IF({condition}, {new_remainder}, {remainder})"),
        }
    )


def profile_properties(stored_df: DataFrame) -> DataFrame:
    """Compute monthly value counts, type mismatch counts and min/max for each property column."""
    column_types = get_field_types(stored_df.schema)
    profile_structs = []
    for name, key in property_keys(column_types).items():
        category = next(
            category
            for category, classes in TYPE_CATEGORIES.items()
            if isinstance(column_types[name], classes)
        )
        column = quoted(name)
        profile_fields = {
            "property": literal(key),
            "kind": literal(category),
            "has_value": f"{column} IS NOT NULL",
            "is_misfit": f"{column} IS NULL AND array_contains({REMAINDER_COLUMN}, {literal(key)})",
            "number": f"double({column if category == 'number' else 'NULL'})",
            "time": f"timestamp({column if category == 'timestamp' else 'NULL'})",
        }
        profile_structs.append(named_struct(profile_fields))
    remainder_properties = cast(
        f"parse_json({REMAINDER_COLUMN})", "properties", VARIANT_MAP_TYPE
    )
    remainder_keys = (
        f"map_keys({remainder_properties})"
        if REMAINDER_COLUMN in column_types
        else "CAST(NULL AS array<string>)"
    )
    exploded_df = stored_df.withColumn(
        REMAINDER_COLUMN, F.expr(remainder_keys)
    ).selectExpr(*MONTH_KEY, f"inline(array({', '.join(profile_structs)}))")
    return aggregate_by(
        exploded_df.filter("has_value OR is_misfit"),
        [*MONTH_KEY, "property", "kind"],
        n_values="count_if(has_value)",
        n_misfits="count_if(is_misfit)",
        min_number="min(number)",
        max_number="max(number)",
        min_time="min(time)",
        max_time="max(time)",
    )


def _read_item(field_types: dict[str, DataType], shapes: Mapping[int, str]) -> str:
    """Return SQL for the parsed `item` (geometry as text) and whether it is known to be `exact`."""
    object_type = MapType(StringType(), VariantType())
    read_schema = to_struct_type(
        field_types | {"geometry": object_type, "collection": VariantType()}
    )
    compatible_ids = [
        f"{shape_id}L" for shape_id, shape in shapes.items() if fits(shape, read_schema)
    ]
    string_fields = dict.fromkeys(["geometry", "malformed"], StringType())
    fast_parse = f"from_json(body, {literal(to_ddl(to_struct_type(field_types | string_fields)))}, {STRICT_OPTIONS})"
    fast_item = named_struct(
        {name: f"quick.{name}" for name in (*field_types, "geometry")}
    )
    field_exprs = {
        name: f"try_element_at(fields, '{name}')" for name in (*field_types, "geometry")
    }
    fallback_item = {
        name: _strict_cast(field_exprs[name], dtype)
        for name, dtype in field_types.items()
    }
    fallback_item = let(
        "fields",
        json_values.parse_variant_map("body"),
        named_struct(
            fallback_item | {"geometry": f"to_json({field_exprs['geometry']})"}
        ),
    )
    is_exact = "quick IS NOT NULL AND quick.malformed IS NULL"
    return let(
        "quick",
        f"IF(shape_id IN ({', '.join(compatible_ids) or 'NULL'}), {fast_parse}, NULL)",
        named_struct(
            {"exact": is_exact, "item": f"IF({is_exact}, {fast_item}, {fallback_item})"}
        ),
    )


def _strict_cast(value: str, data_type: DataType) -> str:
    """Return SQL that casts a variant to `data_type`, with nulls for mismatched JSON types."""
    match data_type:
        case VariantType():
            return value
        case StructType():
            field_exprs = {
                name: _strict_cast(
                    f"try_element_at(members, {literal(name)})", field_type
                )
                for name, field_type in get_field_types(data_type).items()
            }
            cast_value = f"IF(members IS NULL, NULL, {named_struct(field_exprs)})"
            return let("members", cast(value, None, VARIANT_MAP_TYPE), cast_value)
        case MapType():
            element_expr = _strict_cast("inner", data_type.valueType)
            return f"transform_values({cast(value, None, VARIANT_MAP_TYPE)}, (_, inner) -> {element_expr})"
        case ArrayType():
            element_expr = _strict_cast("inner", data_type.elementType)
            return f"transform({cast(value, None, 'array<variant>')}, inner -> {element_expr})"
    cast_value = cast(value, None, to_ddl(data_type))
    json_type = f"left(schema_of_variant({value}), 2)"
    if not isinstance(data_type, NumericType):
        return f"IF({json_type} = '{'BO' if data_type == BooleanType() else 'ST'}', {cast_value}, NULL)"
    is_compatible = f"{json_type} IN ('BI', 'DE', 'DO')"
    if isinstance(data_type, IntegralType):
        is_compatible += f" AND {cast_value} = {cast(value, None, 'double')}"
    return f"IF({is_compatible}, {cast_value}, NULL)"


def _remainder_expr(
    field_conditions: dict[str, str], property_conditions: dict[str, str]
) -> str:
    """Return SQL serializing `body` fields and properties that `item` loses or a condition flags."""

    def build_lost_fields_expr(key: str | None, conditions: dict[str, str]) -> str:
        is_different = "NOT to_json(value) <=> to_json(try_element_at(given_back, key))"
        cases = " ".join(
            f"WHEN {literal(name)} THEN {condition}"
            for name, condition in conditions.items()
        )
        is_lost = (
            f"NOT is_variant_null(value) AND CASE key {cases} ELSE {is_different} END"
        )
        lost_fields = f"map_filter({cast('document', key, VARIANT_MAP_TYPE)}, (key, value) -> {is_lost})"
        round_tripped = cast(
            f"parse_json({to_json_without_nulls('item')})", key, VARIANT_MAP_TYPE
        )
        return let("given_back", round_tripped, lost_fields)

    fields = build_lost_fields_expr(
        None, field_conditions | dict.fromkeys(["collection", "properties"], "false")
    )
    properties = f"""coalesce(
        parse_json(to_json({build_lost_fields_expr("properties", property_conditions)})),
        {cast("document", "properties", "variant")}, parse_json('null'))"""
    remainder_json = f"to_json(map_concat({fields}, map('properties', {properties})))"
    remainder_json = let("document", "parse_json(body)", remainder_json)
    return let("text", remainder_json, """nullif(text, '{"properties":{}}')""")


def _merge_item_json(item: str, patch: str) -> str:
    """Return SQL that overwrites fields and individual properties of `item` with those in `patch`."""

    def build_merge_expr(key: str | None) -> str:
        old_map = f"coalesce({cast('old', key, VARIANT_MAP_TYPE)}, map())"
        merged_map = f"map_zip_with({old_map}, {cast('new', key, VARIANT_MAP_TYPE)}, (_, a, b) -> coalesce(b, a))"
        return f"map_filter({merged_map}, (_, value) -> NOT is_variant_null(value))"

    properties = (
        f"coalesce(parse_json(to_json({build_merge_expr('properties')})), field)"
    )
    fields = f"transform_values({build_merge_expr(None)}, (key, field) -> "
    fields += f"IF(key = 'properties', {properties}, field))"
    return let(
        "old",
        f"parse_json({item})",
        let("new", f"parse_json({patch})", f"to_json({fields})"),
    )


def _stored_column_exprs(scenes_df: DataFrame) -> dict[str, str]:
    column_types = get_field_types(scenes_df.schema)
    exprs = {"type": "'Feature'"} | {name: quoted(name) for name in column_types}
    for column, (key, shape) in PROPERTIES.items():
        if column != key and exprs.pop(column, None):
            exprs.setdefault(key, f"CAST({column} AS {json_values.spark_type(shape)})")
    if ASSET_OBJECTS in exprs:
        exprs["assets"] = exprs.pop(ASSET_OBJECTS)
    elif isinstance(column_types.get("assets"), ArrayType):
        # Deduplicate assets by name, keeping the first occurrence, and drop unnamed assets.
        unique_assets = "filter(assets, (a, i) -> array_position(assets.asset_name, a.asset_name) = i + 1)"
        entries = f"transform({unique_assets}, a -> struct(a.asset_name, struct(a.href AS href)))"
        exprs["assets"] = f"map_from_entries({entries})"
    return exprs | {"collection": "collection_id"}


def _cast_stored_value(
    value: str, source_type: DataType | None, target_type: DataType
) -> str:
    """Return SQL that casts a stored value to `target_type`, or to null if it is incompatible."""
    match source_type, target_type:
        case ArrayType(), ArrayType():
            element_expr = _cast_stored_value(
                "inner", source_type.elementType, target_type.elementType
            )
            return complete_array_or_null(
                f"transform({value}, inner -> {element_expr})"
            )
        case StructType(), StructType():
            field_types = get_field_types(source_type)
            field_exprs = {
                name: _cast_stored_value(
                    f"{value}.{quoted(key)}",
                    field_types.get(key),
                    target_type[name].dataType,
                )
                for name, key in SOFTWARE.items()
            }
            return f"IF({value} IS NULL, NULL, {named_struct(field_exprs)})"
        case NumericType(), NumericType() if source_type != target_type:
            cast_value = f"try_cast({value} AS {to_ddl(target_type)})"
            return (
                cast_value
                if target_type == DoubleType()
                else f"IF({cast_value} = {value}, {cast_value}, NULL)"
            )
    return (
        value if source_type == target_type else f"CAST(NULL AS {to_ddl(target_type)})"
    )


def _box_sides(bbox_type: StructType) -> list[str]:
    bounds = ("xmin", "ymin", "zmin", "xmax", "ymax", "zmax")
    return [f"bbox.{bound}" for bound in bounds if bound in bbox_type.names]
