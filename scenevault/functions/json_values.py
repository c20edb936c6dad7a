"""Strict JSON parsing with per-field type validation.

Spark's JSON reader is too permissive for catalog data in some cases (it ignores trailing text and
coerces any value to a string) and too strict in others (one type mismatch invalidates a record).
Here, a value with an unexpected JSON type becomes null without affecting other fields.

A shape describes the expected schema: a dict for an object, a single-element list for an array,
`MapShape` for an object with arbitrary keys, or one of the leaf types below.
"""

import secrets
from typing import NamedTuple

from scenevault.functions.sql import first_matching_label, let, literal, named_struct

TEXT = "string"
NUMBER = "double"
INTEGER = "int"
LONG = "bigint"
BOOLEAN = "boolean"

# Leaf types for any JSON value (as a VARIANT) and for an object kept as a JSON string.
ANYTHING, OBJECT_TEXT = "variant", "object text"
VARIANT_MAP_TYPE = "map<string, variant>"

# The input is wrapped in an array, followed by this sentinel, which is random so it cannot be
# spoofed. The input is exactly one JSON value if and only if the sentinel is the second element.
SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"

STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'malformed')"
)

# Matches non-string JSON values that Spark's reader has coerced to strings.
NON_STRING_VALUE_PATTERN = (
    r'\A([\[{]|(true|false|-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?|"-?Infinity")\z)'
)


class MapShape(NamedTuple):
    """Shape of a JSON object with arbitrary keys, parsed as a map."""

    of: "Shape"


Shape = dict[str, "Shape"] | list["Shape"] | MapShape | str


def parse_object(json_str: str, shape: dict[str, Shape]) -> str:
    """Parse JSON into a struct of `shape`, or null if it is not exactly one valid JSON object.

    Most inputs match the shape and need only one `from_json` pass. Inputs that it rejects or
    may have parsed incorrectly fall back to VARIANT parsing, which preserves each value's JSON
    type but is several times slower.
    """
    fields = {
        key: (
            f"IF({_is_object('json', key)}, texts.`{key}`, NULL)"
            if field_shape == OBJECT_TEXT
            else _from_variant("json", key, field_shape)
        )
        for key, field_shape in shape.items()
    }
    variant_fallback = let(
        "texts",
        _parse(json_str, dict.fromkeys(shape, TEXT)),
        f"IF(texts IS NULL, NULL, {let('json', f'try_parse_json({json_str})', named_struct(fields))})",
    )
    needs_reparse = _needs_reparse("quick", shape)
    if OBJECT_TEXT in _leaf_types(shape):
        # A string value starting with a brace would be mistaken for an object.
        needs_reparse += f""" OR contains({json_str}, '"{{')"""
    use_fast_path = f"quick IS NOT NULL AND ({needs_reparse}) IS NOT TRUE"
    return let(
        "quick",
        _parse(json_str, shape),
        f"IF({use_fast_path}, quick, {variant_fallback})",
    )


def parse_variant(json_str: str) -> str:
    """Parse JSON into a variant, or null if it is not exactly one valid JSON object."""
    wrapped = f"""try_parse_json(concat('[', {json_str}, ',"{SENTINEL_KEY}"]'))"""
    is_single_object = f"""try_variant_get(pair, '$[1]', 'string') = '{SENTINEL_KEY}'
                        AND try_variant_get(pair, '$[0]', 'struct<>') IS NOT NULL"""
    return let(
        "pair", wrapped, f"IF({is_single_object}, try_variant_get(pair, '$[0]'), NULL)"
    )


def to_json_without_nulls(value: str) -> str:
    """Serialize a value to JSON, omitting null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'true'))"


def to_variant(value: str) -> str:
    """Convert a value of any type to a variant, omitting null fields."""
    return cast(
        f"parse_json({to_json_without_nulls(named_struct({'value': value}))})",
        "value",
        ANYTHING,
    )


def count_scalar_values(json_str: str) -> str:
    """Count the string, number and boolean values in minified JSON, excluding keys."""
    masked_json = rf"""regexp_replace({json_str}, r'"(?:[^"\\]++|\\.)*+"', '#')"""
    return f"regexp_count({masked_json}, '#(?!:)|true|false|[-+.0-9Ee]++')"


def spark_type(shape: Shape) -> str:
    match shape:
        case dict():
            return f"struct<{', '.join(f'`{key}`: {spark_type(s)}' for key, s in shape.items())}>"
        case MapShape(value_shape):
            return f"map<string, {spark_type(value_shape)}>"
        case [element_shape]:
            return f"array<{spark_type(element_shape)}>"
    return TEXT if shape == OBJECT_TEXT else shape


def cast(variant: str, key: str | None, data_type: str) -> str:
    """Cast a variant or its `key` field to `data_type`. Returns null if the cast fails."""
    path = "$" if key is None else f'$["{key}"]'
    return f"try_variant_get({variant}, {literal(path)}, {literal(data_type)})"


def text(variant: str, key: str | None = None) -> str:
    """Extract a string from a variant. Casting via binary rejects all other JSON types."""
    return f"CAST({cast(variant, key, 'binary')} AS string)"


def parse_variant_map(json_str: str) -> str:
    return cast(f"try_parse_json({json_str})", None, VARIANT_MAP_TYPE)


def type_name(variant: str) -> str:
    """Return the JSON type name of a variant."""
    rules = {
        "null": "coalesce(stored, 'VOID') = 'VOID'",
        "string": "stored = 'STRING'",
        "boolean": "stored = 'BOOLEAN'",
        "array": "startswith(stored, 'ARRAY')",
        "object": "startswith(stored, 'OBJECT')",
    }
    return let(
        "stored", f"schema_of_variant({variant})", first_matching_label(rules, "number")
    )


def _parse(json_str: str, shape: dict[str, Shape]) -> str:
    """Wrap the input with the sentinel and parse it with `from_json`. Returns null on any error."""
    schema = literal(
        f"{SENTINEL_KEY} array<{spark_type(shape | {SENTINEL_KEY: BOOLEAN})}>, malformed string"
    )
    wrapped = f"""concat('{{"{SENTINEL_KEY}":[', {json_str}, ',{{"{SENTINEL_KEY}":true}}]}}')"""
    payload, sentinel = (f"get(read.{SENTINEL_KEY}, {index})" for index in (0, 1))
    is_valid = f"read.malformed IS NULL AND {payload} IS NOT NULL AND {sentinel}.{SENTINEL_KEY}"
    payload_struct = named_struct({key: f"{payload}.`{key}`" for key in shape})
    parsed = f"from_json({wrapped}, {schema}, {STRICT_OPTIONS})"
    return let("read", parsed, f"IF({is_valid}, {payload_struct}, NULL)")


def _needs_reparse(value: str, shape: Shape) -> str:
    """Check whether `from_json` may have coerced a type or kept duplicate map keys."""
    match shape:
        case dict():
            return " OR ".join(
                _needs_reparse(f"{value}.`{key}`", field_shape)
                for key, field_shape in shape.items()
            )
        case MapShape(value_shape):
            has_duplicate_keys = (
                f"size(array_distinct(map_keys({value}))) < size({value})"
            )
            return f"{has_duplicate_keys} OR {_needs_reparse(f'map_values({value})', [value_shape])}"
        case [element_shape]:
            return f"exists({value}, element -> {_needs_reparse('element', element_shape)})"
    coercion_checks = {
        TEXT: f"{value} RLIKE r'{NON_STRING_VALUE_PATTERN}'",
        OBJECT_TEXT: f"NOT startswith({value}, '{{')",
    }
    return coercion_checks.get(shape, "false")


def _leaf_types(shape: Shape) -> set[str]:
    if isinstance(shape, str):
        return {shape}
    return set().union(
        *map(_leaf_types, shape.values() if isinstance(shape, dict) else shape)
    )


def _is_object(variant: str, key: str | None) -> str:
    return f"{cast(variant, key, 'struct<>')} IS NOT NULL"


def _from_variant(variant: str, key: str | None, shape: Shape) -> str:
    """Convert a variant or its `key` field to the type described by `shape`."""
    target = variant if key is None else cast(variant, key, ANYTHING)
    match shape:
        case dict():
            fields = {
                name: _from_variant(target, name, field_shape)
                for name, field_shape in shape.items()
            }
            return f"IF({_is_object(variant, key)}, {named_struct(fields)}, NULL)"
        case MapShape(value_shape):
            entries = cast(variant, key, VARIANT_MAP_TYPE)
            return f"transform_values({entries}, (_, v) -> {_from_variant('v', None, value_shape)})"
        case [element_shape]:
            elements = cast(variant, key, "array<variant>")
            return (
                f"transform({elements}, v -> {_from_variant('v', None, element_shape)})"
            )
    type_checks = {
        ANYTHING: "true",
        OBJECT_TEXT: _is_object(variant, key),
        TEXT: f"schema_of_variant({target}) = 'STRING'",
        NUMBER: f"schema_of_variant({target}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
        INTEGER: f"schema_of_variant({target}) = 'BIGINT'",
        LONG: f"schema_of_variant({target}) = 'BIGINT'",
        BOOLEAN: f"schema_of_variant({target}) = 'BOOLEAN'",
    }
    return f"IF({type_checks[shape]}, {cast(variant, key, spark_type(shape))}, NULL)"
