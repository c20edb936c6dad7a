"""DDL generation and schema merging for Spark types with data-derived field names."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructField,
    StructType,
)

# Type promotions supported by Spark and Iceberg readers, ordered from narrowest to widest.
TYPE_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)


class TypeConflictError(ValueError):
    """Raised when two versions of a column have no compatible common type."""


def quoted(name: str) -> str:
    if "${" in name:
        raise ValueError(f"Spark would read the name {name!r} as a variable")
    return _quote_identifier(name)


def to_ddl(data_type: DataType) -> str:
    match data_type:
        case StructType():
            fields = (
                f"{_quote_identifier(field.name)}: {to_ddl(field.dataType)}"
                for field in data_type
            )
            return f"struct<{', '.join(fields)}>"
        case ArrayType():
            return f"array<{to_ddl(data_type.elementType)}>"
        case MapType():
            return f"map<{to_ddl(data_type.keyType)}, {to_ddl(data_type.valueType)}>"
    return data_type.simpleString()


def get_field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def to_struct_type(fields: dict[str, DataType]) -> StructType:
    return StructType([StructField(*field) for field in fields.items()])


def unify_schemas(schemas: Iterable[StructType]) -> StructType:
    return reduce(unify, (schema.toNullable() for schema in schemas), StructType())


def unify(one: DataType, other: DataType, path: str = "") -> DataType:
    """Return a common type that can read Parquet columns of either type, merging fields by name."""
    match one, other:
        case StructType(), StructType():
            fields = get_field_types(one)
            names_by_lowercase = {name.lower(): name for name in fields}
            for name, data_type in get_field_types(other).items():
                if names_by_lowercase.get(name.lower(), name) != name:
                    raise TypeConflictError(f"{path}/{name} is spelled in two ways")
                fields[name] = unify(
                    fields.get(name, data_type), data_type, f"{path}/{name}"
                )
            return to_struct_type(fields)
        case ArrayType(), ArrayType():
            return ArrayType(unify(one.elementType, other.elementType, path))
        case MapType(), MapType() if one.keyType == other.keyType:
            return MapType(one.keyType, unify(one.valueType, other.valueType, path))
    for chain in ((one,), *TYPE_WIDENING_CHAINS):
        if one in chain and other in chain:
            return max(one, other, key=chain.index)
    raise TypeConflictError(
        f"{path} is both {one.simpleString()} and {other.simpleString()}"
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
