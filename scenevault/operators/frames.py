"""Helpers for building DataFrames and controlling how they are evaluated."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size from a small driver-side list, such as planned days."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregate expressions."""
    columns = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return rows.groupBy(*keys).agg(*columns)


def with_column_computed_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column without downstream filters re-evaluating it.

    Predicate pushdown inlines a projected expression into the filter, which would, for example,
    parse a body once per reference. Wrapping the expression in a generator blocks the pushdown.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def ensure_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has too few partitions to parallelise expensive per-row work.

    JSON compresses so well that a single input split can take seconds to parse. Large tables
    already have enough partitions and are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *keys)
        if rows.rdd.getNumPartitions() * 2 <= cores
        else rows
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
