"""Write GeoParquet files with the `geo` footer metadata that geospatial readers require.

Spark's Parquet writer cannot add custom footer metadata, so tasks write these files with Arrow.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from scenevault import layout
from scenevault.functions import wkb
from scenevault.layout import MONTH_KEY
from scenevault.model import Month
from scenevault.operators.items import BBOX_FIELDS
from scenevault.operators.quality import EXTENT, geo_extents
from scenevault.sources import storage
from scenevault.sources.batches import consecutive_runs, for_each_partition, system_pool

GEOPARQUET_VERSION = "1.1.0"
COMPRESSION = "zstd"
ROW_GROUP_BYTES = 32 << 20

# The leading underscore makes Parquet readers skip this file.
METADATA_FILE = "_geo.json"

# Not written to files: these can be derived from the partition path and row position.
EXCLUDED_COLUMNS = (*MONTH_KEY, "pos")

WRITTEN_FILES_SCHEMA = """
    path string, collection_id string, file_year int, file_month int, part bigint, size bigint,
    n_rows bigint, min_micros bigint, max_micros bigint, geometry_types array<string>,
    xmin double, ymin double, xmax double, ymax double
"""


def build_geo_metadata(extent: Mapping, include_covering: bool = True) -> str:
    """Build the `geo` metadata JSON from an extent's `geometry_types` and bounding box."""
    column_metadata = {"encoding": "WKB", "geometry_types": extent["geometry_types"]}
    if extent.get("xmin") is not None:
        column_metadata["bbox"] = [extent[field] for field in BBOX_FIELDS]
    if include_covering:
        column_metadata["covering"] = {
            "bbox": {field: ["bbox", field] for field in BBOX_FIELDS}
        }
    metadata = {"primary_column": "geometry", "columns": {"geometry": column_metadata}}
    return json.dumps({"version": GEOPARQUET_VERSION, **metadata})


def write_month_metadata(
    scenes: DataFrame, root: str, version: str = layout.DEFAULT_VERSION
) -> DataFrame:
    """Write a `geo` metadata file to each month's folder and return the computed extents."""
    store = storage.Folder(storage.qualify_location(scenes.sparkSession, root))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        for extent in chain.from_iterable(batch.to_pylist() for batch in batches):
            month = Month(*(extent[key] for key in MONTH_KEY))
            collection_path = layout.collection_folder(version, month.collection_id)
            path = f"{collection_path}/{layout.month_folder(month)}/{METADATA_FILE}"
            store.write(path, build_geo_metadata(extent).encode())

    extents = geo_extents(scenes).checkpoint()
    for_each_partition(extents, write_partition)
    return extents


def write_files(
    df: DataFrame,
    part_expr: str,
    store: storage.Folder,
    build_path: Callable[[Month, int], str],
) -> DataFrame:
    """Write one file per group of consecutive rows with the same month and `part_expr` value.

    Returns one metadata row per file. Files are only written when the result is evaluated.
    """
    stat_exprs = {}
    if "datetime" in df.columns:
        stat_exprs |= dict.fromkeys(
            ["min_micros", "max_micros"], "unix_micros(timestamp(datetime))"
        )
    if "bbox" in df.columns:
        stat_exprs |= EXTENT
    if "geometry" in df.columns:
        stat_exprs["geometry_types"] = wkb.type_name("geometry")
    prepared_df = df.selectExpr(
        "*",
        f"concat_ws('/', file_year, file_month, {part_expr}, collection_id) AS _name",
        *(f"{expr} AS _{stat}" for stat, expr in stat_exprs.items()),
    ).drop(*EXCLUDED_COLUMNS)
    columns = prepared_df.columns
    result_schema = to_arrow_schema(StructType.fromDDL(WRITTEN_FILES_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch.rename_columns(columns) for batch in batches)
        for file_key, file_batches in consecutive_runs(batches, "_name"):
            year, month, part_number, collection_id = file_key.split("/", 3)
            month = Month(collection_id, int(year), int(month))
            file_info = dict(zip(MONTH_KEY, month, strict=True), part=int(part_number))
            file_info["path"] = build_path(month, file_info["part"])
            with store.create(file_info["path"]) as stream:
                file_info |= _write_file(
                    stream,
                    (batch.drop_columns("_name") for batch in file_batches),
                    stat_exprs,
                )
            yield pa.RecordBatch.from_pylist([file_info], result_schema)

    # Use positional column names, since Spark would parse a dot in a name as nested field access.
    return prepared_df.toDF(*(f"c{n}" for n in range(len(columns)))).mapInArrow(
        write_partition, WRITTEN_FILES_SCHEMA
    )


def empty_file(schema: StructType) -> bytes:
    table = to_arrow_schema(schema).empty_table()
    geo_metadata = build_geo_metadata({"geometry_types": []}, "bbox" in schema.names)
    sink = pa.BufferOutputStream()
    pq.write_table(table.replace_schema_metadata({"geo": geo_metadata}), sink)
    return sink.getvalue().to_pybytes()


def _write_file(
    stream: pa.NativeFile, batches: Iterator[pa.RecordBatch], stat_exprs: Mapping
) -> dict:
    """Write one file and return its statistics, aggregated from the `_<stat>` helper columns.

    Only one row group is held in memory at a time, regardless of file size.
    """
    row_group = _next_row_group(batches)
    stat_columns = [f"_{stat}" for stat in stat_exprs]
    stat_values = {stat: set() for stat in stat_exprs}
    schema = row_group.drop_columns(stat_columns).schema
    n_rows = 0
    with (
        system_pool() as pool,
        pq.ParquetWriter(
            stream, schema, compression=COMPRESSION, store_schema=False
        ) as writer,
    ):
        while row_group is not None:
            writer.write_table(row_group.drop_columns(stat_columns))
            n_rows += row_group.num_rows
            for stat, values in stat_values.items():
                values.update(pc.min_max(row_group[f"_{stat}"]).as_py().values())
            # Release freed buffers to the OS, or heap fragmentation grows with each row group.
            del row_group
            pool.release_unused()
            row_group = _next_row_group(batches)
        stats = {stat: sorted(values - {None}) for stat, values in stat_values.items()}
        for stat in stats.keys() - {"geometry_types"}:
            stats[stat] = (min if "min" in stat else max)(stats[stat], default=None)
        if "geometry_types" in stats:
            writer.add_key_value_metadata(
                {"geo": build_geo_metadata(stats, "bbox" in schema.names)}
            )
    return stats | {"n_rows": n_rows, "size": stream.tell()}


def _next_row_group(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= ROW_GROUP_BYTES:
            break
    return pa.Table.from_batches(buffered) if buffered else None
