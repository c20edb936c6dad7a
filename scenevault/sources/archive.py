"""The archive: STAC GeoParquet partitioned by collection, year and month.

The number of files in a month partition depends on its size. Tasks write directly to the partition
folder using file names unique to the run, and the files become visible once the month's commit
marker lists them. Writing the marker is the only step that changes a month and it moves no files,
so a run can safely fail at any point and published snapshots stay readable. A month without a
marker consists of the files that external writers left there.

In DataFrames, the partition columns are `collection_id`, `file_year` and `file_month`.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from typing import NamedTuple, Self
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from scenevault import layout, schemas
from scenevault.functions import json_values
from scenevault.functions.sql import literal
from scenevault.functions.types import (
    TypeConflictError,
    get_field_types,
    quoted,
    to_struct_type,
    unify,
    unify_schemas,
)
from scenevault.layout import MONTH_KEY
from scenevault.model import Month
from scenevault.operators.frames import create_local_dataframe, union_all, with_columns
from scenevault.operators.item_schema import ASSET_OBJECTS, unify_column_names
from scenevault.operators.items import TIME_PROPERTIES
from scenevault.operators.joins import counted_join
from scenevault.operators.ordering import number_runs
from scenevault.operators.whole_items import archive_column_exprs, to_storage_schema
from scenevault.session import map_concurrently
from scenevault.sources import geoparquet, storage
from scenevault.sources.batches import for_each_partition

ROWS_PER_FILE = 1_000_000

MONTH_KEY_SCHEMA = "collection_id string, file_year int, file_month int"
MONTH_FOLDER_PATTERN = re.compile(r"year=(-?[0-9]+)/month=(-?[0-9]+)/")
MANAGED_FILE_PATTERN = re.compile(rf".*/{layout.RUN_NAME_PATTERN}(-[0-9]+)*\.parquet")

# Uncommitted files may belong to an active run, so they only count as orphaned after this long.
ABANDONED_AFTER = timedelta(days=7)


class DataFile(NamedTuple):
    """A data file's collection-relative path, with `datetime` bounds in epoch microseconds."""

    path: str
    size: int
    n_rows: int
    min_micros: int | None
    max_micros: int | None
    last_modified: str | None = None


class CommitMarker(NamedTuple):
    """A month's current files, their schema, and the paths of the files they supersede."""

    files: list[DataFile]
    schema: StructType
    superseded: list[str]

    @classmethod
    def from_json(cls, content: bytes) -> Self:
        fields = json.loads(content)
        files = [DataFile(**file) for file in fields["files"]]
        return cls(files, StructType.fromJson(fields["schema"]), fields["superseded"])

    def to_json(self) -> bytes:
        files = [file._asdict() for file in self.files]
        fields = {
            "files": files,
            "schema": self.schema.jsonValue(),
            "superseded": self.superseded,
        }
        return json.dumps(fields).encode()


class CollectionListing(NamedTuple):
    """A listing of a collection's files, with its commit markers keyed by month folder."""

    listing: list[storage.StoredFile]
    markers: dict[str, CommitMarker]

    @property
    def foreign_files(self) -> list[storage.StoredFile]:
        """Externally written data files in months that have no commit marker."""
        return [
            file
            for file in self.listing
            if _is_data_file(file.path)
            and not MANAGED_FILE_PATTERN.fullmatch(file.path)
            and _extract_month_folder(file.path) not in self.markers
        ]

    @property
    def data_files(self) -> list[str]:
        committed_files = [
            file for marker in self.markers.values() for file in marker.files
        ]
        return sorted(file.path for file in (*committed_files, *self.foreign_files))

    @property
    def superseded_files(self) -> list[str]:
        superseded = {
            path for marker in self.markers.values() for path in marker.superseded
        }
        return [file.path for file in self.listing if file.path in superseded]

    def without(self, months: Iterable[Month]) -> Self:
        folders = {f"{layout.month_folder(month)}/" for month in months}
        return type(self)(
            [
                file
                for file in self.listing
                if _extract_month_folder(file.path) not in folders
            ],
            {
                folder: marker
                for folder, marker in self.markers.items()
                if folder not in folders
            },
        )


class FileSet(NamedTuple):
    """A subset of a collection's files, with their row counts (if known) and read schema."""

    collection_id: str
    location: str
    paths: Mapping[str, int | None]
    schema: StructType

    def read_stored(self, spark: SparkSession, located: bool = False) -> DataFrame:
        """Read with the storage schema. `located` adds the `_file` name and `_row` index."""
        return self._select(
            spark, {name: quoted(name) for name in self.schema.names}, located
        )

    def read(
        self,
        spark: SparkSession,
        located: bool,
        renames: Mapping[str, str],
        variant_columns: Iterable[str],
    ) -> DataFrame:
        """Read with derived archive columns, apply `renames` and convert `variant_columns`."""
        columns = {name: quoted(name) for name in self.schema.names}
        columns |= archive_column_exprs(get_field_types(self.schema))
        columns = {renames.get(name, name): expr for name, expr in columns.items()}
        for name in columns.keys() & variant_columns:
            columns[name] = json_values.to_variant(columns[name])
        return self._select(spark, columns, located)

    def _select(
        self, spark: SparkSession, columns: dict[str, str], located: bool
    ) -> DataFrame:
        partition_types = dict.fromkeys(["year", "month"], IntegerType())
        schema = to_struct_type(get_field_types(self.schema) | partition_types)
        key_exprs = (literal(self.collection_id), "year", "month")
        columns = dict(zip(MONTH_KEY, key_exprs, strict=True)) | columns
        if not self.paths:
            df = create_local_dataframe(spark, [], schema)
        else:
            reader = spark.read.option("basePath", self.location).schema(schema)
            df = reader.parquet(
                *(storage.join(self.location, path) for path in self.paths)
            )
        if located:
            columns |= {"_file": "_metadata.file_name", "_row": "_metadata.row_index"}
        columns.pop("collection", None)
        return df.selectExpr(
            *(f"{expr} AS {quoted(name)}" for name, expr in columns.items())
        )


class Archive:
    """A single version of the archive under `root`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: str = layout.DEFAULT_VERSION,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        self.spark = spark
        self.root = storage.qualify_location(spark, str(root))
        self.version = version
        self.rows_per_file = rows_per_file

    def path(self, collection_id: str) -> str:
        """Return a collection's folder path relative to the root."""
        return layout.collection_folder(self.version, collection_id)

    def location(self, collection_id: str) -> str:
        return storage.join(self.root, self.path(collection_id))

    def folder(self, collection_id: str) -> storage.Folder:
        return storage.Folder(self.location(collection_id))

    def collection_ids(self) -> list[str]:
        return [
            unquote(name) for name in storage.Folder(self.root).folders(self.version)
        ]

    def contents(
        self, collection_id: str, months: Iterable[Month] | None = None
    ) -> CollectionListing:
        """List the files and markers of the given months, or of all `year=` folders by default."""
        folder = self.folder(collection_id)
        if months is None:
            prefixes = [name for name in folder.folders() if name.startswith("year=")]
        else:
            prefixes = sorted(set(map(layout.month_folder, months)))
        listing = [file for prefix in prefixes for file in folder.files(prefix)]
        marker_paths = [
            f.path
            for f in listing
            if f.path == _extract_month_folder(f.path) + layout.MONTH_MARKER
        ]
        with ThreadPoolExecutor() as pool:
            markers = map(CommitMarker.from_json, pool.map(folder.read, marker_paths))
            return CollectionListing(
                listing,
                dict(
                    zip(map(_extract_month_folder, marker_paths), markers, strict=True)
                ),
            )

    def data_files(self, collection_id: str) -> list[str]:
        """Return the paths of all current data files, relative to the collection's folder."""
        return self.contents(collection_id).data_files

    def stored_months(self, collection_id: str) -> set[Month]:
        """Return the months that have at least one data file."""
        return {
            month_of(collection_id, path) for path in self.data_files(collection_id)
        } - {None}

    def finished_months(self, collection_id: str) -> set[Month]:
        """Return the months that have one of `layout.completion_markers`."""
        paths = {file.path for file in self.contents(collection_id).listing}
        months = {month_of(collection_id, path) for path in paths} - {None}
        return {
            month
            for month in months
            if paths.intersection(layout.completion_markers(month))
        }

    def schema(
        self, collection_id: str, excluded_months: Iterable[Month] = ()
    ) -> StructType:
        """Return the merged schema of a collection's files, ignoring `excluded_months`."""
        return self._schema(
            collection_id, self.contents(collection_id).without(excluded_months)
        )

    def files(
        self, collection_id: str, months: Iterable[Month] | None = None
    ) -> FileSet:
        """Return the files of the given months (default: all) with the collection-wide schema."""
        contents = self.contents(collection_id)
        month_by_path = {
            path: month_of(collection_id, path) for path in contents.data_files
        }
        selected_months = set(month_by_path.values() if months is None else months) - {
            None
        }
        row_counts = {
            f.path: f.n_rows
            for marker in contents.markers.values()
            for f in marker.files
        }
        paths = {
            path: row_counts.get(path)
            for path, month in month_by_path.items()
            if month in selected_months
        }
        schema = self._schema(collection_id, contents)
        return FileSet(collection_id, self.location(collection_id), paths, schema)

    def scan(
        self, collection_ids: Iterable[str] | None = None, located: bool = False
    ) -> DataFrame:
        """Read full items from the given collections (default: all)."""
        ids = (
            self.collection_ids()
            if collection_ids is None
            else sorted(set(collection_ids))
        )
        return read_file_sets(
            self.spark, map_concurrently(self.spark, self.files, ids), located
        )

    def read(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read full items from the given months (default: all)."""
        if months is None:
            return self.scan()
        return read_file_sets(
            self.spark, [self.files(*group) for group in group_by_collection(months)]
        )

    def read_in_order(self) -> DataFrame:
        """Scan all months and add `pos`, the row number per month by file name and row index."""
        file_sets = map_concurrently(self.spark, self.files, self.collection_ids())
        return read_in_order(self.spark, file_sets)

    def extended(
        self, collection_id: str, months: Iterable[Month], new_items: DataFrame
    ) -> DataFrame:
        """Return the given months' rows followed by `new_items`, all in the storage schema."""
        files = self.files(collection_id, months)
        schema = unify_schemas([files.schema, new_items.drop(*MONTH_KEY).schema])
        return union_all(
            [files._replace(schema=schema).read_stored(self.spark), new_items]
        )

    def replace_months(
        self,
        df: DataFrame,
        months: Iterable[Month] | None = None,
        order: Sequence[str] = (),
        unstored: Sequence[str] = (),
    ) -> set[Month]:
        """Overwrite the months present in `df`, optionally limited to `months`, and return them.

        If `order` is given, rows are sorted by it within and across each month's files. Large
        months are split across tasks either way. `unstored` columns are used only for sorting.
        Nothing is committed until all rows are written, so `df` may read from the archive itself.
        """
        if months is not None:
            if not (months := set(months)):
                return set()
            df = df.filter(month_predicate(months))
        if order:
            df = df.repartitionByRange(*MONTH_KEY, *order)
        else:
            df = df.hint("rebalance", *MONTH_KEY)
        sorted_df = df.sortWithinPartitions(*MONTH_KEY, *order).drop(*unstored)
        return set(self.store_in_order(sorted_df))

    def store_in_order(self, df: DataFrame) -> Counter[Month]:
        """Overwrite months from a globally sorted DataFrame and return the row count per month."""
        store = storage.Folder(self.root)
        version = self.version
        run_name = layout.new_run_name()

        def build_path(month: Month, part: int) -> str:
            task = TaskContext.get()
            name = f"{run_name}-{task.partitionId():06d}-{part:04d}-{task.taskAttemptId()}.parquet"
            collection_path = layout.collection_folder(version, month.collection_id)
            return f"{collection_path}/{layout.month_folder(month)}/{name}"

        storage_df = to_storage_schema(df)
        row_index = "(monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33))"
        files = geoparquet.write_files(
            storage_df, f"{row_index} div {self.rows_per_file}", store, build_path
        )
        files_by_month = defaultdict(list)
        row_counts = Counter()
        for file in sorted(files.collect()):
            month = Month(*(file[key] for key in MONTH_KEY))
            path = file.path.removeprefix(f"{self.path(month.collection_id)}/")
            stats = (file.size, file.n_rows, file.min_micros, file.max_micros)
            files_by_month[month].append(DataFile(path, *stats))
            row_counts[month] += file.n_rows
        self._commit(
            files_by_month,
            storage_df.drop(*geoparquet.EXCLUDED_COLUMNS).schema,
            run_name,
        )
        return row_counts

    def write_empty_months(self, months: Iterable[Month]) -> None:
        """Overwrite each month with a single zero-row file."""
        schema = StructType.fromDDL("id string, geometry binary")
        run_name = layout.new_run_name()
        content = geoparquet.empty_file(schema)
        files_by_month = {}
        for month in months:
            path = f"{layout.month_folder(month)}/{run_name}.parquet"
            self.folder(month.collection_id).write(path, content)
            files_by_month[month] = [DataFile(path, len(content), 0, None, None)]
        self._commit(files_by_month, schema, run_name)

    def clear_months(self, months: Iterable[Month]) -> set[Month]:
        """Truncate any of the given months that exist in the archive and return them."""
        existing = {
            m
            for key, group in group_by_collection(months)
            for m in self.stored_months(key) & group
        }
        self.write_empty_months(existing)
        return existing

    def retire(self, collection_id: str, paths: Sequence[str]) -> None:
        """Move unreferenced files to `replaced/` so that plain directory scans don't read them."""
        store = storage.Folder(self.root)
        target_dir = f"{layout.REPLACED_ROOT}/{layout.new_run_name()}"
        path_rows = [(f"{self.path(collection_id)}/{path}",) for path in paths]

        def move_files(batches: Iterator[pa.RecordBatch]) -> None:
            for source_path in (
                path for batch in batches for path in batch["place"].to_pylist()
            ):
                with suppress(FileNotFoundError):
                    store.move(source_path, f"{target_dir}/{source_path}")

        if path_rows:
            for_each_partition(
                create_local_dataframe(self.spark, path_rows, "place string"),
                move_files,
            )

    def _commit(
        self,
        files_by_month: Mapping[Month, list[DataFile]],
        schema: StructType,
        run_name: str,
    ) -> None:
        """Check that `schema` is compatible with the other months, then write commit markers."""
        markers = {}
        for collection_id, months in group_by_collection(files_by_month):
            contents = self.contents(collection_id)
            unify_schemas(
                [self._schema(collection_id, contents.without(months)), schema]
            )
            stale_paths = defaultdict(set)
            for path in (
                *contents.data_files,
                *contents.superseded_files,
                *_find_cleanup_candidates(contents, run_name),
            ):
                stale_paths[_extract_month_folder(path)].add(path)
            for month in months:
                folder = f"{layout.month_folder(month)}/"
                superseded = sorted(
                    stale_paths[folder] - {file.path for file in files_by_month[month]}
                )
                marker_path = (
                    f"{self.path(collection_id)}/{folder}{layout.MONTH_MARKER}"
                )
                markers[marker_path] = CommitMarker(
                    files_by_month[month], schema.toNullable(), superseded
                ).to_json()
        with ThreadPoolExecutor() as pool:
            list(pool.map(storage.Folder(self.root).write, markers, markers.values()))

    def _schema(self, collection_id: str, contents: CollectionListing) -> StructType:
        paths = [file.path for file in contents.foreign_files]
        foreign_schema = read_merged_schema(
            self.spark, self.location(collection_id), paths
        )
        committed_schemas = dict.fromkeys(
            marker.schema for marker in contents.markers.values()
        )
        return unify_schemas([foreign_schema, *committed_schemas])


def read_merged_schema(
    spark: SparkSession, location: str, paths: Sequence[str]
) -> StructType:
    if not paths:
        return StructType()
    files = (storage.join(location, path) for path in paths)
    return spark.read.option("mergeSchema", True).parquet(*files).schema


def read_file_sets(
    spark: SparkSession, file_sets: Iterable[FileSet], located: bool = False
) -> DataFrame:
    """Union collections into one DataFrame, reading columns with conflicting types as variants."""
    file_sets = [files for files in file_sets if files.paths]
    if not file_sets:
        ddl = f"{MONTH_KEY_SCHEMA}, {schemas.READ_COLUMNS}"
        return create_local_dataframe(
            spark, [], ddl + (", _file string, _row long" if located else "")
        )
    renames = unify_column_names(
        name for files in file_sets for name in files.schema.names
    )
    common_types, conflicts = {}, set()
    for name, data_type in (
        (renames[f.name], f.dataType) for files in file_sets for f in files.schema
    ):
        try:
            common_types[name] = unify(common_types.get(name, data_type), data_type)
        except TypeConflictError:
            conflicts.add(name)
    # `archive_column_exprs` already normalises the types of the time columns and the asset list.
    variant_columns = {
        ASSET_OBJECTS if name == "assets" else name for name in conflicts
    }
    variant_columns -= set(TIME_PROPERTIES)

    def read_file_set(files: FileSet) -> DataFrame:
        widened_types = {
            n: common_types[renames[n]]
            for n in files.schema.names
            if renames[n] not in conflicts
        }
        schema = to_struct_type(get_field_types(files.schema) | widened_types)
        return files._replace(schema=schema).read(
            spark, located, renames, variant_columns
        )

    return union_all(map_concurrently(spark, read_file_set, file_sets))


def read_in_order(spark: SparkSession, file_sets: Sequence[FileSet]) -> DataFrame:
    """Read full months and add `pos`. Only externally written files require counting rows."""
    df = read_file_sets(spark, file_sets, located=True)
    if not all(
        MANAGED_FILE_PATTERN.fullmatch(path)
        for files in file_sets
        for path in files.paths
    ):
        return number_runs(df, ["_file"], "_row", pos=MONTH_KEY).drop("_file", "_row")
    offsets, running_counts = [], Counter()
    for files in file_sets:
        for path, n_rows in sorted(files.paths.items()):
            month = month_of(files.collection_id, path)
            offsets.append((*month, path.rpartition("/")[2], running_counts[month] + 1))
            running_counts[month] += n_rows
    offsets_df = create_local_dataframe(
        spark, offsets, f"{MONTH_KEY_SCHEMA}, _file string, pos bigint"
    )
    joined_df = counted_join(df, offsets_df, len(offsets), [*MONTH_KEY, "_file"])
    return with_columns(joined_df, pos="pos + _row").drop("_file", "_row")


def collect_months(df: DataFrame) -> list[Month]:
    return sorted(Month(*row) for row in df.select(*MONTH_KEY).distinct().collect())


def month_of(collection_id: str, path: str) -> Month | None:
    match = MONTH_FOLDER_PATTERN.match(path)
    return match and Month(collection_id, int(match[1]), int(match[2]))


def group_by_collection(months: Iterable[Month]) -> list[tuple[str, set[Month]]]:
    grouped = defaultdict(set)
    for month in months:
        grouped[month.collection_id].add(month)
    return sorted(grouped.items())


def month_predicate(months: Iterable[Month]) -> str:
    """Build a SQL predicate that matches rows in any of the given months."""
    months_by_year: dict[tuple[str, int], list[str]] = {}
    for month in sorted(months):
        months_by_year.setdefault((month.collection_id, month.year), []).append(
            str(month.month)
        )
    predicates = (
        f"(collection_id = {literal(collection_id)} AND file_year = {year}"
        f" AND file_month IN ({', '.join(month_numbers)}))"
        for (collection_id, year), month_numbers in months_by_year.items()
    )
    return " OR ".join(predicates) or "false"


def _find_cleanup_candidates(contents: CollectionListing, run_name: str) -> list[str]:
    """List managed files from this run (including task retries) or older than `ABANDONED_AFTER`."""
    cutoff = datetime.now(UTC) - ABANDONED_AFTER
    managed = (
        file for file in contents.listing if MANAGED_FILE_PATTERN.fullmatch(file.path)
    )
    return [
        file.path
        for file in managed
        if run_name in file.path or file.last_modified < cutoff
    ]


def _is_data_file(path: str) -> bool:
    return path.endswith(".parquet") and not re.search(r"/[._]", path)


def _extract_month_folder(path: str) -> str:
    match = MONTH_FOLDER_PATTERN.match(path)
    return match[0] if match else ""
