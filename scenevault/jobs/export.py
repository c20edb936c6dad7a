"""Export months to an archive for readers that expect each month's standard file name."""

from pyspark.sql import DataFrame

from scenevault import layout
from scenevault.model import Month
from scenevault.operators.frames import union_all
from scenevault.operators.whole_items import to_storage_schema
from scenevault.sources import geoparquet, storage
from scenevault.sources.archive import Archive, group_by_collection, collect_months


def export_months(ordered_scenes: DataFrame, destination: Archive) -> DataFrame:
    """Write rows as GeoParquet, ordered by `pos` within each month, and return per-file metadata.

    Each month starts with its standard file and rolls over to `<name>_00002.parquet` and so on.
    The standard file is the month's completion marker, so it is written last. File names are fixed
    and may be in use by readers, so a month already complete in `destination` raises an error.
    """
    for collection_id, months in group_by_collection(collect_months(ordered_scenes)):
        if completed_months := destination.finished_months(collection_id) & months:
            raise FileExistsError(
                f"{destination.root} already has {min(completed_months)}"
            )
    store = storage.Folder(destination.root)
    version = destination.version

    def get_part_path(month: Month, part: int) -> str:
        stem = layout.standard_file(month).removesuffix(".parquet")
        suffix = ".parquet" if part == 1 else f"_{part:05d}.parquet"
        return (
            f"{layout.collection_folder(version, month.collection_id)}/{stem}{suffix}"
        )

    part_expr = f"(pos - 1) div {destination.rows_per_file} + 1"
    file_key = [*layout.MONTH_KEY, "_part"]

    def write_parts(condition: str) -> DataFrame:
        df = (
            to_storage_schema(ordered_scenes)
            .selectExpr("*", f"{part_expr} AS _part")
            .filter(condition)
        )
        sorted_df = (
            df.repartition(*file_key)
            .sortWithinPartitions(*file_key, "pos")
            .drop("_part")
        )
        return geoparquet.write_files(
            sorted_df, part_expr, store, get_part_path
        ).checkpoint()

    return union_all([write_parts("_part > 1"), write_parts("_part = 1")])
