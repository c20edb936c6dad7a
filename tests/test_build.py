"""Tests for monthly partition builds and related workflows."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from scenevault import schemas
from scenevault.model import Month
from scenevault.operators.requests import validate_monthly_requests
from scenevault.sources.archive import Archive
from tests.builders import A, at, make_dataframe, make_scene
from tests.compare import rows

MAY = Month(A.collection_id, 2025, 5)
JUNE = Month(A.collection_id, 2025, 6)

# Sorted by Hilbert curve index.
TILES = ["21JXN", "15TVM", "15TVN", "15TWN", "60WWV", "99XXX"]


def data_files(root, path_filter: str = "") -> dict:
    files = [*root.glob("links/**/*.json"), *root.glob("v2/*/year=*/**/*.parquet")]
    return {file: file.stat().st_mtime_ns for file in files if path_filter in str(file)}


def read_ids_by_file(root) -> list[list[str]]:
    return [
        pq.ParquetFile(file).read()["id"].to_pylist()
        for file in sorted(data_files(root))
    ]


def test_failed_write_leaves_partitions_unchanged(spark, tmp_path):
    archive = Archive(spark, tmp_path)
    archive.replace_months(
        make_dataframe(spark, [make_scene("a", None)], schemas.ARCHIVE_SCENES)
    )
    failing_df = archive.read().selectExpr("*", "string(raise_error('stopped')) AS x")
    with pytest.raises(Exception, match="stopped"):
        archive.replace_months(failing_df)
    assert rows(archive.read(), "id") == [("a",)]
    assert archive.finished_months(A.collection_id) == {MAY}


def test_preserves_sort_order_with_constant_partition_columns(
    spark, tmp_path, many_tasks
):
    partition_exprs = ("'c' AS collection_id", "2025 AS file_year", "5 AS file_month")
    unsorted_df = spark.range(5000).selectExpr(
        *partition_exprs, "id * 7919 % 5000 + 1 AS curve_index"
    )
    archive = Archive(spark, tmp_path)
    archive.replace_months(unsorted_df, order=["curve_index"])
    assert archive.read_in_order().filter("pos = curve_index").count() == 5000
