"""Audits of the store listing and of the history of published snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scenevault import layout
from scenevault.functions.sql import literal
from scenevault.model import Collection
from scenevault.operators.calendar import with_origin_date
from scenevault.operators.frames import aggregate_by, with_columns
from scenevault.operators.joins import size_checked_join
from scenevault.operators.ordering import with_position

REFERENCED_FILES = "array_distinct(array_compact(file_paths))"


def data_files(listing: DataFrame, version: str = layout.DEFAULT_VERSION) -> DataFrame:
    """Filter to Parquet files under a collection's `year=` partitions and add `collection_id`."""
    prefix = f"{version}/"
    files = listing.filter(
        f"startswith(path, {literal(prefix)}) AND endswith(path, '.parquet')"
    )
    collection_expr = (
        f"regexp_extract(substr(path, {len(prefix) + 1}), '^([^/]+)/year=', 1)"
    )
    return with_columns(files, collection_id=collection_expr).filter(
        "collection_id != ''"
    )


def file_inventory(
    listing: DataFrame,
    scenes: DataFrame,
    collections: Sequence[Collection],
    version: str = layout.DEFAULT_VERSION,
) -> DataFrame:
    """List the files that would be published for these collections, with month and row count."""
    year, month = (
        f"try_cast(regexp_extract(path, '/{partition_key}=([0-9]+)/', 1) AS int)"
        for partition_key in ("year", "month")
    )
    standard_path = layout.standard_file_sql(
        literal(version), "collection_id", year, month
    )
    files = with_origin_date(data_files(listing, version), collections).filter(
        "origin_date IS NOT NULL"
    )
    return (
        with_position(files, ["collection_id"], ["path"])
        .join(_rows_per_file(scenes), "path", "left")
        .selectExpr(
            "path",
            "collection_id",
            f"{year} AS file_year",
            f"{month} AS file_month",
            "int(pos) AS file_no",
            f"path <=> {standard_path} AS is_standard",
            "last_modified",
            "coalesce(n_rows, 0) AS n_rows",
        )
    )


def with_is_latest(snapshots: DataFrame) -> DataFrame:
    """Add `is_latest`, true for each collection's latest committed snapshot."""
    latest_ids = aggregate_by(
        snapshots.filter("committed"),
        ["collection_id"],
        latest_id="max(struct(created_at, snapshot_id)).snapshot_id",
    )
    joined = size_checked_join(snapshots, latest_ids, ["collection_id"], "left")
    return with_columns(joined, is_latest="snapshot_id <=> latest_id").drop("latest_id")


def audit_files(
    snapshots: DataFrame, listing: DataFrame, version: str = layout.DEFAULT_VERSION
) -> DataFrame:
    """Find referenced files that are `missing`, and stored files not in the latest snapshot."""
    snapshots = with_is_latest(snapshots)
    referenced_files = with_columns(snapshots, path=f"explode({REFERENCED_FILES})")
    missing = referenced_files.join(listing, "path", "left_anti")
    unpublished = (
        data_files(listing, version)
        .join(snapshots.filter("is_latest"), "collection_id")
        .join(
            referenced_files.filter("is_latest"), ["snapshot_id", "path"], "left_anti"
        )
    )
    findings = [
        df.selectExpr(
            "snapshot_id", "path", "collection_id", f"'{label}' AS problem", "is_latest"
        )
        for label, df in (("missing", missing), ("unpublished", unpublished))
    ]
    return findings[0].union(findings[1])


def history(snapshots: DataFrame, scenes: DataFrame) -> DataFrame:
    """Count each committed snapshot's total, added and removed files, and its current rows.

    Snapshots are numbered without their file lists. Each file is then emitted for its own version
    and the next, so consecutive lists are diffed by path in a distributed aggregation.
    """
    committed = snapshots.filter("committed")
    version_key = ["collection_id", "version_no"]
    versions = with_position(
        committed.drop("file_paths"), ["collection_id"], ["created_at", "snapshot_id"]
    ).selectExpr("snapshot_id", "collection_id", "created_at", "int(pos) AS version_no")
    referenced_files = committed.selectExpr(
        "snapshot_id", f"explode({REFERENCED_FILES}) AS path"
    )
    file_versions = size_checked_join(
        referenced_files, versions, ["snapshot_id"]
    ).selectExpr(
        "collection_id",
        "path",
        "stack(2, version_no, true, version_no + 1, false) AS (version_no, is_own)",
    )
    file_diff = aggregate_by(
        file_versions,
        [*version_key, "path"],
        now="any(is_own)",
        before="any(NOT is_own)",
    )
    changes = aggregate_by(
        file_diff.join(_rows_per_file(scenes), "path", "left"),
        version_key,
        n_files="int(count_if(now))",
        n_added="int(count_if(NOT before))",
        n_removed="int(count_if(NOT now))",
        n_rows="sum(IF(now, n_rows, 0))",
    )
    columns = [*versions.columns, *changes.drop(*version_key).columns]
    return versions.join(changes, version_key, "left").fillna(0).select(*columns)


def latest_snapshot_rows(snapshots: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return the rows of the files referenced by each collection's latest snapshot."""
    latest = with_is_latest(snapshots).filter("is_latest")
    file_path_expr = f"explode({REFERENCED_FILES}) AS file_path"
    referenced_files = latest.selectExpr("snapshot_id", "collection_id", file_path_expr)
    return size_checked_join(
        scenes.drop("collection_id"), referenced_files, ["file_path"]
    )


def _rows_per_file(scenes: DataFrame) -> DataFrame:
    return aggregate_by(
        scenes.selectExpr("file_path AS path"), ["path"], n_rows="count(*)"
    )
