"""Audit a live store."""

from pyspark.sql import DataFrame

from scenevault.operators.completeness import compare_day_files
from scenevault.operators.inventory import audit_files
from scenevault.sources.store_tables import StoreTables


def audit_store(store: StoreTables, months: DataFrame) -> DataFrame:
    """Return the paths that would block a build of `months` or cause inconsistent reads.

    A day file can be 'missing' or 'extra'. A data file is 'missing' if the latest snapshot
    references it but it does not exist, and 'unpublished' if that snapshot omits it.
    """
    listing = store.store_objects
    day_files = compare_day_files(months, listing).filter("expected != found")
    data_files = audit_files(store.table_snapshots, listing, store.archive.version)
    return day_files.selectExpr(
        "collection_id", "path", "IF(expected, 'missing', 'extra') AS problem"
    ).union(data_files.filter("is_latest").select("collection_id", "path", "problem"))
