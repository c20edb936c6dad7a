"""Ingest landed pages and documents into typed tables, quarantining malformed records.

Each job writes under a new `destination` directory and returns the table read back from it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scenevault.functions.sql import first_matching_label
from scenevault.operators import granules, items, pages
from scenevault.operators.frames import with_columns
from scenevault.operators.links import BODY_PROBLEM
from scenevault.sources import storage
from scenevault.sources.outputs import write_report, write_table, write_with_quarantine


def ingest_pages(catalog_pages: DataFrame, destination: str) -> DataFrame:
    """Write the entries of valid pages to `entries`, and invalid pages to `quarantine`."""
    parsed = pages.parse_pages(catalog_pages.dropDuplicates(pages.PAGE_KEY))
    parsed = with_columns(parsed, body="IF(entries IS NULL, body, NULL)").checkpoint()
    write_report(pages.bad_pages(parsed), storage.join(destination, "quarantine"))
    entries = pages.parse_entries(pages.explode_entries(parsed)).drop("entry")
    return write_table(entries, storage.join(destination, "entries"))


def upsert_catalog(
    catalog: DataFrame, catalog_pages: DataFrame, destination: str
) -> DataFrame:
    """Upsert the latest harvested revisions into the catalog and write the result to `granules`.

    Entries without an id or parseable timestamps go to `quarantine`.
    """
    rejection_rules = {
        "no_id": "id IS NULL",
        "unreadable_time": "updated IS NULL OR time_start IS NULL",
    }
    entries = pages.parse_entries(
        pages.explode_entries(pages.parse_pages(catalog_pages)),
        ["id", "updated", "time_start"],
    )
    entries = with_columns(
        entries, problem=first_matching_label(rejection_rules)
    ).checkpoint()
    rejected = entries.filter("problem IS NOT NULL").distinct()
    write_report(rejected, storage.join(destination, "quarantine"))
    merged = granules.merge_revisions(catalog, entries.filter("problem IS NULL"))
    return write_table(merged, storage.join(destination, "granules"))


def ingest_documents(
    documents: DataFrame,
    destination: str,
    columns: Sequence[str] = items.STANDARD_COLUMNS,
) -> DataFrame:
    """Write documents as flattened rows. Unusable bodies are quarantined with their URL."""
    parsed = with_columns(
        items.parse_items(documents, columns),
        problem=BODY_PROBLEM,
        body="IF(usable, NULL, body)",
    )
    return write_with_quarantine(parsed.drop("usable"), destination).drop("body")
