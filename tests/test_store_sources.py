"""Tests for reading landed JSON files and live stores as DataFrames."""

from datetime import date
from scenevault.operators import pages
from scenevault.sources.landed_files import read_document_files, read_page_files
from scenevault.sources.storage import Folder
from tests.builders import entry, make_page
from tests.compare import rows


def test_document_urls_are_derived_from_mirror_paths(spark, tmp_path):
    Folder(str(tmp_path)).write("the mirror/a/é 1_stac.json", '{\n"id": "é"}'.encode())
    documents_df = read_document_files(spark, tmp_path / "the mirror", "s3://bucket/")
    assert rows(documents_df, "url", "body") == [
        ("s3://bucket/a/é 1_stac.json", '{\n"id": "é"}')
    ]


def test_page_files_are_grouped_into_harvests(spark, tmp_path):
    entries_by_page = {
        "2025-05-01/1": [entry("a")] * 2,
        "2025-05-01/2": [],
        "2025-05-02/1": [entry("c")],
    }
    for name, entries in entries_by_page.items():
        Folder(str(tmp_path)).write(
            f"C1/{name}.json", make_page(0, 0, entries)["body"].encode()
        )
    harvests_df = pages.audit_harvests(
        pages.page_summaries(pages.parse_pages(read_page_files(spark, tmp_path)))
    )
    assert rows(
        harvests_df, "collection_concept_id", "day(query_day)", "n_entries", "verdict"
    ) == [
        ("C1", 1, 2, "ok"),
        ("C1", 2, 1, "unfinished"),
    ]
