"""Tests for archive rewrites, ingestion and export, including output files and quarantined rows."""

import json

import pyarrow.parquet as pq
import pytest

from scenevault import schemas
from scenevault.jobs import ingest, maintain
from scenevault.jobs.export import export_months
from scenevault.jobs.search import export_items, search_archive
from scenevault.operators import quality
from scenevault.sources import geoparquet
from scenevault.sources.archive import Archive
from tests.builders import (
    B,
    box,
    document,
    entry,
    make_dataframe,
    granule,
    make_page,
    polygon_wkb,
    rectangle,
    make_scene,
    url_of,
)
from tests.compare import rows


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, tmp_path)


def make_scenes_df(spark, *records):
    return make_dataframe(spark, list(records), schemas.ARCHIVE_SCENES)


def test_recluster_rewrites_archive_in_place(spark, archive, many_tasks):
    ids = [
        f"S.T{tile}.{n}" for tile in ("21JXN", "15TVM", "60WWV") for n in range(10)
    ] + [None]
    archive.replace_months(
        make_scenes_df(spark, *(make_scene(i, None, platform="p") for i in ids[::-1]))
    )
    clustered_df = maintain.recluster(archive.read(), archive)
    assert rows(clustered_df, "pos", "id", "platform") == [
        (n, i, "p") for n, i in enumerate(ids, 1)
    ]


def test_recluster_fails_if_sort_order_is_not_preserved(spark, archive, monkeypatch):
    replace_months = Archive.replace_months

    def replace_sorted_by_id(self, df, months=None, order=(), unstored=()):
        return replace_months(self, df, months, ["id"], unstored)

    monkeypatch.setattr(Archive, "replace_months", replace_sorted_by_id)
    scenes_df = make_scenes_df(
        spark, make_scene("S.T15TVM.1", None), make_scene("S.T21JXN.1", None)
    )
    with pytest.raises(RuntimeError, match="out of order"):
        maintain.recluster(scenes_df, archive)


def test_dedupe_keeps_first_row_intact_and_reports_null_ids(spark, archive, tmp_path):
    records = [
        make_scene("a", "2025-05-31", month=6, platform="second"),
        make_scene("a", "2025-05-31", platform="first"),
        make_scene(None, "2025-05-02", platform="nameless"),
    ]
    archive.replace_months(make_scenes_df(spark, *records))
    deduped_df = maintain.dedupe(archive.read(), archive)
    assert rows(deduped_df, "id", "platform", "n_copies", "n_months") == [
        ("a", "first", 2, 2)
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/reports/*/*"), "platform") == [
        ("nameless",)
    ]
    assert rows(maintain.dedupe(deduped_df, archive), "id", "n_copies") == [("a", 1)]


def test_upsert_rewrites_only_changed_partitions_and_is_idempotent(spark, archive):
    timestamp = "2025-05-02T10:00:00"
    existing = [
        make_scene("same", timestamp),
        make_scene("revised", None, platform="p"),
        make_scene("june", timestamp, 6),
    ]
    archive.replace_months(make_scenes_df(spark, *existing))
    month_by_id = {"same": "05", "revised": "05", "new": "05", "june": "06"}
    links = [
        {
            "link_id": link_id,
            "path": f"links/OPTA30_2.0/2025/{month}/x.json",
            "url": url_of(scene_id),
        }
        for link_id, (scene_id, month) in enumerate(month_by_id.items())
    ]
    source_dfs = (
        make_dataframe(spark, links, schemas.CACHED_LINKS),
        make_dataframe(
            spark,
            [document(scene_id) for scene_id in month_by_id],
            schemas.ITEM_DOCUMENTS,
        ),
    )
    june_files = [
        path for path in archive.data_files("OPTA30_2.0") if "month=6" in path
    ]

    assert rows(maintain.upsert(archive, *source_dfs), "id", "action", "platform") == [
        ("june", "kept", None),
        ("new", "inserted", None),
        ("revised", "updated", "p"),
        ("same", "kept", None),
    ]
    files = archive.data_files("OPTA30_2.0")
    assert set(june_files) < set(files)
    assert rows(maintain.upsert(archive, *source_dfs), "action") == [("kept",)] * 4
    assert archive.data_files("OPTA30_2.0") == files


def test_partitions_with_different_schemas_read_as_one_table(spark, archive):
    archive.replace_months(
        make_scenes_df(spark, make_scene("a", None)).drop("proj_shape", "view_azimuth")
    )
    evolved_df = make_scenes_df(
        spark,
        make_scene("b", None, 6, proj_shape=[1]),
        make_scene("c", None, collection=B),
    )
    archive.replace_months(evolved_df.drop("view_azimuth"))
    assert rows(archive.read(), "id", "proj_shape", "view_azimuth") == [
        ("a", None, None),
        ("b", [1], None),
        ("c", None, None),
    ]


def test_search_pushes_filters_down_to_parquet_scan(spark, archive, capsys):
    archive.replace_months(
        make_scenes_df(spark, make_scene("a", "2025-05-31", 6, bbox=box(1, 1, 2, 2)))
    )
    matches_df = search_archive(archive, "2025-05-01/2025-05-31", (2, 2, 3, 3)).select(
        "id"
    )
    matches_df.explain("formatted")
    pushed_filters = next(
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    assert (
        "GreaterThanOrEqual(datetime" in pushed_filters
        and "LessThanOrEqual(bbox.ymin" in pushed_filters
    )
    assert rows(matches_df) == [("a",)]


@pytest.mark.parametrize(
    ("within", "area"), [("2025-05-01", None), (None, (1, 1, 1, 2)), (None, ())]
)
def test_search_rejects_invalid_arguments(archive, within, area):
    with pytest.raises(ValueError):
        search_archive(archive, within, area)


def test_failing_rows_list_violated_rules(spark):
    valid_fields = {"bbox": box(179, 1, -179, 2), "geometry": b"x"}
    scenes_df = make_scenes_df(
        spark,
        make_scene("a", "2025-05-02", **valid_fields),
        make_scene("", "2025-06-02", **valid_fields),
    )
    assert rows(quality.failing_rows(scenes_df), "broken_rules") == [
        (["no_id", "outside_month"],)
    ]


def test_geoparquet_export_writes_metadata_and_preserves_order(
    spark, archive, tmp_path
):
    records = [
        make_scene(f"s{n}", None, month, bbox=box(n, 0, n + 1, 1), cloud_cover=5.0)
        | {"geometry": polygon_wkb([rectangle(n, 0, n + 1, 1)])}
        for n, month in enumerate([5, 5, 5, 6])
    ]
    clustered_df = maintain.recluster(make_scenes_df(spark, *records), archive)
    destination = Archive(spark, tmp_path / "out", rows_per_file=2)
    export_months(clustered_df, destination)
    assert len(destination.finished_months("OPTA30_2.0")) == 2
    with pytest.raises(FileExistsError):
        export_months(clustered_df, destination)
    files = {
        f.name: pq.ParquetFile(f) for f in sorted((tmp_path / "out").rglob("*.parquet"))
    }
    assert {name: file.read()["id"].to_pylist() for name, file in files.items()} == {
        "OPTA30_2.0-2025-5.parquet": ["s0", "s1"],
        "OPTA30_2.0-2025-5_00002.parquet": ["s2"],
        "OPTA30_2.0-2025-6.parquet": ["s3"],
    }
    first_file = next(iter(files.values()))
    geometry_metadata = json.loads(first_file.metadata.metadata[b"geo"])["columns"][
        "geometry"
    ]
    assert (geometry_metadata["encoding"], geometry_metadata["geometry_types"]) == (
        "WKB",
        ["Polygon"],
    )
    assert geometry_metadata["bbox"] == [0, 0, 2, 1]
    assert first_file.read()["eo:cloud_cover"].to_pylist() == [5, 5]


def test_month_metadata_is_written_as_sidecar_without_affecting_reads(
    spark, archive, tmp_path
):
    scenes_df = make_scenes_df(spark, make_scene("a", None, bbox=box(179, 1, -179, 2)))
    archive.replace_months(scenes_df)
    geoparquet.write_month_metadata(scenes_df, str(tmp_path))
    geo_metadata = json.loads(
        (tmp_path / "v2/OPTA30_2.0/year=2025/month=5/_geo.json").read_text()
    )
    assert geo_metadata["columns"][geo_metadata["primary_column"]]["bbox"] == [
        -180,
        1,
        180,
        2,
    ]
    assert archive.read().count() == 1


def test_item_export_is_partitioned_by_collection(spark, tmp_path):
    scenes_df = make_scenes_df(
        spark,
        make_scene("a", None),
        make_scene("b", None, collection=B),
        make_scene(None, None),
    )
    export_items(scenes_df, str(tmp_path / "out"))
    ids_by_partition = {
        file.parent.name: [
            json.loads(line)["id"] for line in file.read_text().splitlines()
        ]
        for file in tmp_path.glob("out/*/part-*")
    }
    assert ids_by_partition == {
        "collection_id=OPTA30_2.0": ["a"],
        "collection_id=OPTB30_2.0": ["b"],
    }


def test_invalid_pages_are_quarantined_once_with_reason(spark, tmp_path):
    # The second page's JSON body is intentionally truncated.
    records = [
        make_page(1, 1, [entry("a", polygons=[["1 2"]])]),
        make_page(1, 2, [], body='{"feed":{"entry":['),
        make_page(1, 3, [], http_status=503),
    ]
    entries_df = ingest.ingest_pages(
        make_dataframe(spark, records * 2, schemas.CATALOG_PAGES), str(tmp_path)
    )
    assert rows(entries_df, "title", "polygons", "links[1].href") == [
        ("a", [["1 2"]], url_of("a"))
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(quarantine_df, "page_no", "problem") == [
        (2, "unreadable_body"),
        (3, "http_error"),
    ]


def test_catalog_upsert_is_idempotent(spark, tmp_path):
    entries = [entry("a", cloud_cover="7"), entry("b"), entry("c", updated="soon")]
    pages_df = make_dataframe(spark, [make_page(1, 1, entries)], schemas.CATALOG_PAGES)
    target_df = make_dataframe(
        spark,
        [granule("a", "2025-05-02"), granule("d", "2025-05-02")],
        schemas.GRANULES,
    )
    first_run_df = ingest.upsert_catalog(target_df, pages_df, str(tmp_path / "once"))
    second_run_df = ingest.upsert_catalog(
        first_run_df.drop("action"), pages_df, str(tmp_path / "twice")
    )
    assert rows(first_run_df, "title", "action") == [
        ("a", "updated"),
        ("b", "inserted"),
        ("d", "kept"),
    ]
    assert rows(second_run_df.filter("action = 'kept'").drop("action")) == rows(
        first_run_df.drop("action")
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "once/quarantine"))
    assert rows(quarantine_df, "id", "problem") == [("G-c", "unreadable_time")]


def test_invalid_documents_are_quarantined_with_url(spark, tmp_path):
    records = [document("a"), document("b") | {"body": "<Error/>"}]
    ingest.ingest_documents(
        make_dataframe(spark, records, schemas.ITEM_DOCUMENTS), str(tmp_path / "items")
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "items/status=quarantined"))
    assert rows(quarantine_df, "url", "body", "problem") == [
        (url_of("b"), "<Error/>", "unreadable")
    ]
