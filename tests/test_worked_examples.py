"""Test the predefined plans on small datasets against hand-computed results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from scenevault import layout, plans, schemas
from scenevault.model import Month
from tests.builders import (
    A,
    B,
    make_arrow_table,
    at,
    box,
    document,
    entry,
    granule,
    make_page,
    polygon_wkb,
    rectangle,
    make_scene,
    url_of,
)
from tests.compare import rows

RUNS = plans.discover_plans()

# Use late origin dates so that reports through August 2025 cover at most three months.
ORIGIN_DATES = {A: date(2025, 6, 29), B: date(2025, 8, 30)}
A_ID, B_ID = A.collection_id, B.collection_id
JUNE, JULY, AUGUST = (date(2025, month, 1) for month in (6, 7, 8))
NEAR = box(-88, 46, -87, 47)
FAR = box(10, 10, 11, 11)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes input tables to Parquet, runs a plan and collects its rows."""

    def run_plan(plan_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        for table_name, records in tables.items():
            schema = getattr(schemas, table_name.upper())
            pq.write_table(
                make_arrow_table(records, schema), tmp_path / f"{table_name}.parquet"
            )
        return rows(RUNS[plan_name](spark, str(tmp_path)), *columns)

    collections = [
        c._asdict() | {"origin_date": origin} for c, origin in ORIGIN_DATES.items()
    ]
    table = make_arrow_table(collections, schemas.COLLECTIONS)
    pq.write_table(table, tmp_path / "scene_collections.parquet")
    return run_plan


def day_file(day: str, collection=A) -> str:
    return layout.day_file(collection.collection_id, date.fromisoformat(day))


def month_file(month: int) -> str:
    return f"v2/{A_ID}/{layout.standard_file(Month(A_ID, 2025, month))}"


def listing(*paths: str) -> list[dict]:
    return [{"path": path, "last_modified": at("2025-08-16")} for path in paths]


def links(*pairs: tuple[str, str]) -> list[dict]:
    return [
        {"link_id": i, "path": path, "url": url} for i, (path, url) in enumerate(pairs)
    ]


def make_requests(entry_point: str, *overrides: dict) -> list[dict]:
    defaults = {
        "entry_point": entry_point,
        "received_at": at("2025-08-21"),
        "short_name": "OPTA30",
    }
    return [
        defaults | {"request_id": i} | override for i, override in enumerate(overrides)
    ]


def make_search_requests(*searches: tuple) -> list[dict]:
    keys = ("search_id", "collection_id", "time_range", "bbox")
    return [
        dict(zip(keys, (i, *search), strict=True)) for i, search in enumerate(searches)
    ]


# June: 2 granules in A, no archive rows. July: 2 in A (one starting in June), 3 archive rows.
# August: 2 in B, 1 archive row. The granule in July's last half second is not counted in any month.
RECONCILIATION_TABLES = {
    "granules": [
        granule("a1", "2025-06-30T10:00:00"),
        granule("a2", "2025-06-30T23:59:50", "2025-07-01T00:00:10"),
        granule("a3", "2025-07-09"),
        granule("a4", "2025-07-31T23:59:59.5"),
        granule("b1", "2025-08-30", collection=B),
        granule("b2", "2025-08-31", collection=B),
    ],
    "archive_scenes": [
        *[make_scene("a3", "2025-07-09", 7)] * 2,
        make_scene("gone", "2025-07-02", 7),
        make_scene("b1", "2025-08-30", 8, B),
    ],
}


def test_monthly_catalog_hits_and_archive_counts(run):
    assert run("catalog_month_hits", **RECONCILIATION_TABLES) == [
        (A_ID, JUNE, 2, 0),
        (A_ID, JULY, 2, 1),
        (A_ID, AUGUST, 0, 0),
        (B_ID, JUNE, 0, 0),
        (B_ID, JULY, 0, 0),
        (B_ID, AUGUST, 2, 0),
    ]
    assert run("archive_month_pivot") == [(2025, 7, 3, 0, 3), (2025, 8, 0, 1, 1)]


def test_missing_archive_month_reports_gap_with_zero_difference(run):
    assert run("reconcile_report", **RECONCILIATION_TABLES) == [
        (2025, 6, 2, 0, 0, 0, 0, 0, 2, 0, 0, 2),
        (2025, 7, 2, 3, -1, 0, 0, 0, 2, 3, -1, -1),
        (2025, 8, 0, 0, 0, 2, 1, 1, 2, 1, 1, 1),
    ]
    assert run("top_gap_months") == [
        (1, AUGUST, 2, 1, 1, 1),
        (2, JUNE, 2, 0, 0, 2),
        (3, JULY, 2, 3, -1, -1),
    ]


def test_reconciliation_series_and_completeness_ratios(run):
    series = run("reconcile_series", **RECONCILIATION_TABLES)
    assert len(series) == 3 * 2 * 3
    assert [point for point in series if point[3]] == [
        (JUNE, A_ID, "catalog", 2),
        (JULY, A_ID, "archive", 3),
        (JULY, A_ID, "catalog", 2),
        (JULY, A_ID, "difference", -1),
        (AUGUST, B_ID, "archive", 1),
        (AUGUST, B_ID, "catalog", 2),
        (AUGUST, B_ID, "difference", 1),
    ]
    assert run("archive_completeness_ratio") == [
        (A_ID, JUNE, 2, 0, 0.0, False),
        (A_ID, JULY, 2, 3, 1.5, True),
        (A_ID, AUGUST, 0, 0, None, True),
        (B_ID, AUGUST, 2, 1, 0.5, False),
    ]


def test_detects_orphan_scenes(run):
    assert run("orphan_scenes", **RECONCILIATION_TABLES) == [
        (A_ID, "gone", 1, [month_file(7)], at("2025-07-02"))
    ]


def test_missing_granules_are_attributed_to_pipeline_stage(run):
    causes = ["not_cached", "no_document", "not_archived"]
    result = run(
        "missing_granule_causes",
        "title",
        "cause",
        granules=[
            granule("no_link", "2025-07-01", links=[]),
            granule("no_day", "2025-06-28"),
            *(granule(name, "2025-07-01") for name in (*causes, "stored")),
        ],
        cached_links=links(
            *((day_file("2025-07-01"), url_of(name)) for name in causes[1:])
        ),
        item_documents=[
            document("no_document") | {"body": "[]"},
            document("not_archived"),
        ],
        archive_scenes=[make_scene("stored", None)],
    )
    assert result == sorted((cause, cause) for cause in (*causes, "no_link", "no_day"))


def test_drift_is_measured_against_latest_revision(run):
    latest = granule(
        "cloud", "2025-05-02", id="G2", cloud_cover="9", updated=at("2025-06-01")
    )
    names = ("cloud", "time", "unknown")
    assert run(
        "catalog_archive_drift",
        granules=[
            latest,
            *(granule(name, "2025-05-02", cloud_cover="5") for name in names),
        ],
        archive_scenes=[
            make_scene("cloud", "2025-05-02", cloud_cover=5.0),
            make_scene("time", "2025-05-03", cloud_cover=5.0),
            make_scene("unknown", "2025-05-02", cloud_cover=-9999.0),
        ],
    ) == [
        (A_ID, "cloud", month_file(5), "G2", 5, 9, True, False),
        (A_ID, "time", month_file(5), "G-time", 5, 5, False, True),
    ]


def test_daily_request_validation(run):
    date_args = {"date_text": "2025-07-01T23:00:00-05:00"}
    requests = make_requests(
        "cache_day",
        date_args,
        date_args | {"skip_existing": False, "protocol": "https"},
        {"short_name": ""},
        {"short_name": "opta30"},
        date_args | {"short_name": "opta30"},
        {"date_text": "2025-02-30"},
        date_args | {"bounding_box": [1.0], "protocol": "ftp"},
        date_args | {"protocol": "S3"},
    )
    errors = (
        "missing_collection missing_date invalid_collection invalid_date invalid_box"
    )
    path = day_file("2025-07-01")
    assert run(
        "daily_request_check", run_requests=requests * 2, store_objects=listing(path)
    ) == [
        (0, None, path, "s3", True, "skip"),
        (1, None, path, "https", False, "run"),
        *((i, error, *[None] * 4) for i, error in enumerate(errors.split(), 2)),
        (7, "invalid_protocol", *[None] * 4),
    ]


def test_monthly_request_validation(run):
    requests = make_requests(
        "write_month",
        {"yearmonth": "2025-06-15", "batch_size": 50},
        {"yearmonth": "2025-07-01"},
        {"yearmonth": "2025-07-01", "skip_existing": False},
        {"yearmonth": "2025-08-01", "require_complete_links": False},
        {"yearmonth": "2025-08"},
    )
    store_objects = listing(
        day_file("2025-06-29"), day_file("2025-06-30"), month_file(7)
    )
    assert run(
        "monthly_request_check", run_requests=requests, store_objects=store_objects
    ) == [
        (0, None, month_file(6), 50, "run"),
        (1, None, month_file(7), 1000, "skip"),
        (2, None, month_file(7), 1000, "refuse"),
        (3, None, month_file(8), 1000, "run"),
        (4, "invalid_yearmonth", None, None, None),
    ]


def test_tile_coverage_and_revisit_gaps(run):
    observations = [
        ("01", 10.0),
        ("02", 10.0),
        ("02", 70.0),
        ("09", 20.0),
        ("10", -9999.0),
    ]
    scenes = [
        make_scene(f"S.T16TDS.{i}", f"2025-05-{day}", cloud_cover=cloud)
        for i, (day, cloud) in enumerate(observations)
    ]
    scenes += [
        scenes[0],
        make_scene("S.T15TWN.0", "2025-05-01"),
        make_scene("no tile", "2025-05-01"),
    ]
    assert run("tile_month_coverage", archive_scenes=scenes) == [
        (A_ID, "15TWN", date(2025, 5, 1), 1, 1, None, None),
        (A_ID, "16TDS", date(2025, 5, 1), 5, 4, 27.5, "S.T16TDS.0"),
    ]
    assert run("tile_revisit_gaps") == [
        ("15TWN", 0, None, None, None),
        ("16TDS", 3, 4.0, 7, date(2025, 5, 2)),
    ]


def test_nearest_scene_matches_same_tile_within_one_day(run):
    scenes = [
        make_scene("A.T16TDS.tie", "2025-05-01T00:00:00"),
        make_scene("B.T16TDS.before", "2025-04-30T23:00:00", collection=B),
        make_scene("B.T16TDS.after", "2025-05-01T01:00:00", collection=B),
        make_scene("A.T16TDS.edge", "2025-05-02T01:00:00"),
        make_scene("A.T16TDS.late", "2025-05-02T01:00:01"),
        make_scene("B.T15TWN.other", "2025-05-02T01:00:01", collection=B),
    ]
    result = run(
        "cross_collection_nearest", "id", "match_id", "offset_us", archive_scenes=scenes
    )
    assert result == [
        ("A.T16TDS.edge", "B.T16TDS.after", -86_400_000_000),
        ("A.T16TDS.late", None, None),
        ("A.T16TDS.tie", "B.T16TDS.before", -3_600_000_000),
    ]


def test_coverage_grid_handles_bbox_crossing_antimeridian(run):
    scenes = [
        make_scene("wraps", "2025-05-01", bbox=box(179.5, 89.5, -179.5, 90)),
        make_scene("east", None, bbox=box(180, 89, 180, 89)),
    ]
    assert run("coverage_grid", archive_scenes=scenes * 2) == [
        (A_ID, -180, 89, 1, 1, at("2025-05-01")),
        (A_ID, 179, 89, 2, 1, at("2025-05-01")),
    ]


def test_footprint_bboxes_and_catalog_search(run):
    def make_granule(name, ring, start="2025-05-02", end=None, collection=B):
        return granule(name, start, end, collection, polygons=[[ring]])

    touching_ring = "44 -91 44 -90 45 -90 44 -91"
    granules = [
        make_granule("touches", touching_ring, "2025-04-30", "2025-05-01"),
        make_granule("too late", touching_ring, "2025-05-31T23:59:59.5"),
        make_granule("of A", touching_ring, collection=A),
        make_granule("wraps", " 46 179.5 46  -179 47 -179.5 46 179.5 "),
        make_granule("broken", "46 -88 46 -87 47"),
    ]
    assert run("catalog_search", "title", "url", granules=granules) == [
        ("touches", url_of("touches", "https"))
    ]
    malformed_row, *_, touching_row, antimeridian_row = run("granule_footprint_boxes")
    assert malformed_row == ("G-broken", 0, None, None, None, None, None)
    assert touching_row == ("G-touches", 4, -91, 44, -90, 45, False)
    assert antimeridian_row == ("G-wraps", 4, 179.5, 46, -179, 47, True)


def test_link_cache_completeness_gaps_and_staleness(run):
    cached, missing, extra = (day_file(f"2025-08-{day}", B) for day in (30, 31, 29))
    tables = {
        "store_objects": listing(
            cached, extra, day_file("2025-06-29"), day_file("2025-06-30")
        ),
        "cached_links": links(
            (cached, url_of("kept", "https")),
            (cached, url_of("withdrawn")),
            (extra, "x"),
        ),
        "granules": [
            granule("kept", "2025-08-30", collection=B),
            granule("late", "2025-08-30T23:59:59", "2025-08-31", collection=B),
        ],
    }
    assert run("month_completeness", **tables) == [
        (A_ID, JUNE, 2, 0, 0, 2, 0, True),
        (A_ID, JULY, 31, 31, 0, 0, 0, False),
        (A_ID, AUGUST, 31, 31, 0, 0, 0, False),
        (B_ID, AUGUST, 2, 1, 1, 0, 3, False),
    ]
    assert run("link_file_gaps")[62:] == [
        (extra, B_ID, "extra", 1),
        (missing, B_ID, "missing", 1),
    ]
    assert run("link_cache_staleness") == [
        (day_file("2025-06-29"), 0, 0, 0, False),
        (day_file("2025-06-30"), 0, 0, 0, False),
        (cached, 1, 1, 1, True),
    ]


def test_failed_links_fetch_outcomes_and_schema_drift(run):
    path = day_file("2025-07-01")
    names = ["good", "good", "labelled", "lost", "empty", "cut"]
    # The last JSON body is intentionally truncated.
    documents = [
        document("good"),
        document("labelled", None, collection=A_ID),
        document("empty") | {"body": ""},
        document("cut") | {"body": '{"id":'},
    ]
    cached = links(*((path, url_of(name)) for name in names))
    failed = run(
        "failed_links",
        "link_id",
        "reason",
        cached_links=cached,
        item_documents=documents,
    )
    assert failed == [(3, "not_found"), (4, "empty"), (5, "unreadable")]
    assert run("fetch_outcome_by_month") == [(A_ID, 2025, 7, 6, 3, 3, 2, 0.5)]
    assert run("item_schema_drift") == [
        (A_ID, 2025, 7, "datetime", "null", 1, 0.5),
        (A_ID, 2025, 7, "datetime", "string", 1, 0.5),
    ]
    assert run("link_host_summary") == [("s3", "scenes.example", 6, 5, 1, True)]


def test_batch_searches(run):
    may_range = "2025-05-01/2025-05-31"
    requests = make_search_requests(
        (None, may_range, [-87.0, 47.0, -86.0, 48.0]),
        (B_ID, may_range, [-180.0, -90.0, 180.0, 90.0]),
        (None, "2025-05-04/2025-05-04", [-180.0, -90.0, 180.0, 90.0]),
        (None, may_range, [170.0, 0.0, -170.0, 1.0]),
    )
    specs = [("a", 1, 5.0), ("a", 4, 1.0), ("b", 2, 5.0), ("c", 3, 5.0), ("d", 5, 6.0)]
    scenes = [
        make_scene(n, f"2025-05-0{day}", bbox=NEAR, cloud_cover=cloud)
        for n, day, cloud in specs
    ]
    scenes.append(make_scene("far", "2025-06-09", 6, bbox=FAR, cloud_cover=0.0))
    assert run(
        "batch_search_counts", search_requests=requests, archive_scenes=scenes
    ) == [
        (0, 5, 4, at("2025-05-01"), at("2025-05-05")),
        (1, 0, 0, None, None),
        (2, 1, 1, at("2025-05-04"), at("2025-05-04")),
    ]
    assert run("batch_search_clearest", "search_id", "pos", "id") == [
        (0, 1, "a"),
        (0, 2, "c"),
        (0, 3, "b"),
        (2, 1, "a"),
    ]
    assert run("search_file_pruning") == [
        (0, 2, [month_file(5)], 5),
        (1, 0, [], 0),
        (2, 2, [month_file(5)], 5),
    ]
    assert run("search_box_check") == [
        (0, "ok"),
        (1, "ok"),
        (2, "ok"),
        (3, "lon_order"),
    ]


def test_snapshot_audit_history_and_inventory(run):
    def make_snapshot(snapshot_id, day, committed, *months):
        metadata = {
            "snapshot_id": snapshot_id,
            "collection_id": A_ID,
            "created_at": at(day),
        }
        return metadata | {
            "committed": committed,
            "file_paths": list(map(month_file, months)),
        }

    tables = {
        "table_snapshots": [
            make_snapshot(9, "2025-06-01", True, 4, 5),
            make_snapshot(3, "2025-07-01", True, 5, 5, 6),
            make_snapshot(7, "2025-08-01", False, 10),
        ],
        "store_objects": listing(*map(month_file, (5, 6, 10)), month_file(7) + ".tmp"),
        "archive_scenes": [
            make_scene("a", None),
            make_scene("b", None, 6),
            make_scene("c", None, 10),
        ],
    }
    assert run("snapshot_file_audit", **tables) == [
        (3, month_file(10), A_ID, "unpublished", True),
        (9, month_file(4), A_ID, "missing", False),
    ]
    assert run("snapshot_history") == [
        (3, A_ID, at("2025-07-01"), 2, 2, 1, 1, 2),
        (9, A_ID, at("2025-06-01"), 1, 2, 2, 0, 1),
    ]
    assert run("snapshot_read", "snapshot_id", "id") == [(3, "a"), (3, "b")]
    assert run("archive_file_inventory", "file_no", "file_month") == [
        (1, 10),
        (2, 5),
        (3, 6),
    ]


def test_archive_quality_spatial_extent_and_assets(run):
    assets = [{"asset_name": "B1", "href": "b1"}, {"asset_name": None, "href": "x"}]
    footprint_wkb = polygon_wkb([rectangle(-88, 46, -87, 47)])
    valid_scene = make_scene(
        "a", "2025-05-02", bbox=NEAR, geometry=footprint_wkb, assets=assets
    )
    invalid_scene = make_scene(
        "", "2025-06-01", bbox=box(0, 2, 1, 1), cloud_cover=101.0
    )
    result = run(
        "archive_quality_check",
        archive_scenes=[valid_scene, valid_scene, invalid_scene],
    )
    violations = dict.fromkeys(
        ["no_id", "outside_month", "no_box", "no_geometry", "cloud_range"], 1
    )
    assert {rule: n_failed for _, rule, n_failed, _ in result} == violations | {
        "no_datetime": 0
    }
    assert run("archive_geo_metadata") == [
        (A_ID, 2025, 5, 3, 2, ["Polygon"], -88, 46, -87, 47)
    ]
    assert run("search_asset_list") == [(A_ID, "a", "B1", "b1")]
    assert run("archive_preview", "pos", "id") == [(1, ""), (2, "a"), (3, "a")]


def test_publication_lag_and_refresh_horizon_misses(run):
    update_times = [
        "2025-05-01T12:00:00",
        "2025-05-26T05:00:00",
        "2025-06-26",
        "2025-06-26T05:00:01",
    ]
    granules = [
        granule(timestamp, "2025-05-02", updated=at(timestamp))
        for timestamp in update_times
    ]
    assert run("publication_lag", granules=granules) == [
        (A_ID, -1, 1, 0.25),
        (A_ID, 24, 1, 0.5),
        (A_ID, 55, 2, 1.0),
    ]
    assert run("refresh_horizon_misses") == [(A_ID, date(2025, 5, 1), 2, 1, 1, True)]


def test_pagination_audit_and_link_defects(run):
    malformed_links = [None, "text", [{"href": url_of("a")}, 7], []]
    pages = [
        make_page(
            1,
            1,
            [entry("a"), *(entry("b", links=value) for value in malformed_links)],
            hits=5,
        ),
        make_page(1, 2, [], closing=True),
        make_page(2, 1, [], closing=True, http_status=500),
        make_page(3, 2, [], closing=True),
        make_page(4, 1, []),
        make_page(5, 1, [], closing=True, hits=3),
    ]
    expected_verdicts = ["ok", "bad_page", "gap", "unfinished", "miscount"]
    result = run(
        "catalog_paging_audit", "harvest_id", "verdict", catalog_pages=pages * 2
    )
    assert result == list(enumerate(expected_verdicts, 1))
    assert run("catalog_link_defects", "verdict", "n_entries", "n_bad_links") == [
        ("no_links", 1, 0),
        ("no_match", 1, 0),
        ("not_a_list", 1, 0),
        ("ok", 1, 0),
        ("s3_only", 1, 1),
    ]
