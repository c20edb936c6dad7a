"""Small test tables in which nearly every row covers an edge case.

All data is synthetic, and much of it is intentionally malformed.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from scenevault import layout
from scenevault.model import Collection
from tests.builders import A, B, at, box, multi_polygon_wkb, polygon_wkb, rectangle

NAN = float("nan")
UNKNOWN_COLLECTION = Collection("OPTV30_2.0", "C3-TEST", date(2024, 1, 1))
COLLECTIONS = [A, A, B, B, UNKNOWN_COLLECTION]

TILES = [
    "16TDS"
] * 5 + "15TWN 33NWA 33MVV 01KAB 60WWV 38XMG 16TIS 61TDS 16TJS 16tds".split()
NAMES = [
    f"OPT.T{TILES[n % len(TILES)]}.{n:03d}" + " é" * (n % 17 == 0) for n in range(140)
]
TIMES = [
    "2024-08-12T23:59:59",
    "2024-08-13T00:00:00",
    "2024-11-18T12:00:00",
    "2024-12-31T23:59:59.000001",
    "2025-03-14T08:00:00",
    "2025-04-30T23:59:59.5",
    "2025-04-30T23:59:30",
    "2025-05-01T00:00:00",
    "2025-05-01T12:00:00",
    "2025-05-02T00:00:00",
    "2025-05-03T00:00:00.000001",
    "2025-05-15T23:59:59.5",
    "2025-05-31T23:59:59",
    "2025-05-31T23:59:59.5",
    "2025-06-10T10:00:00",
    "2025-07-31T23:59:58",
    "2025-08-31T23:59:59",
    "2025-09-02T00:00:00",
]
TIMESTAMP_STRINGS = [
    *(f"{time}Z" for time in TIMES),
    *TIMES[:4],
    "2025-05-02",
    "2025-05-01T01:30:00+05:30",
    "2025-04-30T20:00:00.123456-07:00",
    "2024-02-29",
]
INVALID_TIMESTAMP_STRINGS = [
    None,
    "",
    "2025-05",
    "2025-02-30",
    "2025-5-2",
    " 2025-05-02",
    "2025-05-02\n",
    "2025-05-02 10:00:00",
    "2025-05-02T10:00",
    "2025-05-02T24:00:00",
    "2025-05-02T10:00:00.1234567Z",
    "2025-05-02Z",
]
RINGS = [
    "45 -90 45 -89 46 -89 45 -90",
    "50 -85 51 -85 51 -84 50 -85",
    "  41.5  -99.25 42 -99 42 -98 41.5 -99.25 ",
    "46 179.5 46 -179.5 47 -179.25 47 179 46 179.5",
    "46 95 46 -88 47 -88 46 95",
    "0 0 0 180 1 180 0 0",
    " ".join(f"{46 + n / 5000} -87" for n in range(3000)),
    "45 -90 45 -89 46 -89",
    "45 -90 45 -89 46 -89 45 -90 7",
    "91 -90 45 -89 46 -89 45 -90",
    "45 -181 45 -89 46 -89 45 -90",
    "45 -9e1 45 -89 46 -89 45 -90",
    "45. -90 45 -89 46 -89 45 -90",
    "",
    None,
]
CLOUD_COVER_VALUES = [0.0, 0.0, 5.0, 5.0, 20.0, 20.5, 100.0, 100.5, -9999.0, NAN, None]
CLOUD_COVER_STRINGS = [
    "0",
    "5",
    "5.0",
    "20.5",
    "100",
    "-9999",
    "",
    "n/a",
    "1e1",
    " 5",
    None,
]


def collections() -> list[dict]:
    return [
        {**c._asdict(), "short_name": c.collection_id.removesuffix("_2.0")}
        for c in (A, B)
    ]


def make_stac_urls(name: str) -> list[str]:
    return [
        f"{base_url}/{name}_stac.json"
        for base_url in ("s3://bucket", "https://Host.example:8443")
    ]


def hrefs(rng: random.Random, name: str) -> list[str | None]:
    s3, https = make_stac_urls(name)
    near_misses = [
        f" {s3}",
        f"{https} ",
        s3.upper(),
        s3.replace("s3", "s3a"),
        f"{https}.md5",
        None,
    ]
    urls = rng.choice([[s3, https]] * 5 + [[s3], [https], []]) + rng.sample(
        near_misses, 2
    )
    return rng.sample(urls, len(urls))


def random_timestamp_string(rng: random.Random) -> str | None:
    return rng.choice(TIMESTAMP_STRINGS * 2 + INVALID_TIMESTAMP_STRINGS)


def granules(rng: random.Random) -> list[dict]:
    durations = [
        None,
        *(timedelta(seconds=n) for n in (-60, 0, 0, 0.5, 45, 86400 * 2.5, 86400 * 70)),
    ]
    update_lags = [
        timedelta(hours=n) for n in (-30, -24, 0, 24, 120, 120.001, 605, 900, 2000)
    ]
    records = []
    for index, name in enumerate(NAMES[:120] + NAMES[:30]):
        start = at(rng.choice(TIMES))
        duration = rng.choice(durations)
        links = [{"href": href} for href in hrefs(rng, name)] + [None] * (
            index % 5 == 0
        )
        polygons = [
            rng.sample(RINGS, rng.choice([1, 1, 2])),
            *rng.choice([[], [], [None], [[]]]),
        ]
        records.append(
            {
                "id": f"G{index}",
                "title": name,
                "collection_concept_id": rng.choice(COLLECTIONS).concept_id,
                "tile_id": rng.choice([*TILES, "", None]),
                "time_start": start,
                "time_end": None if duration is None else start + duration,
                "updated": start + rng.choice(update_lags),
                "cloud_cover": rng.choice(CLOUD_COVER_STRINGS),
                "polygons": None if index % 23 == 0 else polygons,
                "links": None if index % 19 == 0 else links,
            }
        )
    return records


def random_page_entry(rng: random.Random) -> object:
    index = rng.randrange(130, 170)
    name = NAMES[index % len(NAMES)]
    links = [{"href": href} for href in hrefs(rng, name)]
    mixed_links = ["stac.json", 7, None, [], {"href": 7}, {"rel": "x"}, *links]
    fields = {
        "id": rng.choice([f"G{index}"] * 8 + [index, None]),
        "title": rng.choice([name, name, name, ["x"]]),
        "collection_concept_id": rng.choice(COLLECTIONS).concept_id,
        "time_start": random_timestamp_string(rng),
        "time_end": rng.choice([random_timestamp_string(rng), 20250502]),
        "updated": rng.choice([random_timestamp_string(rng), "2025-09-02T00:00:00Z"]),
        "cloud_cover": rng.choice([*CLOUD_COVER_STRINGS, 5, True]),
        "browse_flag": rng.choice([True, "true", 1]),
        "polygons": rng.choice([[[RINGS[0]]], RINGS[0], [RINGS[0]]]),
        "links": rng.choice(
            [links] * 4
            + [mixed_links, mixed_links, [], None, json.dumps(links), links[0], 0]
        ),
        "unknown": {"deep": [1, {"id": "no"}]},
    }
    entry = {key: value for key, value in fields.items() if rng.random() > 0.06}
    return rng.choice([entry] * 20 + [None, "entry", [entry], {}])


def catalog_pages(rng: random.Random) -> list[dict]:
    records = []
    for harvest_id in range(70):
        page_numbers = rng.choice(
            [[1], [1, 2], [1, 2], [1, 2, 3], [1, 2, 3], [1, 3], [2, 3], [0, 1]]
        )
        query = {
            "harvest_id": harvest_id,
            "collection_concept_id": rng.choice(COLLECTIONS).concept_id,
            "query_day": at(rng.choice(TIMES)).date(),
        }
        for page_no in page_numbers:
            entries = [random_page_entry(rng) for _ in range(rng.choice([0, 2, 4]))]
            valid_body = json.dumps(
                {"feed": {"entry": entries}}, indent=rng.choice([None, 1])
            )
            invalid_bodies = [
                valid_body[:-2],
                f"{valid_body} x",
                valid_body * 2,
                f"[{valid_body}]",
                "",
                None,
                "null",
                "<html/>",
                "{}",
            ]
            invalid_bodies += [
                '{"feed":{"entry":{}}}',
                '{"feed":{"entry":"[]"}}',
                '{"feed":[]}',
            ]
            is_last = page_no == page_numbers[-1]
            record = {
                **query,
                "page_no": page_no,
                "fetched_at": at(rng.choice(TIMES)),
                "http_status": rng.choice([200] * 25 + [500]),
                "hits": rng.choice([None, 0, 2, 4]),
                "search_after": rng.choice(
                    [None, "", "t"] + ([None] if is_last else ["t"]) * 8
                ),
                "body": (
                    valid_body if rng.random() < 0.85 else rng.choice(invalid_bodies)
                ),
            }
            records += [record] * rng.choice([1, 1, 1, 2])
    return records


def catalog_replies(rng: random.Random) -> list[dict]:
    """Generate responses whose pagination tokens terminate, cycle or point to missing pages."""
    query = {"collection_concept_id": A.concept_id, "query_day": date(2025, 5, 1)}
    valid_body = json.dumps({"feed": {"entry": [{}]}})
    records = [
        query
        | {"region_id": region_id, "attempt": attempt, "token": token}
        | {
            "http_status": rng.choice([200] * 9 + [503]),
            "hits": rng.choice([None, 1, 2]),
            "search_after": rng.choice([None, "", "a", "a", "b", "b", "lost"]),
            "body": rng.choice([valid_body] * 8 + [valid_body[:-1], None]),
        }
        for region_id in range(80)
        for attempt in range(1, 5)
        for token in ("", "a", "b")
        if rng.random() < 0.85
    ]
    return records + records[::7]


UNEXPECTED_FILES = [
    "links/OPTA30_2.0/2024/08/2024-08-12.json",
    "links/OPTA30_2.0/2025/03/2025-03-14.json.bak",
    "links/OPTA30_2.0/2025/03/_hidden: 50%+[x].json",
    "links/OPTA30_2.0/2025/03/2025-02-30.json",
    "links/OPTB30_2.0/2025/04/old/2025-04-21 (copié).json",
    "links/OPTV30_2.0/2025/05/2025-05-01.json",
]
OTHER_FILES = ["links/readme.txt", "links/OPTA30_2.0/2025/13/2025-05-01.json"]


def archive_path(
    collection: Collection, year: int, month: int, suffix: str = ""
) -> str:
    collection_id = collection.collection_id
    return f"v2/{collection_id}/year={year}/month={month}/{collection_id}-{year}-{month}{suffix}.parquet"


def store_objects(rng: random.Random) -> list[dict]:
    missing_days = {date(2024, 12, 31), date(2025, 5, 2), date(2025, 8, 31)}
    daily_paths = [
        layout.day_file(c.collection_id, day)
        for collection in (A, B)
        for c, day in collection.days(date.min, date(2025, 8, 31))
        if day not in missing_days
    ]
    archive_paths = [
        *(
            archive_path(c, 2025, month)
            for c in (A, UNKNOWN_COLLECTION)
            for month in (1, 4, 7)
        ),
        archive_path(B, 2025, 4, "-late"),
        archive_path(B, 2025, 6) + ".tmp",
        "v2/OPTB30_2.0/year=2025/month=05/OPTB30_2.0-2025-05.parquet",
        "v2/OPTB30_2.0/year=x/loose.parquet",
        "v2/OPTB30_2.0/staging/year=2025/month=5/a.parquet",
        "v1/OPTA30_2.0/year=2025/month=5/OPTA30_2.0-2025-5.parquet",
    ]
    paths = [*daily_paths, *UNEXPECTED_FILES, *OTHER_FILES, *archive_paths]
    return [{"path": path, "last_modified": at(rng.choice(TIMES))} for path in paths]


def cached_links(rng: random.Random) -> list[dict]:
    daily_paths = [
        layout.day_file(c.collection_id, at(time).date())
        for c in (A, B)
        for time in TIMES
    ]
    edge_case_urls = [
        "",
        "no scheme?x#y",
        "HTTPS://h?q=/a",
        "ÉS3://h#f/x",
        'a"b\\c\n],[',
        "a://b://c/d",
    ]
    urls = [
        url for name in NAMES[10:] for url in make_stac_urls(name)
    ] + edge_case_urls * 3
    hot_key_urls = [make_stac_urls(NAMES[0])[0]] * (len(urls) // 2)
    return [
        {
            "link_id": link_id,
            "path": rng.choice([*daily_paths, *UNEXPECTED_FILES, *OTHER_FILES]),
            "url": rng.choice(urls + hot_key_urls),
        }
        for link_id in range(-5, 500)
    ]


def random_item_body(rng: random.Random, name: str) -> str | None:
    ring = [
        [-87.123456789012345, 45],
        [-86, 45.5, 12],
        [-0.0, 1e-7],
        [-87.123456789012345, 45],
    ]
    geometries = [
        {"type": "Polygon", "coordinates": [ring, ring[:3]]},
        {"type": "MultiPolygon", "coordinates": [[ring], [ring, ring]]},
        {"type": "Polygon", "coordinates": []},
        {"type": "Polygon", "coordinates": [[ring]]},
        {"type": "MultiPolygon", "coordinates": [ring]},
        {"type": "Polygon", "coordinates": [[["1", 2], [True, 2]]]},
        {"type": "Polygon", "coordinates": [[[1]]]},
        {"type": "Point", "coordinates": [1, 2]},
        None,
        "Polygon",
    ]
    properties = {
        "datetime": random_timestamp_string(rng),
        "start_datetime": random_timestamp_string(rng),
        "end_datetime": rng.choice([random_timestamp_string(rng), 5]),
        "platform": rng.choice(["orbiter é", "", 1, None]),
        "eo:cloud_cover": rng.choice([0, 5, 5.0, 20.5, 1e2, "5", True, None, [5]]),
        "proj:epsg": rng.choice([32616, 32616.5, "32616", 2**40, False]),
        "proj:shape": rng.choice(
            [[3660, 3660], [], [1, "2"], [1, None], [1.5], "[1]", 3]
        ),
        "processing:software": rng.choice(
            [{"Atmospheric Correction": "x"}, {}, "x", None]
        ),
        "Datetime": 1,
        "a.b 'c'": {"d": 1},
    }
    fields = {
        "id": rng.choice([name] * 8 + [NAMES[0], 7, None]),
        "collection": rng.choice([A.collection_id, B.collection_id, None, 3]),
        "stac_version": rng.choice(["1.0.0", 1.0]),
        "bbox": rng.choice(
            [[-87, 45.5, -86, 46]] * 3 + [[1, 2, 3], [1, 2, "3", 4], [1] * 6, None]
        ),
        "geometry": rng.choice(geometries[:2] * 3 + geometries),
        "assets": rng.choice(
            [{"B1": {"href": "x"}, "B2": None, "B3": 1}, {}, ["B1"], None]
        ),
        "properties": {
            key: value for key, value in properties.items() if rng.random() > 0.1
        },
    }
    body = json.dumps(
        {key: value for key, value in fields.items() if rng.random() > 0.05}
    )
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        f"[{body}]",
        body[:-1],
        f"{body}}}",
        f"{body},{body}",
        "<Error/>",
    ]
    return rng.choice(
        [body] * 30
        + [f"\n {body}\n", "{}", '{"properties":[1]}', "{'id':1}", *invalid_bodies]
    )


def item_documents(rng: random.Random) -> list[dict]:
    return [
        {
            "url": url,
            "last_modified": at(rng.choice(TIMES[:3])),
            "body": random_item_body(rng, name),
        }
        for name in NAMES
        for url in make_stac_urls(name)
        if name == NAMES[0] or rng.random() < 0.85
    ]


def document_replies(rng: random.Random) -> list[dict]:
    resolved_sequences = [
        [200],
        [429, 200],
        [None, 503, 200],
        [200, 500],
        [404, 200],
        [500, 410],
        [],
    ]
    blocked_sequences = [[503, 503, 503, 200], [None], [429, 403, 200]]
    return [
        {"url": url, "attempt": attempt, "http_status": status}
        for name in NAMES
        for url in make_stac_urls(name)
        for attempt, status in [
            *enumerate(rng.choice(resolved_sequences * 12 + blocked_sequences), 1)
        ]
        * 2
    ]


def random_scene_geometry(rng: random.Random) -> tuple[dict | None, bytes | None]:
    """Return a random bbox and WKB footprint, clustered so that many bboxes are nearly identical."""
    west = rng.choice([-88, -88, -88, -85, -91, 179, -180]) + rng.choice(
        [0, 0, 0.0625, 0.125]
    )
    south = rng.choice([46, 46, 46, 50, 44, 89, -90]) + rng.choice(
        [0, 0, 0.0625, 0.125]
    )
    east = min(west + rng.choice([1, 1, 1.125, 9]), 180)
    north = min(south + 1, 90)
    shell = rectangle(west, south, east, north)
    hole = rectangle(west + 0.125, south + 0.125, east - 0.125, north - 0.125)
    byte_order = rng.choice("<<<>")
    antimeridian_parts = [
        [rectangle(179.5, south, 180, north)],
        [rectangle(-180, south, -179, north)],
    ]
    bbox = box(west, south, east, north)
    return rng.choice(
        [
            (bbox, polygon_wkb(rings, byte_order))
            for rings in ([shell], [shell[1:4]], [shell, hole])
        ]
        * 6
        + [
            (bbox, wkb)
            for wkb in (None, b"", polygon_wkb([shell])[:-3], b"\x01\x01\0\0\0")
        ]
        + [
            (
                box(179.5 + west % 1, south, -179, north),
                multi_polygon_wkb(antimeridian_parts, byte_order),
            )
        ]
        * 2
        + [
            (box(10.5, 45, 10.25, 46), None),
            (box(-180, 44, 180, 47), None),
            (None, None),
        ]
        + [
            (box(*bounds), None)
            for bounds in ((0, 2, 1, 1), (NAN, 0, 1, 1), (0, 0, 181, 1))
        ]
        + [(box(-88, None, -87, 47), None), (box(180, 90, 180, 90), None)]
    )


def archive_scenes(rng: random.Random) -> list[dict]:
    assets = [
        {"asset_name": n, "href": href}
        for n in ("B1", None)
        for href in ("x", "y", None)
    ]
    records = []
    for _ in range(600):
        collection = rng.choice(COLLECTIONS)
        year, month = rng.choice(
            [(2025, 5)] * 4 + [(2025, 4), (2025, 6), (2025, 7), (2023, 12)]
        )
        bbox, geometry = random_scene_geometry(rng)
        software = {
            "atmospheric_correction": "x",
            "cloud_masking": rng.choice(["y", None]),
        }
        record = {
            "id": rng.choice(
                [*NAMES, *NAMES, *[NAMES[1]] * 40, *[None, "", "no tile"] * 5]
            ),
            "collection_id": collection.collection_id,
            "file_path": archive_path(
                collection, year, month, rng.choice(["", "", "-late"])
            ),
            "file_year": year,
            "file_month": month,
            "datetime": (
                None if year < 2025 else at(rng.choice(TIMES + TIMES[6:11] * 3))
            ),
            "bbox": bbox,
            "geometry": geometry,
            "cloud_cover": rng.choice(CLOUD_COVER_VALUES),
            "platform": rng.choice(['line\nbreak "é"', None]),
            "stac_extensions": rng.choice([["a", "b"], [], None]),
            "assets": rng.choice([None, rng.sample([*assets, None], 3)]),
            "proj_shape": [3660, 3660] if month == 6 else None,
            "processing_software": rng.choice([software, None]) if month == 7 else None,
        }
        if rng.random() < 0.5 and record["id"]:
            record["id"] += f".{len(records)}"
        records += [record] * rng.choice([1, 1, 1, 3])
    return records


def table_snapshots(rng: random.Random) -> list[dict]:
    records = []
    for snapshot_id in range(25):
        collection = rng.choice(COLLECTIONS)
        paths = [
            archive_path(c, 2025, month)
            for c in (collection, A)
            for month in (1, 4, 5, 6)
        ]
        records.append(
            {
                "snapshot_id": snapshot_id,
                "collection_id": collection.collection_id,
                "created_at": at(rng.choice(TIMES[:4])),
                "committed": collection != UNKNOWN_COLLECTION and rng.random() < 0.7,
                "file_paths": rng.choices([*paths, None], k=rng.choice([0, 3, 8, 8])),
            }
        )
    return records


def search_requests(rng: random.Random) -> list[dict]:
    edge_case_bboxes = [
        None,
        [],
        [1.0, 2.0, 3.0],
        [1.0, None, 3.0, 4.0],
        [NAN, 0.0, 1.0, 1.0],
        [0.0, -91.0, 181.0, 1.0],
        [0.0, -91.0, 1.0, 1.0],
        [0.0, 0.0, 1.0, 91.0],
        [179.0, 0.0, -179.0, 1.0],
        [0.0, 1.0, 1.0, 1.0],
        *[[-180.0, -90.0, 180.0, 90.0], [-120.0, 10.0, -60.0, 46.0625]] * 4,
    ]
    records = []
    for search_id in range(400):
        west = rng.choice([-89, -88, -88, -87, -87, 179, -180, 10]) + rng.choice(
            [0, 0.0625, 0.25]
        )
        south = rng.choice([45, 46, 46, 47, 89]) + rng.choice([0, 0.0625, 0.25])
        size = rng.choice([0.0625, 0.5, 1, 3])
        valid_bbox = [west, south, min(west + size, 180), min(south + size, 90)]
        start, end = sorted(rng.sample(TIMESTAMP_STRINGS, 2))
        edge_case_ranges = [
            None,
            start,
            f"{end}/{start}",
            f"{start}/{end}/{end}",
            f"{start}/soon",
        ]
        ranges = [f"{start}/{end}"] * 25 + [
            "0001-01-01/9999-12-31",
            f"{start}/{start}",
        ] * 3
        records.append(
            {
                "search_id": search_id,
                "submitted_at": at(TIMES[0]),
                "collection_id": rng.choice(
                    [None, "x", *(c.collection_id for c in COLLECTIONS)]
                ),
                "time_range": rng.choice(ranges + edge_case_ranges),
                "bbox": (
                    valid_bbox if rng.random() < 0.8 else rng.choice(edge_case_bboxes)
                ),
            }
        )
    return records
