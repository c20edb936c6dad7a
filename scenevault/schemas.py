"""Explicit table schemas, so that reads can skip schema inference from file footers."""

BOX = "struct<xmin: double, ymin: double, xmax: double, ymax: double>"

COLLECTIONS = (
    "collection_id string, short_name string, concept_id string, origin_date date"
)

GRANULES = """
    id string, title string, producer_granule_id string, collection_concept_id string,
    tile_id string, time_start timestamp, time_end timestamp, updated timestamp,
    cloud_cover string, day_night_flag string, dataset_id string, data_center string,
    coordinate_system string, original_format string,
    browse_flag boolean, online_access_flag boolean,
    polygons array<array<string>>,
    links array<struct<rel: string, title: string, hreflang: string, href: string,
                       inherited: boolean, length: string>>
"""

CATALOG_PAGES = """
    harvest_id bigint, page_no int, collection_concept_id string, query_day date,
    fetched_at timestamp, http_status int, hits int, search_after string, body string
"""

CATALOG_REPLIES = """
    region_id bigint, collection_concept_id string, query_day date, attempt int, token string,
    http_status int, hits int, search_after string, body string
"""

STORE_OBJECTS = "path string, last_modified timestamp, e_tag string"

CACHED_LINKS = "link_id bigint, path string, url string"

ITEM_DOCUMENTS = "url string, last_modified timestamp, body string"

DOCUMENT_REPLIES = "url string, attempt int, http_status int"

# Item columns guaranteed to archive readers. Individual files may have missing or extra columns.
ITEM_COLUMNS = f"""
    id string, datetime timestamp, start_datetime timestamp, end_datetime timestamp,
    bbox {BOX}, geometry binary, cloud_cover double, platform string, sun_azimuth double,
    proj_epsg int, stac_version string, stac_extensions array<string>,
    assets array<struct<asset_name: string, href: string>>,
    relative_orbit int, view_azimuth double, proj_shape array<bigint>,
    proj_transform array<double>,
    processing_software struct<atmospheric_correction: string, cloud_masking: string>
"""

READ_COLUMNS = f"{ITEM_COLUMNS}, url string, curve_index bigint"

ARCHIVE_SCENES = f"""
    collection_id string, file_path string, file_year int, file_month int, {ITEM_COLUMNS}
"""

TABLE_SNAPSHOTS = """
    snapshot_id bigint, collection_id string, created_at timestamp, committed boolean,
    file_paths array<string>
"""

RUN_REQUESTS = """
    request_id bigint, entry_point string, received_at timestamp, short_name string,
    skip_existing boolean, date_text string, protocol string, bounding_box array<double>,
    yearmonth string, require_complete_links boolean, batch_size int, event_time string,
    month_offset int, start_date string, end_date string
"""

SEARCH_REQUESTS = """
    search_id bigint, submitted_at timestamp, collection_id string, time_range string,
    bbox array<double>
"""
