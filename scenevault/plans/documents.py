"""Plans for parsing, profiling and exporting item documents, and reporting failed links."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.functions import times
from scenevault.jobs.ingest import ingest_documents
from scenevault.jobs.search import export_items
from scenevault.operators import items, links, replies
from scenevault.operators.frames import ensure_parallelism
from scenevault.session import scratch_folder
from scenevault.sources.tables import Tables

CALENDAR_NAMES = {"file_year": "year", "file_month": "month"}


def item_document_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw documents into flat typed rows, and quarantine invalid documents."""
    columns = [
        "id",
        "stac_version",
        "datetime",
        "start_datetime",
        "end_datetime",
        "bbox",
        "platform",
        "cloud_cover",
        "proj_epsg",
        "proj_shape",
        "processing_software",
        "n_assets",
    ]
    flatten_exprs = {
        "bbox": "bbox.*",
        "processing_software": "processing_software.atmospheric_correction",
    }
    parsed_df = ingest_documents(
        _load_documents(spark, data_dir), scratch_folder(spark, "items"), columns
    )
    return parsed_df.select("url", *(flatten_exprs.get(name, name) for name in columns))


def item_geometry_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each document's GeoJSON footprint to the WKB that the archive stores."""
    return items.encode_geometries(_load_documents(spark, data_dir)).selectExpr(
        "url", "geometry_type", "n_points", "hex(geometry) AS wkb_hex"
    )


def item_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which properties occur with which JSON types, per collection and month."""
    cached_links_df = Tables(spark, data_dir).cached_links
    profile_df = links.property_profile(
        cached_links_df, _load_documents(spark, data_dir)
    )
    return profile_df.withColumnsRenamed(CALENDAR_NAMES)


def item_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export flat archive rows as nested item documents in JSON Lines format."""
    scenes_df = ensure_parallelism(
        Tables(spark, data_dir).archive_scenes, "id", "datetime"
    )
    return export_items(scenes_df, scratch_folder(spark, "export")).selectExpr(
        "collection_id",
        "id",
        f"{times.format_timestamp('datetime')} AS datetime_text",
        "item_json",
    )


def failed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cached link whose document could not be fetched or parsed."""
    return links.failed_links(
        Tables(spark, data_dir).cached_links, _load_documents(spark, data_dir)
    )


def fetch_outcome_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per month how many links a build would write and how many would fail."""
    cached_links_df = Tables(spark, data_dir).cached_links
    outcomes_df = links.fetch_outcomes(
        cached_links_df, _load_documents(spark, data_dir)
    )
    return outcomes_df.withColumnsRenamed(CALENDAR_NAMES)


def logged_download_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the final download outcome of each cached link from the response log."""
    tables = Tables(spark, data_dir)
    responses_df = replies.final_responses(tables.document_replies)
    return links.download_outcomes(
        tables.cached_links, responses_df, _load_documents(spark, data_dir)
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(Tables(spark, data_dir).item_documents, "url")
