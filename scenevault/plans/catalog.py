"""Plans for raw catalog pages, the granule table and publication lag."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.functions import numbers
from scenevault.jobs import ingest
from scenevault.model import TimeRange
from scenevault.operators import freshness, granules, pages, replies
from scenevault.operators.frames import ensure_parallelism
from scenevault.plans.parameters import COLLECTION_B, SEARCH_BOX, SEARCH_RANGE
from scenevault.session import scratch_folder
from scenevault.sources.tables import Tables


def catalog_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw pages into a typed table of entries, and quarantine invalid pages."""
    entries_df = ingest.ingest_pages(
        _load_pages(spark, data_dir), scratch_folder(spark, "pages")
    )
    return entries_df.selectExpr(
        *pages.PAGE_KEY,
        "entry_no",
        "id",
        "title",
        "collection_concept_id",
        "time_start",
        "time_end",
        "updated",
        f"{numbers.parse_decimal('cloud_cover')} AS cloud_cover",
        "array_size(links) AS n_links",
    )


def catalog_link_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries that link extraction drops, by reason."""
    return pages.count_link_defects(pages.parse_pages(_load_pages(spark, data_dir)))


def catalog_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each paginated query was fully read and returned its reported number of hits."""
    summaries_df = pages.page_summaries(pages.parse_pages(_load_pages(spark, data_dir)))
    return pages.audit_harvests(summaries_df).select(
        "harvest_id", "n_pages", "n_entries", "hits", "verdict"
    )


def logged_harvest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each query by tracing page tokens and retries through the catalog response log."""
    responses_df = Tables(spark, data_dir).catalog_replies
    return replies.final_harvests(
        ensure_parallelism(responses_df, *replies.QUERY_KEY, "token")
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert harvested entries into the granule table, keeping the latest revision."""
    merged_df = ingest.upsert_catalog(
        Tables(spark, data_dir).granules,
        _load_pages(spark, data_dir),
        scratch_folder(spark, "catalog"),
    )
    return merged_df.select(
        "id",
        "action",
        "title",
        "collection_concept_id",
        "time_start",
        "updated",
        "cloud_cover",
    )


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search one collection by time range and bounding box, and return each hit's document URL."""
    tables = Tables(spark, data_dir)
    collections = [c for c in tables.collections if c.collection_id == COLLECTION_B]
    hits_df = granules.search(
        tables.granules, collections, TimeRange.parse(SEARCH_RANGE), SEARCH_BOX
    )
    return granules.with_url(hits_df, "https").select(
        "id", "title", "time_start", "time_end", "url"
    )


def granule_protocol_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each granule's HTTPS and S3 document links."""
    return granules.protocol_links(Tables(spark, data_dir).granules)


def granule_footprint_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse catalog footprint strings into bounding boxes, handling antimeridian crossings."""
    granules_df = ensure_parallelism(Tables(spark, data_dir).granules, "id")
    return granules.with_footprint(granules_df).select("id", "footprint.*")


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days between granule acquisition and last update."""
    tables = Tables(spark, data_dir)
    return freshness.publication_lag(tables.granules, tables.collections)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case publication lag per collection and grid zone."""
    tables = Tables(spark, data_dir)
    return freshness.lag_quantiles(tables.granules, tables.collections)


def refresh_horizon_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months with granules that arrived after the month's last scheduled refresh."""
    tables = Tables(spark, data_dir)
    return freshness.count_refresh_horizon_misses(tables.granules, tables.collections)


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(Tables(spark, data_dir).catalog_pages, *pages.PAGE_KEY)
