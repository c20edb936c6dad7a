"""Plans that run the streaming jobs by replaying historical data from the landed tables."""

from pyspark.sql import DataFrame, SparkSession

from scenevault import layout
from scenevault.functions import times
from scenevault.operators.frames import ensure_parallelism, aggregate_by
from scenevault.operators.pages import PAGE_KEY
from scenevault.plans.parameters import LAST_DAY
from scenevault.plans.stores import new_archive
from scenevault.session import scratch_folder
from scenevault.sources.documents import DocumentTable
from scenevault.sources.tables import Tables
from scenevault.streaming.archive_refresh import ArchiveRefresh
from scenevault.streaming.base import create_stream_session
from scenevault.streaming.catalog import (
    N_COUNT_STATE_STORES,
    CatalogUpsert,
    DailyHitCounter,
    HarvestCompletion,
)
from scenevault.streaming.links import LinkDedupe, LinkDocumentJoin
from scenevault.streaming.replay import replay


def stream_archive_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an archive incrementally as pages arrive, rebuilding the affected months."""
    tables = Tables(spark, data_dir)
    documents = DocumentTable(tables.item_documents)
    job = ArchiveRefresh(
        spark,
        _new_stream_folder(spark),
        tables.collections,
        documents,
        new_archive(spark),
    )
    return replay(job, _page_source(tables)).select(
        "collection_id", "query_day", "url", "file_year", "file_month", "id", "datetime"
    )


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revision of each granule as pages arrive."""
    tables = Tables(spark, data_dir)
    return replay(
        CatalogUpsert(spark, _new_stream_folder(spark)), _page_source(tables)
    ).select("id", "harvest_id", "title", "time_start", "updated", "cloud_cover")


def stream_harvest_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one completion event per paginated query as soon as all its pages have arrived."""
    tables = Tables(create_stream_session(spark), data_dir)
    return replay(
        HarvestCompletion(spark, _new_stream_folder(spark)), _page_source(tables)
    )


def stream_daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts per collection and day as granules are published."""
    tables = Tables(create_stream_session(spark, N_COUNT_STATE_STORES), data_dir)
    granules = tables.granules.select(
        "collection_concept_id", "time_start", "time_end", "updated"
    )
    job = DailyHitCounter(
        spark, _new_stream_folder(spark), tables.collections, LAST_DAY
    )
    return replay(job, (granules, "unix_seconds(updated)"))


def stream_link_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate links within the deduplication window and aggregate the output by URL."""
    links = Tables(create_stream_session(spark), data_dir).cached_links.select(
        "path", "url"
    )
    month_expr = times.month_number(layout.file_date_sql())
    emitted = replay(LinkDedupe(spark, _new_stream_folder(spark)), (links, month_expr))
    return aggregate_by(
        emitted, ["url"], listed_day="min(listed_day)", n_emitted="count(*)"
    )


def stream_link_document_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the link and document streams, regardless of which side arrives first."""
    tables = Tables(create_stream_session(spark), data_dir)
    return replay(
        LinkDocumentJoin(spark, _new_stream_folder(spark)),
        (tables.cached_links, "link_id"),
        (
            ensure_parallelism(tables.item_documents, "url"),
            "unix_seconds(last_modified)",
        ),
    )


def _page_source(tables: Tables) -> tuple[DataFrame, str]:
    return (
        ensure_parallelism(tables.catalog_pages, *PAGE_KEY),
        "unix_seconds(fetched_at)",
    )


def _new_stream_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")
