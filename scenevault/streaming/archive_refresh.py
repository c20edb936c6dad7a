"""Incremental archive refresh from a stream of catalog pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from scenevault.jobs.build import fetch_items
from scenevault.jobs.publish import publish_collections, read_published
from scenevault.layout import MONTH_KEY
from scenevault.model import Collection, Month
from scenevault.operators import pages
from scenevault.operators.calendar import filter_by_collections
from scenevault.operators.frames import create_local_dataframe, union_all, with_columns
from scenevault.operators.joins import lookup_join
from scenevault.operators.spatial_order import with_curve_index
from scenevault.session import map_concurrently
from scenevault.sources.archive import (
    Archive,
    group_by_collection,
    month_predicate,
    collect_months,
)
from scenevault.sources.documents import DocumentSource
from scenevault.streaming.base import StreamJob


class ArchiveRefresh(StreamJob):
    """Inserts the items listed in new pages into their monthly partitions and publishes them.

    Existing rows are preserved, whichever job wrote them. A listing is skipped if the partition
    already has its URL for the same day, or has its URL or ID from another job. Each micro-batch
    therefore reads only the affected partitions and can be retried after a failure at any point.
    If a store is unavailable or denies access, the batch fails and is retried rather than
    skipping the listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        collections: Sequence[Collection],
        documents: DocumentSource,
        archive: Archive,
        protocol: str = "s3",
    ) -> None:
        super().__init__(spark, location)
        self.collections = collections
        self.documents = documents
        self.archive = archive
        self.protocol = protocol

    def writer(self, pages_df: DataFrame) -> DataStreamWriter:
        filtered_df = filter_by_collections(pages_df, self.collections).filter(
            "query_day >= origin_date"
        )
        listings_df = pages.with_urls(
            pages.parse_pages(filtered_df), self.protocol
        ).selectExpr(
            "collection_id",
            "year(query_day) AS file_year",
            "month(query_day) AS file_month",
            "query_day",
            "explode(urls) AS url",
        )
        return listings_df.writeStream.foreachBatch(self.refresh)

    def refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        listings_df = batch_df.distinct().checkpoint()
        affected_months = group_by_collection(collect_months(listings_df))
        map_concurrently(
            self.spark, lambda group: self._add(listings_df, *group), affected_months
        )
        ids_to_publish = (
            key
            for key, months in affected_months
            if self.archive.contents(key, months).data_files
        )
        publish_collections(self.archive, ids_to_publish)

    def result(self) -> DataFrame:
        return self._with_query_day(read_published(self.archive))

    def _add(
        self, listings_df: DataFrame, collection_id: str, months: set[Month]
    ) -> None:
        existing_df = self._with_query_day(self.archive.read(months))
        other_jobs_df = existing_df.filter("query_day IS NULL")
        new_df = _find_missing_rows(
            listings_df.filter(month_predicate(months)), existing_df, "query_day", "url"
        )
        items_df = fetch_items(
            _find_missing_rows(new_df, other_jobs_df, "url"),
            self.documents,
            self.archive.schema(collection_id),
        )
        items_df = _find_missing_rows(items_df, other_jobs_df, "id").checkpoint()
        if changed_months := collect_months(items_df):
            merged_df = self.archive.extended(collection_id, changed_months, items_df)
            indexed_df = with_curve_index(
                with_columns(merged_df, _name="coalesce(url, id)"), "_name"
            )
            sort_columns = ["curve_index", "query_day", "_name"]
            self.archive.replace_months(
                indexed_df, changed_months, sort_columns, unstored=["_name"]
            )

    def _with_query_day(self, df: DataFrame) -> DataFrame:
        return union_all([df, create_local_dataframe(self.spark, [], "query_day date")])


def _find_missing_rows(
    df: DataFrame, existing_df: DataFrame, *columns: str
) -> DataFrame:
    join_keys = [*MONTH_KEY, *columns]
    return lookup_join(
        df, existing_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
