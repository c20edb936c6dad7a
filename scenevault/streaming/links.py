"""Streaming jobs that deduplicate links and join them with their documents."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from scenevault import layout, schemas
from scenevault.operators.frames import aggregate_by, union_all, with_columns
from scenevault.operators.items import parse_items
from scenevault.streaming.base import BatchLog, StreamJob

# A refresh re-lists the current and previous months, which span at most 62 days.
LATE_ARRIVAL_HORIZON_DAYS = 62
STORES_PER_URL = 8

FETCH_LIST_SCHEMA = "url string, listed_day date"
LINK_DOCUMENT_SCHEMA = (
    f"{schemas.CACHED_LINKS}, last_modified timestamp, usable boolean, id string"
)

# Clamp the day: Spark's watermark starts at the epoch and would treat earlier days as late.
WATERMARK_DAY = "greatest(listed_day, DATE '1970-01-02')"


class LinkDedupe(StreamJob):
    """Deduplicates URLs within the watermark horizon and appends them to a fetch list.

    URLs older than the horizon are evicted, which bounds the state size. Links that arrive later
    than the horizon cannot be deduplicated and are appended anyway, because fetching a document
    twice is harmless but missing one is not.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        horizon_days: int = LATE_ARRIVAL_HORIZON_DAYS,
    ) -> None:
        super().__init__(spark, location)
        self.horizon_days = horizon_days
        self.fetch_list = BatchLog(spark, self.path("fetch_list"), FETCH_LIST_SCHEMA)
        self.newest = BatchLog(spark, self.path("newest_day"), "listed_day date")

    def writer(self, links_df: DataFrame) -> DataStreamWriter:
        dated_df = links_df.selectExpr("url", f"{layout.file_date_sql()} AS listed_day")
        batch_deduped_df = dated_df.filter("listed_day IS NOT NULL").mapInArrow(
            _deduplicate_batches, FETCH_LIST_SCHEMA
        )
        first_seen_df = (
            with_columns(batch_deduped_df, listed_at=f"timestamp({WATERMARK_DAY})")
            .withWatermark("listed_at", f"{self.horizon_days} days")
            .dropDuplicatesWithinWatermark(["url"])
            .selectExpr("url", "listed_day", "true AS is_first")
        )
        return union_all([first_seen_df, batch_deduped_df]).writeStream.foreachBatch(
            self.emit
        )

    def emit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append first-seen links and links that arrived too late to be deduplicated."""
        links_df = batch_df.checkpoint()
        latest_day_df = self.newest.read_last()
        (latest_day,) = latest_day_df.first() or (None,)
        age_days = datediff(lit(latest_day).cast("date"), expr(WATERMARK_DAY))
        to_fetch_df = links_df.filter(col("is_first") | (age_days >= self.horizon_days))
        self.fetch_list.append(
            aggregate_by(to_fetch_df, ["url"], listed_day="max(listed_day)"), batch_id
        )
        days_df = latest_day_df.union(links_df.select("listed_day"))
        self.newest.append(
            aggregate_by(days_df, [], listed_day="max(listed_day)"), batch_id
        )

    def result(self) -> DataFrame:
        return self.fetch_list.read()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch so that a hot URL does not overload one state partition."""
    for batch in batches:
        yield from pa.table(batch).group_by(batch.schema.names).aggregate(
            []
        ).to_batches()


class LinkDocumentJoin(StreamJob):
    """Stream-stream join of links and documents, regardless of arrival order or delay.

    Links and a small parse result for each document are buffered in the state stores, where each
    micro-batch looks up only its own URLs. To avoid skew from hot URLs, each URL's links are
    salted across `stores_per_url` stores and the parse result is replicated to all of them.
    `stores_per_url` must not change once the job has run.
    """

    def __init__(
        self, spark: SparkSession, location: str, stores_per_url: int = STORES_PER_URL
    ) -> None:
        super().__init__(spark, location)
        self.stores_per_url = stores_per_url

    def writer(self, links_df: DataFrame, documents_df: DataFrame) -> DataStreamWriter:
        salted_links_df = with_columns(
            links_df, salt=f"pmod(hash(link_id), {self.stores_per_url})"
        )
        replicated_items_df = with_columns(
            parse_items(documents_df, ["id"]).drop("body"),
            salt=f"explode(sequence(0, {self.stores_per_url - 1}))",
        )
        joined_df = salted_links_df.join(replicated_items_df, ["url", "salt"]).drop(
            "salt"
        )
        return joined_df.writeStream.format("parquet").option(
            "path", self.path("pairs")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(LINK_DOCUMENT_SCHEMA).parquet(self.path("pairs"))
