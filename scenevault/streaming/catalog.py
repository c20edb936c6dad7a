"""Streaming jobs over catalog pages and granules: upserts, harvest completion and daily counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from scenevault import schemas
from scenevault.model import Collection
from scenevault.operators import freshness, pages
from scenevault.operators.frames import aggregate_by, with_columns
from scenevault.operators.granules import latest_revisions
from scenevault.streaming.base import BatchLog, StreamJob

REVISIONS_SCHEMA = f"harvest_id bigint, page_no int, entry_no int, {schemas.GRANULES}"
HARVESTS_SCHEMA = (
    "harvest_id bigint, n_pages int, n_entries bigint, completed_at timestamp"
)
DAILY_HITS_SCHEMA = "collection_id string, day date, hits bigint, n_stragglers bigint, last_updated timestamp"

# State is only one row per collection and day, so this is enough for any cluster size.
N_COUNT_STATE_STORES = 8


class CatalogUpsert(StreamJob):
    """Upserts the latest revision of each granule from a stream of catalog pages.

    Each micro-batch writes only its own latest revisions, so its cost does not grow with the
    table. These changes are merged on read with the last compacted table, which is rewritten
    every `compact_every` batches.
    """

    def __init__(
        self, spark: SparkSession, location: str, compact_every: int = 10
    ) -> None:
        super().__init__(spark, location)
        self.compact_every = compact_every
        self.changes = BatchLog(spark, self.path("changes"), REVISIONS_SCHEMA)
        self.compacted = BatchLog(spark, self.path("compacted"), REVISIONS_SCHEMA)
        self.quarantine = BatchLog(
            spark, self.path("quarantine"), f"{schemas.CATALOG_PAGES}, problem string"
        )

    def writer(self, pages_df: DataFrame) -> DataStreamWriter:
        return pages_df.writeStream.foreachBatch(self.upsert)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = pages.parse_pages(batch_df)
        parsed_df = with_columns(
            parsed_df, body="IF(entries IS NULL, body, NULL)"
        ).checkpoint()
        self.quarantine.append(pages.bad_pages(parsed_df).hint("rebalance"), batch_id)
        entries_df = pages.parse_entries(pages.explode_entries(parsed_df)).drop("entry")
        revisions_df = entries_df.filter("id IS NOT NULL AND updated IS NOT NULL")
        self.changes.append(latest_revisions(revisions_df), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compacted.append(self.result(), batch_id)

    def result(self) -> DataFrame:
        compacted_id = self.compacted.last_batch()
        return latest_revisions(
            self.compacted.read(compacted_id).unionByName(
                self.changes.read(compacted_id + 1)
            )
        )


class HarvestCompletion(StreamJob):
    """Emits each harvest once, as soon as every page from 1 through a final page has arrived.

    The state store holds a small summary per page, and each micro-batch sees only the harvests
    that received new pages. It emits those that are complete now but were not before the batch.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.announced = BatchLog(spark, self.path("announced"), HARVESTS_SCHEMA)

    def writer(self, pages_df: DataFrame) -> DataStreamWriter:
        # In streaming, current_timestamp() identifies the micro-batch and is stable across retries.
        summaries_df = pages.page_summaries(pages.parse_pages(pages_df))
        harvests_df = aggregate_by(
            with_columns(summaries_df, arrived_in="current_timestamp()"),
            ["harvest_id"],
            pages="collect_list(struct(page_no, fetched_at, n_entries, closing, arrived_in))",
        )
        updated_df = with_columns(harvests_df, this_batch="current_timestamp()")
        return updated_df.writeStream.outputMode("update").foreachBatch(self.announce)

    def announce(self, batch_df: DataFrame, batch_id: int) -> None:
        pages_df = batch_df.selectExpr(
            "harvest_id", "this_batch", "inline(pages)"
        ).checkpoint()
        already_complete_df = pages.complete_harvests(
            pages_df.filter("arrived_in != this_batch")
        )
        newly_complete_df = pages.complete_harvests(pages_df).join(
            already_complete_df, "harvest_id", "left_anti"
        )
        self.announced.append(newly_complete_df, batch_id)

    def result(self) -> DataFrame:
        return self.announced.read()


class DailyHitCounter(StreamJob):
    """Maintains running counts of granules and late arrivals per collection and day, up to `last`.

    There is no watermark because a granule may arrive months late. The date range bounds the
    state size, so use `create_stream_session` with `N_COUNT_STATE_STORES`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        collections: Sequence[Collection],
        last: date,
    ) -> None:
        super().__init__(spark, location)
        self.collections = collections
        self.last = last
        self.versions = BatchLog(spark, self.path("counts"), DAILY_HITS_SCHEMA)

    def writer(self, granules_df: DataFrame) -> DataStreamWriter:
        counts_df = freshness.daily_hits(granules_df, self.collections, self.last)
        return counts_df.writeStream.outputMode("complete").foreachBatch(self.store)

    def store(self, counts_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.versions.last_batch():
            # A replayed batch is already committed, but must be evaluated to advance the state.
            counts_df.write.format("noop").mode("append").save()
        self.versions.append(counts_df.repartition(1), batch_id)

    def result(self) -> DataFrame:
        return self.versions.read_last()
