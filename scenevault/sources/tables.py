"""Landing tables, each stored as a Parquet file or directory under one data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scenevault import schemas
from scenevault.model import Collection
from scenevault.session import configure
from scenevault.sources import storage


class Tables:
    """Lazily reads the tables in `folder` with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder)

    @cached_property
    def collections(self) -> list[Collection]:
        """The archived collections, collected to the driver because they are job configuration."""
        df = self._scan("scene_collections", schemas.COLLECTIONS)
        return sorted(
            Collection(*row) for row in df.select(*Collection._fields).collect()
        )

    @property
    def granules(self) -> DataFrame:
        """The catalog, one row per granule."""
        return self._scan("granules", schemas.GRANULES)

    @property
    def catalog_pages(self) -> DataFrame:
        """Raw catalog response pages. A harvest is one paginated query for a collection and day."""
        return self._scan("catalog_pages", schemas.CATALOG_PAGES)

    @property
    def catalog_replies(self) -> DataFrame:
        """Catalog service responses, one row per request."""
        return self._scan("catalog_replies", schemas.CATALOG_REPLIES)

    @property
    def store_objects(self) -> DataFrame:
        """An object listing of the store that holds the link cache and archive."""
        return self._scan("store_objects", schemas.STORE_OBJECTS)

    @property
    def cached_links(self) -> DataFrame:
        """The contents of the link files, one row per URL."""
        return self._scan("cached_links", schemas.CACHED_LINKS)

    @property
    def item_documents(self) -> DataFrame:
        """The fetch result for each URL."""
        return self._scan("item_documents", schemas.ITEM_DOCUMENTS)

    @property
    def document_replies(self) -> DataFrame:
        """Document store responses, one row per URL request."""
        return self._scan("document_replies", schemas.DOCUMENT_REPLIES)

    @property
    def archive_scenes(self) -> DataFrame:
        """The scene records in the archive files."""
        return self._scan("archive_scenes", schemas.ARCHIVE_SCENES)

    @property
    def table_snapshots(self) -> DataFrame:
        """The history of published snapshots and their file lists."""
        return self._scan("table_snapshots", schemas.TABLE_SNAPSHOTS)

    @property
    def run_requests(self) -> DataFrame:
        """Unvalidated entry point invocations."""
        return self._scan("run_requests", schemas.RUN_REQUESTS)

    @property
    def search_requests(self) -> DataFrame:
        """Unvalidated user search requests."""
        return self._scan("search_requests", schemas.SEARCH_REQUESTS)

    def _scan(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            storage.join(self.folder, f"{table_name}.parquet")
        )
