"""DataFrame views of a live store, with the schemas that the audits expect."""

from pyspark.sql import DataFrame

from scenevault.functions.sql import lookup
from scenevault.operators.frames import (
    create_local_dataframe,
    aggregate_by,
    with_columns,
)
from scenevault.sources import snapshots
from scenevault.sources.archive import Archive
from scenevault.sources.link_files import LinkCache


class StoreTables:
    """Exposes the current state of a link cache and an archive as DataFrames."""

    def __init__(self, cache: LinkCache, archive: Archive) -> None:
        self.spark = archive.spark
        self.cache = cache
        self.archive = archive

    @property
    def store_objects(self) -> DataFrame:
        """The `path` of every file in the monthly link cache and archive directories."""
        archive_paths = [
            f"{self.archive.path(collection_id)}/{file.path}"
            for collection_id in self.archive.collection_ids()
            for file in self.archive.contents(collection_id).listing
        ]
        return create_local_dataframe(
            self.spark, zip([*self.cache.files(), *archive_paths]), "path string"
        )

    @property
    def cached_links(self) -> DataFrame:
        return self.cache.links().select("link_id", "path", "url")

    @property
    def archive_scenes(self) -> DataFrame:
        path_parts = f"{self._collection_path()}, '/year=', file_year, '/month=', file_month, '/', _file"
        scenes_df = self.archive.scan(located=True)
        return with_columns(scenes_df, file_path=f"concat({path_parts})").drop(
            "_file", "_row"
        )

    @property
    def table_snapshots(self) -> DataFrame:
        """All snapshots, including uncommitted ones, with the file paths in their manifests."""
        collection_ids = self.archive.collection_ids()
        log = [
            entry
            for collection_id in collection_ids
            for entry in snapshots.snapshot_log(self.archive, collection_id)
        ]
        snapshots_df = create_local_dataframe(
            self.spark,
            [
                (s.snapshot_id, s.collection_id, s.created_at, committed)
                for s, committed in log
            ],
            "snapshot_id bigint, collection_id string, created_at string, committed boolean",
        )
        files_df = aggregate_by(
            snapshots.read_manifests(self.spark, (snapshot for snapshot, _ in log)),
            ["snapshot_id"],
            file_paths=f"sort_array(collect_list(concat({self._collection_path()}, '/', path)))",
        )
        return with_columns(snapshots_df, created_at="timestamp(created_at)").join(
            files_df, "snapshot_id"
        )

    def _collection_path(self) -> str:
        paths = {
            collection_id: self.archive.path(collection_id)
            for collection_id in self.archive.collection_ids()
        }
        return lookup("collection_id", paths, "string")
