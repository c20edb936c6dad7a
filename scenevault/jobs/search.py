"""Search a stored archive and export the results."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from scenevault.jobs.publish import read_published
from scenevault.model import Box, TimeRange
from scenevault.operators.search import search
from scenevault.operators.whole_items import with_item_json
from scenevault.sources.archive import Archive


def search_archive(
    archive: Archive,
    time_range: str | None = None,
    box: Sequence[float] | None = None,
    collection_ids: Iterable[str] | None = None,
    published: bool = False,
) -> DataFrame:
    """Find scenes by `start/end` time range and (west, south, east, north) bounding box.

    A scene may be stored in any month partition, so partition pruning is not used. Filters are
    pushed down to the Parquet scan, which skips row groups by their statistics. With `published`,
    files come from the latest snapshots instead of a directory listing, and files outside the time
    range are never opened.
    """
    if box is not None and len(box) != 4:
        raise ValueError(f"a box is west, south, east and north, not {box}")
    parsed_range = None if time_range is None else TimeRange.parse(time_range)
    parsed_box = None if box is None else Box(*box)
    if published:
        return search(
            read_published(archive, collection_ids, parsed_range), box=parsed_box
        )
    return search(archive.scan(collection_ids), parsed_range, parsed_box)


def export_items(scenes: DataFrame, destination: str) -> DataFrame:
    """Write rows with a non-null id as JSON Lines item documents, partitioned by collection."""
    exported = with_item_json(scenes.filter("id IS NOT NULL"))
    exported = exported.select(
        "collection_id", "id", "datetime", "item_json"
    ).checkpoint()
    lines = exported.select("collection_id", "item_json")
    lines.write.partitionBy("collection_id").text(destination)
    return exported
