"""Maintenance jobs for an existing archive: recluster, deduplicate and upsert."""

from pyspark.sql import DataFrame

from scenevault import layout
from scenevault.functions.sql import first_matching_label, literal, named_struct
from scenevault.functions.types import get_field_types
from scenevault.jobs.build import fetch_items
from scenevault.layout import MONTH_KEY
from scenevault.model import Month
from scenevault.operators import quality
from scenevault.operators.frames import ensure_parallelism, aggregate_by, with_columns
from scenevault.operators.items import PROPERTIES, parse_usable_items
from scenevault.operators.joins import lookup_join, size_checked_join
from scenevault.operators.links import filter_to_link_folders
from scenevault.operators.ordering import (
    nulls_last_sort_key,
    find_out_of_order_rows,
    with_position,
)
from scenevault.operators.reconcile import archive_counts
from scenevault.operators.spatial_order import with_curve_index
from scenevault.operators.whole_items import archive_column_exprs, with_property
from scenevault.session import map_concurrently
from scenevault.sources import storage
from scenevault.sources.archive import (
    Archive,
    group_by_collection,
    month_predicate,
    collect_months,
)
from scenevault.sources.documents import DocumentTable
from scenevault.sources.outputs import write_report

MERGE_KEY = [*MONTH_KEY, "id"]
CHANGE_DETECTION_COLUMNS = ("datetime", "cloud_cover")

# Sort key for rows within a tile when the listing order is unknown.
SCENE_ORDER = nulls_last_sort_key("id", "datetime")


def recluster(scenes: DataFrame, destination: Archive) -> DataFrame:
    """Write archive rows in space-filling curve order and return the stored rows with `pos`.

    The output is read back for validation. The job fails if a row is out of order or a month's
    row count has changed.
    """
    expected_counts = sorted(archive_counts(scenes).collect())
    month_filter = month_predicate(
        _write_in_curve_order(with_curve_index(scenes, "id"), destination)
    )
    stored = destination.read_in_order().filter(month_filter)
    if sorted(archive_counts(stored).collect()) != expected_counts:
        raise RuntimeError(f"row counts changed on the way to {destination.root}")
    if unsorted_row := find_out_of_order_rows(
        stored, MONTH_KEY, f"struct(curve_index, {SCENE_ORDER})"
    ).first():
        raise RuntimeError(f"{unsorted_row} is out of order below {destination.root}")
    return stored


def with_curve_position(scenes: DataFrame) -> DataFrame:
    """Add each row's `curve_index` and the `pos` it would have in its month after reclustering."""
    indexed = with_columns(with_curve_index(scenes, "id"), _order=SCENE_ORDER)
    return with_position(indexed, MONTH_KEY, ["curve_index", "_order"]).drop("_order")


def dedupe(scenes: DataFrame, destination: Archive) -> DataFrame:
    """Write one row per scene and return the stored rows. Rows with a null id are quarantined."""
    quarantine_path = storage.join(
        destination.root, layout.report_path("rows_without_id")
    )
    write_report(scenes.filter("id IS NULL"), quarantine_path)
    months = collect_months(scenes)
    deduplicated = with_curve_index(
        quality.deduplicate_scenes(scenes.drop("n_copies", "n_months")), "id"
    )
    written_months = _write_in_curve_order(deduplicated, destination)
    destination.clear_months(set(months) - written_months)
    return destination.read(written_months) if written_months else deduplicated


def upsert(archive: Archive, links: DataFrame, documents: DataFrame) -> DataFrame:
    """Upsert linked documents into the archive, rewriting only the months that change.

    Existing scenes get the datetime and cloud cover of their latest document; new scenes are
    inserted in full. Returns the merged archive with this run's `action` for each row.
    """
    run_id = literal(layout.new_run_name())
    changes = _get_changed_documents(archive.scan(), links, documents).checkpoint()
    months = collect_months(changes)
    if not months:
        return with_columns(archive.read(), action="'kept'")

    def merge_collection(collection_months: tuple[str, set[Month]]) -> None:
        collection_id, changed_months = collection_months
        incoming = changes.filter(month_predicate(changed_months))
        new_links = incoming.filter("NOT is_stored").select(*MONTH_KEY, "url")
        inserts = fetch_items(
            new_links, DocumentTable(documents), archive.schema(collection_id)
        )
        combined = archive.extended(
            collection_id, changed_months, with_columns(inserts, merge_run=run_id)
        )
        updated = _revised(
            combined, incoming.filter("is_stored"), f"merge_run <=> {run_id}"
        )
        merged = with_columns(updated, merge_run=run_id).checkpoint()
        _write_in_curve_order(with_curve_index(merged, "id"), archive)

    map_concurrently(archive.spark, merge_collection, group_by_collection(months))
    return with_columns(
        archive.read(), action=f"IF(merge_run = {run_id}, merge_action, 'kept')"
    )


def _revised(df: DataFrame, revisions: DataFrame, is_new: str) -> DataFrame:
    """Apply revisions to rows in the storage schema and record each outcome in `merge_action`."""
    column_exprs = archive_column_exprs(get_field_types(df.schema))
    is_changed = f"_revised != {named_struct({name: column_exprs.get(name, name) for name in CHANGE_DETECTION_COLUMNS})}"
    updates = revisions.selectExpr(*MERGE_KEY, "revised AS _revised")
    df = with_columns(
        size_checked_join(df, updates, MERGE_KEY, "left"),
        merge_action=first_matching_label(
            {"inserted": is_new, "updated": is_changed}, "kept"
        ),
    )
    for name in CHANGE_DETECTION_COLUMNS:
        key, _ = PROPERTIES[name]
        df = with_property(df, key, f"_revised.{name}", "merge_action = 'updated'")
    return df.drop("_revised")


def _write_in_curve_order(indexed: DataFrame, archive: Archive) -> set[Month]:
    return archive.replace_months(
        with_columns(indexed, _order=SCENE_ORDER),
        None,
        ["curve_index", "_order"],
        ["_order"],
    )


def _get_changed_documents(
    scenes: DataFrame, links: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the latest document for each scene that is new or differs from a stored row."""
    linked_urls = filter_to_link_folders(links).select(*MONTH_KEY, "url").distinct()
    items = parse_usable_items(
        ensure_parallelism(documents, "url"), ["id", *CHANGE_DETECTION_COLUMNS]
    )
    incoming = lookup_join(linked_urls, items, ["url"], "inner")
    values = f"struct({', '.join(CHANGE_DETECTION_COLUMNS)})"
    latest = aggregate_by(
        incoming.filter("id IS NOT NULL"),
        MERGE_KEY,
        newest=f"min(struct(-unix_micros(last_modified) AS age, url, {values} AS revised))",
    )
    stored = aggregate_by(
        scenes, MERGE_KEY, lowest=f"min({values})", highest=f"max({values})"
    )
    return (
        latest.join(stored, MERGE_KEY, "left")
        .filter(
            "lowest IS NULL OR lowest != newest.revised OR highest != newest.revised"
        )
        .selectExpr(
            *MERGE_KEY,
            "newest.url",
            "newest.revised",
            "lowest IS NOT NULL AS is_stored",
        )
    )
