"""Build, publish and search an archive of satellite-scene metadata.

Commands print one JSON line per result, and end with status 1 if a day or month failed.
"""

import argparse
import json
import logging
import os
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from scenevault import layout, plans
from scenevault.jobs import maintain
from scenevault.jobs.audit import audit_store
from scenevault.jobs.build import MonthResult, build_months
from scenevault.jobs.cache import cache_links
from scenevault.jobs.export import export_months
from scenevault.jobs.publish import (
    publish_collections,
    publish_month,
    published_months,
    read_published,
)
from scenevault.jobs.search import search_archive
from scenevault.jobs.workflows import Workflow, write_and_publish
from scenevault.model import (
    COLLECTION_SUFFIX,
    PROTOCOLS,
    Box,
    Collection,
    Month,
    TimeRange,
    parse_instant,
)
from scenevault.operators.calendar import month_spine
from scenevault.operators.reconcile import completeness_ratio
from scenevault.operators.spatial_order import FETCH_BATCH_SIZE
from scenevault.operators.whole_items import with_item_json
from scenevault.session import build_session
from scenevault.sources.archive import Archive
from scenevault.sources.catalog import Catalog, CatalogTable, RemoteCatalog
from scenevault.sources.documents import DocumentSource, DocumentTable, RemoteDocuments
from scenevault.sources.link_files import LinkCache
from scenevault.sources.store_tables import StoreTables
from scenevault.sources.tables import Tables
from scenevault.sources.transport import WebTransport

# Holds the bearer token for the hosts named with --token-host.
TOKEN_ENV_VAR = "SCENEVAULT_TOKEN"

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(), args)
    except (ValueError, OSError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def cache_day(spark: SparkSession, args: Arguments) -> int:
    """Cache the item-document links of a day, or of a range of days."""
    days = [
        d
        for c in _load_collections(spark, args)
        for d in c.days(args.day, args.until or args.day)
    ]
    results = cache_links(
        _catalog(spark, args),
        days,
        LinkCache(spark, args.links or args.store),
        box=_get_bbox(args),
        protocol=args.protocol or "https",
        skip_existing=args.skip_existing,
    )
    for result in results:
        print(
            json.dumps(
                {"path": result.path, "action": result.action, "links": result.n_links}
            )
        )
    return int(any(result.action == "failed" for result in results))


def write_month(spark: SparkSession, args: Arguments) -> int:
    """Build a month of the archive from its cached links."""
    collections = _load_collections(spark, args)
    job = write_and_publish if args.publish else build_months
    results = job(
        [collection.month_of(args.month) for collection in collections],
        LinkCache(spark, args.links or args.store),
        _build_document_source(spark, args),
        _archive(spark, args),
        collections=collections,
        require_complete_links=args.require_complete_links,
        skip_existing=args.skip_existing,
    )
    return _report_results(results)


def publish(spark: SparkSession, args: Arguments) -> int:
    """Publish a collection that has the named month, and tell where its Iceberg metadata is."""
    month = Month(args.collection_id, args.month.year, args.month.month)
    snapshot = publish_month(_archive(spark, args), month)
    totals = {
        "files": snapshot.n_files,
        "rows": sum(file.n_rows for file in snapshot.files),
    }
    print(json.dumps({"iceberg_metadata": snapshot.pointer_location, **totals}))
    return 0


def run_month(spark: SparkSession, args: Arguments) -> int:
    """Cache, build and publish one month; by default the previous one."""
    results = _build_workflow(spark, args).run_month(
        _load_collections(spark, args),
        args.month,
        run_time=args.run_time,
        month_offset=args.month_offset,
        skip_existing=not args.rebuild,
    )
    return _report_results(results)


def backfill(spark: SparkSession, args: Arguments) -> int:
    """Cache, build and publish whatever is missing in a range of months."""
    workflow = _build_workflow(spark, args)
    collections = _load_collections(spark, args)
    return _report_results(
        workflow.backfill(collections, args.start, args.end, run_time=args.run_time)
    )


def refresh(spark: SparkSession, args: Arguments) -> int:
    """Rebuild and publish the previous and the current month."""
    return _report_results(
        _build_workflow(spark, args).refresh(
            _load_collections(spark, args), args.run_time
        )
    )


def search(spark: SparkSession, args: Arguments) -> int:
    """Find scenes by time and box, as item documents."""
    hits = search_archive(
        _archive(spark, args),
        args.range,
        args.box,
        args.collection,
        published=not args.unpublished,
    )
    return _write_lines(with_item_json(hits).select("item_json"), args.output)


def sql(spark: SparkSession, args: Arguments) -> int:
    """Run Spark SQL on the view `scenes`, which holds the published rows."""
    within = TimeRange.parse(args.range) if args.range else None
    read_published(
        _archive(spark, args), args.collection, within
    ).createOrReplaceTempView("scenes")
    return _write_lines(_to_json_lines(spark.sql(args.statement)), args.output)


def export_geoparquet(spark: SparkSession, args: Arguments) -> int:
    """Copy published months into an archive with standard file names, and publish that."""
    source = _archive(spark, args)
    destination = Archive(spark, args.destination, args.archive_version)
    for key in args.collection or source.collection_ids():
        rows = read_published(source, [key], in_order=True)
        if args.month:
            rows = rows.filter(
                f"file_year = {args.month.year} AND file_month = {args.month.month}"
            )
        _write_lines(
            _to_json_lines(export_months(rows, destination).select("path", "n_rows"))
        )
    publish_collections(destination)
    return 0


def recluster(spark: SparkSession, args: Arguments) -> int:
    """Rewrite the archive in curve order, optionally without copies, and publish it."""
    archive = _archive(spark, args)
    rewrite = maintain.dedupe if args.dedupe else maintain.recluster
    for key in archive.collection_ids():
        rewrite(archive.scan([key]), archive)
    publish_collections(archive)
    return _write_lines(_to_json_lines(published_months(archive)))


def reconcile(spark: SparkSession, args: Arguments) -> int:
    """Compare the monthly counts of the catalogue and the published archive."""
    collections = _load_collections(spark, args)
    hits = _catalog(spark, args).month_hits(collections, _get_run_date(args))
    ratios = completeness_ratio(hits, read_published(_archive(spark, args)))
    return _write_lines(_to_json_lines(ratios.orderBy("collection_id", "month_start")))


def audit(spark: SparkSession, args: Arguments) -> int:
    """List the day files and data files that are missing, extra or unpublished."""
    store = StoreTables(
        LinkCache(spark, args.links or args.store), _archive(spark, args)
    )
    months = month_spine(spark, _load_collections(spark, args), _get_run_date(args))
    return _write_lines(_to_json_lines(audit_store(store, months).orderBy("path")))


def run(spark: SparkSession, args: Arguments) -> int:
    """Start one of the ready-made runs on a folder of landed tables."""
    return _write_lines(_to_json_lines(args.plan(spark, args.tables)), args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scenevault", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *option_groups: Callable) -> Callable:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        sub.set_defaults(command=command)
        sub.add_argument("store", help="root of the store, such as s3a://bucket/scenes")
        sub.add_argument("--archive-version", default=layout.DEFAULT_VERSION)
        for add_options in option_groups:
            add_options(sub.add_argument)
        return sub.add_argument

    workflow = (_input_options, _link_options, _document_options, _run_options)

    option = add(cache_day, _input_options, _link_options)
    option("day", type=date.fromisoformat)
    option("--until", type=date.fromisoformat, help="last day of a range")
    option("--skip-existing", action="store_true")

    option = add(write_month, _input_options, _document_options)
    option("month", type=year_month)
    option("--require-complete-links", action="store_true")
    option("--skip-existing", action="store_true")
    option("--publish", action="store_true", help="publish a snapshot afterwards")

    option = add(publish)
    option("collection_id", type=collection_id)
    option("month", type=year_month)

    option = add(run_month, *workflow)
    option("--month", type=year_month)
    option(
        "--month-offset", type=int, default=-1, help="0 for the run time's own month"
    )
    option("--rebuild", action="store_true", help="also redo finished days and months")

    option = add(backfill, *workflow)
    option("--start", type=year_month, help="by default the collection's origin")
    option("--end", type=year_month, help="by default the last complete month")

    add(refresh, *workflow)

    option = add(search, _collection_option, _reading_options, _box_option)
    option(
        "--unpublished", action="store_true", help="list the folders, not the snapshots"
    )

    add(sql, _collection_option, _reading_options)("statement")

    option = add(export_geoparquet, _collection_option)
    option("destination", help="root of the GeoParquet archive")
    option("--month", type=year_month, help="by default all")

    add(recluster)("--dedupe", action="store_true", help="keep one row per scene")
    add(reconcile, _input_options, _catalog_options, _run_options)
    add(audit, _input_options, _run_options)

    runs = commands.add_parser("run", help=run.__doc__).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, plan in sorted(plans.discover_plans().items()):
        sub = runs.add_parser(name, help=plan.__doc__)
        sub.set_defaults(command=run, plan=plan)
        sub.add_argument("tables", help="folder of landed tables")
        _add_output_option(sub.add_argument)
    return parser


def year_month(text: str) -> date:
    """Read `yyyy-mm`, or a date of which only the month counts."""
    return date.fromisoformat(text if text.count("-") > 1 else f"{text}-01")


def collection_id(name: str) -> str:
    return name.removesuffix(COLLECTION_SUFFIX) + COLLECTION_SUFFIX


def _collection_option(option: Callable) -> None:
    option(
        "--collection",
        type=collection_id,
        action="append",
        help="short name; by default all",
    )


def _box_option(option: Callable) -> None:
    option("--box", type=float, nargs=4, metavar=("WEST", "SOUTH", "EAST", "NORTH"))


def _input_options(option: Callable) -> None:
    _collection_option(option)
    option(
        "--tables", help="folder of landed tables, for whatever is not fetched remotely"
    )
    option(
        "--collections-file", help="JSON list of short_name, concept_id and origin_date"
    )
    option("--links", help="root of the link cache, if it is not the store")


def _catalog_options(option: Callable) -> None:
    option("--catalog-url", help="granule search service to ask")


def _link_options(option: Callable) -> None:
    _catalog_options(option)
    _box_option(option)
    option(
        "--protocol", choices=PROTOCOLS, help="by default https for cache-day, else s3"
    )


def _document_options(option: Callable) -> None:
    option(
        "--download", action="store_true", help="fetch the documents from their urls"
    )
    option(
        "--token-host",
        action="append",
        default=[],
        help=f"host that gets ${TOKEN_ENV_VAR}",
    )
    option("--s3-keys-url", help="service that hands out temporary S3 keys")
    option(
        "--max-downloads",
        type=int,
        default=50,
        help="requests at a time, over all tasks",
    )
    option(
        "--batch-size",
        type=int,
        default=FETCH_BATCH_SIZE,
        help="documents per task batch",
    )


def _run_options(option: Callable) -> None:
    option("--run-time", type=parse_instant, help="by default now")


def _reading_options(option: Callable) -> None:
    option("--range", help="start/end, both included")
    _add_output_option(option)


def _add_output_option(option: Callable) -> None:
    option("--output", help="new folder for the JSON lines, instead of printing them")


def _open_tables(spark: SparkSession, args: Arguments, alternative: str) -> Tables:
    if not args.tables:
        raise ValueError(f"give --tables or {alternative}")
    return Tables(spark, args.tables)


def _load_collections(spark: SparkSession, args: Arguments) -> list[Collection]:
    if args.collections_file:
        with open(args.collections_file, encoding="utf-8") as file:
            known = [
                Collection(
                    collection_id(entry["short_name"]),
                    entry["concept_id"],
                    date.fromisoformat(entry["origin_date"]),
                )
                for entry in json.load(file)
            ]
    else:
        known = _open_tables(spark, args, "--collections-file").collections
    if unknown := set(args.collection or ()) - {c.collection_id for c in known}:
        raise ValueError(f"unknown collection {min(unknown)}")
    return [
        c for c in known if not args.collection or c.collection_id in args.collection
    ]


def _catalog(spark: SparkSession, args: Arguments) -> Catalog:
    if args.catalog_url:
        return RemoteCatalog(spark, args.catalog_url)
    return CatalogTable(_open_tables(spark, args, "--catalog-url").granules)


def _build_document_source(spark: SparkSession, args: Arguments) -> DocumentSource:
    if not args.download:
        return DocumentTable(_open_tables(spark, args, "--download").item_documents)
    if args.token_host and TOKEN_ENV_VAR not in os.environ:
        raise ValueError(f"--token-host needs a token in {TOKEN_ENV_VAR}")
    tokens = {host: os.environ[TOKEN_ENV_VAR] for host in args.token_host}
    return RemoteDocuments(
        WebTransport(tokens, args.s3_keys_url),
        n_tasks=spark.sparkContext.defaultParallelism,
        max_concurrency=args.max_downloads,
        batch_size=args.batch_size,
    )


def _get_bbox(args: Arguments) -> Box | None:
    return Box(*args.box) if args.box else None


def _archive(spark: SparkSession, args: Arguments) -> Archive:
    return Archive(spark, args.store, args.archive_version)


def _build_workflow(spark: SparkSession, args: Arguments) -> Workflow:
    return Workflow(
        _catalog(spark, args),
        _build_document_source(spark, args),
        LinkCache(spark, args.links or args.store),
        _archive(spark, args),
        args.protocol or "s3",
        _get_bbox(args),
    )


def _report_results(results: Iterable[MonthResult]) -> int:
    failed = False
    for result in results:
        print(result.to_json())
        failed |= result.error is not None
    return int(failed)


def _get_run_date(args: Arguments) -> date:
    return (args.run_time or datetime.now(UTC)).date()


def _to_json_lines(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("to_json(struct(*))")


def _write_lines(lines: DataFrame, output: str | None = None) -> int:
    """Write a column of text to a folder, or print it one partition at a time."""
    if output:
        lines.write.text(output)
    else:
        for (line,) in lines.toLocalIterator():
            print(line)
    return 0
