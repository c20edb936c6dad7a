"""Tests for streaming jobs across restarts with late, duplicate and out-of-order records."""

import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scenevault import schemas
from scenevault.session import build_session
from scenevault.sources.storage import Folder
from scenevault.streaming.base import (
    SHUFFLE_PARTITIONS,
    BatchLog,
    create_stream_session,
)
from scenevault.streaming.catalog import (
    CatalogUpsert,
    DailyHitCounter,
    HarvestCompletion,
)
from scenevault.streaming.links import LinkDedupe, LinkDocumentJoin
from scenevault.streaming.replay import read_inbox
from tests.builders import (
    A,
    make_arrow_table,
    at,
    document,
    entry,
    granule,
    make_page,
    url_of,
)
from tests.compare import rows


@pytest.fixture
def inbox(spark, tmp_path):
    """Return an inbox factory. Calling an inbox writes records to it and returns its stream."""

    def create_inbox(schema: str, session=spark, max_files=None):
        folder = tmp_path / uuid.uuid4().hex
        folder.mkdir()

        def write_records(*records: dict):
            pq.write_table(
                make_arrow_table(list(records), schema),
                folder / f"{uuid.uuid4()}.parquet",
            )
            return read_inbox(session, str(folder), schema, max_files)

        return write_records

    return create_inbox


@pytest.fixture
def stop_after_storing(monkeypatch):
    """Return a runner that fails a job after its first write, before Spark commits the batch."""
    append = BatchLog.append

    def append_and_fail(*args):
        append(*args)
        raise OSError("stopped")

    def run_until_failure(job, stream):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchLog, "append", append_and_fail)
            job.catch_up(stream)

    return run_until_failure


def make_link(link_id: int, day: str, scene_id: str) -> dict:
    return {
        "link_id": link_id,
        "path": f"links/c/0000/01/{day}.json",
        "url": url_of(scene_id),
    }


def test_upsert_does_not_overwrite_newer_revision(
    spark, tmp_path, inbox, stop_after_storing
):
    write_pages = inbox(schemas.CATALOG_PAGES)
    job = CatalogUpsert(spark, tmp_path / "job", compact_every=2)
    latest_entry = entry("a", "2025-06-01")
    stale_entry = entry("a", "2025-05-01", cloud_cover="9")
    stop_after_storing(
        job,
        write_pages(
            make_page(1, 1, [latest_entry]), make_page(1, 2, [], http_status=500)
        ),
    )
    job.catch_up(write_pages(make_page(2, 1, [stale_entry, entry("b")])))
    job.catch_up(write_pages(make_page(3, 1, [stale_entry, entry("b")])))
    assert job.compacted.last_batch() == 1
    assert rows(job.result(), "title", "harvest_id", "cloud_cover") == [
        ("a", 1, None),
        ("b", 3, None),
    ]
    assert rows(job.quarantine.read(), "page_no", "problem") == [(2, "http_error")]


def test_harvest_is_emitted_exactly_once_when_complete(
    spark, tmp_path, inbox, stop_after_storing
):
    write_pages = inbox(schemas.CATALOG_PAGES)
    job = HarvestCompletion(spark, tmp_path / "job")
    page_1 = make_page(1, 1, [entry("a")])
    page_2 = make_page(1, 2, [entry("b"), entry("c")])
    job.catch_up(
        write_pages(
            make_page(1, 3, [], closing=True),
            page_1,
            page_1,
            make_page(2, 2, [], closing=True),
        )
    )
    assert rows(job.result()) == []
    stop_after_storing(job, write_pages(page_2, page_1))
    job.catch_up(write_pages(page_2, make_page(1, 4, [entry("d")], closing=True)))
    assert rows(job.result()) == [(1, 3, 3, at("2025-06-01T00:03:00"))]


def test_replayed_batch_is_counted_once(spark, tmp_path, inbox, stop_after_storing):
    write_granules = inbox(schemas.GRANULES)
    job = DailyHitCounter(spark, tmp_path / "job", [A], date(2025, 8, 31))
    stop_after_storing(
        job, write_granules(granule("a", "2025-01-05"), granule("b", "2025-08-01"))
    )
    job.catch_up(
        write_granules(granule("late", "2025-01-05", updated=at("2025-08-20")))
    )
    assert rows(job.result(), "day", "hits", "n_stragglers") == [
        (date(2025, 1, 5), 2, 1),
        (date(2025, 8, 1), 1, 0),
    ]


def test_stream_session_sets_state_partitions_without_affecting_parent(
    spark, tmp_path, inbox
):
    job = DailyHitCounter(spark, tmp_path / "job", [A], date(2025, 8, 31))
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    write_granules = inbox(
        schemas.GRANULES, create_stream_session(spark, n_state_stores=2)
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS) == original_partitions != "2"
    query = job.catch_up(write_granules(granule("a", "2025-01-05")))
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2


def test_stream_session_inherits_runtime_settings_from_reused_session(spark):
    reused_session = build_session(
        settings={"spark.executor.memory": "3g", "scenevault.label": "joined"}
    )
    try:
        assert (
            create_stream_session(reused_session).conf.get("scenevault.label")
            == "joined"
        )
    finally:
        reused_session.conf.unset("scenevault.label")


def test_rows_processed_per_batch_do_not_grow_with_history(
    spark, tmp_path, inbox, monkeypatch
):
    session = create_stream_session(spark, n_state_stores=1)
    n_batches = 6
    write_pages, write_links, write_documents = (
        inbox(schema, session, max_files=1)
        for schema in (
            schemas.CATALOG_PAGES,
            schemas.CACHED_LINKS,
            schemas.ITEM_DOCUMENTS,
        )
    )
    for n in range(n_batches):
        page_stream = write_pages(
            make_page(n, 1, [], closing=True), make_page(100 + n, 2, [])
        )
        link_stream = write_links(
            make_link(n, "x", f"s{n}"), make_link(100 + n, "x", "lost")
        )
        document_stream = write_documents(document(f"s{n}"))
    monkeypatch.delattr(Folder, "_list")
    streams_by_job = {
        HarvestCompletion(spark, tmp_path / "harvests"): [page_stream],
        LinkDocumentJoin(spark, tmp_path / "pairs"): [link_stream, document_stream],
    }
    for job, streams in streams_by_job.items():
        with monkeypatch.context() as patch:
            patch.delattr(BatchLog, "read")
            batches = job.catch_up(*streams).recentProgress
        distinct_metrics = {
            (b.numInputRows, *(s.numRowsUpdated for s in b.stateOperators))
            for b in batches
        }
        assert (len(batches), len(distinct_metrics), job.result().count()) == (
            n_batches,
            1,
            n_batches,
        )


def test_urls_are_deduplicated_until_state_expires(spark, tmp_path, inbox):
    write_links = inbox(schemas.CACHED_LINKS)
    job = LinkDedupe(spark, tmp_path / "job")
    job.catch_up(
        write_links(
            make_link(1, "2025-01-01", "a"), make_link(2, "2025-02-30", "undated")
        )
    )
    job.catch_up(
        write_links(make_link(3, "2025-03-04", "a"), make_link(4, "2025-07-01", "b"))
    )
    job.catch_up(write_links(make_link(5, "2025-08-01", "a")))
    assert rows(job.result()) == [
        (url_of("a"), date(2025, 1, 1)),
        (url_of("a"), date(2025, 8, 1)),
        (url_of("b"), date(2025, 7, 1)),
    ]
    late_arrivals = {
        "far too late": "2024-01-01",
        "at the horizon": "2025-05-31",
        "within": "2025-06-01",
    }
    job.catch_up(
        write_links(
            *(
                make_link(6, day, scene_id)
                for scene_id, day in [*late_arrivals.items()] * 2
            )
        )
    )
    assert [
        row for row in rows(job.result()) if row[0] in map(url_of, late_arrivals)
    ] == sorted(
        (url_of(scene_id), date.fromisoformat(day))
        for scene_id, day in late_arrivals.items()
    )


def test_links_and_documents_join_regardless_of_arrival_order(spark, tmp_path, inbox):
    write_links = inbox(schemas.CACHED_LINKS)
    write_documents = inbox(schemas.ITEM_DOCUMENTS)
    job = LinkDocumentJoin(spark, tmp_path / "job")
    job.catch_up(
        write_links(make_link(1, "x", "a"), make_link(2, "x", "lost")),
        write_documents(document("b")),
    )
    assert rows(job.result()) == []
    empty_document = document("a") | {"body": ""}
    job.catch_up(
        write_links(make_link(3, "x", "b"), make_link(4, "x", "b")),
        write_documents(empty_document),
    )
    assert rows(job.result(), "link_id", "usable", "id") == [
        (1, False, None),
        (3, True, "b"),
        (4, True, "b"),
    ]
