"""Tests for physical plan properties whose performance impact only shows on large tables."""

import re

import pytest

from scenevault.plans import (
    catalog,
    coverage,
    documents,
    maintenance,
    reconciling,
    searching,
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(build_query) -> str:
        build_query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "run",
    [
        catalog.catalog_search,
        catalog.granule_protocol_links,
        reconciling.missing_granule_causes,
    ],
)
def test_nested_schema_pruning_reads_only_link_hrefs(plan_of, run):
    assert "links:array<struct<href:string>>" in plan_of(run)


def test_collection_and_time_filters_are_pushed_down_to_catalog_scan(plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*", plan_of(catalog.catalog_search)
    )
    assert (
        "EqualTo(collection_concept_id" in pushed_filters
        and "LessThanOrEqual(time_start" in pushed_filters
    )


@pytest.mark.parametrize(
    "run",
    [
        documents.failed_links,
        documents.item_geometry_encode,
        catalog.catalog_paging_audit,
    ],
)
def test_json_bodies_are_parsed_in_single_plan_node(plan_of, run):
    plan_lines = plan_of(run).splitlines()
    assert sum("from_json" in line and "body#" in line for line in plan_lines) == 1


@pytest.mark.parametrize(
    "run",
    [
        searching.batch_search_counts,
        searching.search_file_pruning,
        coverage.cross_collection_nearest,
        reconciling.reconcile_report,
    ],
)
def test_range_joins_avoid_cartesian_and_nested_loop_joins(plan_of, run):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(run))


def test_preview_applies_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(maintenance.archive_preview)
