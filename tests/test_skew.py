"""Tests that row numbering and joins stay correct while distributing a hot key across tasks."""

import pytest
from pyspark.sql.functions import spark_partition_id

from scenevault.operators import batch_search, search_join
from scenevault.operators.joins import lookup_join, size_checked_join, sliced_join
from scenevault.operators.ordering import find_out_of_order_rows, with_position
from scenevault.plans.searching import batch_search_counts
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed(spark):
    return spark.range(0, 3000, 1, 6).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 400) AS key", "xxhash64(id) AS value"
    )


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_positions_equal_row_numbers(skewed):
    numbered_df = with_position(skewed, ["key"], ["value"])
    row_number_expr = "row_number() OVER (PARTITION BY key ORDER BY value)"
    assert rows(numbered_df, "id", "pos") == rows(skewed, "id", row_number_expr)
    assert (
        numbered_df.filter("key = 0").select(spark_partition_id()).distinct().count()
        > 1
    )


def test_out_of_order_rows_are_detected_within_and_across_chunks(spark):
    df = spark.range(1, 31).selectExpr(
        "0 AS g", "id AS pos", "IF(id IN (5, 11), 0, id) AS v"
    )
    assert rows(find_out_of_order_rows(df, ["g"], "v", rows_per_check=10), "pos") == [
        (5,),
        (11,),
    ]


def test_sliced_join_matches_standard_join(spark, skewed):
    probes_df = spark.range(30).selectExpr("id AS probe", "id % 10 AS key")
    joined_df = sliced_join(
        skewed, probes_df, "key", most_per_key=3000, rows_per_slice=50
    )
    assert rows(joined_df, "id", "probe") == rows(
        skewed.join(probes_df, "key"), "id", "probe"
    )


def test_global_search_join_output_does_not_grow_with_scene_count(spark, capsys):
    global_search_df = spark.sql(
        """SELECT 1 AS search_id, string(NULL) AS wanted_collection,
                  timestamp('2025-01-01') AS start, timestamp('2026-01-01') AS end,
                  -180D AS west, -90D AS south, 180D AS east, 90D AS north"""
    )

    def compute_partial_counts(n_scenes: int):
        x, y, hour_offset = (
            f"pmod(xxhash64(id, {axis}), 7000) / 100" for axis in range(3)
        )
        scenes_df = spark.range(n_scenes).selectExpr(
            "string(id div 2) AS id",
            "'c' AS collection_id",
            f"timestampadd(HOUR, int({hour_offset}), timestamp('2025-05-01')) AS datetime",
            f"struct({x} AS xmin, {y} AS ymin, {x} + 1 AS xmax, {y} + 1 AS ymax) AS bbox",
        )
        return batch_search.partial_counts(global_search_df, scenes_df)

    small_df = compute_partial_counts(2_000)
    large_df = compute_partial_counts(20_000)
    assert rows(large_df, "count(*)", "sum(n_rows)", "sum(n_ids)") == [
        (small_df.count(), 20_000, 10_000)
    ]
    assert "ShuffledHashJoin" not in get_final_plan(large_df, capsys)


@pytest.mark.parametrize(("max_cells", "n_joined"), [(1_000, 2), (1, 2), (0, 60)])
def test_sliced_joins_receive_only_scenes_in_partially_covered_cells(
    spark, monkeypatch, max_cells, n_joined
):
    input_counts = []

    def spy_sliced_join(df, *args):
        input_counts.append(df.count())
        return sliced_join(df, *args)

    monkeypatch.setattr(search_join, "sliced_join", spy_sliced_join)
    monkeypatch.setattr(search_join, "MAX_BROADCAST_CELLS", max_cells)
    search_df = spark.sql("""SELECT 1 AS search_id, string(NULL) AS wanted_collection,
                  timestamp('2025-01-01') AS start, timestamp('2026-01-01') AS end,
                  0D AS west, 0D AS south, 9.5D AS east, 1D AS north""")
    scenes_df = spark.range(60).selectExpr(
        "string(id) AS id",
        "'c' AS collection_id",
        "timestamp('2025-05-01') AS datetime",
        "struct(2D * id AS xmin, 0D AS ymin, 2D * id + 1 AS xmax, 1D AS ymax) AS bbox",
    )
    assert rows(
        batch_search.count_matches(search_df, scenes_df), "n_rows", "n_scenes"
    ) == [(5, 5)]
    assert input_counts == [n_joined, n_joined]


def test_lookup_join_splits_skewed_partition_when_joining_aggregate(
    spark, skewed, capsys
):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
        assert "skew=true" in get_final_plan(joined_df, capsys)
    finally:
        for key in settings:
            spark.conf.unset(key)


@pytest.mark.parametrize(("max_rows", "broadcast"), [(400, True), (399, False)])
def test_size_checked_join_broadcasts_only_within_row_limit(
    skewed, capsys, max_rows, broadcast
):
    joined_df = size_checked_join(
        skewed, skewed.groupBy("key").count(), ["key"], max_rows=max_rows
    )
    assert ("Broadcast" in get_final_plan(joined_df, capsys)) == broadcast
    assert rows(joined_df, "id", "count") == rows(
        skewed, "id", "count(*) OVER (PARTITION BY key)"
    )
