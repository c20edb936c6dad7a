"""End-to-end CLI tests, from populating an empty store to searching it."""

import json

import pytest

from scenevault.cli import main


@pytest.fixture
def run(spark, tmp_path, capsys):
    def invoke_cli(command: str, *arguments: str) -> tuple[int, list[dict]]:
        exit_code = main([command, str(tmp_path / "store"), *arguments], spark)
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return invoke_cli


def test_cache_write_publish_and_read(run, sample_dir, tmp_path):
    input_args = ("--tables", sample_dir, "--collection", "OPTA30")
    exit_code, day_results = run(
        "cache-day", "2025-05-01", "--until", "2025-05-09", "--protocol=s3", *input_args
    )
    assert (exit_code, len(day_results)) == (0, 9)

    exit_code, (incomplete_result,) = run(
        "write-month", "2025-05", "--require-complete-links", *input_args
    )
    assert (exit_code, incomplete_result["outcome"]) == (1, "incomplete")
    exit_code, (month_result,) = run("write-month", "2025-05-17", *input_args)
    assert (exit_code, month_result["n_written"] + month_result["n_failed"]) == (
        0,
        sum(d["links"] for d in day_results),
    )

    assert run("publish", "OPTA30", "2025-06") == (2, [])
    _, (publish_result,) = run("publish", "OPTA30", "2025-05")
    assert publish_result["rows"] == month_result["n_written"] > 0
    assert publish_result["iceberg_metadata"].endswith(
        "/iceberg/metadata/latest.metadata.json"
    )
    assert run("sql", "SELECT count(*) AS n FROM scenes") == (
        0,
        [{"n": month_result["n_written"]}],
    )

    _, items = run(
        "search", "--range", "2025-05-01/2025-05-05", "--box", "-180", "0", "180", "90"
    )
    assert 0 < len(items) < month_result["n_written"]
    assert {item["collection"] for item in items} == {"OPTA30_2.0"}

    _, (exported_file,) = run(
        "export-geoparquet", str(tmp_path / "maps"), "--month", "2025-05"
    )
    assert (tmp_path / "maps" / exported_file["path"]).is_file()
    assert (
        tmp_path / "maps/v2/OPTA30_2.0/iceberg/metadata/latest.metadata.json"
    ).is_file()

    _, (distinct_count,) = run("sql", "SELECT count(DISTINCT id) AS n FROM scenes")
    assert run("recluster", "--dedupe")[1][0]["n_rows"] == distinct_count["n"]


def test_workflow_loads_collections_from_file(run, sample_dir, spark, tmp_path):
    concept_id = (
        spark.read.parquet(f"{sample_dir}/scene_collections.parquet").first().concept_id
    )
    collections = [
        {"short_name": "MINE", "concept_id": concept_id, "origin_date": "2025-05-20"}
    ]
    (tmp_path / "collections.json").write_text(json.dumps(collections))
    input_args = (
        "--tables",
        sample_dir,
        "--collections-file",
        str(tmp_path / "collections.json"),
    )
    exit_code, (month_result,) = run(
        "backfill", "--run-time", "2025-06-11", *input_args
    )
    assert (exit_code, month_result["month"], month_result["days_cached"]) == (
        0,
        "MINE_2.0 2025-05",
        12,
    )

    _, (counts,) = run("reconcile", "--run-time", "2025-05-31", *input_args)
    assert 0 < counts["n_archive"] == month_result["n_written"] < counts["n_catalog"]
    assert run("audit", "--run-time", "2025-05-31", *input_args) == (0, [])


@pytest.mark.parametrize(
    "arguments",
    [
        ("--collection", "UNKNOWN"),
        ("--box", "5", "0", "1", "1"),
        ("--start", "2099-01"),
    ],
)
def test_rejects_invalid_arguments_before_writing(run, sample_dir, tmp_path, arguments):
    assert run("backfill", "--tables", sample_dir, *arguments) == (2, [])
    assert not (tmp_path / "store").exists()


def test_runs_predefined_plan_by_name(spark, sample_dir, tmp_path):
    assert (
        main(
            ["run", "archive_preview", sample_dir, "--output", f"{tmp_path}/out"], spark
        )
        == 0
    )
    assert spark.read.json(f"{tmp_path}/out").count() == 20
