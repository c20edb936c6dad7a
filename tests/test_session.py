"""Tests for the shared folder and atomic file writes."""

import pickle
from types import SimpleNamespace

import pytest

from scenevault.session import (
    CHECKPOINT_SETTING,
    map_concurrently,
    scratch_folder,
    shared_folder,
)
from scenevault.sources.storage import Folder


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_path, second_path = (scratch_folder(spark, "x") for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(f"file:{spark.conf.get(CHECKPOINT_SETTING)}/")


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: results.append(6 // n), [0, 2, 3])
    assert sorted(results) == [2, 3]


def test_interrupted_write_preserves_original_and_leaves_no_temp_files(tmp_path):
    folder = Folder(str(tmp_path))
    folder.write("a/b.json", b"old")
    with pytest.raises(KeyboardInterrupt), folder.create("a/b.json") as file:
        file.write(b"half")
        raise KeyboardInterrupt
    assert [file.path for file in folder.files()] == ["a/b.json"]
    assert folder.read("a/b.json") == b"old"


def test_folder_uses_spark_s3a_settings(spark):
    # The endpoints and credentials are dummy values; no network requests are made.
    settings = {
        "fs.s3a.endpoint": "other.example",
        "fs.s3a.bucket.scenes.endpoint": "store.example:9000",
        "fs.s3a.endpoint.region": "eu-north-1",
        "fs.s3a.access.key": "id",
        "fs.s3a.secret.key": "key",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.connection.ssl.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        deserialized_folder = pickle.loads(pickle.dumps(Folder("s3a://scenes/archive")))
    finally:
        for key in settings:
            spark.conf.unset(key)
    _, (options,) = deserialized_folder._files.__reduce__()
    expected = {
        "endpoint_override": "store.example:9000",
        "region": "eu-north-1",
        "scheme": "http",
    }
    expected |= {
        "access_key": "id",
        "secret_key": "key",
        "force_virtual_addressing": False,
    }
    assert {name: options[name] for name in expected} == expected
