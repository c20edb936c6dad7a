"""Spark session settings and the shared folder that jobs use for intermediate data."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

from scenevault.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Required for correct results: dates are in UTC, duplicate JSON keys resolve to the last value,
# and timestamps are stored in a Parquet type that supports min/max statistics.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Tuning defaults for sessions created by the library.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Streams and workflows rerun the same plans. With the default codegen cache of 100 classes,
    # a session that alternates between a few jobs recompiles each of them on every run.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session configured for the library."""
    builder = SparkSession.builder.appName("scenevault")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required configuration to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    # Pickle task code by value so that executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors, as configured on the cluster."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="scenevault-")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    base = storage.qualify_location(spark, shared_folder(spark))
    return storage.join(base, f"scenevault/{prefix}-{uuid.uuid4().hex}")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run the jobs with `map_concurrently` and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def map_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark job per item concurrently, so that stragglers don't leave the cluster idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
