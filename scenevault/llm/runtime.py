"""Spark helpers for configuring sessions, broadcasting models and materializing results."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from scenevault.session import configure, scratch_folder

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure the session, limiting Arrow batches to `BATCH_BYTES` unless a limit is set."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return configure(spark)


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a model of bounded size. Each worker caches its copy across tasks."""
    return configure_session(spark).sparkContext.broadcast(_PickleWithCode(value))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Truncate lineage via Parquet in shared storage. Unlike a checkpoint, it allows column pruning."""
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


class _PickleWithCode:
    """Wrapper that unpickles as its value, even on workers that cannot import the value's class."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
