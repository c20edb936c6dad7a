"""Shared streaming components: session setup, a base job class and an idempotent batch sink."""

import json
import uuid
from abc import ABC, abstractmethod

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scenevault.operators.frames import create_local_dataframe
from scenevault.session import DEFAULT_SETTINGS, configure
from scenevault.sources import storage

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def create_stream_session(
    spark: SparkSession, n_state_stores: int | None = None
) -> SparkSession:
    """Create an isolated session for reading a streaming query's inputs.

    Spark keeps one state store per shuffle partition and fixes the count when the query first
    starts. This sets the count, by default one per core, without affecting other jobs.
    """
    session = configure(spark).newSession()
    session.conf.set(STATE_STORE, DEFAULT_SETTINGS[STATE_STORE])
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited_conf.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A pre-existing session may list static configs that cannot change after startup.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    session.conf.set(
        SHUFFLE_PARTITIONS, n_state_stores or spark.sparkContext.defaultParallelism
    )
    return session


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = storage.qualify_location(spark, str(location))

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer from its input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job with an optional trigger, e.g. `processingTime="5 minutes"`."""
        writer = self.writer(*streams).option(
            "checkpointLocation", self.path("checkpoint")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> StreamingQuery:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(*streams, availableNow=True)
        query.awaitTermination()
        return query

    def path(self, name: str) -> str:
        return storage.join(self.location, name)


class BatchLog:
    """A Parquet table with idempotent appends and one directory per micro-batch.

    Each batch is written to a new directory, whose name is recorded in `_batches/<batch_id>`.
    The batch is committed once `_last` reaches its ID. A batch that Spark replays after a restart
    is rewritten only if it is uncommitted. Appends and reads of recent batches need no directory
    listing, so their cost does not grow with the table's history.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str | StructType
    ) -> None:
        self.spark = spark
        self.folder = storage.Folder(location)
        self.schema = schema

    def last_batch(self) -> int:
        return (
            json.loads(self.folder.read("_last"))
            if self.folder.has_file("_last")
            else -1
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        if batch_id > self.last_batch():
            dir_name = f"batch-{batch_id}-{uuid.uuid4().hex}"
            df.write.parquet(storage.join(self.folder.location, dir_name))
            self.folder.write(f"_batches/{batch_id}", dir_name.encode())
            self.folder.write("_last", json.dumps(batch_id).encode())

    def read(self, start_batch_id: int = 0) -> DataFrame:
        """Read all committed batches from `start_batch_id` onward, inclusive."""
        entries = (
            f"_batches/{batch_id}"
            for batch_id in range(start_batch_id, self.last_batch() + 1)
        )
        dir_names = [
            self.folder.read(entry).decode()
            for entry in filter(self.folder.has_file, entries)
        ]
        if not dir_names:
            return create_local_dataframe(self.spark, [], self.schema)
        batch_paths = (
            storage.join(self.folder.location, dir_name) for dir_name in dir_names
        )
        return self.spark.read.schema(self.schema).parquet(*batch_paths)

    def read_last(self) -> DataFrame:
        return self.read(self.last_batch())
