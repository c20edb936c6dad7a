"""Inputs for streaming jobs: read from an inbox directory or replay a table's history."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scenevault.operators.frames import with_columns
from scenevault.session import scratch_folder
from scenevault.sources import storage
from scenevault.streaming.base import StreamJob

N_DELIVERIES = 3


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    schema: str | StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, reading at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(inbox_path)


def replay(
    job: StreamJob, *tables: tuple[DataFrame, str], n_deliveries: int = N_DELIVERIES
) -> DataFrame:
    """Replay historical tables through a streaming job and return the job's result.

    Each table is paired with an integer SQL expression that gives each row's arrival order. Rows
    are replayed in that order, in `n_deliveries` chunks of similar size. The job stops after each
    chunk and resumes from its checkpoint for the next.
    """
    feeds = [
        _replay_deliveries(df, arrival_expr, n_deliveries)
        for df, arrival_expr in tables
    ]
    for streams in zip(*feeds, strict=True):
        job.catch_up(*streams)
    return job.result()


def _replay_deliveries(
    df: DataFrame, arrival_expr: str, n_deliveries: int
) -> Iterator[DataFrame]:
    """Move rows into a new inbox one chunk at a time, yielding the inbox stream after each."""
    spark = df.sparkSession
    folder = storage.Folder(scratch_folder(spark, "replay"))
    quantiles_sql = ", ".join(
        f"{i} / {n_deliveries}" for i in range(1, n_deliveries + 1)
    )
    bounds = df.selectExpr(
        f"percentile_approx({arrival_expr}, array({quantiles_sql}), 100)"
    ).first()[0]
    delivery_expr = " + ".join(
        ["0", *(f"IF({arrival_expr} > {bound}, 1, 0)" for bound in (bounds or [])[:-1])]
    )
    staging_path = storage.join(folder.location, "waiting")
    with_columns(df, delivery=delivery_expr).write.partitionBy("delivery").parquet(
        staging_path
    )

    folder.write("inbox/_opened", b"")
    stream_df = read_inbox(spark, storage.join(folder.location, "inbox"), df.schema)
    for delivery_id in range(n_deliveries):
        for file in folder.files(f"waiting/delivery={delivery_id}"):
            if file.path.endswith(".parquet"):
                folder.move(
                    file.path, f"inbox/{delivery_id}-{file.path.rpartition('/')[2]}"
                )
        yield stream_df
