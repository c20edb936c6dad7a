"""Parquet writers for job outputs. Each write targets a new directory and never overwrites data."""

from pyspark.sql import DataFrame

from scenevault.operators.frames import with_columns


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write a DataFrame to Parquet and return a DataFrame backed by the written files."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_report(df: DataFrame, location: str) -> None:
    """Write a small report, rebalancing first to avoid one small file per task."""
    df.hint("rebalance").write.parquet(location)


def write_with_quarantine(df: DataFrame, location: str) -> DataFrame:
    """Write all rows in one pass, quarantine those with a `problem`, and return the accepted rows.

    The output is partitioned into `status=accepted` and `status=quarantined`.
    """
    status_df = with_columns(
        df, status="IF(problem IS NULL, 'accepted', 'quarantined')"
    )
    status_df.write.partitionBy("status").parquet(location)
    written_df = df.sparkSession.read.schema(status_df.schema).parquet(location)
    return written_df.filter("status = 'accepted'").drop("status", "problem")
