"""Plans for validating logged entry point requests."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.operators import requests
from scenevault.session import scratch_folder
from scenevault.sources.outputs import write_report
from scenevault.sources.tables import Tables


def daily_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate daily cache requests, apply defaults, and flag those that need processing."""
    tables = Tables(spark, data_dir)
    return requests.validate_daily_requests(
        tables.run_requests, tables.collections, tables.store_objects
    )


def monthly_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate monthly write requests, and report whether each is skipped, rejected or run."""
    tables = Tables(spark, data_dir)
    return requests.validate_monthly_requests(
        tables.run_requests, tables.collections, tables.store_objects
    )


def workflow_day_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each workflow request into the days to cache, and report rejected requests."""
    tables = Tables(spark, data_dir)
    validated_df = requests.validate_workflow_requests(
        tables.run_requests, tables.collections
    )
    rejected_df = validated_df.filter("error IS NOT NULL").select("request_id", "error")
    write_report(rejected_df, scratch_folder(spark, "rejected-requests"))
    return requests.workflow_days(validated_df)


def backfill_month_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each backfill request and expand it into a list of months."""
    tables = Tables(spark, data_dir)
    backfills_df = requests.plan_backfills(tables.run_requests, tables.collections)
    return backfills_df.select("request_id", "error", "n_months", "months")
