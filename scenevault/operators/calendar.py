"""Collection metadata lookups and date spines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scenevault.functions.sql import lookup, ascending_sequence
from scenevault.model import Collection
from scenevault.operators.frames import create_local_dataframe, with_columns


def filter_by_collections(
    df: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Filter granules or pages to `collections` and add `collection_id` and `origin_date`.

    Uses a filter and two literal lookups, because a join would shuffle on a low-cardinality key.
    """
    key = "collection_concept_id"
    return with_columns(
        df.filter(col(key).isin([c.concept_id for c in collections])),
        collection_id=lookup(
            key, {c.concept_id: c.collection_id for c in collections}, "string"
        ),
        origin_date=lookup(
            key, {c.concept_id: c.origin_date for c in collections}, "date"
        ),
    )


def with_origin_date(df: DataFrame, collections: Sequence[Collection]) -> DataFrame:
    """Add the `origin_date` of each row's `collection_id`; null for an unknown collection."""
    origin_dates = {c.collection_id: c.origin_date for c in collections}
    return with_columns(df, origin_date=lookup("collection_id", origin_dates, "date"))


def earliest_origin(collections: Sequence[Collection], default: date) -> date:
    return min((collection.origin_date for collection in collections), default=default)


def month_spine(
    spark: SparkSession,
    collections: Sequence[Collection],
    end: date,
    start: date | None = None,
) -> DataFrame:
    """Return one row per collection and month from `start` (default: its origin date) to `end`."""
    rows = [
        (*month, month.start, collection.origin_date)
        for collection in collections
        for month in collection.months(start or collection.origin_date, end)
    ]
    month_schema = (
        "collection_id string, file_year int, file_month int, month_start date"
    )
    return create_local_dataframe(spark, rows, f"{month_schema}, origin_date date")


def day_spine(
    months: DataFrame, start: str = "greatest(month_start, origin_date)"
) -> DataFrame:
    """Explode each month into one row per `day` from `start` onwards, including future days."""
    return with_columns(
        months, day=f"explode({ascending_sequence(start, 'last_day(month_start)')})"
    )
