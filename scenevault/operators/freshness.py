"""Metrics for publication lag and late-arriving granules missed by scheduled refreshes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from scenevault.functions import numbers, times
from scenevault.model import Collection
from scenevault.operators.calendar import filter_by_collections
from scenevault.operators.frames import aggregate_by, with_columns
from scenevault.operators.granules import explode_by_day

# Refreshes run every five days; the last run of each month starts on the 26th at 05:00 UTC.
REFRESH_INTERVAL_DAYS = 5
LAST_RUN_OF_MONTH = "INTERVAL '25 05' DAY TO HOUR"

IS_STRAGGLER = f"{times.LAG_MICROS} > {REFRESH_INTERVAL_DAYS * times.MICROS_PER_DAY}"

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def publication_lag(
    granules: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Count granules by whole days from acquisition to last update, with the cumulative share."""
    lags = filter_by_collections(granules, collections).selectExpr(
        "collection_id",
        f"int({numbers.floor_div(times.LAG_MICROS, times.MICROS_PER_DAY)}) AS lag_days",
    )
    return with_columns(
        aggregate_by(lags, ["collection_id", "lag_days"], n_granules="count(*)"),
        cumulative_share="""sum(n_granules) OVER (PARTITION BY collection_id ORDER BY lag_days)
                            / sum(n_granules) OVER (PARTITION BY collection_id)""",
    )


def lag_quantiles(granules: DataFrame, collections: Sequence[Collection]) -> DataFrame:
    """Estimate the median, 90th and 99th percentile lag per collection and grid zone."""
    lags = filter_by_collections(granules, collections).selectExpr(
        "collection_id",
        "coalesce(left(tile_id, 3), 'none') AS grid_zone",
        f"{times.LAG_MICROS} / {times.MICROS_PER_HOUR} AS hours",
    )
    zone_stats = aggregate_by(
        lags,
        ["collection_id", "grid_zone"],
        n_granules="count(*)",
        quantiles=f"percentile_approx(hours, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return with_columns(
        zone_stats,
        p50_hours="quantiles[0]",
        p90_hours="quantiles[1]",
        p99_hours="quantiles[2]",
    ).drop("quantiles")


def count_refresh_horizon_misses(
    granules: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Count each month's granules picked up by that month's runs, the next month's, or neither.

    Each run rebuilds the current and previous months, so granules updated after the next
    month's last run require a backfill.
    """
    current_cutoff, next_cutoff = (
        f"timestamp(add_months(month_start, {offset})) + {LAST_RUN_OF_MONTH}"
        for offset in (0, 1)
    )
    with_month = with_columns(
        filter_by_collections(granules, collections),
        month_start=times.month_start("time_start"),
    )
    monthly_counts = aggregate_by(
        with_month,
        ["collection_id", "month_start"],
        n_current=f"count_if(updated <= {current_cutoff})",
        n_caught_up=f"count_if(updated > {current_cutoff} AND updated <= {next_cutoff})",
        n_missed=f"count_if(updated > {next_cutoff})",
    )
    return with_columns(monthly_counts, needs_backfill="n_missed > 0")


def daily_hits(
    granules: DataFrame, collections: Sequence[Collection], end: date
) -> DataFrame:
    """Count total and late-arriving granules per collection and day, in batch or streaming mode."""
    return aggregate_by(
        explode_by_day(granules, collections, end),
        ["collection_id", "day"],
        hits="count(*)",
        n_stragglers=f"count_if({IS_STRAGGLER})",
        last_updated="max(updated)",
    )
