"""Daily granule count forecasts, used to flag days with unusually low volume."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from scenevault.functions.sql import literal
from scenevault.model import Collection, days_between
from scenevault.operators.calendar import filter_by_collections
from scenevault.operators.frames import (
    create_local_dataframe,
    aggregate_by,
    with_columns,
)

MAX_CYCLE_DAYS = 31
DAYS_PER_YEAR = 365.25

# L2 penalty on seasonal terms, in days of average volume. Prevents overfitting a short history.
SEASON_PRIOR_DAYS = 1.0
LOW_VOLUME_RATIO = 0.5
FIT_STEPS = 12


def forecast_volumes(
    granules: DataFrame, collections: Sequence[Collection], train_until: date, end: date
) -> DataFrame:
    """Train per collection through `train_until`, then forecast to `end` and flag low-volume days.

    Spark aggregates the catalogue to one count per collection and day before the model is fitted.
    """
    forecast_start = train_until + timedelta(days=1)
    days = create_local_dataframe(
        granules.sparkSession,
        [
            (collection.collection_id, day, day.toordinal(), day < forecast_start)
            for collection in collections
            for day in days_between(min(collection.origin_date, forecast_start), end)
        ],
        "collection_id string, day date, number int, is_training boolean",
    )
    acquired = filter_by_collections(granules, collections).where(
        f"date(time_start) <= {literal(end)}"
    )
    keys = ["collection_id", "day"]
    volumes = aggregate_by(
        with_columns(acquired, day="date(time_start)"), keys, actual="count(*)"
    )

    def forecast_collection(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("number")
        train = series[series.is_training]
        future = series[~series.is_training]
        expected = predict(
            train.number.to_numpy(), train.actual.to_numpy(), future.number.to_numpy()
        )
        return future[[*keys, "actual"]].assign(expected=expected)

    forecasts = (
        days.join(volumes, keys, "left")
        .fillna(0)
        .groupBy("collection_id")
        .applyInPandas(
            forecast_collection,
            "collection_id string, day date, actual bigint, expected double",
        )
    )
    return with_columns(
        forecasts, is_thin=f"actual < {literal(LOW_VOLUME_RATIO)} * expected"
    )


def predict(
    days: np.ndarray, volumes: np.ndarray, future_days: np.ndarray
) -> np.ndarray:
    """Fit volume = level * season * orbit phase by Poisson regression and predict `future_days`.

    The orbit cycle length is selected by information criterion. An initial fit identifies outage
    days, which are excluded from the refit so that they do not bias the forecast downwards.
    """
    if volumes.sum() == 0:
        return np.zeros(len(future_days))
    cycle, weights = _best_fit(days, volumes)
    fitted = np.exp(_build_features(days, cycle) @ weights)
    is_inlier = volumes >= np.minimum(
        LOW_VOLUME_RATIO * fitted, fitted - 3 * np.sqrt(fitted)
    )
    cycle, weights = _best_fit(days[is_inlier], volumes[is_inlier])
    return np.exp(_build_features(future_days, cycle) @ weights)


def _best_fit(days: np.ndarray, volumes: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the cycle length and weights with the lowest Bayesian information criterion.

    The MSE of the square-root counts is floored at 1/4, the variance from Poisson noise alone.
    """
    fits = []
    for cycle in range(1, MAX_CYCLE_DAYS + 1):
        features = _build_features(days, cycle)
        weights = _fit_poisson_weights(features, volumes)
        mse = np.mean((np.sqrt(volumes) - np.exp(features @ weights / 2)) ** 2)
        bic = len(days) * np.log(max(mse, 1 / 4)) + cycle * np.log(len(days))
        fits.append((bic, cycle, weights))
    return min(fits)[1:]


def _build_features(days: np.ndarray, cycle: int) -> np.ndarray:
    angle = 2 * np.pi * days / DAYS_PER_YEAR
    seasonal_terms = np.sin(angle), np.cos(angle)
    return np.column_stack(
        [np.ones(len(days)), *seasonal_terms, np.eye(cycle)[days % cycle]]
    )


def _fit_poisson_weights(features: np.ndarray, volumes: np.ndarray) -> np.ndarray:
    """Fit by damped Newton steps, with L2 regularisation on all weights except the intercept."""
    seasonal_penalties = [1.0 + SEASON_PRIOR_DAYS * volumes.mean()] * 2
    penalty = np.diag([0.0, *seasonal_penalties] + [1.0] * (features.shape[1] - 3))
    weights = np.zeros(features.shape[1])
    weights[0] = np.log(volumes.mean())
    for _ in range(FIT_STEPS):
        mean = np.exp(features @ weights)
        gradient = features.T @ (volumes - mean) - penalty @ weights
        step = np.linalg.solve(features.T * mean @ features + penalty, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return weights
