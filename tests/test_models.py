"""Tests for the volume forecast and straggler risk model on held-out data."""

from datetime import date

import numpy as np
import pytest

from scenevault import schemas
from scenevault.operators import forecast, straggler_risk
from scenevault.plans import models
from tests.builders import A, B, at, make_dataframe, granule
from tests.compare import rows, run_sql


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.mark.parametrize("cycle", [1, 5, 16, 31])
def test_forecast_captures_seasonality_and_orbit_cycle_despite_outages(cycle):
    rng = np.random.default_rng(cycle)
    days = np.arange(739000, 739360)
    phase_factors = rng.uniform(0.5, 1.5, cycle)
    true_rates = 200 * (1 + 0.3 * np.sin(days / 58.13)) * phase_factors[days % cycle]
    volumes = rng.poisson(true_rates) * (rng.random(len(days)) > 0.03)
    predictions = forecast.predict(days[:300], volumes[:300], days[300:])
    assert np.mean(np.abs(predictions / true_rates[300:] - 1)) < 0.06


@pytest.mark.parametrize("volumes", [[], [0, 0], [5], [0] * 200 + [10**9]])
def test_forecast_is_finite_and_non_negative_on_degenerate_history(volumes):
    predictions = forecast.predict(
        np.arange(len(volumes)), np.array(volumes), np.arange(300, 310)
    )
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


def test_future_volumes_do_not_leak_into_forecast(spark):
    history = [granule(f"p{day}", f"2024-08-{day}") for day in range(13, 31)]
    future = [granule(f"l{n}", "2024-09-01") for n in range(50)]
    results = [
        forecast.forecast_volumes(
            make_dataframe(spark, records, schemas.GRANULES),
            [A, B],
            date(2024, 8, 30),
            date(2024, 9, 2),
        )
        for records in (history, history + future)
    ]
    assert rows(results[0].drop("actual", "is_thin")) == rows(
        results[1].drop("actual", "is_thin")
    )
    assert set(rows(results[0], "collection_id", "round(expected, 6)", "is_thin")) == {
        (A.collection_id, 1, True),
        (B.collection_id, 0, False),
    }


def test_forecast_outperforms_training_mean_baseline(spark, large_dir):
    training_means = run_sql(
        large_dir,
        """SELECT collection_id, count(*) / (DATE '2025-06-01' - origin_date) AS mean
           FROM granules JOIN scene_collections ON concept_id = collection_concept_id
           WHERE time_start >= origin_date AND time_start < DATE '2025-06-01'
           GROUP BY collection_id, origin_date""",
    )
    forecast_pdf = (
        models.daily_volume_forecast(spark, large_dir)
        .toPandas()
        .merge(training_means.to_pandas())
    )
    assert len(forecast_pdf) == 2 * 61
    for _, group in forecast_pdf.groupby("collection_id"):
        assert (group.actual - group.expected).abs().mean() < (
            group.actual - group["mean"]
        ).abs().mean()


def test_straggler_model_meets_auc_threshold_on_held_out_granules(spark, large_dir):
    scored_df = models.straggler_risk_model(spark, large_dir)
    scored_pdf = scored_df.toPandas()
    late_scores, on_time_scores = (
        scored_pdf.risk[scored_pdf.is_late == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = np.mean(np.sign(late_scores[:, None] - on_time_scores)) / 2 + 0.5
    assert roc_auc >= 0.65
    assert straggler_risk.quality(scored_df).first().roc_auc == pytest.approx(roc_auc)
    assert scored_pdf.risk.between(0, 1).all()


@pytest.mark.parametrize(
    ("updates", "risk"), [([], 0), (["2025-01-02"], 0), (["2025-03-01"], 1)]
)
def test_risk_falls_back_to_base_rate_when_a_class_is_missing(spark, updates, risk):
    def make_labelled_df(records):
        return straggler_risk.labelled(
            make_dataframe(spark, records, schemas.GRANULES), [A, B]
        )

    train_df = make_labelled_df(
        [granule("a", "2025-01-01", updated=at(timestamp)) for timestamp in updates]
    )
    test_df = make_labelled_df(
        [granule("b", "2025-05-01", collection=B, tile_id="?", cloud_cover="n/a")]
    )
    assert rows(
        straggler_risk.score(test_df, straggler_risk.fit(train_df)), "risk"
    ) == [(risk,)]
