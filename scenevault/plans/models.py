"""Plans for forecasting granule volume and predicting late publication."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.functions.sql import literal
from scenevault.operators import forecast, straggler_risk
from scenevault.plans.parameters import (
    RISK_SCORING_START,
    VOLUME_FORECAST_END,
    VOLUME_TRAINING_END,
)
from scenevault.session import scratch_folder
from scenevault.sources import storage
from scenevault.sources.outputs import write_table
from scenevault.sources.tables import Tables


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily granule counts, and flag days with unexpectedly low volume."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_volumes(
        tables.granules, tables.collections, VOLUME_TRAINING_END, VOLUME_FORECAST_END
    )


def straggler_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a late-publication model, and score granules after the training period."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "straggler-risk")
    labeled_df = straggler_risk.labelled(tables.granules, tables.collections)
    is_training = f"time_start < {literal(RISK_SCORING_START)}"
    fitted_df = straggler_risk.fit(labeled_df.filter(is_training))
    model_df = write_table(fitted_df, storage.join(output_dir, "model"))
    scored_df = straggler_risk.score(labeled_df.filter(f"NOT {is_training}"), model_df)
    straggler_risk.quality(scored_df).write.json(storage.join(output_dir, "quality"))
    return scored_df.select("id", "collection_id", "is_late", "risk")
