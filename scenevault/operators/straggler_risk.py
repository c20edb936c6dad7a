"""Predict which granules are likely to be published too late for the next refresh.

The model is additive in log-odds, with one weight per feature value, derived from that value's
rate of late granules. It is fitted from counts alone, so training takes one pass over the
catalogue and the weights do not depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from scenevault.functions import numbers
from scenevault.model import Collection
from scenevault.operators.calendar import filter_by_collections
from scenevault.operators.frames import aggregate_by, with_columns
from scenevault.operators.freshness import IS_STRAGGLER

# Each feature has a fixed cardinality of at most 2,601, which bounds the size of the model.
FEATURES = {
    "overall": "''",
    "collection": "collection_id",
    "grid_zone": "coalesce(regexp_extract(tile_id, '^[0-9]{2}[A-Z]', 0), '')",
    "cloudy": f"coalesce(string({numbers.known_cloud(numbers.parse_decimal('cloud_cover'))} > 50), '')",
}

# Pseudo-count that smooths each feature value's late rate towards the overall rate.
PRIOR_GRANULE_COUNT = 50


def labelled(granules: DataFrame, collections: Sequence[Collection]) -> DataFrame:
    return with_columns(
        filter_by_collections(granules, collections), is_late=IS_STRAGGLER
    )


def fit(training_df: DataFrame) -> DataFrame:
    """Fit the model and return a table of each feature value's offset to the overall log-odds."""
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in FEATURES.items())
    counts = aggregate_by(
        training_df.selectExpr(
            "is_late", f"stack({len(FEATURES)}, {stack_args}) AS (feature, value)"
        ),
        ["feature", "value"],
        n="count(*)",
        n_late="count_if(is_late)",
    )
    base_rate = (
        "sum(n_late) OVER (PARTITION BY feature) / sum(n) OVER (PARTITION BY feature)"
    )
    rates = with_columns(
        with_columns(counts, overall=base_rate),
        share=f"(n_late + {PRIOR_GRANULE_COUNT} * overall) / (n + {PRIOR_GRANULE_COUNT})",
    )
    odds_ratio = "try_divide(share * (1 - overall), overall * (1 - share))"
    return with_columns(rates, weight=f"coalesce(ln({odds_ratio}), 0)").drop(
        "overall", "share"
    )


def score(granules: DataFrame, model: DataFrame) -> DataFrame:
    """Add `risk`, the probability of being late. Feature values unseen in training get weight 0."""
    scored = with_columns(granules, log_odds_ratio="0D")
    for name, expr in FEATURES.items():
        weights = model.filter(f"feature = '{name}'").selectExpr(
            "value", "weight", *(["n_late / n AS overall"] if name == "overall" else [])
        )
        joined = with_columns(scored, value=expr).join(
            broadcast(weights), "value", "left"
        )
        scored = with_columns(
            joined, log_odds_ratio="log_odds_ratio + coalesce(weight, 0)"
        )
        scored = scored.drop("value", "weight")
    late_score = "overall * exp(log_odds_ratio)"
    risk = f"coalesce({late_score} / ({late_score} + 1 - overall), 0)"
    return with_columns(scored, risk=risk).drop("overall", "log_odds_ratio")


def quality(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the Brier score.

    Rows are pre-aggregated by risk, whose cardinality is bounded by the model.
    """
    counts = aggregate_by(
        scored, ["risk"], late="count_if(is_late)", prompt="count_if(NOT is_late)"
    )
    ranked = with_columns(
        counts, outranked="sum(prompt) OVER (ORDER BY risk) - prompt / 2"
    )
    return aggregate_by(
        ranked,
        [],
        n_scored="coalesce(sum(late + prompt), 0)",
        n_late="coalesce(sum(late), 0)",
        roc_auc="try_divide(sum(late * outranked), double(sum(late)) * sum(prompt))",
        brier="sum(late * pow(1 - risk, 2) + prompt * pow(risk, 2)) / sum(late + prompt)",
    )
