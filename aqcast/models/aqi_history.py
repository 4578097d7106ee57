"""Linear regression for AQI up to four days ahead, from a request's history, traffic and weather.

In the core model each hour's effect persists indefinitely. Here effects decay exponentially, can
scale with the current AQI level, and the AQI reverts towards its three-day mean.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, forall, greatest, least, lit

from aqcast.functions.arrays import array_scan
from aqcast.functions.numbers import finite, is_finite
from aqcast.models.features import hourly_inputs, with_air_summary
from aqcast.operators.forecasts import explode_forecast_steps
from aqcast.operators.regression import TERMS
from aqcast.sources.schemas import REQUEST_KEY

# Fraction of an effect that remains after one hour, giving a half-life of about 1.5 days.
DECAY_FACTOR = 0.98


def build_request_features(forecasts: DataFrame) -> DataFrame:
    """Reduce forecast bundles to their AQI summary and a decayed cumulative sum of each input."""

    def cumulative_exposure(term: str) -> Column:
        return array_scan(
            col("hours"),
            lit(0),
            lambda acc, hour: acc * DECAY_FACTOR + hourly_inputs(hour)[term],
        )

    return with_air_summary(forecasts).select(
        *REQUEST_KEY,
        "seed_aqi",
        "predictions",
        "level",
        "mean_aqi",
        col("readings")[0].alias("newest_aqi"),
        *[cumulative_exposure(term).alias(f"{term}_exposure") for term in TERMS],
    )


def build_step_features(requests: DataFrame, horizon: int) -> DataFrame:
    """Return one row per request and step from 1 to ``horizon``, with features in ``inputs``."""
    step, level = col("step"), col("level")
    exposures = [col(f"{term}_exposure")[step] for term in TERMS]
    reversion_weight = 1 - F.pow(lit(DECAY_FACTOR), step)
    features = array(
        *exposures,
        *[exposure * level for exposure in exposures],
        reversion_weight,
        reversion_weight * level,
        reversion_weight * (col("mean_aqi") - level),
        greatest(lit(-5.0), least(lit(5.0), col("newest_aqi") - level)),
    )
    return (
        explode_forecast_steps(requests)
        .where(step.between(1, horizon))
        .select(
            *REQUEST_KEY,
            step,
            "forecast_ts",
            "seed_aqi",
            "aqi",
            level,
            features.alias("inputs"),
        )
    )


def build_training_examples(observed_steps: DataFrame) -> DataFrame:
    """Build training rows from steps with finite inputs; the label is observed AQI minus level."""
    return observed_steps.where(forall("inputs", is_finite)).select(
        array_to_vector(col("inputs")).alias("features"),
        (col("observed_aqi") - col("level")).alias("label"),
    )


def train(training_df: DataFrame) -> LinearRegressionModel:
    """Fit the regression in a single pass. Requires at least one example."""
    return LinearRegression(solver="normal", regParam=0.05).fit(training_df)


def predict(model: LinearRegressionModel | None, steps: DataFrame) -> DataFrame:
    """Add ``predicted_aqi``, floored at 1. Falls back to the seed AQI if there is no model."""
    estimate = col("seed_aqi")
    if model:
        betas = model.coefficients.tolist()
        weighted_inputs = (col("inputs")[i] * beta for i, beta in enumerate(betas))
        estimate = coalesce(
            finite(sum(weighted_inputs, col("level") + model.intercept)), estimate
        )
    return steps.withColumn("predicted_aqi", greatest(estimate, lit(1.0)))
