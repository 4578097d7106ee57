"""Classifier for whether a city's AQI exceeds the bad-air threshold within a day of a request."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log,
    sequence,
    transform,
)

from aqcast.functions.arrays import array_mean
from aqcast.functions.display import BAD_AQI_THRESHOLD
from aqcast.functions.numbers import finite
from aqcast.models.features import hourly_inputs, with_air_summary
from aqcast.operators.history import with_observed_aqi
from aqcast.operators.regression import TERMS
from aqcast.operators.series import request_hour_plus
from aqcast.sources.schemas import REQUEST_KEY

HORIZON_HOURS = 24


def request_features(requests: DataFrame) -> DataFrame:
    """Build each request's ``inputs`` array from recent AQI statistics and next-day input means."""

    def next_day_mean(term: str) -> Column:
        next_day_hours = F.slice("hours", 1, HORIZON_HOURS)
        mean = array_mean(
            transform(next_day_hours, lambda hour: hourly_inputs(hour)[term])
        )
        return coalesce(finite(mean), lit(0.0))

    levels = [
        col("level"),
        array_mean(F.slice("readings", 1, HORIZON_HOURS)),
        col("mean_aqi"),
    ]
    features = array(
        *[log(greatest(level, lit(1.0))) for level in levels],
        col("level"),
        array_mean(
            transform("readings", lambda aqi: (aqi > BAD_AQI_THRESHOLD).cast("double"))
        ),
        *map(next_day_mean, TERMS),
    )
    return with_air_summary(requests).select(
        *REQUEST_KEY, "request_hour", features.alias("inputs")
    )


def with_exceedance_label(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``exceeded``: whether AQI exceeded the threshold within 24 hours; null if unobserved."""
    hours = requests.withColumn(
        "step", explode(sequence(lit(1), lit(HORIZON_HOURS)))
    ).select(*REQUEST_KEY, request_hour_plus(col("step")).alias("forecast_ts"))
    labels = (
        with_observed_aqi(hours, history)
        .groupBy(*REQUEST_KEY)
        .agg((F.max("observed_aqi") > BAD_AQI_THRESHOLD).alias("exceeded"))
    )
    return requests.join(labels, REQUEST_KEY, "left")


def _with_feature_vector(requests: DataFrame) -> DataFrame:
    return requests.withColumn("features", array_to_vector(col("inputs")))


def train(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier. The training data must contain both classes."""
    labelled_df = _with_feature_vector(training_df).withColumn(
        "label", col("exceeded").cast("double")
    )
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled_df)


def predict(model: LogisticRegressionModel, requests: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of an exceedance."""
    scored_df = model.transform(_with_feature_vector(requests))
    return scored_df.withColumn("probability", vector_to_array(col("probability"))[1])
