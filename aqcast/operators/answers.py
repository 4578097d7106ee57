"""Resolve the outcome of each request and attach the forecast to serve."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from aqcast.operators.bundles import READY
from aqcast.operators.cache import replay_cache
from aqcast.operators.keyed import get_shuffle_partitions

CACHED, COMPUTED = "cached", "computed"


def resolve_request_outcomes(
    requests: DataFrame, max_age: timedelta, arrival_order: Column | None = None
) -> DataFrame:
    """Replace each request's ``readiness`` with its ``outcome`` and ``source_request_time``.

    The outcome is ``cached`` on a cache hit, ``computed`` on a miss that is ready, and otherwise
    the failure reason from ``readiness``. Only computed forecasts are added to the cache.
    """
    is_ready = col("readiness") == READY
    outcome = (
        when(col("hit"), CACHED).when(is_ready, COMPUTED).otherwise(col("readiness"))
    )
    return (
        replay_cache(requests, max_age, arrival_order, can_forecast=is_ready)
        .withColumn("outcome", outcome)
        .drop("readiness", "hit")
        # Each row grows about 100x downstream, which adaptive query execution cannot anticipate.
        .repartition(get_shuffle_partitions(requests))
    )


def is_answered() -> Column:
    """Return whether a resolved request is served a forecast, either cached or computed."""
    return col("outcome").isin(CACHED, COMPUTED)


def with_served_forecast(
    answers: DataFrame, forecasts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join cached and computed answers to the forecast arrays of their source request."""
    source_forecasts = forecasts.select(
        "id_location",
        col("request_time").alias("source_request_time"),
        "predictions",
        "exp_traffic",
    )
    return answers.join(source_forecasts, ["id_location", "source_request_time"], how)
