"""Combine the air, traffic and weather feeds into one bundle per request."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    exists,
    forall,
    isnull,
    least,
    min_by,
    when,
)

from aqcast.functions.air import aqi_history, extract_seed_aqi
from aqcast.functions.recurrence import paired_by_position
from aqcast.functions.times import floor_hour
from aqcast.functions.traffic import WeeklyTrafficProfile, congestion_level
from aqcast.functions.weather import has_rain_figures, parse_horizon_weather
from aqcast.operators.keyed import union_by_name
from aqcast.settings import CORE_MODEL, Model
from aqcast.sources.schemas import FEEDS, REQUEST_KEY

READY = "ready"
MISSING_FEED = "missing_feed"


def extract_feed_series(
    documents: Mapping[str, DataFrame], model: Model
) -> dict[str, DataFrame]:
    """Project each feed's documents to the request key, ``<feed>_doc_id`` and forecast inputs."""
    payload = col("request_data")
    request_time = col("request_time")
    weather = col("weather")
    columns_by_feed = {
        "air": {
            "air": aqi_history(payload),
            "seed_aqi": extract_seed_aqi(payload).cast("double"),
        },
        "traffic": {"live_level": congestion_level(payload)},
        "weather": {
            "weather": parse_horizon_weather(payload, request_time, model.horizon)
        },
    }
    series = {}
    for feed, columns in columns_by_feed.items():
        doc_id = col("doc_id").alias(f"{feed}_doc_id")
        aliased_columns = [column.alias(name) for name, column in columns.items()]
        series[feed] = documents[feed].select(*REQUEST_KEY, doc_id, *aliased_columns)
    # Precompute these two so that readiness can be checked without shuffling the weather array.
    weather_checks = {
        "weather_length": array_size(weather),
        "rain_is_known": forall(F.slice(weather, 1, model.n_slots), has_rain_figures),
    }
    return series | {"weather": series["weather"].withColumns(weather_checks)}


def bundle_feeds(
    documents: Mapping[str, DataFrame],
    traffic_profile: WeeklyTrafficProfile,
    model: Model = CORE_MODEL,
    reduced: bool = False,
) -> DataFrame:
    """Build one row per request with all forecast inputs, using one shuffle and no joins.

    Each row has the ``air``, ``traffic`` and ``weather`` series and ``seed_aqi``, taken from each
    feed's first document (``<feed>_doc_id``); the document counts ``n_<feed>``; and a ``verdict``
    that is ``ready`` or the reason the request cannot be forecast. Set ``reduced`` if the
    documents are already the output of ``extract_feed_series``.
    """
    series = documents if reduced else extract_feed_series(documents, model)
    request_time = col("request_time")
    aggregates = []
    for feed, rows in series.items():
        doc_id = f"{feed}_doc_id"
        aggregates.append(count(doc_id).alias(f"n_{feed}"))
        aggregates += [
            min_by(name, doc_id).alias(name) for name in rows.drop(*REQUEST_KEY).columns
        ]
    return (
        union_by_name(*series.values())
        .groupBy(*REQUEST_KEY)
        .agg(*aggregates)
        .withColumn("request_hour", floor_hour(request_time))
        .withColumn(
            "traffic",
            traffic_profile.projected(request_time, col("live_level"), model.horizon),
        )
        .withColumn("verdict", _readiness_status(model.n_slots))
        .drop("weather_length", "rain_is_known")
    )


def _readiness_status(n_slots: int) -> Column:
    weather_length = col("weather_length")
    traffic = col("traffic")
    return (
        when(least(*[f"n_{feed}" for feed in FEEDS]) == 0, MISSING_FEED)
        .when(weather_length.isNull(), "bad_weather")
        .when(traffic.isNull() | exists(traffic, isnull), "bad_traffic")
        .when(col("seed_aqi").isNull(), "missing_seed")
        .when(weather_length < n_slots, "short_weather")
        .when(~col("rain_is_known"), "bad_weather")
        .otherwise(READY)
    )


def select_ready_bundles(bundles: DataFrame) -> DataFrame:
    """Return the bundles that can be forecast, with weather and traffic zipped into ``hours``."""
    return bundles.where(col("verdict") == READY).withColumn(
        "hours", paired_by_position(col("weather"), col("traffic"))
    )


def unready_requests(bundles: DataFrame) -> DataFrame:
    """Return the requests that cannot be forecast, with the failure ``reason``."""
    return bundles.where(col("verdict") != READY).select(
        *REQUEST_KEY, col("verdict").alias("reason")
    )


def with_readiness(requests: DataFrame, bundles: DataFrame) -> DataFrame:
    """Add each request's bundle ``verdict`` as ``readiness``, defaulting to ``missing_feed``."""
    readiness = bundles.select(*REQUEST_KEY, col("verdict").alias("readiness"))
    return requests.join(readiness, REQUEST_KEY, "left").fillna(
        {"readiness": MISSING_FEED}
    )


def format_feed_names(predicate: Callable[[str], Column]) -> Column:
    """Return the comma-separated names of the feeds that satisfy ``predicate``."""
    return concat_ws(",", *[when(predicate(feed), feed) for feed in FEEDS])
