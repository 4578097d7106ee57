"""Prepared documents: each feed's hourly series as one nested row per request."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    hour,
    lit,
    posexplode,
    try_element_at,
)

from aqcast.functions.arrays import array_sum, elements_at, zip_arrays
from aqcast.functions.recurrence import weather_effect
from aqcast.functions.times import (
    day_name,
    hour_keys,
    parse_hour_key,
    zero_pad_hour,
    slice_weekly_cycle,
)
from aqcast.functions.weather import WEATHER_FIELDS
from aqcast.operators.keyed import union_by_name
from aqcast.settings import DAY_NAMES, WEATHER_ONLY_MODEL, Model
from aqcast.sources.schemas import FEEDS, REQUEST_KEY


def build_prepared_documents(
    ready_df: DataFrame, model: Model, feeds: Sequence[str] = FEEDS
) -> dict[str, DataFrame]:
    """Build each ready bundle's documents, keyed by feed. Only the series for ``feeds`` are required."""
    request_time = col("request_time")
    weather = col("weather")
    slot_hour_keys = hour_keys(request_time, model.n_slots)
    day_names_by_hour = [day for day in DAY_NAMES for _ in range(24)]
    entries_by_feed = {
        "air": col("air"),
        "traffic": zip_arrays(
            hour_key=slot_hour_keys,
            day_name=slice_weekly_cycle(
                day_names_by_hour, "string", request_time, model.n_slots
            ),
            traffic=col("traffic"),
        ),
        "weather": zip_arrays(
            hour_key=elements_at(slot_hour_keys, weather["lead"]),
            **{name: weather[name] for name in WEATHER_FIELDS},
        ),
    }
    return {
        feed: ready_df.select(*REQUEST_KEY, entries_by_feed[feed].alias("entries"))
        for feed in feeds
    }


def summarise_prepared(documents_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per document with its entry count, first and last hour, and a value checksum."""
    checksum_fields = {"air": "aqi", "traffic": "traffic", "weather": "wind"}
    entries = col("entries")
    return union_by_name(
        *[
            df.select(
                *REQUEST_KEY,
                lit(feed).alias("feed"),
                array_size(entries).alias("n_entries"),
                get(entries["hour_key"], 0).alias("first_key"),
                try_element_at(entries["hour_key"], lit(-1)).alias("last_key"),
                array_sum(entries[checksum_fields[feed]]).alias("value_sum"),
            )
            for feed, df in documents_by_feed.items()
        ]
    )


def flatten_prepared(documents_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per entry with its calendar fields, primary reading and weather effect."""
    reading_fields = {"air": "aqi", "traffic": "traffic", "weather": "precip"}
    entry, hour_ts = col("entry"), col("hour_ts")

    def explode_entries(feed: str, df: DataFrame) -> DataFrame:
        value_cols = [entry[reading_fields[feed]].cast("double").alias("reading")]
        if feed == "weather":
            effect = weather_effect(entry, WEATHER_ONLY_MODEL.coefficients)
            value_cols.append(effect.alias("weather_effect"))
        return df.select(
            *REQUEST_KEY, posexplode("entries").alias("pos", "entry")
        ).select(
            *REQUEST_KEY,
            lit(feed).alias("feed"),
            "pos",
            parse_hour_key(entry["hour_key"]).alias("hour_ts"),
            *value_cols,
        )

    return union_by_name(
        *[explode_entries(feed, df) for feed, df in documents_by_feed.items()]
    ).select(
        *REQUEST_KEY,
        "feed",
        "pos",
        hour_ts.cast("date").alias("hour_date"),
        zero_pad_hour(hour(hour_ts)).alias("hour_text"),
        day_name(hour_ts).alias("day_name"),
        "reading",
        "weather_effect",
    )
